SELECT * FROM ${sender_scores} AS scores JOIN ${account_profile} AS profiles USING (account_id)
