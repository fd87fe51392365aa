SELECT record_id, step, type, amount,
       nameorig AS name_orig, oldbalanceorg AS balance_orig_before,
       newbalanceorig AS balance_orig_after,
       namedest AS name_dest, oldbalancedest AS balance_dest_before,
       newbalancedest AS balance_dest_after,
       isfraud AS is_fraud, isflaggedfraud AS is_flagged_fraud
FROM txn_feed
