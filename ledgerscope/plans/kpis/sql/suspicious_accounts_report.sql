SELECT * EXCLUDE (avg_amount, transfer_count, cash_out_count)
FROM ${suspicious_accounts}
ORDER BY fraud_count DESC, total_volume DESC, account_id
