SELECT record_id, batch_id,
       CASE WHEN amount IS NULL OR isnan(amount) OR amount <= 0 THEN 'invalid_amount'
            WHEN coalesce(type, '') NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
                THEN 'invalid_type'
            WHEN nameorig IS NULL OR namedest IS NULL THEN 'missing_account'
       END AS reject_reason
FROM txn_feed
