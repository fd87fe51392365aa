SELECT * FROM txn_feed WHERE amount > 0 AND NOT isnan(amount)
