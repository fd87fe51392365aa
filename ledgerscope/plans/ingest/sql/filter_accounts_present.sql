SELECT * FROM txn_feed WHERE nameorig IS NOT NULL AND namedest IS NOT NULL
