SELECT id, name_orig, step, count(*) OVER w AS txns_24h,
       (sum(amount) OVER w)::DECIMAL(28, 2) AS volume_24h,
       count(DISTINCT name_dest) OVER w AS recipients_24h
FROM txn_ledger
WINDOW w AS (PARTITION BY name_orig ORDER BY step::BIGINT
    RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
