WITH gaps AS (
    SELECT *, step::BIGINT - lag(step) OVER (PARTITION BY name_orig ORDER BY step) AS gap
    FROM ${countable_records}
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY name_orig ORDER BY step) AS session
               FROM gaps
)
SELECT name_orig AS account_id, min(step) AS first_step, max(step) AS last_step,
       count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS total_volume,
       coalesce(bool_or(balance_orig_before > 0 AND balance_orig_after = 0), FALSE) AS has_drain
FROM numbered
GROUP BY name_orig, session
