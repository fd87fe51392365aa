SELECT id, name_orig, step, n AS prior_txns,
       least(100, 50 * (frauds > 0)::INT + 30 * (drains > 0)::INT + 10 * (n < 3)::INT
                  + 5 * (volume > 50000 * n)::INT + 10 * (volume > 200000 * n)::INT) AS risk_score,
       ['LOW', 'MEDIUM', 'HIGH'][1 + (risk_score >= 40)::INT + (risk_score >= 70)::INT]
           AS risk_level
FROM (
    SELECT *, count(*) OVER earlier AS n, coalesce(sum(amount) OVER earlier, 0) AS volume,
           count(*) FILTER (is_fraud) OVER earlier AS frauds,
           count(*) FILTER (drained) OVER earlier AS drains
    FROM ${graded_ledger}
    WINDOW earlier AS (
        PARTITION BY name_orig ORDER BY step GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
