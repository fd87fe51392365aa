WITH totals AS (
    SELECT count(*) AS n, sum(cents) AS cents, count(DISTINCT name_orig) AS senders,
           count_if(is_fraud) AS frauds, count_if(is_flagged_fraud) AS flagged,
           count_if(is_fraud AND is_flagged_fraud) AS caught, count_if(risk_tier = 'HIGH') AS high
    FROM ${graded_ledger}
)
SELECT n AS total_transactions,
       (cents * 0.01)::DECIMAL(28, 2) AS total_volume,
       frauds::BIGINT AS total_fraud_cases,
       round(frauds * 10000000 // n * 0.00001, 4)::DECIMAL(7, 4) AS fraud_rate_pct,
       flagged::BIGINT AS total_flagged,
       round(caught * 100000 // nullif(frauds, 0) * 0.001, 2)::DECIMAL(5, 2)
           AS detection_recall_pct,
       high::BIGINT AS high_risk_count,
       senders AS unique_senders,
       round(cents * 10 // n * 0.001, 2)::DECIMAL(18, 2) AS avg_transaction_amount
FROM totals
