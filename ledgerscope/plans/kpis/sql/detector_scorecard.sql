WITH verdicts AS (
    SELECT *, unnest(['flag', 'drain', 'high_tier']) AS detector,
           unnest([is_flagged_fraud, drained, risk_tier = 'HIGH']) AS alert
    FROM ${graded_ledger}
)
SELECT detector, type,
       count(*) FILTER (alert AND is_fraud) AS true_positives,
       count(*) FILTER (alert AND NOT is_fraud) AS false_positives,
       count(*) FILTER (NOT alert AND is_fraud) AS false_negatives,
       count(*) FILTER (NOT alert AND NOT is_fraud) AS true_negatives,
       round(true_positives * 100000 // nullif(count_if(alert), 0) * 0.001, 2)::DECIMAL(5, 2)
           AS precision_pct,
       round(true_positives * 100000 // nullif(count_if(is_fraud), 0) * 0.001, 2)::DECIMAL(5, 2)
           AS recall_pct,
       sum(if(NOT alert AND is_fraud, amount, 0))::DECIMAL(28, 2) AS missed_volume
FROM verdicts
GROUP BY detector, type
