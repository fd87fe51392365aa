WITH earlier AS (SELECT * FROM txn_ledger WHERE step < 360),
later AS (
    SELECT name_orig AS account_id, bool_or(is_fraud) AS fraud, sum(if(is_fraud, amount, 0)) AS lost
    FROM txn_ledger WHERE step >= 360 GROUP BY ALL
),
scores AS (WITH txn_ledger AS (SELECT * FROM earlier) SELECT * FROM ${sender_scores})
SELECT risk_score, risk_level, count(*) AS accounts, count(fraud) AS active_later,
       count(*) FILTER (fraud) AS fraud_later,
       coalesce(sum(lost), 0)::DECIMAL(28, 2) AS later_fraud_volume,
       round(fraud_later * 100000 // accounts * 0.001, 2)::DECIMAL(5, 2) AS later_fraud_pct
FROM scores LEFT JOIN later USING (account_id)
GROUP BY risk_score, risk_level
