-- The valid records with a step and an amount in range, and that amount in cents.
SELECT * REPLACE (TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS amount)
FROM (SELECT * EXCLUDE (risk_tier) FROM ${enrich_transactions}
    WHERE step IS NOT NULL AND amount < 1e16)
