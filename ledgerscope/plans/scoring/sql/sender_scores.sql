SELECT name_orig AS account_id,
       least(100, 50 * bool_or(is_fraud)::INT + 30 * bool_or(drained)::INT
           + 10 * (count(*) < 3)::INT
                  + 5 * (sum(amount) > 50000 * count(*))::INT
                  + 10 * (sum(amount) > 200000 * count(*))::INT) AS risk_score,
       ['LOW', 'MEDIUM', 'HIGH'][1 + (risk_score >= 40)::INT + (risk_score >= 70)::INT]
           AS risk_level
FROM ${graded_ledger}
GROUP BY name_orig
