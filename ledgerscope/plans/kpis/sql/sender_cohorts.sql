WITH graded AS ${graded_ledger},
senders AS (SELECT name_orig, min(simulated_day) AS cohort_day FROM graded GROUP BY ALL),
cohorts AS (SELECT cohort_day, count(*) AS cohort_size FROM senders GROUP BY ALL)
SELECT cohort_day, simulated_day - cohort_day AS age_days, cohort_size,
       count(DISTINCT name_orig) AS active_senders, count(*) AS txn_count,
       sum(amount)::DECIMAL(28, 2) AS total_volume, count(*) FILTER (is_fraud) AS fraud_count,
       round(fraud_count * 10000000 // txn_count * 0.00001, 4)::DECIMAL(7, 4) AS fraud_rate_pct
FROM graded JOIN senders USING (name_orig) JOIN cohorts USING (cohort_day)
GROUP BY 1, 2, 3
