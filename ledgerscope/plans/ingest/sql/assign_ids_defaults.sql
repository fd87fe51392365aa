-- Without the load time.
SELECT row_number() OVER (ORDER BY record_id) AS id, record_id, is_fraud, is_flagged_fraud
FROM ${loadable_records}
