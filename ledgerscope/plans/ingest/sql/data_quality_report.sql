SELECT batch_id,
       count(*) AS input_rows,
       count(*) FILTER (reject_reason = 'invalid_amount') AS invalid_amount,
       count(*) FILTER (reject_reason = 'invalid_type') AS invalid_type,
       count(*) FILTER (reject_reason = 'missing_account') AS missing_account,
       count(reject_reason) AS rejected_rows,
       input_rows - rejected_rows AS valid_rows,
       round(rejected_rows * 100000 // input_rows * 0.001, 2)::DECIMAL(5, 2) AS rejected_pct
FROM ${validate_transactions}
GROUP BY batch_id
