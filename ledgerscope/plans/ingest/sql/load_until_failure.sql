WITH batches AS (
    SELECT batch_id,
           count(*) FILTER (reject_reason IS NULL) AS kept,
           bool_or(reject_reason IS NULL AND violation IS NOT NULL) AS fails
    FROM ${validate_transactions} AS v JOIN ${enforce_contract} AS c USING (record_id)
    GROUP BY batch_id
),
judged AS (
    SELECT batch_id,
           CASE sign(batch_id - min(batch_id) FILTER (fails) OVER ())
               WHEN 0 THEN 'FAILED' WHEN 1 THEN 'NOT_RUN' ELSE 'COMMITTED'
           END AS status,
           if(status = 'COMMITTED', kept, 0) AS rows_loaded
    FROM batches
)
SELECT *, (sum(rows_loaded) OVER (ORDER BY batch_id))::BIGINT AS running_total FROM judged
