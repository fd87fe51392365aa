WITH records AS (
    SELECT batch_id, r.step, r.amount FROM ${countable_records} AS r JOIN txn_feed USING (record_id)
),
judged AS (
    SELECT *, coalesce(step < (SELECT max(step)::BIGINT - 24 FROM records
               WHERE batch_id < r.batch_id),
                       FALSE) AS late
    FROM records AS r
)
SELECT step,
       count(*) FILTER (NOT late) AS on_time_count,
       sum(if(late, 0, amount))::DECIMAL(28, 2) AS on_time_volume,
       count(*) FILTER (late) AS late_count,
       sum(if(late, amount, 0))::DECIMAL(28, 2) AS late_volume
FROM judged
GROUP BY step
