-- Without ids and load times. The parsed lines stand in for the feed table.
WITH txn_feed AS MATERIALIZED (
    SELECT row_number() OVER () AS record_id, file_id AS batch_id, * EXCLUDE (file_id)
    FROM ${csv_scan}
),
failed AS (
    SELECT f.batch_id
    FROM txn_feed AS f
    JOIN ${validate_transactions} AS v USING (record_id)
    JOIN ${enforce_contract} AS c USING (record_id)
    WHERE malformed OR (reject_reason IS NULL AND violation IS NOT NULL)
)
SELECT batch_id AS file_id, l.* EXCLUDE (record_id)
FROM ${loadable_records} AS l JOIN txn_feed USING (record_id)
WHERE batch_id NOT IN (SELECT batch_id FROM failed)
