-- Without the sources. The parsed lines stand in for the feed table.
WITH txn_feed AS MATERIALIZED (
    SELECT row_number() OVER () AS record_id, file_id AS batch_id, * FROM ${parsed_lines}
),
judged AS (
    SELECT file_id, line_no, isfraud IS DISTINCT FROM 0 AS is_fraud,
           CASE WHEN malformed THEN 'malformed' WHEN reject_reason IS NOT NULL THEN 'discarded'
                WHEN violation IS NOT NULL THEN 'unstorable' ELSE 'good' END AS fate
    FROM txn_feed
    JOIN ${validate_transactions} AS v USING (record_id)
    JOIN ${enforce_contract} AS c USING (record_id)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place
    FROM feed_lines LEFT JOIN judged USING (file_id, line_no)
),
files AS (
    SELECT file_id, count(fate) AS records,
           count(*) FILTER (fate = 'malformed') AS malformed_records,
           count(*) FILTER (fate = 'discarded') AS discarded_records,
           count(*) FILTER (fate = 'unstorable') AS unstorable_records,
           min(place) FILTER (fate IN ('malformed', 'unstorable')) AS first_bad_line,
           if(first_bad_line IS NULL, count(*) FILTER (fate = 'good'), 0) AS rows_loaded,
           if(first_bad_line IS NULL, count(*) FILTER (fate = 'good' AND is_fraud), 0)
               AS frauds_loaded
    FROM placed
    GROUP BY file_id
)
SELECT file_id, if(first_bad_line IS NULL, 'COMMITTED', 'FAILED') AS status, * EXCLUDE (file_id),
       (sum(rows_loaded) OVER ())::BIGINT AS table_rows,
       (sum(frauds_loaded) OVER ())::BIGINT AS table_frauds
FROM files
