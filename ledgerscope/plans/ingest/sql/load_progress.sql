SELECT batch_id, count(l.record_id) AS rows_loaded,
       (sum(count(l.record_id)) OVER (ORDER BY batch_id))::BIGINT AS running_total
FROM txn_feed AS f LEFT JOIN ${loadable_records} AS l ON l.record_id = f.record_id
GROUP BY batch_id
