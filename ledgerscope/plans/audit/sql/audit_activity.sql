SELECT changed_at::DATE AS change_date, changed_by,
       count(*) FILTER (operation = 'UPDATE') AS updates,
       count(*) FILTER (operation = 'DELETE') AS deletes,
       count(DISTINCT id) AS rows_touched,
       coalesce(sum(amount) FILTER (operation = 'DELETE'), 0)::DECIMAL(28, 2) AS deleted_volume,
       count(*) FILTER (operation = 'DELETE' AND is_fraud) AS deleted_fraud
FROM ${logged_rows}
GROUP BY ALL
