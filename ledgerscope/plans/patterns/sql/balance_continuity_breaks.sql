SELECT id, side, account_id, lag(id) OVER w AS previous_id,
       (opening::DECIMAL(20, 2) - lag(closing) OVER w)::DECIMAL(20, 2) AS gap
FROM ${account_entries}
WINDOW w AS (PARTITION BY account_id ORDER BY step, id, side DESC)
QUALIFY gap <> 0
