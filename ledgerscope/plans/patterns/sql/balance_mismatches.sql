SELECT id, side, account_id,
       (opening::DECIMAL(20, 2) + direction * amount)::DECIMAL(20, 2) AS expected_after,
       closing AS actual_after, (closing - expected_after)::DECIMAL(20, 2) AS gap, is_fraud
FROM ${account_entries}
WHERE gap <> 0 AND NOT (side = 'DEST' AND opening = 0 AND closing = 0)
