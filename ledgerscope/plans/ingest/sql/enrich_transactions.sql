SELECT * FROM ${graded_feed}
WHERE record_id IN (SELECT record_id FROM ${validate_transactions} WHERE reject_reason IS NULL)
