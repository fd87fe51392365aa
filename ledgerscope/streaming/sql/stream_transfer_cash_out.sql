WITH records AS ${countable_records}
SELECT t.record_id AS transfer_record_id, c.record_id AS cash_out_record_id,
       c.name_orig AS account_id, c.amount, c.step - t.step AS steps_between
FROM records AS t JOIN records AS c ON c.name_orig = t.name_dest AND c.amount = t.amount
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND c.step::BIGINT - t.step BETWEEN 0 AND 24
