SELECT c.id AS cash_out_id, c.name_orig AS account_id, c.is_fraud, t.id AS transfer_id,
       t.name_orig AS source_account, c.step - t.step AS steps_between,
       c.amount = t.amount AS same_amount
FROM txn_ledger AS c
LEFT JOIN (SELECT * FROM txn_ledger WHERE type = 'TRANSFER') AS t
    ON t.name_dest = c.name_orig AND t.step <= c.step AND t.step >= c.step::BIGINT - 24
WHERE c.type = 'CASH_OUT'
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY t.step DESC, t.id DESC) = 1
