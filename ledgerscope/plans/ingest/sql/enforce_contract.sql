-- Casting through text rounds from the shortest decimal form.
SELECT record_id, violation,
       if(violation IS NULL, COLUMNS('amount|balance_.*'), NULL)::VARCHAR::DECIMAL(18, 2) AS '\0'
FROM (
    SELECT *,
           CASE WHEN step IS NULL OR type IS NULL OR amount IS NULL
                     OR name_orig IS NULL OR name_dest IS NULL THEN 'null_required'
                WHEN length(type) > 20 OR length(name_orig) > 50 OR length(name_dest) > 50
                    THEN 'too_long'
                WHEN greatest(abs(amount), abs(balance_delta),
                              abs(balance_orig_before), abs(balance_orig_after),
                              abs(balance_dest_before), abs(balance_dest_after)) >= 1e16
                    THEN 'overflow'
           END AS violation
    FROM ${graded_feed}
)
