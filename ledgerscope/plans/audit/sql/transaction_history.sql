WITH versions AS (
    SELECT *, row_number() OVER w AS version_no, lead(changed_at) OVER w AS valid_to,
           to_json(l) AS image, lag(to_json(l)) OVER w AS earlier_image
    FROM ${logged_rows} AS l
    WINDOW w AS (PARTITION BY id ORDER BY audit_id)
)
SELECT audit_id, id AS txn_id, version_no, operation, changed_at AS valid_from, valid_to,
       amount, is_fraud,
       if(version_no > 1, coalesce(array_to_string([
           name FOR name IN [
               'amount', 'balance_dest_after', 'balance_dest_before', 'balance_orig_after',
               'balance_orig_before', 'is_flagged_fraud', 'is_fraud', 'loaded_at', 'name_dest',
               'name_orig', 'step', 'type']
           IF json_extract(image, name) <> json_extract(earlier_image, name)
       ], ','), ''), NULL) AS changed_fields
FROM versions
