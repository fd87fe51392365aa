-- The usable entries with their images as columns. DuckDB reads JSON numbers as doubles, so to keep
-- all digits of money, `numbers` holds each number as text under its key with a leading #.
WITH images AS (
    SELECT *, TRY_CAST(if(operation = 'DELETE', old_data, new_data) AS JSON) AS j,
           regexp_replace(j, '"(\w+)" *: *(-?[0-9][0-9.eE+-]*)', '"#\1": "\2"', 'g')::JSON
               AS numbers
    FROM audit_log
    WHERE table_name = 'transactions' AND operation IN ('UPDATE', 'DELETE')
)
SELECT audit_id, operation, changed_at, changed_by,
       if(json_type(j, 'id') LIKE '%BIGINT', TRY_CAST(j ->> 'id' AS BIGINT), NULL) AS id,
       if(json_type(j, 'step') LIKE '%BIGINT', TRY_CAST(j ->> 'step' AS INT), NULL) AS step,
       if(json_type(j, 'type') = 'VARCHAR', j ->> 'type', NULL) AS type,
       TRY_CAST(numbers ->> '#amount' AS DECIMAL(18, 2)) AS amount,
       if(json_type(j, 'name_orig') = 'VARCHAR', j ->> 'name_orig', NULL) AS name_orig,
       TRY_CAST(numbers ->> '#balance_orig_before' AS DECIMAL(18, 2)) AS balance_orig_before,
       TRY_CAST(numbers ->> '#balance_orig_after' AS DECIMAL(18, 2)) AS balance_orig_after,
       if(json_type(j, 'name_dest') = 'VARCHAR', j ->> 'name_dest', NULL) AS name_dest,
       TRY_CAST(numbers ->> '#balance_dest_before' AS DECIMAL(18, 2)) AS balance_dest_before,
       TRY_CAST(numbers ->> '#balance_dest_after' AS DECIMAL(18, 2)) AS balance_dest_after,
       if(json_type(j, 'is_fraud') = 'BOOLEAN', (j ->> 'is_fraud') = 'true', NULL) AS is_fraud,
       if(json_type(j, 'is_flagged_fraud') = 'BOOLEAN', (j ->> 'is_flagged_fraud') = 'true', NULL)
           AS is_flagged_fraud,
       TRY_CAST(j ->> 'loaded_at' AS TIMESTAMP) AS loaded_at
FROM images
WHERE id IS NOT NULL
