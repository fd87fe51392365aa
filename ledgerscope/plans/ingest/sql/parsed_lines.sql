WITH split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           if(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"][^,]*|),)+'),
              [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1)],
              NULL) AS fields
    FROM feed_lines
),
headers AS (
    SELECT file_id, len(fields) AS width,
           [list_position(fields, name) FOR name IN [
               'step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig', 'nameDest',
               'oldbalanceDest', 'newbalanceDest', 'isFraud', 'isFlaggedFraud']] AS places
    FROM split WHERE is_header
),
bound AS (
    SELECT file_id, line_no,
           coalesce(list_count(places) = 11 AND len(fields) <= width, FALSE) AS readable,
           [if(list_contains([
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ], fields[p]), NULL, fields[p]) FOR p IN places] AS texts
    FROM split JOIN headers USING (file_id)
    WHERE NOT is_header AND line_text <> ''
),
typed AS (
    SELECT file_id, line_no, readable, t,
           [if(regexp_full_match(x, ' *[+-]?[0-9]+ *'), TRY_CAST(x AS INT), NULL) FOR x IN t] AS i,
           [if(regexp_full_match(x,
               ' *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|-?inf) *'),
               TRY_CAST(x AS DOUBLE), NULL) FOR x IN t] AS d
    FROM (SELECT file_id, line_no, readable, if(readable, texts, []) AS t FROM bound)
)
SELECT file_id, line_no, i[1] AS step, t[2] AS type, d[3] AS amount,
       t[4] AS nameorig, d[5] AS oldbalanceorg, d[6] AS newbalanceorig,
       t[7] AS namedest, d[8] AS oldbalancedest, d[9] AS newbalancedest,
       i[10] AS isfraud, i[11] AS isflaggedfraud,
       NOT readable OR list_count(t) > list_count([t[2], t[4], t[7]])
           + list_count([i[1], i[10], i[11]])
               + list_count([d[3], d[5], d[6], d[8], d[9]]) AS malformed
FROM typed
