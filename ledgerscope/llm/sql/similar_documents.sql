WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM (SELECT DISTINCT doc_id, text FROM documents)
), words AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own,
                     lead(word, 3) OVER own, lead(word, 4) OVER own) AS shingle
    FROM words
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(total - 5, 0)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id
FROM documents
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(other) AS smallest FROM reached GROUP BY doc_id) USING (doc_id)
