WITH digested AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY bits ORDER BY page_id DESC NULLS LAST) > 1 AS is_revisit,
           max(page_id) OVER (PARTITION BY bits) AS response_id
    FROM digested
)
SELECT page_id,
       payload_bytes,
       array_to_string(
           list_transform(
               range(32),
               lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1]
           ),
           ''
       ) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN response_id END AS refers_to
FROM ranked
