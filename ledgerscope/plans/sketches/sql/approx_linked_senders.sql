WITH paid AS (
    SELECT *, count(*) OVER (PARTITION BY name_orig) AS size
    FROM (SELECT DISTINCT name_orig, name_dest FROM txn_ledger)
    QUALIFY size >= 5
)
SELECT a.name_orig AS account_a, b.name_orig AS account_b, count(*) AS shared_recipients,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM paid AS a JOIN paid AS b ON a.name_dest = b.name_dest AND a.name_orig < b.name_orig
GROUP BY a.name_orig, b.name_orig, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
