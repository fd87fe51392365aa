WITH t AS (
    SELECT id, name_orig, name_dest, step::BIGINT AS step
    FROM txn_ledger WHERE type = 'TRANSFER' AND name_orig <> name_dest
),
trips AS (
    SELECT x.id, x.name_orig, x.step, TRUE AS direct, y.step AS ends
    FROM t AS x
    JOIN t AS y ON y.name_orig = x.name_dest AND y.name_dest = x.name_orig AND y.step >= x.step
    UNION ALL
    SELECT x.id, x.name_orig, x.step, FALSE, z.step
    FROM t AS x
    JOIN t AS y ON y.name_orig = x.name_dest AND y.step >= x.step
    JOIN t AS z ON z.name_orig = y.name_dest AND z.name_dest = x.name_orig AND z.step >= y.step
)
SELECT id, name_orig, step::INT AS step, count(*) FILTER (direct) AS direct_trips,
       count(*) FILTER (NOT direct) AS indirect_trips, min(ends)::INT AS first_return_step
FROM trips
WHERE ends <= trips.step + 72
GROUP BY ALL
