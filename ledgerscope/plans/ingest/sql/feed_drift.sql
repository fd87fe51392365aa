-- The ledger's rows are those without a batch.
WITH all_rows AS (
    SELECT NULL::BIGINT AS batch_id, type,
           [amount, balance_orig_before, balance_orig_after, balance_dest_before,
            balance_dest_after]::VARCHAR[]::DOUBLE[] AS money
    FROM txn_ledger
    UNION ALL
    SELECT batch_id, type, [amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest]
    FROM txn_feed
),
amounts AS (
    SELECT batch_id, nullif(unnest(money), 'NaN'::DOUBLE) AS value,
           unnest(['amount', 'balance_orig_before', 'balance_orig_after', 'balance_dest_before',
                   'balance_dest_after']) AS feature
    FROM all_rows
),
deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted
          FROM amounts WHERE batch_id IS NULL AND value IS NOT NULL GROUP BY feature)
),
binned AS (
    SELECT batch_id, feature,
           if(value IS NULL, 10, coalesce(len([c FOR c IN cuts IF c < value]), 0)) AS bin
    FROM amounts LEFT JOIN deciles USING (feature)
    UNION ALL
    SELECT batch_id, 'type',
           coalesce(list_position(['CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'], type), 0)
    FROM all_rows
),
shares AS (
    SELECT batch_id, feature, wanted, count(*) AS records,
           greatest(count(*) FILTER (bin = wanted) / count(*), 0.0001) AS share
    FROM (SELECT *, unnest(range(11)) AS wanted FROM binned)
    GROUP BY ALL
)
SELECT p.batch_id, p.feature, p.records,
       sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares AS p
LEFT JOIN shares AS q ON q.batch_id IS NULL AND q.feature = p.feature AND q.wanted = p.wanted
WHERE p.batch_id IS NOT NULL
GROUP BY ALL
