-- Any record of a transaction may stand for it; within one micro-batch it is the first.
SELECT min(record_id) AS record_id, * EXCLUDE (record_id)
FROM (
    SELECT * EXCLUDE (batch_id) REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(oldbalanceorg), NULL, oldbalanceorg) AS oldbalanceorg,
        if(isnan(newbalanceorig), NULL, newbalanceorig) AS newbalanceorig,
        if(isnan(oldbalancedest), NULL, oldbalancedest) AS oldbalancedest,
        if(isnan(newbalancedest), NULL, newbalancedest) AS newbalancedest
    )
    FROM txn_feed
)
GROUP BY ALL
