SELECT *, (sum(inflow - outflow) OVER (PARTITION BY account_id ORDER BY simulated_day))::DECIMAL(28,
           2)
              AS running_net
FROM (
    SELECT account_id, (step // 24 + 1)::INT AS simulated_day,
           sum(if(direction = 1, amount, 0))::DECIMAL(28, 2) AS inflow,
           sum(if(direction = -1, amount, 0))::DECIMAL(28, 2) AS outflow
    FROM ${account_entries}
    GROUP BY ALL
)
