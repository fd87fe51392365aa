SELECT simulated_day, daily_volume, daily_fraud,
       daily_fraud * (max(daily_volume) OVER ())::DOUBLE / nullif(max(daily_fraud) OVER (), 0)
           AS fraud_normalized
FROM ${volume_trend}
ORDER BY simulated_day
