SELECT format('{:,}', total_transactions) AS total_transactions,
       chr(36) || format('{:,}', if(abs(total_volume) % 2 = 0.5, trunc(total_volume),
                                    round(total_volume))::HUGEINT) AS total_volume,
       fraud_rate_pct || '%' AS fraud_rate,
       format('{:,}', high_risk_count) AS high_risk_count
FROM ${executive_summary}
