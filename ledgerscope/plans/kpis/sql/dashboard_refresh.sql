SELECT 'executive_summary' AS view_name, *
FROM (
    SELECT 'ALL' AS row_key, 1 AS row_position, COLUMNS(*)::DECIMAL(30, 4)
    FROM ${executive_summary}
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (row_key, row_position))))
UNION ALL
SELECT 'fraud_by_type' AS view_name, *
FROM (
    SELECT transaction_type::VARCHAR AS row_key,
           (row_number() OVER (ORDER BY total_volume DESC, transaction_type))::INT AS row_position,
           COLUMNS(* EXCLUDE (transaction_type))::DECIMAL(30, 4)
    FROM ${fraud_by_type}
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (row_key, row_position))))
UNION ALL
SELECT 'volume_trend' AS view_name, *
FROM (
    SELECT simulated_day::VARCHAR AS row_key,
           (row_number() OVER (ORDER BY simulated_day))::INT AS row_position,
           COLUMNS(* EXCLUDE (simulated_day))::DECIMAL(30, 4)
    FROM ${volume_trend}
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (row_key, row_position))))
UNION ALL
SELECT 'suspicious_accounts' AS view_name, *
FROM (
    SELECT account_id::VARCHAR AS row_key,
           (row_number() OVER (ORDER BY fraud_count DESC, total_volume DESC, account_id))::INT
               AS row_position,
           COLUMNS(* EXCLUDE (account_id))::DECIMAL(30, 4)
    FROM ${suspicious_accounts}
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (row_key, row_position))))
UNION ALL
SELECT 'risk_distribution' AS view_name, *
FROM (
    SELECT risk_tier::VARCHAR AS row_key,
           (row_number() OVER (ORDER BY list_position(['HIGH', 'MEDIUM', 'LOW'], risk_tier)))::INT
               AS row_position,
           COLUMNS(* EXCLUDE (risk_tier))::DECIMAL(30, 4)
    FROM ${risk_distribution}
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (row_key, row_position))))
UNION ALL
SELECT 'balance_drain_analysis' AS view_name, *
FROM (
    SELECT type::VARCHAR AS row_key,
           (row_number() OVER (ORDER BY drain_rate_pct DESC, type))::INT AS row_position,
           COLUMNS(* EXCLUDE (type))::DECIMAL(30, 4)
    FROM ${balance_drain_analysis}
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (row_key, row_position))))
