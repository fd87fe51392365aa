SELECT count(*) AS row_count, sum(is_fraud::INT)::BIGINT AS fraud_count FROM ${bulk_append}
