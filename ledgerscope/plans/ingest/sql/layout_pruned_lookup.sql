SELECT unnest(list_filter([
           if(type = 'DEBIT', 'type', NULL),
           if(is_fraud, 'is_fraud', NULL),
           if(step BETWEEN 24 AND 47, 'step', NULL),
           if(name_orig = 'C90000000001', 'name_orig', NULL),
           if(risk_tier = 'HIGH', 'risk_tier', NULL)
       ], lambda name: name IS NOT NULL)) AS lookup_name,
       id, amount, risk_tier
FROM ${graded_ledger}
