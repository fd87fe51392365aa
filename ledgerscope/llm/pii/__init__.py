"""PII detection: high-recall candidate spans classified by gradient-boosted trees."""
