"""Audited ledger changes and audit log queries."""
