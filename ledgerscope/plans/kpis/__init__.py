"""Ledger KPIs and dashboard tables."""
