"""Deduplicate passages across documents using suffix arrays, keeping them in the earliest one."""
