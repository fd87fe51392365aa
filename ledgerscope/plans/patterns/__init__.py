"""Pattern detection for balances and for sender and recipient behaviour."""
