"""Graph analysis of transfers between accounts."""
