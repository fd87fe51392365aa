"""Near-duplicate embedding detection using a proximity graph with robust pruning."""
