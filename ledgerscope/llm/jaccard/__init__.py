"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures."""
