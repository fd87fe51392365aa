"""Sketch-based approximate queries, for when exact computation is too expensive."""
