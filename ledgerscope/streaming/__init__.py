"""Structured Streaming jobs that update tables incrementally as records arrive.

Records can be arbitrarily late, so no job uses a watermark to drop late data or evict state.
"""
