"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerscope.llm.support.arrays import is_run_start, concat_ranges


@dataclass(frozen=True)
class Workspace:
    """Allocates arrays for blockwise processing, memory-mapping those larger than `memory_bytes`.

    Backing files are stored alongside Spark's spill files. They are anonymous and are deleted when
    the array is freed or the process exits. No other task reads them, so losing an executor only
    affects its running tasks.
    """

    memory_bytes: int = 32 << 20
    block: int = 1 << 16

    def zeros(self, length: int, dtype: np.dtype | type = np.int64) -> np.ndarray:
        """Allocate a zero-filled array."""
        if length * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(length, dtype)
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        with tempfile.TemporaryFile(dir=spill_dir) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int) -> list[slice]:
        """Split `length` items into consecutive slices of at most `block` items."""
        return [
            slice(i, min(i + self.block, length)) for i in range(0, length, self.block)
        ]


class SuffixQueue:
    """A monotone priority queue of (position, LCP) tuples, bucketed by first symbol.

    Each bucket is FIFO, except that seeds come after all other tuples. Bucket sizes are known in
    advance, so every tuple is written once, to its final slot. Once drained, the queue holds the
    sorted result.
    """

    def __init__(self, space: Workspace, push_counts: np.ndarray, seeds: np.ndarray):
        self._block = space.block
        self._next = space.zeros(len(push_counts))
        self._next_seed = space.zeros(len(push_counts))
        size = 0
        for block in space.blocks(len(push_counts)):
            bucket_ends = size + np.cumsum(push_counts[block] + seeds[block])
            self._next_seed[block] = bucket_ends - seeds[block]
            self._next[block] = bucket_ends - seeds[block] - push_counts[block]
            size = int(bucket_ends[-1])
        self.positions = space.zeros(size)
        self.commons = space.zeros(size, np.int16)
        self._filled = space.zeros(size + 1, bool)

    def push(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray,
        seeds: bool = False,
    ) -> None:
        """Enqueue one or more tuples. Tuples with the same symbol must be adjacent."""
        cursors = self._next_seed if seeds else self._next
        run_starts = is_run_start(symbols).nonzero()[0]
        run_lengths = np.concatenate((run_starts[1:], [len(symbols)])) - run_starts
        slots = concat_ranges(cursors[symbols[run_starts]], run_lengths)
        cursors[symbols[run_starts]] += run_lengths
        self.positions[slots], self.commons[slots], self._filled[slots] = (
            positions,
            lcps,
            True,
        )

    def drain(self) -> Iterator[slice]:
        """Yield slots in priority order, in batches that no later push can precede."""
        start = 0
        while self._filled[start]:
            lookahead = self._filled[start : start + self._block]
            stop = start + (int(lookahead.argmin()) or len(lookahead))
            yield slice(start, stop)
            start = stop
