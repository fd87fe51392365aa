"""Compact shuffle for small records (roughly one per token), using a few bytes per record.

One Spark row per record would cost several times as much disk and time as the corpus itself, so
each task packs its records for a key into a single row holding a block of compressed columns.
High key cardinality would make those blocks tiny, so in that case records are routed through
several shuffle stages with bounded fan-out.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerscope.llm.support.arrays import mix64, is_run_start, stable_sort

Records = dict[str, np.ndarray]

BLOCK_SCHEMA = "key long, block binary"
# Parquet writer options for megabyte-sized rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_RELAYED_BYTES = 8 << 20


def pack(columns: Records) -> bytes:
    """Compress double or integer columns into a block. Columns may differ in length."""
    compress = zstandard.ZstdCompressor(level=1).compress
    header, parts = [], []
    for name, values in columns.items():
        if values.dtype.kind == "f":
            encoding, base, planes = "double", 0, [values.astype(np.float64)]
        else:
            encoding, base, planes = _to_byte_planes(
                values.astype(np.int64, copy=False)
            )
        compressed = [compress(plane) for plane in planes]
        header.append(
            (name, encoding, base, len(values), [len(part) for part in compressed])
        )
        parts += compressed
    return b"".join([json.dumps(header).encode(), b"\n", *parts])


def unpack(block: bytes) -> Records:
    """Decompress a block into columns of doubles and 64-bit integers."""
    decompress = zstandard.ZstdDecompressor().decompress
    offset, columns = block.index(b"\n") + 1, {}
    for name, encoding, base, length, sizes in json.loads(block[:offset]):
        planes = []
        for size in sizes:
            planes.append(
                np.frombuffer(decompress(block[offset : offset + size]), np.uint8)
            )
            offset += size
        if encoding == "double":
            columns[name] = planes[0].view("<f8").copy()
        else:
            columns[name] = _from_byte_planes(encoding, base, planes, length)
    return columns


def unpack_all(blocks: Iterable[pa.BinaryScalar]) -> Records:
    """Unpack and concatenate one or more blocks with the same columns."""
    parts = [unpack(block.as_py()) for block in blocks]
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }


def take(records: Records, rows: np.ndarray | slice) -> Records:
    """Select the given rows from every column."""
    return {name: values[rows] for name, values in records.items()}


@dataclass(frozen=True)
class Exchange:
    """Shuffles records across approximately `keys` distinct 64-bit keys.

    Call `send` within tasks, pass the resulting rows to `deliver`, then group its output by `key`
    to get each key's blocks.
    """

    keys: int
    fan_out: int = 512

    def send(self, keys: np.ndarray, records: Records) -> pa.RecordBatch:
        """Partition records by key and pack them into `BLOCK_SCHEMA` rows."""
        return self._deal(keys, records, self.fan_out)

    def deliver(self, blocks_df: DataFrame) -> DataFrame:
        """Reshuffle blocks until each contains records for a single key."""
        num_groups = self.fan_out
        while num_groups < self.keys:
            num_groups *= self.fan_out
            blocks_df = self._relay(blocks_df, num_groups)
        return blocks_df

    def _relay(self, blocks_df: DataFrame, num_groups: int) -> DataFrame:
        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for blocks in group_blocks(batches, _RELAYED_BYTES):
                records = unpack_all(blocks)
                yield self._deal(records.pop("_key"), records, num_groups)

        # Unlike a plain repartition, a rebalance spreads a skewed group over many tasks.
        return (
            blocks_df.hint("rebalance", "key")
            .sortWithinPartitions("key")
            .mapInArrow(repack, BLOCK_SCHEMA)
        )

    def _deal(
        self, keys: np.ndarray, records: Records, num_groups: int
    ) -> pa.RecordBatch:
        keys = keys.astype(np.int64)
        if num_groups < self.keys:
            records = {**records, "_key": keys}
            keys = (mix64(keys.view(np.uint64)) % np.uint64(num_groups)).view(np.int64)
        if not _rises(keys):
            keys, order = stable_sort(keys)
            records = take(records, order)
        starts = np.flatnonzero(is_run_start(keys))
        blocks = [
            pack(take(records, slice(*bounds)))
            for bounds in pairwise([*starts, len(keys)])
        ]
        return pa.record_batch(
            {"key": keys[starts], "block": pa.array(blocks, pa.binary())}
        )


def group_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[list[pa.BinaryScalar]]:
    """Yield consecutive blocks with the same key, in groups of at most roughly `size` bytes."""
    pending, pending_key, pending_bytes = [], None, 0
    for batch in batches:
        for key, block in zip(batch["key"].to_pylist(), batch["block"], strict=True):
            if pending and (key != pending_key or pending_bytes >= size):
                yield pending
                pending, pending_bytes = [], 0
            pending.append(block)
            pending_key = key
            pending_bytes = pending_bytes + block.as_buffer().size
    if pending:
        yield pending


def _to_byte_planes(values: np.ndarray) -> tuple[str, int, list[np.ndarray]]:
    """Encode integers and return the encoding, base value and significant byte planes.

    Uses delta encoding for non-decreasing values and frame-of-reference encoding otherwise.
    """
    if _rises(values):
        encoding, base, deltas = "steps", int(values[:1].sum()), np.zeros_like(values)
        np.subtract(values[1:], values[:-1], out=deltas[1:])
    else:
        base = int(values.min())
        encoding, deltas = "offsets", values - base
    max_delta = int(deltas.view(np.uint64).max(initial=0))
    deltas, bits = deltas.astype(np.min_scalar_type(max_delta)), max_delta.bit_length()
    return (
        encoding,
        base,
        [(deltas >> shift).astype(np.uint8) for shift in range(0, bits, 8)],
    )


def _from_byte_planes(
    encoding: str, base: int, planes: list[np.ndarray], length: int
) -> np.ndarray:
    """Decode the output of `_to_byte_planes`, widening to int64 as late as possible."""
    if not planes:
        return np.full(length, base, np.int64)
    deltas = planes[-1].astype(np.min_scalar_type(256 ** len(planes) - 1))
    for plane in planes[-2::-1]:
        deltas *= 256
        deltas |= plane
    values = deltas.astype(np.int64)
    if encoding == "steps":
        values[0] = base
        return values.cumsum(out=values)
    if base:
        values += base
    return values


def _rises(values: np.ndarray) -> bool:
    return (values[1:] >= values[:-1]).all()
