"""Remove every byte window that also occurs in a document with a smaller id.

1. Split texts into fragments. Identical windows always fall in fragments with the same anchor.
2. Shuffle fragment hashes by anchor and deduplicate them, keeping the earliest. A fragment that is
   then the only one with its anchor can have no further matches.
3. Partition the unresolved fragments into shards and sort each shard's suffixes. Suffixes that
   share a full window are adjacent, and all but those from the earliest document are marked.
4. Join the marks back to the texts and remove the marked spans.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from ledgerscope.llm.passages.fragments import (
    CONTESTED,
    COPY,
    OPEN,
    Fragmenter,
    classify_fragments,
)
from ledgerscope.llm.passages.induced_sort import sort_suffixes
from ledgerscope.llm.passages.spill import Workspace
from ledgerscope.llm.support.arrays import mix64, segment_offsets, concat_ranges
from ledgerscope.llm.support.batches import (
    binary_array,
    list_array,
    slice_batches,
    string_bytes,
)
from ledgerscope.llm.support.exchange import (
    BLOCK_SCHEMA,
    LARGE_ROW_WRITE_OPTIONS,
    Exchange,
    take,
    unpack_all,
)
from ledgerscope.llm.support.frames import select_id_and_text, stage
from ledgerscope.session import shuffle_partitions
from ledgerscope.sources.scratch import release

_CHUNK_SCHEMA = "doc_ids array<long>, offsets array<long>, data binary"
_FRAGMENT_SCHEMA = "key long, anchor long, doc long, start long, bytes binary"
_CLEANED_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
_MAX_INT64 = np.iinfo(np.int64).max
_BYTES_PER_ANCHOR_BUCKET = 8 << 20
_FRAGMENTS_PER_BATCH = 20_000


@dataclass(frozen=True)
class PassageDedup:
    """Removes duplicate passages of at least `window` bytes.

    Attributes:
        window: length of the substrings to compare, from 8 to 30,000 bytes.
        shard_bytes: target shard size. Shards do not have to fit in memory.
        chunk_bytes: amount of text to process at a time.
        space: workspace that controls when a sort spills to disk.
    """

    window: int = 50
    shard_bytes: int = 4 << 20
    chunk_bytes: int = 4 << 20
    space: Workspace = field(default_factory=Workspace)

    def __post_init__(self):
        if not 8 <= self.window <= 30_000:
            raise ValueError("the window must be from 8 to 30,000 bytes")

    def clean(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate passages from each document.

        Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans` (spans removed) and `kept` for each row.

        Text is processed as UTF-8 bytes, with null treated as empty. `kept` is binary because a
        removal may split a character. Windows never cross documents and are matched against the
        original input. Rows with the same id are not deduplicated against each other, and null ids
        sort last.
        """
        window = self.window
        chunked_df = select_id_and_text(documents).mapInArrow(
            partial(_chunk_documents, size=self.chunk_bytes), _CHUNK_SCHEMA
        )
        chunks_df = stage(
            chunked_df.withColumn("key", monotonically_increasing_id()),
            **LARGE_ROW_WRITE_OPTIONS,
        )
        verdicts_df = stage(self._verdicts(chunks_df))
        unresolved_df = stage(
            chunks_df.groupBy("key")
            .cogroup(verdicts_df.groupBy("key"))
            .applyInArrow(
                lambda chunk, matches: _extract_unresolved_fragments(
                    chunk, matches, window
                ),
                _FRAGMENT_SCHEMA,
            )
        )
        marks_df = stage(self._marks(unresolved_df))
        release(unresolved_df)
        return (
            chunks_df.groupBy("key")
            .cogroup(
                verdicts_df.unionByName(marks_df, allowMissingColumns=True).groupBy(
                    "key"
                )
            )
            .applyInArrow(
                lambda chunk, matches: _remove_duplicate_spans(chunk, matches, window),
                _CLEANED_SCHEMA,
            )
        )

    def _verdicts(self, chunks: DataFrame) -> DataFrame:
        """Return blocks of duplicate (COPY) and unresolved (CONTESTED) fragments, keyed by chunk."""
        n_chunks, total_bytes = chunks.agg(
            F.count("*"), F.sum(element_at("offsets", -1))
        ).first()
        n_buckets = max(
            (total_bytes or 0) // _BYTES_PER_ANCHOR_BUCKET,
            shuffle_partitions(chunks.sparkSession),
        )
        bucket_exchange = Exchange(n_buckets)
        chunk_exchange = Exchange(n_chunks)
        blocks_df = chunks.mapInArrow(
            partial(_shuffle_fragments, window=self.window, out=bucket_exchange),
            BLOCK_SCHEMA,
        )
        by_bucket = bucket_exchange.deliver(blocks_df).groupBy("key")
        return chunk_exchange.deliver(
            by_bucket.applyInArrow(
                lambda blocks: _resolve_anchor_bucket(blocks, chunk_exchange),
                BLOCK_SCHEMA,
            )
        )

    def _marks(self, unresolved_fragments: DataFrame) -> DataFrame:
        """Return a `mask` per fragment (chunk `key`, `start`) with a bit set per window to remove."""
        fragments_df = self._spread_hot_anchors(unresolved_fragments)
        distinct_df = stage(
            fragments_df.groupBy("anchor", "bytes").agg(F.min("doc").alias("earliest"))
        )
        total_bytes = F.sum(length("bytes"))
        n_shards = math.ceil(
            (distinct_df.agg(total_bytes).first()[0] or 1) / self.shard_bytes
        )
        sharded_df = distinct_df.withColumn(
            "shard", pmod(xxhash64("anchor"), lit(n_shards))
        )
        shard_sizes_df = sharded_df.groupBy("shard").agg(
            total_bytes.alias("size"), F.count("*").alias("fragments")
        )
        window, workspace = self.window, self.space

        def mark_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _mark_duplicate_windows(batches, window, workspace)

        # Set the partition count explicitly, or AQE would coalesce this small but CPU-heavy stage.
        by_shard = (
            sharded_df.join(shard_sizes_df, "shard")
            .repartition(4 * n_shards, "shard")
            .groupBy("shard")
        )
        masks_df = stage(
            by_shard.applyInArrow(
                mark_shard, "anchor long, bytes binary, earliest long, mask long"
            )
        )
        release(distinct_df)
        full_mask = expr(f"shiftleft(1L, length(bytes) - {window - 1}) - 1")
        mask = when(col("doc") > col("earliest"), full_mask).otherwise(col("mask"))
        marks_df = fragments_df.join(masks_df, ["anchor", "bytes"]).select(
            "key", "start", mask.alias("mask")
        )
        return marks_df.filter(col("mask") != 0)

    def _spread_hot_anchors(self, fragments: DataFrame) -> DataFrame:
        """Reduce skew by exploding anchors larger than a shard into windows keyed by their hash."""
        anchor_sizes_df = fragments.groupBy("anchor").agg(
            F.sum(length("bytes")).alias("load")
        )
        hot_anchors_df = stage(anchor_sizes_df.filter(col("load") > self.shard_bytes))
        if not hot_anchors_df.count():
            return fragments
        shifts = explode(sequence(lit(0), length("bytes") - self.window))
        window = substring("bytes", col("shift") + 1, self.window)
        exploded_df = (
            fragments.join(hot_anchors_df, "anchor", "left_semi")
            .withColumn("shift", shifts)
            .withColumns(
                {
                    "anchor": xxhash64(window),
                    "bytes": window,
                    "start": expr("start + shift"),
                }
            )
        )
        return fragments.join(hot_anchors_df, "anchor", "left_anti").unionByName(
            exploded_df.drop("shift")
        )


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", size):
        data, offsets = string_bytes(batch["text"])
        yield pa.record_batch(
            {
                "doc_ids": list_array(batch["doc_id"], [len(batch)]),
                "offsets": list_array(offsets, [len(offsets)]),
                "data": [zstandard.compress(data, 1)],
            }
        )


def _open(chunk: pa.Table | pa.RecordBatch) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Decode the first row into text bytes, offsets and document ids (nulls filled to sort last)."""
    doc_ids = chunk["doc_ids"][0].values.fill_null(_MAX_INT64).to_numpy()
    data = zstandard.decompress(chunk["data"][0].as_py())
    return data, chunk["offsets"][0].values.to_numpy(), doc_ids


def _shuffle_fragments(
    batches: Iterator[pa.RecordBatch], window: int, out: Exchange
) -> Iterator[pa.RecordBatch]:
    """Bucket representative fragments by anchor and spread the rest evenly as pass-through rows."""
    for chunk in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        fragments = Fragmenter(window).fragments(*_open(chunk))
        is_representative = classify_fragments(fragments)
        anchors = fragments["anchor"].view(np.uint64)
        bucket_hashes = np.where(
            is_representative,
            anchors >> np.uint64(32),
            mix64(fragments["start"].view(np.uint64)),
        )
        fragments["anchor"] = fragments["anchor"] & 0xFFFFFFFF
        fragments["content"] *= is_representative
        fragments |= {
            "speaks": is_representative,
            "chunk": np.full(len(is_representative), chunk["key"][0].as_py()),
        }
        yield out.send(bucket_hashes % np.uint64(out.keys), fragments)


def _resolve_anchor_bucket(blocks: pa.Table, chunk_exchange: Exchange) -> pa.Table:
    fragments = unpack_all(blocks["block"])
    representative_rows = np.flatnonzero(fragments.pop("speaks"))
    representatives = {
        name: fragments.pop(name)[representative_rows]
        for name in ("anchor", "content", "doc")
    }
    representatives["verdict"] = fragments["verdict"][representative_rows]
    classify_fragments(representatives)
    fragments["verdict"][representative_rows] = representatives["verdict"]
    flagged = take(fragments, fragments["verdict"] != OPEN)
    return pa.Table.from_batches([chunk_exchange.send(flagged.pop("chunk"), flagged)])


def _filter_by_verdict(
    matches: pa.Table, verdict: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and window counts of a chunk's fragments with the given verdict."""
    blocks = matches["block"].drop_null()
    if not len(blocks):
        return np.zeros((2, 0), np.int64)
    fragments = unpack_all(blocks)
    has_verdict = fragments["verdict"] == verdict
    return fragments["start"][has_verdict], fragments["windows"][has_verdict]


def _extract_unresolved_fragments(
    chunk: pa.Table, matches: pa.Table, window: int
) -> pa.Table:
    data, offsets, doc_ids = _open(chunk)
    all_starts, window_counts = _filter_by_verdict(matches, CONTESTED)
    batches = []
    for batch_start in range(0, len(all_starts) + 1, _FRAGMENTS_PER_BATCH):
        starts = all_starts[batch_start:][:_FRAGMENTS_PER_BATCH]
        lengths = window_counts[batch_start:][:_FRAGMENTS_PER_BATCH] + window - 1
        content = np.frombuffer(data, np.uint8)[concat_ranges(starts, lengths)]
        fragments = {
            "key": np.full(len(starts), chunk["key"][0].as_py()),
            "anchor": Fragmenter(window).anchors_at(
                content.tobytes(), segment_offsets(lengths)[:-1]
            ),
            "doc": doc_ids[np.searchsorted(offsets, starts, side="right") - 1],
            "start": starts,
            "bytes": binary_array(content, lengths),
        }
        batches.append(pa.record_batch(fragments))
    return pa.Table.from_batches(batches)


def _mark_duplicate_windows(
    batches: Iterator[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a shard's concatenated fragments and mark duplicate windows."""
    text, starts, anchors, doc_ids = _concat_fragments(batches, workspace)
    suffixes = sort_suffixes(text, 257, window, workspace)
    fragment_by_position = workspace.zeros(len(text), np.min_scalar_type(len(doc_ids)))
    for block in workspace.blocks(len(doc_ids)):
        fragment_ids = np.repeat(
            np.arange(block.start, block.stop), starts[1:][block] - starts[block]
        )
        fragment_by_position[starts[block.start] : starts[block.stop]] = fragment_ids

    def iter_duplicate_windows() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the group index, fragment index and in-fragment offset of duplicated windows."""
        n_groups = 0
        for block in workspace.blocks(len(text)):
            matches_prev = np.zeros(block.stop - block.start + 1, bool)
            lcp = suffixes.commons[block.start : block.stop + 1]
            matches_prev[: len(lcp)] = lcp >= window
            members = np.flatnonzero(matches_prev[:-1] | matches_prev[1:])
            group_idx = n_groups + np.cumsum(~matches_prev[members])
            positions = suffixes.positions[block][members]
            fragment_idx = fragment_by_position[positions].astype(np.int64)
            in_bounds = positions + window <= starts[fragment_idx + 1]
            yield group_idx[in_bounds], fragment_idx[in_bounds], (
                positions - starts[fragment_idx]
            )[in_bounds]
            n_groups += np.count_nonzero(~matches_prev[members])

    min_doc_ids = workspace.zeros(len(text) // 2 + 1)
    masks = workspace.zeros(len(doc_ids))
    min_doc_ids[:] = _MAX_INT64
    for group_idx, fragment_idx, _ in iter_duplicate_windows():
        np.minimum.at(min_doc_ids, group_idx, doc_ids[fragment_idx])
    for group_idx, fragment_idx, offset in iter_duplicate_windows():
        np.bitwise_or.at(
            masks,
            fragment_idx,
            (doc_ids[fragment_idx] > min_doc_ids[group_idx]) << offset,
        )

    for block in workspace.blocks(len(doc_ids)):
        content = (text[starts[block.start] : starts[block.stop]] - 1).astype(np.uint8)
        yield pa.record_batch(
            {
                "anchor": anchors[block],
                "bytes": binary_array(content, starts[1:][block] - starts[block]),
                "earliest": doc_ids[block],
                "mask": masks[block],
            }
        )


def _concat_fragments(
    batches: Iterator[pa.RecordBatch], workspace: Workspace
) -> tuple[np.ndarray, ...]:
    """Return a shard's concatenated text (byte values + 1) and fragment starts, anchors and doc ids."""
    rows_read = 0
    for batch in batches:
        if not rows_read:
            text = workspace.zeros(batch["size"][0].as_py() + 1, np.uint16)
            count = batch["fragments"][0].as_py()
            starts = workspace.zeros(count + 1)
            anchors = workspace.zeros(count)
            doc_ids = workspace.zeros(count)
        data, offsets = string_bytes(batch["bytes"])
        rows = slice(rows_read, rows_read + len(batch))
        base_offset = starts[rows_read]
        text[base_offset : base_offset + len(data)] = np.frombuffer(
            data, np.uint8
        ) + np.uint16(1)
        starts[1:][rows] = base_offset + offsets[1:]
        anchors[rows], doc_ids[rows] = (
            batch["anchor"].to_numpy(),
            batch["earliest"].to_numpy(),
        )
        rows_read = rows.stop
    return text, starts, anchors, doc_ids


def _remove_duplicate_spans(
    chunk: pa.Table, matches: pa.Table, window: int
) -> pa.Table:
    data, offsets, _ = _open(chunk)
    starts, window_counts = _filter_by_verdict(matches, COPY)
    coverage_deltas = np.zeros(len(data) + 1, np.int16)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window_counts + window - 1] -= 1
    marks = matches.select(["start", "mask"]).drop_null()
    starts = marks["start"].to_numpy()
    masks = marks["mask"].to_numpy()
    for bit in range(int(masks.max(initial=0)).bit_length()):
        window_starts = starts[masks >> bit & 1 == 1] + bit
        coverage_deltas[window_starts] += 1
        coverage_deltas[window_starts + window] -= 1

    is_removed = np.cumsum(coverage_deltas, dtype=np.int16) > 0
    prev_removed = np.append(False, is_removed[:-1])
    prev_removed[offsets] = False
    retained_positions = np.flatnonzero(~is_removed[:-1])
    span_starts = np.flatnonzero(is_removed > prev_removed)
    retained_lengths = np.diff(np.searchsorted(retained_positions, offsets))
    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(offsets) - retained_lengths,
            "n_spans": np.diff(np.searchsorted(span_starts, offsets)),
            "kept": binary_array(
                np.frombuffer(data, np.uint8)[retained_positions], retained_lengths
            ),
        }
    )
