"""Split documents into pieces, assign them to training sequences, and assemble the sequences.

Only a histogram of piece lengths, at most `capacity` rows, is collected to the driver. It is solved
as a cutting-stock problem, and each piece is assigned a sequence by its rank in its size class.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
    xxhash64,
)

from ledgerscope.llm.bpe.tokenizer import BpeTokenizer
from ledgerscope.llm.packing.cutting_stock import CuttingPlan, plan_cuts, size_classes
from ledgerscope.llm.support.arrays import segment_offsets, segment_ids, concat_ranges
from ledgerscope.llm.support.batches import binary_array, value_lengths, slice_batches
from ledgerscope.llm.support.frames import select_id_and_text, stage
from ledgerscope.operators.ordered import row_number, with_window_columns

CAPACITY = 4096
END_ID = 2

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "padded_length")


def split_documents(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens` and `ids` (little-endian uint32). Null or empty text produces only `end_id`.
    Each input row is treated as a separate document, even if its id is null or duplicated.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            encoded = tokenizer.encode_batch(batch["text"])
            token_counts = value_lengths(encoded) + 1
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts - 1), end_id
            )
            piece_counts = -(-token_counts // capacity)
            doc_idx = segment_ids(piece_counts)
            starts = concat_ranges(0, piece_counts) * capacity
            lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": binary_array(ids.astype("<u4"), lengths),
                }
            )

    sanitized_df = select_id_and_text(documents).withColumn(
        "text", make_valid_utf8("text")
    )
    return sanitized_df.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def place_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, max_sizes: int = 512, gap: float = 5e-4
) -> DataFrame:
    """Assign each piece (a row with `doc_id` and `length`) to a sequence and offset.

    Adds `sequence_id` (zero-based), `offset` (contiguous from 0 within the sequence) and
    `padded_length` (the sequence's token count if that is a power of two, otherwise `capacity`).
    Existing columns with those names are replaced and all others are preserved. Pieces in the same
    size class are ordered by a hash of `doc_id`.

    Args:
        pieces: pieces to pack. Lengths must be between 1 and `capacity`, or `ValueError` is raised.
        capacity: maximum number of tokens per sequence.
        max_sizes: maximum number of size classes (LP rows). If there are more distinct lengths,
            they are rounded up into this many classes.
        gap: relative optimality gap allowed for the linear program.
    """
    spark = pieces.sparkSession
    staged_df = stage(
        pieces.drop(*_PLACEMENT_COLUMNS).select(
            struct("*").alias("piece"),
            xxhash64("doc_id").alias("lot"),
            monotonically_increasing_id().alias("row"),
        )
    )
    # Compute placements from the keys alone so that the payload is shuffled only once.
    keys_df = staged_df.select("lot", "row", "piece.length")
    length = col("length")
    lengths, counts = _length_histogram(keys_df, capacity)
    sizes = size_classes(lengths, counts, max_sizes)
    demand = np.zeros(len(sizes), np.int64)
    np.add.at(demand, np.searchsorted(sizes, lengths), counts)
    plan = plan_cuts(sizes, demand, capacity, gap)

    size_lookup_df = spark.createDataFrame(
        pa.table({"length": lengths, "size": np.searchsorted(sizes, lengths)})
    )
    sized_df = keys_df.join(broadcast(size_lookup_df), "length")
    ranked_df = with_window_columns(
        sized_df, ["size"], ["lot", "row"], rank=row_number()
    )
    rank_in_slot = col("rank") - 1 - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_slot, col("copies")
    )
    assigned_df = (
        ranked_df.join(broadcast(_build_slots(spark, plan)), "size")
        .filter(rank_in_slot.between(0, col("pieces") - 1))
        .withColumn("sequence_id", sequence_id)
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    running_total = F.sum(length).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(length).over(
        sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    placements_df = assigned_df.select(
        "row",
        "sequence_id",
        (running_total - length).alias("offset"),
        when(bit_count(total) == 1, total).otherwise(capacity).alias("padded_length"),
    )
    return staged_df.join(placements_df.hint("shuffle_hash"), "row").select(
        "piece.*", *_PLACEMENT_COLUMNS
    )


def assemble_sequences(placed_pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per `sequence_id` with padded `ids` and its pieces' `doc_ids` and `offsets`."""
    sequences_df = placed_pieces.groupBy("sequence_id", "padded_length").agg(
        array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    )
    content = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_bytes = (4 * col("padded_length")).cast("int")
    return sequences_df.select(
        "sequence_id",
        rpad(content, padded_bytes, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _length_histogram(
    pieces: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    rows = sorted(pieces.groupBy(length_or_zero).count().collect()) or [(capacity, 0)]
    if rows[0][0] == 0:
        raise ValueError(f"{rows[0][1]} pieces have no length from 1 to {capacity}")
    lengths, counts = np.array(rows, np.int64).T
    return lengths, counts


def _build_slots(spark: SparkSession, plan: CuttingPlan) -> DataFrame:
    """Build a lookup of rank ranges per size and pattern, with fewer than 3 * sizes ** 2 rows."""
    size_idx, pattern_idx = np.nonzero(plan.patterns.T)
    piece_counts = plan.patterns * plan.repeats[:, None]
    slots = {
        "size": size_idx,
        "first_rank": (np.cumsum(piece_counts, axis=0) - piece_counts)[
            pattern_idx, size_idx
        ],
        "pieces": piece_counts[pattern_idx, size_idx],
        "copies": plan.patterns[pattern_idx, size_idx],
        "first_sequence": segment_offsets(plan.repeats)[pattern_idx],
    }
    return spark.createDataFrame(pa.table(slots))
