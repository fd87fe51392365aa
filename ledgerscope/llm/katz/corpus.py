"""Encode texts as chunks of word ids.

Ids are assigned in descending order of frequency. They therefore compress well, and a word's count
can be looked up by id in a table with one row per distinct count: at most sqrt(2 * tokens) rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from ledgerscope.llm.support.arrays import dense_ranks, segment_offsets
from ledgerscope.llm.support.batches import list_array, slice_batches
from ledgerscope.llm.support.exchange import LARGE_ROW_WRITE_OPTIONS, pack, unpack
from ledgerscope.llm.support.frames import stage
from ledgerscope.llm.support.words import Words
from ledgerscope.operators.ordered import row_number, with_window_columns
from ledgerscope.sources.scratch import release

# Reserved ids: no word, start of text, and out-of-vocabulary word.
NOTHING, START, UNKNOWN, FIRST_WORD = range(4)
CHUNK_BYTES = 6 << 20

_END_HASH = 0
_CHUNK_SCHEMA = "doc_ids array<long>, tokens long, block binary"


@dataclass(frozen=True)
class WordCounts:
    """Counts of counts: `words[i]` words occur `counts[i]` times (descending) in `texts` texts."""

    counts: np.ndarray
    words: np.ndarray
    texts: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "WordCounts":
        """Aggregate a table with a `count` per `word` into counts of counts."""
        end_markers = count_if(col("word") == _END_HASH).alias("ends")
        histogram = (
            vocabulary.groupBy("count")
            .agg(count("*").alias("words"), end_markers)
            .toArrow()
        )
        histogram = histogram.sort_by([("count", "descending")])
        counts, num_words, end_markers = (
            column.to_numpy() for column in histogram.columns
        )
        return cls(counts, num_words, int(counts @ end_markers))

    @property
    def tokens(self) -> int:
        """The total number of training tokens."""
        return int(self.counts @ self.words)

    @property
    def first_ids(self) -> np.ndarray:
        """The first word id for each count, followed by the first unused id."""
        return FIRST_WORD + segment_offsets(self.words)

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return np.append(0, self.counts)[
            np.searchsorted(self.first_ids, ids, side="right")
        ]


@dataclass(frozen=True)
class Corpus:
    """Encoded documents and their vocabulary.

    Attributes:
        chunks: one row per chunk, with its `key`, `doc_ids`, number of `tokens` and a packed
            `block`. The block holds the sorted distinct word ids (`words`, START first), each
            token's index into them (`ids`), and each document's `length` and `training` flag.
        vocabulary: the hash of each `word`, its `id` and its `count`.
    """

    chunks: DataFrame
    vocabulary: DataFrame


def encode_corpus(
    documents: DataFrame,
    training: Column | None = None,
    vocabulary: DataFrame | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> Corpus:
    """Encode each text as its word ids followed by an end token.

    Text is split on ASCII whitespace, A-Z is lowercased, and words are identified by 64-bit hashes.
    A null or blank text yields only the end token. If no `vocabulary` is given, one is built from
    the rows where `training` is true (all rows by default).
    """
    training = lit(True) if training is None else coalesce(training, lit(False))
    texts = documents.select(
        col("doc_id").cast("long"), "text", training.alias("training")
    )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_encode_with_local_ids, slice_batches(batches, "text", chunk_bytes))

    chunked = texts.mapInArrow(
        encode_chunks, f"{_CHUNK_SCHEMA}, words array<long>, uses array<long>"
    )
    local_chunks = stage(
        chunked.withColumn("key", monotonically_increasing_id()),
        **LARGE_ROW_WRITE_OPTIONS,
    )
    if vocabulary is None:
        vocabulary = _count_words(local_chunks)
    id_mappings = stage(
        local_chunks.select("key", posexplode("words").alias("own_id", "word"))
        .join(vocabulary, "word")
        .groupBy("key")
        .agg(collect_list(struct("own_id", "id")).alias("known")),
        **LARGE_ROW_WRITE_OPTIONS,
    )
    joined = local_chunks.select("key", "doc_ids", "tokens", "block").join(
        id_mappings, "key", "left"
    )
    chunks = stage(
        joined.mapInArrow(_map_to_global_ids, f"key long, {_CHUNK_SCHEMA}"),
        **LARGE_ROW_WRITE_OPTIONS,
    )
    release(local_chunks, id_mappings)
    return Corpus(chunks, vocabulary)


def _encode_with_local_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build one chunk with local ids, its distinct `words` and their training counts (`uses`)."""
    words = Words.of(batch["text"])
    hashes = np.insert(
        words.hashes().view(np.int64), np.cumsum(words.per_text), _END_HASH
    )
    local_ids, unique_hashes = pd.factorize(hashes)
    lengths = words.per_text + 1
    is_training = batch["training"].to_numpy(zero_copy_only=False)
    train_counts = np.bincount(
        local_ids[np.repeat(is_training, lengths)], minlength=len(unique_hashes)
    )
    return pa.record_batch(
        {
            "doc_ids": list_array(batch["doc_id"], [len(batch)]),
            "tokens": [len(local_ids)],
            "block": [
                pack({"ids": local_ids, "length": lengths, "training": is_training})
            ],
            "words": list_array(unique_hashes, [len(unique_hashes)]),
            "uses": list_array(train_counts, [len(unique_hashes)]),
        }
    )


def _count_words(chunks: DataFrame) -> DataFrame:
    word_counts = stage(
        chunks.select(inline(arrays_zip("words", "uses")).alias("word", "uses"))
        .where(col("uses") > 0)
        .groupBy("word")
        .agg(F.sum("uses").alias("count"))
    )
    histogram = WordCounts.of(word_counts)
    first_ids = pa.table(
        {"count": histogram.counts, "first_id": histogram.first_ids[:-1]}
    )
    vocabulary = stage(
        with_window_columns(word_counts, ["count"], ["word"], serial=row_number())
        .join(broadcast(chunks.sparkSession.createDataFrame(first_ids)), "count")
        .select("word", (col("first_id") + col("serial") - 1).alias("id"), "count")
    )
    release(word_counts)
    return vocabulary


def _map_to_global_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            chunk = batch.slice(row, 1)
            records = unpack(chunk["block"][0].as_py())
            local_ids, global_ids = chunk["known"].flatten().flatten()
            local_to_global = np.full(records["ids"].max() + 1, UNKNOWN)
            local_to_global[local_ids.to_numpy()] = global_ids.to_numpy()
            word_ids, ranks = dense_ranks(np.append(local_to_global, START))
            block = pack(
                {**records, "ids": ranks.take(records["ids"]), "words": word_ids}
            )
            yield chunk.drop_columns(["block", "known"]).append_column(
                "block", pa.array([block])
            )
