"""Cluster near-duplicate documents with a Jaccard similarity self-join on their shingle sets.

The join has no false negatives and avoids an all-pairs comparison:

1. Deduplicate identical sets.
2. Prefix filter: similar sets share one of their rarest shingles (Xiao et al., 2008). All sets with
   such a shingle are grouped under their minimum set id, the `host`.
3. Partition each host's candidates by size band. Each (host, band) group is a tile.
4. Bitmap filter: signatures give an upper bound on each pair's overlap. Shingles are loaded only
   for sets that still have a candidate pair, and are intersected as sorted arrays.
5. Handle skew by splitting oversized tiles into slices. A first pass within each slice connects
   large groups of near-duplicates in linear time. A second pass compares each set outside the
   tile's largest component against the whole tile.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerscope.llm.jaccard.shingles import ShingleOrder, ShingleSets
from ledgerscope.llm.jaccard.tiles import Tile
from ledgerscope.llm.support.batches import (
    sliced_udf,
    slice_batches,
    iter_sorted_groups,
)
from ledgerscope.llm.support.components import min_per_component, find_component_roots
from ledgerscope.llm.support.frames import document_key, one_row_per_key, stage
from ledgerscope.session import shuffle_partitions
from ledgerscope.sources.scratch import release

_TILE_KEYS = ["host", "band"]
_SUMMARY_SCHEMA = "size long, digest binary, signature binary, front array<long>"
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, and A-Z is lowercased.

    Attributes:
        shingle_words: number of words per shingle. A shorter text yields a single shingle.
        threshold: minimum similarity for a match, compared exactly.
        tile_sets, tile_shingles: a tile with more sets or shingles is split into slices.
        common_shingles: how many of the most frequent shingles are sent to every task.

    The last three only tune the execution plan and do not affect the result.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    tile_sets: int = 500
    tile_shingles: int = 1_000_000
    common_shingles: int = 500_000

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

        A null or blank text has no shingles and matches nothing. Duplicate rows match like any
        identical texts. A null `doc_id` is matched as usual but is ignored when choosing the
        component id. Different texts with the same id are treated as separate documents.
        """
        clustered = self._classify(documents)
        return clustered.select(
            "key.doc_id",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
        )

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the full row with the smallest `doc_id` per component."""
        canonical_keys = (
            self._classify(documents).filter(col("key") == col("first")).select("key")
        )
        return one_row_per_key(documents, document_key(), canonical_keys)

    def _classify(self, documents: DataFrame) -> DataFrame:
        """Return each row's `key` and `size`, and its component's canonical key as `first`."""
        texts = documents.select(document_key().alias("key"), "text")
        summaries = stage(self._summaries(texts))
        precedence = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
        distinct_sets = stage(
            summaries.filter(col("size") > 0)
            .groupBy("digest")
            .agg(F.min(struct(precedence.alias("precedence"), "row")).alias("first"))
            .select("digest", "first.precedence", col("first.row").alias("set_id"))
        )
        roots = self._connect(
            texts, summaries.withColumnRenamed("row", "set_id"), distinct_sets
        )
        min_precedence = min_per_component(
            distinct_sets.select("set_id", "precedence"), roots
        )
        canonical_keys = stage(
            distinct_sets.join(
                min_precedence.toDF("set_id", "of_class"), "set_id", "left"
            ).select("digest", coalesce("of_class", "precedence")["key"].alias("first"))
        )
        return summaries.join(canonical_keys, "digest", "left").select(
            "key", "size", coalesce("first", "key").alias("first")
        )

    def _summaries(self, texts: DataFrame) -> DataFrame:
        order = self._order(texts)
        shingle_words = self.shingle_words
        numerator, denominator = self.threshold.as_integer_ratio()

        def summarise_batch(batch: pa.Array) -> pa.Array:
            sets = ShingleSets.of(batch, shingle_words)
            prefix_lengths = np.minimum(
                sets.sizes * (denominator - numerator) // denominator + 1, sets.sizes
            )
            digests = [
                xxhash.xxh3_128_digest(set_bytes)
                for set_bytes in sets.arrays().to_pylist()
            ]
            return pa.StructArray.from_arrays(
                [
                    sets.sizes,
                    digests,
                    sets.signatures(),
                    sets.fronts(order, prefix_lengths),
                ],
                ["size", "digest", "signature", "front"],
            )

        summary = sliced_udf(summarise_batch, _SUMMARY_SCHEMA)(col("text")).alias(
            "summary"
        )
        return texts.select("key", summary).select(
            "key", monotonically_increasing_id().alias("row"), "summary.*"
        )

    def _order(self, texts: DataFrame) -> ShingleOrder:
        """Rank shingles by approximate frequency, summing their per-batch counts above 2."""
        shingle_words = self.shingle_words

        def count_frequent_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                shingles, counts = np.unique_counts(
                    ShingleSets.of(batch["text"], shingle_words).shingles
                )
                frequent = {
                    "shingle": shingles[counts > 2].view(np.int64),
                    "n": counts[counts > 2],
                }
                yield pa.record_batch(frequent)

        top_shingles = (
            texts.select("text")
            .mapInArrow(count_frequent_shingles, "shingle long, n long")
            .groupBy("shingle")
            .agg(F.sum("n").alias("n"))
            .orderBy(desc("n"), "shingle")
            .limit(self.common_shingles)
            .toArrow()
        )
        shingles = top_shingles["shingle"].to_numpy().view(np.uint64)
        sort_indices = np.argsort(shingles)
        return ShingleOrder(
            shingles[sort_indices], top_shingles["n"].to_numpy()[sort_indices]
        )

    def _connect(
        self, texts: DataFrame, summaries: DataFrame, distinct_sets: DataFrame
    ) -> DataFrame:
        """Map each matched set (`node`) to the `root` of its connected component."""
        tile_members = stage(self._guests(summaries, distinct_sets))
        slice_counts = self._loads(tile_members)
        assignments = tile_members.join(slice_counts, _TILE_KEYS)
        threshold = self.threshold
        shingle_words = self.shingle_words

        def filter_by_bitmap(rows: pa.RecordBatch) -> list[tuple[int, ...]]:
            candidate_ids = rows["set_id"].to_numpy()[
                Tile(rows, threshold).hopeful_rows()
            ]
            tile_key = [rows[name][0].as_py() for name in _TILE_KEYS]
            return [(*tile_key, 1, set_id) for set_id in candidate_ids.tolist()]

        columns = [*_TILE_KEYS, "slices", "set_id"]
        filtered = _apply_per_tile(
            assignments.filter(col("slices") == 1),
            _TILE_KEYS,
            filter_by_bitmap,
            columns,
        )
        candidates = stage(
            filtered.union(assignments.filter(col("slices") > 1).select(columns))
        )
        candidate_summaries = summaries.drop("front").join(
            candidates, "set_id", "left_semi"
        )
        shingles_udf = sliced_udf(
            lambda batch: ShingleSets.of(batch, shingle_words).arrays(), "binary"
        )
        shingle_sets = stage(
            texts.dropDuplicates(["key"])
            .join(candidate_summaries, "key")
            .select(
                "set_id",
                "size",
                "signature",
                shingles_udf(col("text")).alias("shingles"),
            )
        )

        # Slice oversized tiles with two independent hashes so that overlapping slices connect.
        slice_ids = array(
            _slice_id(1, "slices"), _slice_id(2, "slices") + col("slices")
        )
        slice_col = explode(when(col("slices") > 1, slice_ids).otherwise(array(lit(0))))
        first_pass = candidates.withColumn("slice", slice_col).withColumns(
            {"class": col("set_id"), "probing": lit(True)}
        )
        edges = stage(self._verify(first_pass, shingle_sets))
        roots = find_component_roots(edges)
        if slice_counts.filter(col("slices") > 1).count():
            second_pass = _pair_unmatched_slices(
                candidates.filter(col("slices") > 1), roots
            )
            edges = stage(self._verify(second_pass, shingle_sets))
            if edges.count():
                roots = find_component_roots(edges.union(roots))
        release(tile_members, candidates, shingle_sets)
        return roots

    def _guests(self, summaries: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Assign each distinct set to tiles: per host, its band and lower bands it could match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix_shingles = summaries.select(
            "set_id", "size", posexplode("front").alias("place", "shingle")
        )
        # In the smaller set of a matching pair, the first shared shingle is in a shorter prefix.
        in_index_prefix = col("place") * (denominator + numerator) <= col("size") * (
            denominator - numerator
        )
        shared_shingles = stage(
            prefix_shingles.groupBy("shingle")
            .agg(
                F.min("set_id").alias("host"),
                (bool_or(in_index_prefix) & (count("*") > 1)).alias("shared"),
            )
            .filter("shared")
        )
        min_match_size = call_function(
            "div", col("size") * numerator + denominator - 1, lit(denominator)
        )
        return (
            prefix_shingles.join(shared_shingles, "shingle")
            .select("set_id", "host")
            .distinct()
            .join(distinct_sets, "set_id", "left_semi")
            .join(summaries.select("set_id", "size", "signature"), "set_id")
            .withColumn(
                "band",
                explode(sequence(_size_band(min_match_size), _size_band(col("size")))),
            )
        )

    def _loads(self, tile_members: DataFrame) -> DataFrame:
        """Return the number of `slices` for each tile that contains a candidate pair."""
        load_factor = greatest(
            count("*") / self.tile_sets, F.sum("size") / self.tile_shingles
        )
        has_pair = (count("*") > 1) & (_size_band(F.min("size")) == col("band"))
        tiles = tile_members.groupBy(_TILE_KEYS).agg(
            ceil(load_factor).alias("slices"), has_pair.alias("has_pair")
        )
        return stage(tiles.filter("has_pair").drop("has_pair"))

    def _verify(self, candidates: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        threshold = self.threshold

        def find_edges(rows: pa.RecordBatch) -> list[tuple[int, int]]:
            is_probe = rows["probing"].to_numpy(zero_copy_only=False)
            return Tile(rows, threshold).spanning_links(
                rows["class"].to_numpy(), is_probe
            )

        return _apply_per_tile(
            candidates.join(shingle_sets, "set_id"),
            [*_TILE_KEYS, "slice"],
            find_edges,
            ["a", "b"],
        )


def _pair_unmatched_slices(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Pair each slice of the sets outside a tile's largest component with each of its slices."""
    with_roots = candidates.join(roots, col("set_id") == col("node"), "left")
    candidates = stage(
        with_roots.select(
            *candidates.columns, coalesce("root", "set_id").alias("class")
        )
    )
    unmatched_fraction = 1 - F.max("count") / F.sum("count")
    tiles = stage(
        candidates.groupBy(*_TILE_KEYS, "slices", "class")
        .count()
        .groupBy(_TILE_KEYS)
        .agg(
            F.max(struct("count", "class"))["class"].alias("largest"),
            ceil(unmatched_fraction * F.max("slices")).alias("stray_slices"),
        )
        .filter(col("stray_slices") > 0)
    )
    candidates = candidates.join(tiles, _TILE_KEYS)
    probe_side = (
        candidates.filter(col("class") != col("largest"))
        .withColumns({"probing": lit(True), "down": _slice_id(3, "stray_slices")})
        .withColumn("across", explode(sequence(lit(0), col("slices") - 1)))
    )
    build_side = candidates.withColumns(
        {"probing": lit(False), "across": _slice_id(4, "slices")}
    )
    build_side = build_side.withColumn(
        "down", explode(sequence(lit(0), col("stray_slices") - 1))
    )
    slice_pair_id = col("down") * col("slices") + col("across")
    return probe_side.unionByName(build_side).select(
        *_TILE_KEYS, slice_pair_id.alias("slice"), "set_id", "class", "probing"
    )


def _apply_per_tile(
    tile_members: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], list[tuple[int, ...]]],
    columns: list[str],
) -> DataFrame:
    """Apply `func` to each tile's rows, sorted by size, and return rows of integer `columns`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            row for tile in iter_sorted_groups(batches, *keys) for row in func(tile)
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(np.array(rows, np.int64).T), names=columns)

    return (
        tile_members.repartition(shuffle_partitions(tile_members.sparkSession), *keys)
        .sortWithinPartitions(*keys, "size", "set_id")
        .mapInArrow(process_partition, ", ".join(f"{name} long" for name in columns))
    )


def _size_band(size: Column) -> Column:
    return (length(F.bin(size)) - 1).cast("long")


def _slice_id(seed: int, num_slices_col: str) -> Column:
    return pmod(xxhash64(lit(seed), "host", "set_id"), num_slices_col)
