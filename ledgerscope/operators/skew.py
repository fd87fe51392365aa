"""Skew-aware joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
The typical join here, rows against an aggregate on the same key, does not qualify, so hot keys are
detected and salted explicitly.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerscope.session import shuffle_partitions

BUCKETS_PER_TASK = 4
MAX_BUCKETS = 40_000
SAMPLE_ROWS_PER_BUCKET = 50
MIN_HOT_ROWS = 500

_SALT = "_salt"


def fits_in_broadcast(df: DataFrame) -> bool:
    """Whether Spark puts the size of `frame` within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= threshold


def sample_for_bucketing(
    rows: DataFrame, min_bucket_rows: int = 0, total: int | None = None
) -> tuple[int, DataFrame]:
    """Return the number of equal-sized buckets for `rows` and a sample for choosing boundaries.

    The sample is bounded in size and affects only the plan; the result still uses every row.
    Pass the row count as `total` if it is already known.
    """
    total = rows.count() if total is None else total
    target_buckets = min(
        BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession), MAX_BUCKETS
    )
    bucket_rows = max(total / target_buckets, SAMPLE_ROWS_PER_BUCKET, min_bucket_rows)
    return math.ceil(total / bucket_rows), rows.sample(
        SAMPLE_ROWS_PER_BUCKET / bucket_rows, seed=0
    )


class HotKeys:
    """Lazily detected keys of `rows` that would overload a single task.

    A hot key fills more than one of at most `MAX_BUCKETS` buckets, which bounds the number of hot keys.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        # Cast to the same types on both sides of a join, or equal keys could hash differently.
        casts = [
            f"CAST(`{key}` AS {rows.schema[key].dataType.simpleString()})"
            for key in keys
        ]
        self._hash = f"xxhash64({', '.join(casts)})"

    def __bool__(self) -> bool:
        return bool(self._hashes_by_pieces)

    def contains(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._among(
            [
                key_hash
                for hashes in self._hashes_by_pieces.values()
                for key_hash in hashes
            ]
        )

    def pieces(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        bucket_counts = [
            when(self._among(hashes), n) for n, hashes in self._hashes_by_pieces.items()
        ]
        return coalesce(*bucket_counts, lit(1))

    def _among(self, hashes: Sequence[int]) -> Column:
        return expr(
            f"{self._hash} IN ({', '.join(map(str, hashes))})" if hashes else "false"
        )

    @cached_property
    def _hashes_by_pieces(self) -> dict[int, list[int]]:
        """Hot key hashes by bucket count, a power of two so that a few set lookups cover all keys."""
        num_buckets, sample = sample_for_bucketing(
            self._rows.selectExpr(f"{self._hash} AS key"), MIN_HOT_ROWS
        )
        hashes_by_bucket_count = defaultdict(list)
        if num_buckets > 1:
            hot_key_counts = (
                sample.groupBy("key")
                .count()
                .filter(col("count") > SAMPLE_ROWS_PER_BUCKET)
            )
            for key_hash, count in hot_key_counts.collect():
                hashes_by_bucket_count[
                    2 ** math.ceil(math.log2(count / SAMPLE_ROWS_PER_BUCKET))
                ].append(key_hash)
        return hashes_by_bucket_count


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to `lookup` with an inner, left, left_semi or left_anti join.

    A small lookup is broadcast. Otherwise rows with a hot key are salted by a hash of the
    `spread_by` columns, and only the lookup rows for hot keys are replicated. Pass `hot` to
    detect the hot keys on a DataFrame that is cheaper to compute than `rows`.
    """
    keys = list(keys)
    if fits_in_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    hot = HotKeys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, keys, how)
    return (
        _add_salt(rows, hot, spread_by)
        .join(_replicate_for_salts(lookup, hot), [*keys, _SALT], how)
        .drop(_SALT)
    )


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Inner join two possibly skewed DataFrames, salting each side for its own hot keys."""
    if fits_in_broadcast(left) or fits_in_broadcast(right):
        return left.join(right, list(keys))
    hot_left = HotKeys(left, keys)
    hot_right = HotKeys(right, keys)
    salt_columns = []
    if hot_left:
        salt_columns.append("_left_salt")
        left = _add_salt(left, hot_left, [left_id], salt_columns[-1])
        right = _replicate_for_salts(right, hot_left, salt_columns[-1])
    if hot_right:
        salt_columns.append("_right_salt")
        left = _replicate_for_salts(left, hot_right, salt_columns[-1])
        right = _add_salt(right, hot_right, [right_id], salt_columns[-1])
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


@contextmanager
def repeated_join(
    rows: DataFrame, keys: Sequence[str], *, spread_by: Sequence[str]
) -> Iterator[Callable[..., DataFrame]]:
    """Yield `join(lookup, how)`, a `salted_join` that reuses one shuffle of `rows` across calls.

    `rows` should be materialized, so that a lost cached partition can be rebuilt from storage.
    """
    keys = list(keys)
    if fits_in_broadcast(rows):
        yield lambda lookup, how="inner": rows.join(lookup, keys, how)
        return
    hot = HotKeys(rows, keys)
    join_keys = [*keys, _SALT] if hot else keys
    partitioned = (
        (_add_salt(rows, hot, spread_by) if hot else rows)
        .repartition(shuffle_partitions(rows.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join(lookup: DataFrame, how: str = "inner") -> DataFrame:
        return partitioned.join(
            _replicate_for_salts(lookup, hot) if hot else lookup, join_keys, how
        ).drop(_SALT)

    try:
        yield join
    finally:
        partitioned.unpersist()


def prefilter(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `filter_keys` on all its columns, if it is small enough to broadcast.

    This is only an optimization ahead of the actual join: with too many keys, `rows` is unchanged.
    """
    if not fits_in_broadcast(filter_keys):
        return rows
    return rows.join(
        broadcast(filter_keys.distinct()), filter_keys.columns, "left_semi"
    )


def _add_salt(
    rows: DataFrame, hot: HotKeys, spread_by: Sequence[str], salt_column: str = _SALT
) -> DataFrame:
    # Use a hash instead of a random number, so a retried task sends each row to the same partition.
    return rows.withColumn(
        salt_column, pmod(xxhash64(*spread_by), hot.pieces()).cast("int")
    )


def _replicate_for_salts(
    lookup: DataFrame, hot: HotKeys, salt_column: str = _SALT
) -> DataFrame:
    return lookup.withColumn(salt_column, explode(sequence(lit(0), hot.pieces() - 1)))
