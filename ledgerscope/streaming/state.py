"""Helpers for stateful streams."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, reflect, xxhash64


def aggregate_with_new_key_flag(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream; `is_new` flags the keys first seen in the current micro-batch.

    `dropDuplicates` would shuffle all rows for a key to one task, whereas partial aggregation
    combines them before the shuffle. A key is new if all its rows have the same micro-batch marker.
    The marker comes from a scalar subquery, which is evaluated once for all tasks of a micro-batch.
    """
    random_id = reflect(lit("java.util.UUID"), lit("randomUUID"))
    batch_marker = (
        stream.sparkSession.range(0, 1, 1, 1).select(xxhash64(random_id)).scalar()
    )
    return (
        stream.withColumn("seen_in", batch_marker)
        .groupBy(*keys)
        .agg(*aggregates, (F.min("seen_in") == F.max("seen_in")).alias("is_new"))
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block so that multiple writes do not recompute it."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
