"""Exact percentiles, computed without collecting a group's values in a single task.

Uses the nearest-rank method, with no interpolation: percentile p of n sorted values is the value at
rank ceil(p * n / 100).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from ledgerscope.functions.money import signed_log
from ledgerscope.functions.records import any_of
from ledgerscope.operators.ordered import group_sum, running_sum, with_window_columns
from ledgerscope.operators.skew import salted_join
from ledgerscope.sources.scratch import materialize

# Adjacent bins differ by 1%, so any decimal(18,2) column spans fewer than 7,400 bins.
_BINS_PER_LOG_UNIT = 100


def percentiles(
    df: DataFrame, keys: Sequence[str], column: str, targets: Mapping[str, int]
) -> DataFrame:
    """Return one row per group with `group_rows` and one column per requested percentile.

    `targets` maps each output column name to its percentile p.
    """
    counts = df.groupBy(*keys, column).agg(count("*").alias("copies"))
    return _select_percentiles(counts, keys, column, targets)


def percentiles_of_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    targets: Mapping[str, int],
    row_id: str,
) -> DataFrame:
    """Compute `percentiles` for a few large groups, without shuffling most of their values.

    A histogram identifies the bins that contain the target ranks. Only those bins are counted per
    distinct value; every other bin is collapsed to a single value.
    """
    binned = df.withColumn("bin", floor(signed_log(col(column)) * _BINS_PER_LOG_UNIT))
    window = Window.partitionBy(*keys)
    cumulative = F.sum("copies").over(window.orderBy("bin"))
    preceding = cumulative - col("copies")
    total = F.sum("copies").over(window)
    contains_target = any_of(
        (cumulative * 100 >= total * p)
        & ((preceding * 100 < total * p) | (preceding == 0))
        for p in targets.values()
    )
    histogram = materialize(
        binned.groupBy(*keys, "bin")
        .agg(F.max(column).alias(column), count("*").alias("copies"))
        .withColumn("opened", contains_target)
    )
    target_bins = histogram.filter("opened").select(*keys, "bin")
    value_counts = (
        salted_join(
            binned, target_bins, target_bins.columns, "left_semi", spread_by=[row_id]
        )
        .groupBy(*keys, column)
        .agg(count("*").alias("copies"))
    )
    other_bin_counts = histogram.filter(~col("opened")).select(value_counts.columns)
    return _select_percentiles(
        value_counts.unionByName(other_bin_counts), keys, column, targets
    )


def _select_percentiles(
    counts: DataFrame, keys: Sequence[str], column: str, targets: Mapping[str, int]
) -> DataFrame:
    freq = col("copies")
    ranked = with_window_columns(
        materialize(counts),
        keys,
        [column],
        rank=running_sum(freq),
        group_rows=group_sum(freq),
    )
    return ranked.groupBy(*keys, "group_rows").agg(
        *[
            F.min(when(col("rank") * 100 >= col("group_rows") * p, col(column))).alias(
                name
            )
            for name, p in targets.items()
        ]
    )
