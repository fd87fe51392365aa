"""Approximate traffic metrics. Shuffles only fixed-size sketches, never raw accounts or amounts."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    xxhash64,
)

from ledgerscope.functions.money import from_cents, to_cents
from ledgerscope.functions.steps import DAYS_PER_WEEK, simulated_day

# 2^14 registers take 16 KB per day and give a standard error of 0.8%.
_HLL_LOG_SIZE = 14
# The rank error stays near 0.04% at this size.
_KLL_SIZE = 8192
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_MERGE_GROUPS = 512


def daily_sender_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of the senders for each day."""
    # Hash first, because the sketch ignores empty strings.
    sender_sketch = hll_sketch_agg(xxhash64("name_orig"), _HLL_LOG_SIZE)
    return _merge_daily_sketches(
        transactions.groupBy(simulated_day(), _merge_group()).agg(
            count("*").alias("daily_transactions"), sender_sketch.alias("senders")
        )
    )


def estimate_active_senders(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling weekly and cumulative distinct senders.

    The input may contain sketches from several loads for the same day.
    """
    day_window = Window.orderBy("simulated_day")
    window_starts = {
        "day_senders": 0,
        "week_senders": 1 - DAYS_PER_WEEK,
        "senders_to_date": Window.unboundedPreceding,
    }
    merged_sketch = hll_union_agg("senders")
    return (
        _merge_daily_sketches(sketches)
        .withColumns(
            {
                name: hll_sketch_estimate(
                    merged_sketch.over(day_window.rangeBetween(start, 0))
                )
                for name, start in window_starts.items()
            }
        )
        .drop("senders")
    )


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 amounts per day and type, with a rank error within 0.2%.

    The KLL sketch stores integer cents, so each estimate is an amount present in the data.
    """
    sketch = kll_sketch_agg_bigint(to_cents(col("amount")), _KLL_SIZE)
    merged_sketch = kll_merge_agg_bigint("sketch", _KLL_SIZE)
    cents = kll_sketch_get_quantile_bigint(
        merged_sketch, lit(list(_QUANTILES.values()))
    )
    return (
        transactions.groupBy(simulated_day(), "type", _merge_group())
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("simulated_day", "type")
        .agg(F.sum("rows").alias("txn_count"), cents.alias("cents"))
        .withColumns(
            {name: from_cents(col("cents")[i]) for i, name in enumerate(_QUANTILES)}
        )
        .drop("cents")
    )


def estimate_busiest_accounts(
    transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter senders (ORIG) and recipients (DEST) with at least `min_share` of all rows.

    False positives are possible, but none below half of `min_share`. The frequent-items sketch is
    sized to keep its worst-case error under a quarter of `min_share`, regardless of row order.
    """
    top_k = math.ceil(2 / min_share)
    capacity = math.ceil(16 / min_share)
    sides = {"ORIG": "name_orig", "DEST": "name_dest"}
    partial_df = transactions.groupBy(_merge_group()).agg(
        count("*").alias("rows"),
        *[
            expr(f"approx_top_k_accumulate({c}, {capacity})").alias(s)
            for s, c in sides.items()
        ],
    )
    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    merged_df = partial_df.groupBy(lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        *[
            expr(f"approx_top_k_combine({side}, {capacity})").alias(side)
            for side in sides
        ],
    )
    estimates_df = merged_df.withColumns(
        {side: expr(f"approx_top_k_estimate({side}, {top_k})") for side in sides}
    )
    return (
        estimates_df.unpivot("total_rows", list(sides), "side", "busiest")
        .select(
            "side",
            inline("busiest").alias("account_id", "estimated_count"),
            "total_rows",
        )
        .filter(col("estimated_count") >= col("total_rows") * (0.75 * min_share))
    )


def _merge_group() -> Column:
    """Return the grouping key for a two-stage sketch merge.

    A single-stage merge would send a sketch from every input split to one task.
    """
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("simulated_day").agg(
        F.sum("daily_transactions").alias("daily_transactions"),
        hll_union_agg("senders").alias("senders"),
    )
