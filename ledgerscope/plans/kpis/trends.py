"""Time-series KPIs for dashboard drill-downs.

Window functions run on rows pre-aggregated by day or hour, so high-volume senders cause no skew.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from ledgerscope.functions.money import percent, sum_amount
from ledgerscope.functions.risk import with_risk_tier
from ledgerscope.functions.steps import DAYS_PER_WEEK, hour_of_day, simulated_day

CUBE_DIMENSIONS = ("simulated_day", "type", "risk_tier")
# Each input row expands to up to eight cube cells, about 1 KB of task memory in total.
CUBE_ROWS_PER_TASK = 200_000


def kpi_cube(transactions: DataFrame) -> DataFrame:
    """Compute KPIs by day, type and risk tier, with all subtotals (null means all values).

    A plain `cube` with a distinct count shuffles each sender's rows eight times. This repartitions
    by sender once and expands the grouping sets within each partition, so only the aggregated
    cells are shuffled again. Spark would size the partitions before the expansion, so their number
    is derived from the row count of `transactions` to keep task size bounded as the ledger grows.
    """
    parallelism = transactions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(transactions.count() / CUBE_ROWS_PER_TASK)
    )
    grouping_sets = product(
        *[((name, True), (name, False)) for name in CUBE_DIMENSIONS]
    )
    cube_keys = [
        struct(*[when(lit(included), col(name)).alias(name) for name, included in dims])
        for dims in grouping_sets
    ]
    rollup_aggs = [
        *_activity_rollup_aggregates(),
        F.sum("flagged_count").alias("flagged_count"),
    ]
    by_sender = (
        with_risk_tier(transactions)
        .groupBy(simulated_day(), "type", "risk_tier", "name_orig")
        .agg(
            *_activity_aggregates(), count_if("is_flagged_fraud").alias("flagged_count")
        )
        .repartition(num_partitions, "name_orig")
    )
    return (
        by_sender.select(
            inline(array(*cube_keys)), *by_sender.drop(*CUBE_DIMENSIONS).columns
        )
        .groupBy(*CUBE_DIMENSIONS, "name_orig")
        .agg(*rollup_aggs)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*rollup_aggs, count("*").alias("unique_senders"))
    )


def hourly_fraud_profile(transactions: DataFrame) -> DataFrame:
    """Compute the fraud rate by type and hour of day, with `lift` over the type's overall rate."""
    txn_count = col("txn_count")
    fraud_count = col("fraud_count")
    type_window = Window.partitionBy("type")
    overall_rate = F.sum(fraud_count).over(type_window) / F.sum(txn_count).over(
        type_window
    )
    return (
        transactions.groupBy("type", hour_of_day())
        .agg(count("*").alias("txn_count"), count_if("is_fraud").alias("fraud_count"))
        .withColumn("fraud_rate_pct", percent(fraud_count, txn_count, 4))
        .withColumn("lift", try_divide(fraud_count / txn_count, overall_rate))
    )


def rolling_week_trend(transactions: DataFrame) -> DataFrame:
    """Compute trailing seven-day KPIs for each day up to the last day in the data.

    Each active day counts a sender for seven days or until that sender's next active day,
    whichever comes first. This turns the exact distinct count into a simple sum.
    """
    day = col("simulated_day")
    day_offset = col("days_later")
    days_to_next = lead(day).over(Window.partitionBy("name_orig").orderBy(day)) - day
    daily_activity = (
        _aggregate_by_sender_day(transactions)
        .withColumn("counts_for", least(days_to_next, lit(DAYS_PER_WEEK)))
        .groupBy(day, "counts_for")
        .agg(count("*").alias("senders"), *_activity_rollup_aggregates())
        .withColumn("last_day", F.max(day).over(Window.partitionBy()))
    )
    max_offset = least(col("last_day") - day, lit(DAYS_PER_WEEK - 1))
    same_day_txns = when(day_offset == 0, col("txn_count")).otherwise(0)
    counted_senders = when(day_offset < col("counts_for"), col("senders"))
    return (
        daily_activity.withColumn("days_later", explode(sequence(lit(0), max_offset)))
        .groupBy((day + day_offset).alias("simulated_day"))
        .agg(
            F.sum(same_day_txns).alias("daily_transactions"),
            F.sum("txn_count").alias("week_transactions"),
            sum_amount("total_volume").alias("week_volume"),
            F.sum(counted_senders).alias("week_senders"),
            percent(F.sum("fraud_count"), F.sum("txn_count"), 4).alias(
                "week_fraud_rate_pct"
            ),
        )
    )


def sender_cohorts(transactions: DataFrame) -> DataFrame:
    """Aggregate activity and fraud by sender cohort (first active day) and cohort age in days."""
    cohort_day = F.min("simulated_day").over(Window.partitionBy("name_orig"))
    # Every member is active on the cohort's first day, so that day has the most senders.
    cohort_size = F.max("active_senders").over(Window.partitionBy("cohort_day"))
    return (
        _aggregate_by_sender_day(transactions)
        .withColumn("cohort_day", cohort_day)
        .groupBy(
            "cohort_day", (col("simulated_day") - col("cohort_day")).alias("age_days")
        )
        .agg(count("*").alias("active_senders"), *_activity_rollup_aggregates())
        .select(
            "cohort_day",
            "age_days",
            cohort_size.alias("cohort_size"),
            "active_senders",
            "txn_count",
            "total_volume",
            "fraud_count",
            percent(col("fraud_count"), col("txn_count"), 4).alias("fraud_rate_pct"),
        )
    )


def _aggregate_by_sender_day(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("name_orig", simulated_day()).agg(
        *_activity_aggregates()
    )


def _activity_aggregates() -> list[Column]:
    return [
        count("*").alias("txn_count"),
        F.sum("amount").alias("total_volume"),
        count_if("is_fraud").alias("fraud_count"),
    ]


def _activity_rollup_aggregates() -> list[Column]:
    return [
        F.sum("txn_count").alias("txn_count"),
        sum_amount("total_volume").alias("total_volume"),
        F.sum("fraud_count").alias("fraud_count"),
    ]
