"""Metrics for evaluating fraud detection rules and tuning their thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from ledgerscope.functions.money import percent, sum_amount
from ledgerscope.functions.risk import (
    OUTFLOW_TYPES,
    is_known_drain,
    is_type,
    with_risk_tier,
)
from ledgerscope.operators.ordered import group_sum, running_sum, with_window_columns
from ledgerscope.operators.percentiles import percentiles_of_large_groups
from ledgerscope.schemas import VOLUME
from ledgerscope.sources.scratch import materialize


def detector_scorecard(transactions: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall per detector and transaction type."""
    detectors = {
        "flag": col("is_flagged_fraud"),
        "drain": is_known_drain(),
        "high_tier": col("risk_tier").eqNullSafe("HIGH"),
    }
    predictions = (
        with_risk_tier(transactions)
        .groupBy(
            "type",
            "is_fraud",
            *[alert.alias(name) for name, alert in detectors.items()]
        )
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
        .unpivot(
            ["type", "is_fraud", "rows", "amount"], list(detectors), "detector", "alert"
        )
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    alert, fraud = col("alert"), col("is_fraud")
    return predictions.groupBy("detector", "type").agg(
        count_where(alert & fraud).alias("true_positives"),
        count_where(alert & ~fraud).alias("false_positives"),
        count_where(~alert & fraud).alias("false_negatives"),
        count_where(~alert & ~fraud).alias("true_negatives"),
        percent(count_where(alert & fraud), count_where(alert), 2).alias(
            "precision_pct"
        ),
        percent(count_where(alert & fraud), count_where(fraud), 2).alias("recall_pct"),
        sum_amount(where=~alert & fraud).alias("missed_volume"),
    )


def threshold_sweep(transactions: DataFrame) -> DataFrame:
    """Evaluate alerts on outflows above a threshold, using each distinct amount as a candidate."""
    by_amount = materialize(
        transactions.filter(is_type(*OUTFLOW_TYPES))
        .groupBy(col("amount").alias("threshold"))
        .agg(count("*").alias("rows"), count_if("is_fraud").alias("frauds"))
    )
    row_count = col("rows")
    fraud_count = col("frauds")
    fraud_volume = (col("threshold") * fraud_count.cast("decimal(19,0)")).cast(VOLUME)
    running_totals = with_window_columns(
        by_amount.withColumn("largest_first", -col("threshold")),
        [],
        ["largest_first"],
        rows_from=running_sum(row_count),
        frauds_from=running_sum(fraud_count),
        volume_from=running_sum(fraud_volume),
        all_frauds=group_sum(fraud_count),
    )
    alerts = col("rows_from") - row_count
    true_positives = col("frauds_from") - fraud_count
    return running_totals.select(
        "threshold",
        alerts.alias("alerts"),
        true_positives.alias("frauds_caught"),
        (col("volume_from") - fraud_volume).cast(VOLUME).alias("fraud_volume_caught"),
        percent(true_positives, alerts, 4).alias("precision_pct"),
        percent(true_positives, col("all_frauds"), 4).alias("recall_pct"),
    )


def amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute the exact minimum, maximum and percentiles of amounts by type and fraud label."""
    percentiles = {"min_amount": 0, "p50": 50, "p90": 90, "p99": 99, "max_amount": 100}
    return percentiles_of_large_groups(
        transactions, ["type", "is_fraud"], "amount", percentiles, row_id="id"
    ).withColumnRenamed("group_rows", "txn_count")
