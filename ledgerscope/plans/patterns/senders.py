"""Sender patterns: transaction velocity, split transfers and amount outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    stack,
)

from ledgerscope.functions.risk import TIER_THRESHOLDS, is_type
from ledgerscope.functions.steps import STEPS_PER_DAY, step_as_long, simulated_day
from ledgerscope.operators.percentiles import percentiles
from ledgerscope.operators.skew import salted_join
from ledgerscope.schemas import VOLUME


def sender_velocity(transactions: DataFrame) -> DataFrame:
    """Compute the sender's rolling 24-hour count, volume and distinct recipients per transaction.

    The window ends at the row's own step, inclusive. Each hourly aggregate of payments to a
    recipient is added at its step and subtracted 24 steps later, so all three metrics are running
    sums over one row per sender and hour. The recipient count only changes when no other hourly
    aggregate for that recipient overlaps.
    """
    step, window_steps = col("step"), STEPS_PER_DAY
    pair_window = Window.partitionBy("name_orig", "name_dest").orderBy("step")
    is_new = coalesce(step - lag(step).over(pair_window) >= window_steps, lit(True))
    is_last = coalesce(lead(step).over(pair_window) - step >= window_steps, lit(True))
    hourly_payments = (
        transactions.groupBy("name_orig", "name_dest", step_as_long().alias("step"))
        .agg(count("*").alias("txns"), F.sum("amount").alias("volume"))
        .withColumns({"enters": is_new.cast("int"), "leaves": is_last.cast("int")})
    )
    add_event = (step, col("txns"), col("volume"), col("enters"))
    expire_event = (step + window_steps, -col("txns"), -col("volume"), -col("leaves"))
    metrics = ("txns", "volume", "recipients")
    events = stack(lit(2), *add_event, *expire_event).alias("step", *metrics)
    sender_window = Window.partitionBy("name_orig").orderBy("step")
    totals = (
        hourly_payments.select("name_orig", events)
        .groupBy("name_orig", "step")
        .agg(
            *[F.sum(m).alias(m) for m in metrics],
            bool_or(col("txns") > 0).alias("active"),
        )
        .withColumns({f"{m}_24h": F.sum(m).over(sender_window) for m in metrics})
        .filter("active")
        .select(
            "name_orig",
            step.try_cast("int").alias("step"),
            "txns_24h",
            col("volume_24h").cast(VOLUME),
            "recipients_24h",
        )
    )
    join_keys = ["name_orig", "step"]
    txns = transactions.select("id", *join_keys)
    return salted_join(txns, totals, join_keys, spread_by=["id"]).select(
        "id", *totals.columns
    )


def find_split_transfers(
    transactions: DataFrame, limit: int = TIER_THRESHOLDS.high_outflow
) -> DataFrame:
    """Find daily sender-recipient totals above `limit` made up of transfers each within it."""
    amount = col("amount")
    return (
        transactions.filter(is_type("TRANSFER") & (amount > 0) & (amount <= limit))
        .groupBy("name_orig", "name_dest", simulated_day())
        .agg(
            count("*").alias("transfer_count"),
            F.sum(amount).alias("total_volume"),
            F.max(amount).alias("max_amount"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            count_if("is_fraud").alias("fraud_count"),
        )
        .filter(col("total_volume") > limit)
    )


def amount_outliers(
    transactions: DataFrame, factor: int = 10, min_rows: int = 5
) -> DataFrame:
    """Find transactions above `factor` times the median positive amount per sender and type."""
    group_keys = ["name_orig", "type"]
    positive_txns = transactions.filter(col("amount") > 0).select(
        "id", *group_keys, "amount", "is_fraud"
    )
    threshold = col("usual_amount") * factor
    outlier_groups = percentiles(
        positive_txns, group_keys, "amount", {"usual_amount": 50, "largest": 100}
    ).filter((col("group_rows") >= min_rows) & (col("largest") > threshold))
    return (
        salted_join(positive_txns, outlier_groups, group_keys, spread_by=["id"])
        .filter(col("amount") > threshold)
        .select("id", *group_keys, "amount", "usual_amount", "group_rows", "is_fraud")
    )
