"""Streaming jobs that raise alerts as records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    when,
)

from ledgerscope.functions.risk import OUTFLOW_TYPES, TIER_THRESHOLDS, is_type
from ledgerscope.functions.steps import STEPS_PER_DAY, step_as_long
from ledgerscope.operators.lookup import look_up, small_pages
from ledgerscope.operators.skew import two_sided_salted_join, salted_join
from ledgerscope.plans.ingest.records import enrich, validate
from ledgerscope.plans.models.classifier import FraudModel
from ledgerscope.sources.scratch import materialize
from ledgerscope.sources.store import Commit
from ledgerscope.streaming.ingest import countable_records
from ledgerscope.streaming.runner import StreamJob, build_append_job, build_upsert_job

HIGH_RISK_ALERTS = "high_risk_alerts"
CASH_OUT_PAIRS = "cash_out_pairs"
OUTFLOWS = "outflows"


def build_high_risk_alerts_job(feed: DataFrame, transactions: DataFrame) -> StreamJob:
    """Build a job that alerts on HIGH-tier records, adding sender history as of job start."""
    sender_counts = transactions.groupBy(col("name_orig").alias("account_id")).agg(
        count("*").alias("ledger_txns"), count_if("is_fraud").alias("ledger_frauds")
    )
    with small_pages(transactions.sparkSession):
        histories = materialize(sender_counts.orderBy("account_id"))
    reason = when(
        col("amount") > TIER_THRESHOLDS.high_outflow, "large_amount"
    ).otherwise("drain")
    alerts = (
        enrich(validate(feed).accepted)
        .filter(col("risk_tier") == "HIGH")
        .select(
            "record_id",
            "step",
            col("name_orig").alias("account_id"),
            reason.alias("reason"),
        )
    )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        count_cols = ["ledger_txns", "ledger_frauds"]
        batch_histories = look_up(histories, "account_id", batch_df)
        joined = salted_join(
            batch_df, batch_histories, ["account_id"], "left", spread_by=["record_id"]
        )
        commit.append(
            HIGH_RISK_ALERTS,
            joined.fillna(0, count_cols).select(*batch_df.columns, *count_cols),
        )

    return StreamJob(HIGH_RISK_ALERTS, alerts, write_batch)


def build_velocity_alerts_job(
    feed: DataFrame, min_txns: int = 8, window_steps: int = 6, slide_steps: int = 3
) -> StreamJob:
    """Build a job that upserts an alert once a sender reaches `min_txns` in a sliding window."""
    latest_start = step_as_long() - pmod("step", lit(slide_steps))
    window_starts = array(
        *[latest_start - offset for offset in range(0, window_steps, slide_steps)]
    )
    alerts = (
        countable_records(feed)
        .withColumn("start_step", explode(window_starts))
        .filter(col("step") < col("start_step") + window_steps)
        .groupBy(col("name_orig").alias("account_id"), "start_step")
        .agg(
            count("*").alias("txn_count"),
            F.sum("amount").alias("total_volume"),
            F.max("amount").alias("max_amount"),
        )
        .filter(col("txn_count") >= min_txns)
    )
    return build_upsert_job("velocity_alerts", alerts, ["account_id", "start_step"])


def build_transfer_cash_outs_job(
    feed: DataFrame, max_steps: int = STEPS_PER_DAY
) -> StreamJob:
    """Build a job that matches each transfer to its recipient's cash-outs of the same amount.

    A cash-out matches if it occurs up to `max_steps` after the transfer. Either record can arrive
    first, with unbounded delay, so a stream-stream join could never evict state. Past records are
    stored in a Parquet table instead, and each micro-batch looks up its own accounts and periods.
    """
    is_transfer = is_type("TRANSFER")
    account = when(is_transfer, col("name_dest")).otherwise(col("name_orig"))
    outflows = (
        countable_records(feed)
        .filter(is_type(*OUTFLOW_TYPES))
        .select("record_id", "type", account.alias("account_id"), "amount", "step")
        .withColumn("period", floor(col("step") / (max_steps + 1)))
    )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        history = commit.read(OUTFLOWS) if OUTFLOWS in commit else None
        with small_pages(batch_df.sparkSession):
            incoming = commit.append(
                OUTFLOWS, batch_df.orderBy("period", "account_id", "record_id")
            )
        pairs = _join_transfers_to_cash_outs(incoming, incoming, max_steps)
        if history is not None:
            periods = [
                period for (period,) in incoming.select("period").distinct().collect()
            ]
            period_filter = col("period").isin(
                [period + offset for period in periods for offset in (-1, 0, 1)]
            )
            history = look_up(history.filter(period_filter), "account_id", incoming)
            pairs = pairs.union(
                _join_transfers_to_cash_outs(incoming, history, max_steps)
            ).union(_join_transfers_to_cash_outs(history, incoming, max_steps))
        commit.append(CASH_OUT_PAIRS, pairs)

    return StreamJob(CASH_OUT_PAIRS, outflows, write_batch)


def build_fraud_scoring_job(feed: DataFrame, model: FraudModel) -> StreamJob:
    """Build a job that appends each record's fraud probability."""
    scored = model.score(countable_records(feed))
    return build_append_job(
        "fraud_scores", scored.select("record_id", "fraud_probability")
    )


def _join_transfers_to_cash_outs(
    transfer_source: DataFrame, cash_out_source: DataFrame, max_steps: int
) -> DataFrame:
    """Join transfers to cash-outs, with `period` in the join key to bound the time range."""
    period = col("period")
    transfers = transfer_source.filter(is_type("TRANSFER")).select(
        col("record_id").alias("transfer_record_id"),
        col("step").alias("transfer_step"),
        "account_id",
        "amount",
        explode(array(period, period + 1)).alias("period"),
    )
    cash_outs = cash_out_source.filter(is_type("CASH_OUT"))
    steps_between = col("step") - col("transfer_step")
    join_keys = ["account_id", "amount", "period"]
    return (
        two_sided_salted_join(
            cash_outs,
            transfers,
            join_keys,
            left_id="record_id",
            right_id="transfer_record_id",
        )
        .filter(steps_between.between(0, max_steps))
        .select(
            "transfer_record_id",
            col("record_id").alias("cash_out_record_id"),
            "account_id",
            "amount",
            steps_between.alias("steps_between"),
        )
    )
