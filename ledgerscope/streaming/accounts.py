"""Streaming jobs that maintain per-sender tables from the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from ledgerscope.functions.money import sum_amount
from ledgerscope.functions.risk import history_aggregates, is_known_drain
from ledgerscope.operators.lookup import look_up, small_pages
from ledgerscope.plans.scoring.accounts import with_score
from ledgerscope.sources.store import Commit
from ledgerscope.streaming.ingest import countable_records
from ledgerscope.streaming.runner import StreamJob, build_upsert_job
from ledgerscope.streaming.state import cached

SESSIONS = "sender_sessions"
_SESSION_KEY = ["account_id", "first_step"]


def build_account_scores_job(feed: DataFrame) -> StreamJob:
    """Build a job that upserts each sender's latest risk score."""
    histories = (
        countable_records(feed)
        .groupBy(col("name_orig").alias("account_id"))
        .agg(*history_aggregates())
    )
    scores = with_score(histories).select(
        "account_id", "risk_score", "risk_level", "total_txns", "fraud_txns"
    )
    return build_upsert_job("account_scores", scores, ["account_id"])


def build_sender_sessions_job(feed: DataFrame, max_gap: int = 2) -> StreamJob:
    """Build a job that sessionizes records by sender, allowing gaps of up to `max_gap` steps.

    `session_window` cannot update an emitted session, but a late record may extend a session or
    merge two. Each micro-batch is therefore aggregated by sender and hour, then merged with the
    sender's stored sessions, which are looked up by account.
    """

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        hourly_totals = batch_df.groupBy(
            col("name_orig").alias("account_id"), col("step").alias("first_step")
        ).agg(
            F.max("step").alias("last_step"),
            count("*").alias("txn_count"),
            sum_amount().alias("total_volume"),
            bool_or(is_known_drain()).alias("has_drain"),
        )
        intervals = hourly_totals.withColumn("is_new", lit(True))
        if SESSIONS in commit:
            stored_sessions = look_up(
                commit.read(SESSIONS), "account_id", hourly_totals
            )
            intervals = intervals.union(stored_sessions.select("*", lit(False)))
        with (
            cached(_with_session_start(intervals, max_gap)) as sessionized,
            small_pages(batch_df.sparkSession),
            small_pages(commit.spark),
        ):
            superseded = sessionized.filter(
                ~col("is_new") & (col("first_step") > col("start"))
            )
            changed = _aggregate_changed_sessions(sessionized).repartitionByRange(
                *_SESSION_KEY
            )
            commit.upsert(SESSIONS, changed, _SESSION_KEY, removed=superseded)

    return StreamJob(SESSIONS, countable_records(feed), write_batch)


def _with_session_start(intervals: DataFrame, max_gap: int) -> DataFrame:
    account_window = Window.partitionBy("account_id").orderBy("first_step", "is_new")
    prev_end = F.max("last_step").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = coalesce(col("first_step").cast("long") - prev_end > max_gap, lit(True))
    return intervals.withColumn("start", when(is_start, col("first_step"))).withColumn(
        "start", F.max("start").over(account_window)
    )


def _aggregate_changed_sessions(sessionized: DataFrame) -> DataFrame:
    return (
        sessionized.groupBy("account_id", col("start").alias("first_step"))
        .agg(
            F.max("last_step").alias("last_step"),
            F.sum("txn_count").alias("txn_count"),
            sum_amount("total_volume").alias("total_volume"),
            bool_or("has_drain").alias("has_drain"),
            bool_or("is_new").alias("changed"),
        )
        .filter("changed")
        .drop("changed")
    )
