"""Sketch-based queries over the tables in a data directory. Sketches go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.plans.sketches import accounts, sampling, traffic
from ledgerscope.sources.store import TableStore
from ledgerscope.sources.tables import read_feed, read_ledger


def approx_active_senders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persist daily sender sketches and estimate daily, weekly and cumulative distinct senders."""
    sketches = traffic.daily_sender_sketches(read_ledger(spark, sf_dir))
    with TableStore.temporary(spark).commit() as commit:
        stored_sketches = commit.append("sender_sketches", sketches)
    return traffic.estimate_active_senders(stored_sketches)


def approx_amount_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 amounts per day and transaction type."""
    return traffic.estimate_amount_percentiles(read_ledger(spark, sf_dir))


def approx_busiest_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the heavy-hitter senders and recipients by transaction count."""
    return traffic.estimate_busiest_accounts(read_ledger(spark, sf_dir))


def approx_fraud_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persist a compact watch list from the ledger and screen the feed's recipients against it."""
    store = TableStore.temporary(spark)
    accounts.publish_watch_list(store, read_ledger(spark, sf_dir))
    return accounts.screen_recipients(store, read_feed(spark, sf_dir))


def approx_linked_senders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of senders that share at least 70% of their recipients."""
    return accounts.find_linked_senders(read_ledger(spark, sf_dir))


def review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 500 unflagged transactions per risk tier."""
    return sampling.sample_for_review(read_ledger(spark, sf_dir))
