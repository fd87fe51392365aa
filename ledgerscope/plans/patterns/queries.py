"""Pattern detection jobs that run on the ledger in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.plans.patterns import balances, recipients, senders
from ledgerscope.sources.tables import read_ledger


def drained_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions that drained the sender's account."""
    return balances.find_draining_transactions(read_ledger(spark, sf_dir))


def balance_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions whose balance changes do not match the stated amount."""
    return balances.find_balance_mismatches(read_ledger(spark, sf_dir))


def balance_continuity_breaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find balance gaps between consecutive entries, a sign of missing or duplicate records."""
    return balances.find_continuity_breaks(read_ledger(spark, sf_dir))


def account_daily_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a daily flow statement for every account."""
    return balances.compute_daily_flows(read_ledger(spark, sf_dir))


def sender_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sender's rolling 24-hour activity for each transaction."""
    return senders.sender_velocity(read_ledger(spark, sf_dir))


def split_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect structuring: large sums split into transfers each within the HIGH threshold."""
    return senders.find_split_transfers(read_ledger(spark, sf_dir))


def amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions over ten times the sender's median amount for that type."""
    return senders.amount_outliers(read_ledger(spark, sf_dir))


def recipient_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each recipient's fraud exposure and sender counts."""
    return recipients.recipient_exposure(read_ledger(spark, sf_dir))


def transfer_cash_out_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each cash-out to its account's latest incoming transfer in the preceding 24 hours."""
    return recipients.match_cash_outs(read_ledger(spark, sf_dir))
