"""Network analysis jobs that run on the ledger in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.plans.network import groups, losses, reach, round_trips
from ledgerscope.sources.tables import read_ledger


def fraud_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rings of accounts linked by fraudulent transfers, so each can be handled as one case."""
    return groups.fraud_rings(read_ledger(spark, sf_dir))


def transfer_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities in the transfer network and report where fraud senders concentrate."""
    return groups.transfer_communities(read_ledger(spark, sf_dir))


def fraud_proximity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each account's hop distance to the nearest sender of confirmed fraud."""
    return reach.fraud_proximity(read_ledger(spark, sf_dir))


def trace_fraud_funds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find every account that stolen funds could have reached."""
    return reach.trace_fraud_funds(read_ledger(spark, sf_dir))


def money_flow_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank accounts by PageRank weighted by transfer amount."""
    return reach.money_flow_rank(read_ledger(spark, sf_dir))


def round_trip_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transfers whose funds can return to the sender within three days."""
    return round_trips.round_trip_transfers(read_ledger(spark, sf_dir))


def attribute_fraud_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each stolen amount to its final cash-outs, payments and balances."""
    return losses.attribute_fraud_losses(read_ledger(spark, sf_dir))
