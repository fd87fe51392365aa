"""Ingest jobs that run on the tables in a data directory and write to scratch storage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerscope.functions.records import (
    has_both_accounts,
    has_known_type,
    has_positive_amount,
)
from ledgerscope.plans.ingest import records
from ledgerscope.plans.ingest.drift import compute_stability_indexes
from ledgerscope.plans.ingest.end_to_end import load_and_query
from ledgerscope.plans.ingest.merge import merge_feed
from ledgerscope.plans.ingest.register import load_new_deliveries
from ledgerscope.schemas import (
    FIELD_COLUMNS,
    FLAG_COLUMNS,
    ENRICHED_COLUMNS,
    MONEY_COLUMNS,
    RAW_COLUMNS,
)
from ledgerscope.sources import jdbc
from ledgerscope.sources.layout import write_for_lookups
from ledgerscope.sources.ledger import Ledger
from ledgerscope.sources.scratch import scratch_path
from ledgerscope.sources.store import TableStore
from ledgerscope.sources.tables import read_feed, read_ledger, unpack_deliveries


def filter_positive_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feed records with a positive amount."""
    return read_feed(spark, sf_dir).filter(has_positive_amount())


def filter_valid_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feed records with a known transaction type."""
    return read_feed(spark, sf_dir).filter(has_known_type())


def filter_accounts_present(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feed records with both a sender and a recipient account."""
    return read_feed(spark, sf_dir).filter(has_both_accounts())


def feed_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift in each delivery's types, amounts and balances relative to the ledger."""
    return compute_stability_indexes(
        read_feed(spark, sf_dir), read_ledger(spark, sf_dir)
    )


def canonical_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed with columns renamed to match the ledger schema."""
    return records.rename_to_ledger(read_feed(spark, sf_dir)).drop("batch_id")


def enrich_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid records with ledger column names, boolean flags, balance delta and risk tier."""
    return records.enrich(records.validate(read_feed(spark, sf_dir)).accepted).drop(
        "batch_id"
    )


def balance_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the decrease in the sender's balance for each valid record."""
    return enrich_transactions(spark, sf_dir).select("record_id", "balance_delta")


def risk_tier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the risk tier of each valid record."""
    return enrich_transactions(spark, sf_dir).select("record_id", "risk_tier")


def coerce_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both fraud flags of each valid record as booleans."""
    return enrich_transactions(spark, sf_dir).select("record_id", *FLAG_COLUMNS)


def enforce_contract(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Return each record's constraint violation or, if none, its monetary values rounded to cents.

    With `strict`, a violation instead fails the job that writes the result.
    """
    checked = records.check_constraints(
        records.enrich(read_feed(spark, sf_dir)), strict
    )
    return checked.select("record_id", "violation", *MONEY_COLUMNS)


def delivery_register(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV deliveries into an empty ledger and return their statuses with table totals."""
    return load_new_deliveries(
        Ledger.temporary(spark), unpack_deliveries(spark, sf_dir)
    )


def csv_to_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create tables and views, load the CSV files, and query fraud by transaction type."""
    return load_and_query(
        spark, unpack_deliveries(spark, sf_dir), scratch_path(spark, "ledger")
    )


def merge_feed_into_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the feed's new transactions into a ledger copy and return each record's outcome."""
    return merge_feed(
        Ledger.working_copy(read_ledger(spark, sf_dir)), read_feed(spark, sf_dir)
    )


def jdbc_roundtrip(
    spark: SparkSession, sf_dir: str, table: str = "transactions"
) -> DataFrame:
    """Write the ledger to the configured database and read it back."""
    database = jdbc.Database.from_settings(spark)
    jdbc.write_ledger(read_ledger(spark, sf_dir), database, table)
    return jdbc.read_ledger(spark, database, table)


def layout_pruned_lookup(
    spark: SparkSession, sf_dir: str, sender: str = "C90000000001"
) -> DataFrame:
    """Write the ledger in a lookup-optimized layout and return matches for each sample lookup."""
    table = write_for_lookups(
        read_ledger(spark, sf_dir), scratch_path(spark, "lookups")
    )
    lookups = {
        "type": col("type") == "DEBIT",
        "is_fraud": col("is_fraud"),
        "step": col("step").between(24, 47),
        "name_orig": col("name_orig") == sender,
        "risk_tier": col("risk_tier") == "HIGH",
    }
    results = [
        table.filter(condition).select(
            lit(name).alias("lookup_name"), "id", "amount", "risk_tier"
        )
        for name, condition in lookups.items()
    ]
    return reduce(DataFrame.unionByName, results)
