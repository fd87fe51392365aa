"""Merge a feed into the ledger without inserting duplicate transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from ledgerscope.operators.skew import salted_join
from ledgerscope.plans.ingest.load import insert_rows, set_aside
from ledgerscope.plans.ingest.records import (
    DEFAULT_ENRICHMENT_CONFIG,
    EnrichmentConfig,
    prepare_loadable_rows,
)
from ledgerscope.schemas import BALANCE_COLUMNS
from ledgerscope.sources.ledger import TRANSACTIONS, Ledger
from ledgerscope.sources.scratch import materialize
from ledgerscope.sources.store import Commit

# Deduplication key for transactions. Fraud flags are excluded because they may be revised.
IDENTITY_COLUMNS = (
    "step",
    "type",
    "amount",
    "name_orig",
    "name_dest",
    *BALANCE_COLUMNS,
)


def merge_feed(
    ledger: Ledger,
    feed: DataFrame,
    config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
) -> DataFrame:
    """Insert only transactions that are not already in the ledger, so a rerun inserts nothing.

    Returns `record_id`, `outcome` and `ledger_id` for each loadable record; see `match_records`.
    """
    with ledger.commit() as commit:
        matched = stage_merge(commit, feed, config)
    return matched.select("record_id", "outcome", "ledger_id")


def stage_merge(
    commit: Commit,
    feed: DataFrame,
    config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
) -> DataFrame:
    """Stage a feed merge in an open commit and return the full loadable rows with outcomes."""
    set_aside(commit, feed)
    matched = materialize(
        match_records(prepare_loadable_rows(feed, config), commit.read(TRANSACTIONS))
    )
    insert_rows(commit, matched.filter(col("outcome") == "INSERTED"))
    return matched


def match_records(incoming: DataFrame, transactions: DataFrame) -> DataFrame:
    """Match incoming rows against the ledger, adding `outcome` and `ledger_id`.

    Existing transactions are marked IN_LEDGER, with the lowest matching id as `ledger_id`. For a
    new transaction, the first record is marked INSERTED and later duplicates REPEAT.
    """
    min_step, max_step = incoming.agg(F.min("step"), F.max("step")).first()
    existing = transactions.filter(col("step").between(min_step, max_step))
    # Wrapping the key columns in a struct makes the join null-safe.
    join_key = struct(*IDENTITY_COLUMNS).alias("identity")
    key_counts = (
        incoming.select(*IDENTITY_COLUMNS, "record_id")
        .unionByName(existing.select(*IDENTITY_COLUMNS, "id"), allowMissingColumns=True)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.min("record_id").alias("first_record"),
            F.min("id").alias("ledger_id"),
            count("*").alias("sightings"),
        )
    )
    duplicate_keys = materialize(
        key_counts.filter(
            col("first_record").isNotNull() & (col("sightings") > 1)
        ).select(join_key, "first_record", "ledger_id")
    )
    outcome = (
        when(col("ledger_id").isNotNull(), "IN_LEDGER")
        .when(col("record_id") > col("first_record"), "REPEAT")
        .otherwise("INSERTED")
    )
    return salted_join(
        incoming.select("*", join_key),
        duplicate_keys,
        ["identity"],
        "left",
        spread_by=["record_id"],
    ).select(*incoming.columns, outcome.alias("outcome"), "ledger_id")
