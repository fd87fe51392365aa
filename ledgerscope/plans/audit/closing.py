"""Period close: load the feed, apply corrections, reconcile, and refresh the KPIs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from ledgerscope.functions.money import sum_amount
from ledgerscope.functions.records import any_of
from ledgerscope.functions.steps import simulated_day
from ledgerscope.plans.audit.corrections import merge_corrections
from ledgerscope.plans.audit.log import DELETE, UPDATE, get_latest_audit_entries
from ledgerscope.plans.ingest.merge import stage_merge
from ledgerscope.plans.ingest.records import DEFAULT_ENRICHMENT_CONFIG, EnrichmentConfig
from ledgerscope.plans.kpis.snapshots import KpiSnapshots
from ledgerscope.sources.ledger import (
    AUDIT_LOG,
    TRANSACTIONS,
    Ledger,
    append_with_ids,
    get_last_id,
    with_derived_columns,
)
from ledgerscope.sources.scratch import materialize, short_lived_scratch
from ledgerscope.sources.store import Commit

MOVEMENTS = "movements"
# The sign of each movement in the reconciliation. The signed totals must sum to 0.
SIGNS = {
    "OPENING": 1,
    "LOADED": 1,
    "DELETED": -1,
    "UPDATED_FROM": -1,
    "UPDATED_TO": 1,
    "CLOSING": -1,
}

_MEASURES = ("txn_count", "total_volume", "fraud_count")
_LAST_OPENING_ID = "last_opening_id"


class ReconciliationError(RuntimeError):
    """Raised when the closing ledger does not equal the opening ledger plus the movements."""


def close_period(
    opening: DataFrame,
    feed: DataFrame,
    changes: DataFrame,
    location: str,
    enrichment_config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
) -> DataFrame:
    """Write the closing ledger to `location`, and return its movements per day and type.

    Feed transactions missing from the opening ledger are inserted. The changes are then applied to
    opening rows only, with audit logging. Each step commits once, so a rerun or restart produces
    the same ledger and audit log.

    The movements come from independent sources: the opening rows, the feed, the audit log and the
    stored table. If they disagree, `ReconciliationError` is raised and the KPIs are not refreshed.
    """
    ledger = Ledger(opening.sparkSession, location)
    with short_lived_scratch(ledger.spark):
        with ledger.commit() as commit:
            if _LAST_OPENING_ID not in commit.notes:
                _load_opening_and_feed(commit, opening, feed, enrichment_config)
        # Null out ids beyond the opening ledger, so a change cannot accidentally match a new row.
        target_id = when(col("txn_id") <= commit.notes[_LAST_OPENING_ID], col("txn_id"))
        merge_corrections(ledger, changes.withColumn("txn_id", target_id))
        with ledger.commit() as commit:
            movements = commit.replace(MOVEMENTS, _build_movements(commit, opening))
            reconcile(movements)
        KpiSnapshots.of(ledger).refresh()
    return movements


def reconcile(movements: DataFrame) -> None:
    """Raise `ReconciliationError` unless every measure nets to zero for each day and type."""
    sign = coalesce(*[when(col("movement") == name, s) for name, s in SIGNS.items()])
    discrepancy = (
        movements.groupBy("simulated_day", "type")
        .agg(*[F.sum(sign * col(name)).alias(name) for name in _MEASURES])
        .filter(any_of(col(name) != 0 for name in _MEASURES))
        .first()
    )
    if discrepancy:
        raise ReconciliationError(
            f"the movements exceed the closing ledger by {discrepancy.asDict()}"
        )


def _load_opening_and_feed(
    commit: Commit,
    opening: DataFrame,
    feed: DataFrame,
    enrichment_config: EnrichmentConfig,
) -> None:
    if get_last_id(commit, TRANSACTIONS):
        raise ValueError("the closing ledger needs a location of its own")
    append_with_ids(commit, TRANSACTIONS, with_derived_columns(opening))
    commit.notes[_LAST_OPENING_ID] = get_last_id(commit, TRANSACTIONS)
    inserted = stage_merge(commit, feed, enrichment_config).filter(
        col("outcome") == "INSERTED"
    )
    commit.replace(
        MOVEMENTS,
        _aggregate_movement_totals(opening, "OPENING").union(
            _aggregate_movement_totals(inserted, "LOADED")
        ),
    )


def _build_movements(commit: Commit, opening: DataFrame) -> DataFrame:
    latest_entries = materialize(
        get_latest_audit_entries(commit.read(AUDIT_LOG)).select(
            "id", "operation", "step", "type", "amount", "is_fraud"
        )
    )
    operation = col("operation")
    original_rows = opening.join(latest_entries.select("id", "operation"), "id")
    movement_totals = [
        commit.read(MOVEMENTS).filter(col("movement").isin("OPENING", "LOADED")),
        _aggregate_movement_totals(
            original_rows,
            when(operation == DELETE, "DELETED").otherwise("UPDATED_FROM"),
        ),
        _aggregate_movement_totals(
            latest_entries.filter(operation == UPDATE), "UPDATED_TO"
        ),
        _aggregate_movement_totals(commit.read(TRANSACTIONS), "CLOSING"),
    ]
    return reduce(DataFrame.union, movement_totals)


def _aggregate_movement_totals(df: DataFrame, movement: Column | str) -> DataFrame:
    return df.groupBy(lit(movement).alias("movement"), simulated_day(), "type").agg(
        count("*").alias("txn_count"),
        sum_amount().alias("total_volume"),
        count_if("is_fraud").alias("fraud_count"),
    )
