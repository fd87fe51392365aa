"""Audit jobs over the tables in a data directory. They modify only a copy in scratch space."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerscope.plans.audit import changes, corrections, history, recovery
from ledgerscope.plans.audit.closing import close_period
from ledgerscope.plans.audit.log import parse_audit_entries
from ledgerscope.schemas import AUDIT_ENTRIES, LEDGER_COLUMNS
from ledgerscope.sources.ledger import Ledger
from ledgerscope.sources.scratch import scratch_path
from ledgerscope.sources.tables import (
    read_audit_log,
    read_changes,
    read_feed,
    read_ledger,
)


def audit_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag all transfers above 200,000, and return the resulting audit entries."""
    entries = changes.update_where(
        _copy_ledger_with_audit_log(spark, sf_dir),
        (col("type") == "TRANSFER") & (col("amount") > 200_000),
        {"is_flagged_fraud": lit(True)},
        change_key="flag-large-transfers",
    )
    image_columns = _image_values("amount", "is_flagged_fraud")
    return parse_audit_entries(entries).select(
        "txn_id", *AUDIT_ENTRIES.names, *image_columns
    )


def audit_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete transactions that leave the sender with a zero balance, and return the audit entries."""
    entries = changes.delete_where(
        _copy_ledger_with_audit_log(spark, sf_dir),
        col("balance_orig_after") == 0,
        change_key="delete-zero-balances",
    )
    image_columns = _image_values("amount", "name_orig")
    return parse_audit_entries(entries).select(
        "txn_id", *AUDIT_ENTRIES.names, *image_columns
    )


def merge_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the queued corrections into the ledger, and return the corrected table."""
    ledger = Ledger.working_copy(read_ledger(spark, sf_dir))
    corrections.merge_corrections(ledger, read_changes(spark, sf_dir))
    return corrections.with_update_counts(ledger).select(
        *LEDGER_COLUMNS, "updates_applied"
    )


def audit_log_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the queued corrections, and return the entries appended to the existing audit log."""
    ledger = _copy_ledger_with_audit_log(spark, sf_dir)
    entries = corrections.merge_corrections(ledger, read_changes(spark, sf_dir))
    image_columns = _image_values(*corrections.CORRECTABLE_COLUMNS)
    return parse_audit_entries(entries).select(
        "audit_id", "change_id", "txn_id", *AUDIT_ENTRIES.names[1:], *image_columns
    )


def retier_corrected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the queued corrections, recompute risk tiers, and return the rows whose tier changed."""
    ledger = Ledger.working_copy(read_ledger(spark, sf_dir))
    corrections.merge_corrections(ledger, read_changes(spark, sf_dir))
    return corrections.refresh_tiers(ledger)


def remove_reloaded_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the ledger, and return each deleted row with the id of the retained row."""
    removed = changes.remove_duplicate_rows(
        Ledger.working_copy(read_ledger(spark, sf_dir))
    )
    return removed.select("id", "kept_id", "copies", "amount")


def restore_deleted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore deleted transactions from their audit row images, and return them."""
    return recovery.restore_deleted(_copy_ledger_with_audit_log(spark, sf_dir)).select(
        *LEDGER_COLUMNS
    )


def audit_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each logged transaction matches its latest audit entry."""
    return recovery.reconcile(read_ledger(spark, sf_dir), read_audit_log(spark, sf_dir))


def audit_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize updates and deletes per day and user."""
    return history.summarize_daily_activity(read_audit_log(spark, sf_dir))


def transaction_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the version history of every logged transaction."""
    return history.build_row_versions(read_audit_log(spark, sf_dir))


def ledger_as_of(
    spark: SparkSession, sf_dir: str, as_of: datetime = datetime(2025, 3, 25)
) -> DataFrame:
    """Return a point-in-time view of the ledger at `as_of`."""
    return history.ledger_as_of(
        read_ledger(spark, sf_dir), read_audit_log(spark, sf_dir), as_of
    )


def _copy_ledger_with_audit_log(spark: SparkSession, sf_dir: str) -> Ledger:
    return Ledger.working_copy(
        read_ledger(spark, sf_dir), read_audit_log(spark, sf_dir)
    )


def _image_values(*names: str) -> list[Column]:
    return [col(name).alias(f"image_{name}") for name in names]


def ledger_close(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the period close with the feed and corrections, and return the reconciled movements."""
    inputs = (read(spark, sf_dir) for read in (read_ledger, read_feed, read_changes))
    return close_period(*inputs, scratch_path(spark, "closing"))
