"""Reconcile the ledger against its audit log and restore deleted rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from ledgerscope.plans.audit.log import DELETE, get_latest_audit_entries
from ledgerscope.schemas import LEDGER_COLUMNS, REQUIRED_COLUMNS
from ledgerscope.sources.ledger import (
    AUDIT_LOG,
    TRANSACTIONS,
    Ledger,
    append_with_ids,
    with_derived_columns,
)
from ledgerscope.sources.scratch import materialize

UNRESTORABLE = "unrestorable_images"


def reconcile(transactions: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Compare the latest row image of each audited transaction with the ledger.

    MATCHES and DELETED mean the ledger agrees with the audit log. ALTERED, MISSING and REAPPEARED
    indicate an unaudited change.
    """
    latest_entries = materialize(get_latest_audit_entries(audit_log))
    row = struct(*LEDGER_COLUMNS)
    stored = transactions.join(latest_entries, "id", "left_semi").select(
        "id", row.alias("stored")
    )
    is_missing = col("stored").isNull()
    status = (
        when(
            col("operation") == DELETE,
            when(is_missing, "DELETED").otherwise("REAPPEARED"),
        )
        .when(is_missing, "MISSING")
        .when(col("stored") == row, "MATCHES")
        .otherwise("ALTERED")
    )
    return latest_entries.join(stored, "id", "left").select(
        col("id").alias("txn_id"),
        col("audit_id").alias("last_audit_id"),
        status.alias("status"),
    )


def restore_deleted(ledger: Ledger) -> DataFrame:
    """Restore and return missing rows whose latest audit entry is a DELETE, keeping their ids.

    Row images with a null in a required column are recorded in `unrestorable_images` instead.
    Like other inserts, restores are not audited.
    """
    null_cols = concat_ws(
        ",", *[when(col(name).isNull(), name) for name in REQUIRED_COLUMNS]
    )
    with ledger.commit() as commit:
        deleted = materialize(
            get_latest_audit_entries(commit.read(AUDIT_LOG)).filter(
                col("operation") == DELETE
            )
        )
        existing = commit.read(TRANSACTIONS).join(deleted, "id", "left_semi")
        missing = materialize(
            deleted.join(existing, "id", "left_anti").withColumn(
                "missing_columns", null_cols
            )
        )
        is_complete = col("missing_columns") == ""
        commit.replace(
            UNRESTORABLE,
            missing.filter(~is_complete).select("audit_id", "id", "missing_columns"),
        )
        return append_with_ids(
            commit, TRANSACTIONS, with_derived_columns(missing.filter(is_complete))
        )
