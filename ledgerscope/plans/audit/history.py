"""Ledger history and point-in-time queries built from the audit log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ledgerscope.functions.money import sum_amount
from ledgerscope.operators.ordered import lead, lag, row_number, with_window_columns
from ledgerscope.plans.audit.log import DELETE, UPDATE, parse_audit_entries
from ledgerscope.schemas import LEDGER_COLUMNS, TIMESTAMP
from ledgerscope.sources.scratch import materialize


def summarize_daily_activity(audit_log: DataFrame) -> DataFrame:
    """Summarize updates, deletes, deleted volume and deleted fraud rows per day and user."""
    is_delete = col("operation") == DELETE
    return (
        parse_audit_entries(audit_log)
        .groupBy(col("changed_at").cast("date").alias("change_date"), "changed_by")
        .agg(
            count_if(~is_delete).alias("updates"),
            count_if(is_delete).alias("deletes"),
            count_distinct("id").alias("rows_touched"),
            sum_amount(where=is_delete).alias("deleted_volume"),
            count_if(is_delete & col("is_fraud")).alias("deleted_fraud"),
        )
    )


def build_row_versions(audit_log: DataFrame) -> DataFrame:
    """Return one numbered row version per audit entry, with its validity period and changed fields.

    Versions are ordered by `audit_id`, because timestamps can be tied, missing or out of order.
    """
    entries = materialize(
        parse_audit_entries(audit_log).select(
            "audit_id", "operation", "changed_at", *LEDGER_COLUMNS
        )
    )
    versions = with_window_columns(
        entries,
        ["id"],
        ["audit_id"],
        version_no=row_number(),
        valid_to=lead(col("changed_at")),
        before=lag(struct(*LEDGER_COLUMNS)),
    )
    changed_fields = [
        when(~col(name).eqNullSafe(col("before")[name]), name)
        for name in sorted(LEDGER_COLUMNS)
    ]
    return versions.select(
        "audit_id",
        col("id").alias("txn_id"),
        "version_no",
        "operation",
        col("changed_at").alias("valid_from"),
        "valid_to",
        "amount",
        "is_fraud",
        when(col("version_no") > 1, concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )


def ledger_as_of(
    transactions: DataFrame, audit_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the type, amount and fraud flag of each row that was in the ledger at `as_of`.

    Updates log no before image. If a row's first entry is an UPDATE after `as_of`, the row is known
    to have existed but its values cannot be recovered: they are null and `values_known` is false.
    """
    value_columns = ("type", "amount", "is_fraud")
    cutoff = lit(as_of.isoformat()).cast(TIMESTAMP)
    entry = struct("operation", "loaded_at", *value_columns)
    latest_at_cutoff = max_by(entry, when(col("changed_at") <= cutoff, col("audit_id")))
    effective_entry = coalesce(latest_at_cutoff, min_by(entry, "audit_id"))
    entries = materialize(
        parse_audit_entries(audit_log)
        .filter(col("changed_at").isNotNull())
        .groupBy("id")
        .agg(
            latest_at_cutoff.isNotNull().alias("changed_by_then"),
            effective_entry.alias("entry"),
        )
        .select("id", "changed_by_then", "entry.*")
    )
    changed_by_cutoff = col("changed_by_then")
    is_update = col("operation") == UPDATE
    loaded_by_cutoff = col("loaded_at") <= cutoff
    values_known = changed_by_cutoff | ~is_update
    reconstructed = entries.filter(
        when(changed_by_cutoff, is_update).otherwise(loaded_by_cutoff)
    ).select(
        "id",
        values_known.alias("values_known"),
        *[when(values_known, col(c)).alias(c) for c in value_columns]
    )
    unchanged = transactions.filter(loaded_by_cutoff).join(entries, "id", "left_anti")
    return unchanged.select(
        "id", lit(True).alias("values_known"), *value_columns
    ).union(reconstructed)
