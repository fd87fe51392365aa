"""Conditional updates and deletes with audit logging.

Each takes `change_key` as an idempotency key: rerunning with the same key is a no-op. Only files
that contain matching rows are rewritten. Conditions and new values must be deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_user,
    lit,
    localtimestamp,
    raise_error,
    struct,
    when,
    xxhash64,
)

from ledgerscope.functions.records import storage_violation
from ledgerscope.operators.skew import salted_join
from ledgerscope.plans.audit.log import DELETE, UPDATE, commit_audited_change
from ledgerscope.schemas import FIELD_COLUMNS, LEDGER_COLUMNS
from ledgerscope.sources.ledger import TRANSACTIONS, Ledger
from ledgerscope.sources.scratch import materialize
from ledgerscope.sources.store import Commit


def update_where(
    ledger: Ledger,
    condition: Column,
    assignments: Mapping[str, Column],
    change_key: str,
    user: str | None = None,
) -> DataFrame:
    """Update the rows that match `condition` and return their audit entries.

    The condition and all assignments are evaluated against the old values. Every matched row is
    logged, even if unchanged. The stored tier and balance delta change only if explicitly assigned.
    A new value that violates a column constraint fails the whole update.
    """
    if "id" in assignments:
        raise ValueError("a transaction's id cannot be changed")

    def update(commit: Commit) -> DataFrame:
        transactions = commit.read(TRANSACTIONS)
        new_values = {
            name: _enforce_column_constraints(
                name, value.cast(transactions.schema[name].dataType)
            )
            for name, value in assignments.items()
        }
        updated_columns = {
            name: when(condition, new_values[name]).otherwise(col(name))
            for name in new_values
        }
        matched = commit.rewrite(
            TRANSACTIONS,
            lambda df: df.filter(condition),
            lambda df: df.withColumns(updated_columns),
        )
        return _build_audit_events(matched.withColumns(new_values), UPDATE, user)

    return commit_audited_change(ledger, change_key, update)


def delete_where(
    ledger: Ledger, condition: Column, change_key: str, user: str | None = None
) -> DataFrame:
    """Delete the rows where `condition` is true (not false or null) and return their audit entries."""

    def delete(commit: Commit) -> DataFrame:
        should_keep = ~coalesce(condition, lit(False))
        matched = commit.rewrite(
            TRANSACTIONS,
            lambda df: df.filter(condition),
            lambda df: df.filter(should_keep),
        )
        return _build_audit_events(matched, DELETE, user)

    return commit_audited_change(ledger, change_key, delete)


def find_duplicate_rows(transactions: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier row in all eleven fields, with `kept_id` and `copies`."""
    # Fingerprints are cheap to shuffle and leave few candidates, which are then compared in full.
    fingerprinted = transactions.select(
        *LEDGER_COLUMNS, xxhash64(*FIELD_COLUMNS).alias("fingerprint")
    )
    duplicate_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    candidates = materialize(
        salted_join(
            fingerprinted,
            duplicate_fingerprints,
            ["fingerprint"],
            "left_semi",
            spread_by=["id"],
        )
    ).select(*LEDGER_COLUMNS, struct(*FIELD_COLUMNS).alias("content"))
    # Using a struct as the key makes the field comparison null-safe.
    groups = candidates.groupBy("content").agg(
        F.min("id").alias("kept_id"), count("*").alias("copies")
    )
    return (
        salted_join(candidates, groups, ["content"], spread_by=["id"])
        .filter(col("id") != col("kept_id"))
        .drop("content")
    )


def remove_duplicate_rows(ledger: Ledger, user: str | None = None) -> DataFrame:
    """Delete and return the duplicates left by a repeated load. A rerun finds none."""
    snapshot = ledger.snapshot()
    duplicates = materialize(find_duplicate_rows(snapshot.read(TRANSACTIONS)))

    def delete(commit: Commit) -> DataFrame:
        commit.rewrite(
            TRANSACTIONS,
            affected=lambda df: df.join(duplicates, "id", "left_semi"),
            change=lambda df: df.join(duplicates, "id", "left_anti"),
        )
        return _build_audit_events(duplicates, DELETE, user)

    commit_audited_change(ledger, f"reloaded-rows/{snapshot.version}", delete)
    return duplicates


def _enforce_column_constraints(column: str, value: Column) -> Column:
    violation = storage_violation({column: value})
    error = raise_error(concat(lit(f"cannot store {column}: "), violation))
    return when(violation.isNull(), value).otherwise(error)


def _build_audit_events(df: DataFrame, operation: str, user: str | None) -> DataFrame:
    return df.select(
        *LEDGER_COLUMNS,
        lit(operation).alias("operation"),
        localtimestamp().alias("changed_at"),
        (current_user() if user is None else lit(user)).alias("changed_by"),
    )
