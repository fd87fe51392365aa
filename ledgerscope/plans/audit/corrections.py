"""Apply a queue of row-level corrections.

Changes are applied in `change_id` order, exactly once even if redelivered. An UPDATE sets the
columns whose `new_` value is not null, and a DELETE removes its row permanently.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    when,
)

from ledgerscope.functions.risk import risk_tier
from ledgerscope.operators.ordered import (
    last_non_null,
    running_sum,
    with_window_columns,
)
from ledgerscope.operators.skew import HotKeys, salted_join
from ledgerscope.plans.audit.log import DELETE, UPDATE, commit_audited_change
from ledgerscope.schemas import LEDGER_COLUMNS
from ledgerscope.sources.ledger import AUDIT_LOG, TRANSACTIONS, Ledger
from ledgerscope.sources.scratch import materialize
from ledgerscope.sources.store import Commit

CORRECTABLE_COLUMNS = ("type", "amount", "is_fraud", "is_flagged_fraud")
IGNORED_CHANGES = "ignored_changes"
APPLIED_UPDATES = "applied_updates"


class ReplayResult(NamedTuple):
    """Applied changes with their resulting row values, and ignored changes with a `reason`."""

    applied: DataFrame
    ignored: DataFrame


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Return a `deleted` flag and each column's latest non-null value per transaction `id`.

    The aggregate is unaffected by duplicates and arrival order, so it also works on a stream.
    """
    latest_values = [
        max_by(name, when(col(name).isNotNull(), col("change_id"))).alias(name)
        for name in map(_new_column_name, CORRECTABLE_COLUMNS)
    ]
    return (
        changes.filter(_is_actionable())
        .groupBy(col("txn_id").alias("id"))
        .agg(bool_or(col("operation") == DELETE).alias("deleted"), *latest_values)
    )


def apply_net_changes(transactions: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Apply the output of `compute_net_changes` and return the remaining rows with final values."""
    return (
        transactions.join(net_changes, "id", "left")
        .filter(~coalesce("deleted", lit(False)))
        .withColumns(_corrected_values())
        .select(transactions.columns)
    )


def apply_corrections(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` and return the remaining rows with their final values."""
    return apply_net_changes(transactions, compute_net_changes(changes))


def get_affected_rows(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows targeted by at least one actionable change, with their original values."""
    ids = changes.filter(_is_actionable()).select(col("txn_id").alias("id")).distinct()
    return transactions.join(ids, "id", "left_semi")


def replay_changes(transactions: DataFrame, changes: DataFrame) -> ReplayResult:
    """Compute the outcome of each change in an already deduplicated queue, handling skewed ids."""
    actionable = changes.filter(_is_actionable()).withColumn("id", col("txn_id"))
    is_delete = (col("operation") == DELETE).cast("int")
    forward_filled = {
        name: last_non_null(when(col("operation") == UPDATE, col(name)))
        for name in map(_new_column_name, CORRECTABLE_COLUMNS)
    }
    hot_keys = HotKeys(actionable, ["id"])
    accumulated = with_window_columns(
        actionable,
        ["id"],
        ["change_id"],
        hot=hot_keys,
        deletes=running_sum(is_delete),
        **forward_filled,
    )
    targets = get_affected_rows(transactions.select(*LEDGER_COLUMNS), changes)
    reason = when(col("step").isNull(), "no_such_row").when(
        col("deletes") > is_delete, "already_deleted"
    )
    outcomes = materialize(
        salted_join(
            accumulated, targets, ["id"], "left", spread_by=["change_id"], hot=hot_keys
        )
        .withColumns(_corrected_values())
        .withColumn("reason", reason)
    )
    invalid = changes.filter(~_is_actionable()).withColumn(
        "reason",
        when(_has_known_operation(), "no_such_row").otherwise("unknown_operation"),
    )
    report_columns = ["change_id", "txn_id", "operation", "reason"]
    return ReplayResult(
        outcomes.filter(col("reason").isNull()).select(
            "change_id",
            "operation",
            col("requested_at").alias("changed_at"),
            col("requested_by").alias("changed_by"),
            *LEDGER_COLUMNS,
        ),
        outcomes.filter(col("reason").isNotNull())
        .select(report_columns)
        .union(invalid.select(report_columns)),
    )


def merge_corrections(ledger: Ledger, changes: DataFrame) -> DataFrame:
    """Apply the changes that are not yet in the audit log, and return their new audit entries.

    Merging a queue again, or in out-of-order batches, therefore produces the same table. A
    late-arriving change is logged, but sets only the columns that no change with a higher id has
    set. Changes that had no effect in this run are written with their reasons to the
    `ignored_changes` table.
    """

    def merge(commit: Commit) -> DataFrame:
        logged = commit.read(AUDIT_LOG).filter(col("change_id").isNotNull())
        pending = changes.distinct().join(logged, "change_id", "left_anti")
        if APPLIED_UPDATES in commit:
            pending = _mask_superseded_values(
                materialize(pending), commit.read(APPLIED_UPDATES)
            )
        else:
            pending = pending.withColumn("superseded", lit(False))
        pending = materialize(pending)
        affected_rows = commit.rewrite(
            TRANSACTIONS,
            affected=lambda df: get_affected_rows(df, pending),
            change=lambda df: apply_corrections(df, pending),
        )
        replay = replay_changes(affected_rows, pending)
        updates = pending.filter(col("operation") == UPDATE).join(
            replay.applied, "change_id", "left_semi"
        )
        superseded = commit.append(APPLIED_UPDATES, updates).filter("superseded")
        superseded_report = superseded.withColumn("reason", lit("superseded")).select(
            replay.ignored.columns
        )
        commit.replace(IGNORED_CHANGES, replay.ignored.union(superseded_report))
        return replay.applied

    return commit_audited_change(
        ledger, f"corrections/{ledger.snapshot().version}", merge, "change_id"
    )


def _mask_superseded_values(pending: DataFrame, applied: DataFrame) -> DataFrame:
    """Null out values already set by a higher `change_id`; flag `superseded` if that leaves none."""
    value_columns = list(map(_new_column_name, CORRECTABLE_COLUMNS))
    max_change_ids = [
        F.max(when(col(name).isNotNull(), col("change_id"))) for name in value_columns
    ]
    latest_applied = (
        applied.groupBy("txn_id")
        .agg(array(*max_change_ids).alias("set_by"))
        .join(pending.select("txn_id").distinct(), "txn_id", "left_semi")
    )
    masked = {
        name: when(col("set_by")[index] > col("change_id"), None).otherwise(col(name))
        for index, name in enumerate(value_columns)
    }
    count_before, count_after = (
        sum(isnotnull(c).cast("int") for c in columns)
        for columns in (value_columns, masked.values())
    )
    return (
        salted_join(
            pending,
            materialize(latest_applied),
            ["txn_id"],
            "left",
            spread_by=["change_id"],
        )
        .withColumns({**masked, "superseded": (count_before > 0) & (count_after == 0)})
        .drop("set_by")
    )


def with_update_counts(ledger: Ledger) -> DataFrame:
    """Return the transactions with the number of queued UPDATEs applied to each."""
    snapshot = ledger.snapshot()
    update_counts = (
        snapshot.read(AUDIT_LOG)
        .filter(col("change_id").isNotNull() & (col("operation") == UPDATE))
        .groupBy(col("txn_id").alias("id"))
        .agg(count("*").alias("updates_applied"))
    )
    return (
        snapshot.read(TRANSACTIONS)
        .join(update_counts, "id", "left")
        .fillna({"updates_applied": 0})
    )


def refresh_tiers(ledger: Ledger) -> DataFrame:
    """Recompute all risk tiers, since corrections keep the tier assigned at load time.

    Returns the rows whose tier was stale, with `old_tier` and `new_tier`. Audit row images do not
    include the tier, so nothing is logged.
    """
    is_stale = ~col("risk_tier").eqNullSafe(risk_tier())
    with ledger.commit() as commit:
        stale = commit.rewrite(
            TRANSACTIONS,
            affected=lambda df: df.filter(is_stale),
            change=lambda df: df.withColumn("risk_tier", risk_tier()),
        )
    return stale.select(
        "id",
        col("risk_tier").alias("old_tier"),
        risk_tier().alias("new_tier"),
        "type",
        "amount",
    )


def _new_column_name(column: str) -> str:
    return f"new_{column}"


def _corrected_values() -> dict[str, Column]:
    return {
        name: coalesce(_new_column_name(name), name) for name in CORRECTABLE_COLUMNS
    }


def _has_known_operation() -> Column:
    return col("operation").isNotNull() & col("operation").isin(UPDATE, DELETE)


def _is_actionable() -> Column:
    return _has_known_operation() & col("txn_id").isNotNull()
