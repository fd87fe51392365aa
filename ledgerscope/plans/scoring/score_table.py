"""Persisted account scores, updated incrementally from ledger corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerscope.operators.skew import salted_join
from ledgerscope.plans.audit.corrections import apply_corrections, get_affected_rows
from ledgerscope.plans.scoring.accounts import score_accounts
from ledgerscope.sources.scratch import materialize
from ledgerscope.sources.store import TableStore

SCORES = "account_scores"


def write_scores(store: TableStore, transactions: DataFrame) -> None:
    """Score all senders and overwrite the scores table."""
    with store.commit() as commit:
        commit.replace(SCORES, score_accounts(transactions))


def rescore_corrected(
    store: TableStore, transactions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Upsert scores for senders affected by `changes`, deleting those with no transactions left.

    The resulting table matches a full recompute. Returns each account's `old_score`, `new_score`
    and `outcome`: KEPT, RESCORED or REMOVED.
    """
    senders = materialize(
        get_affected_rows(transactions, changes).select("name_orig").distinct()
    )
    sender_txns = salted_join(
        transactions, senders, ["name_orig"], "left_semi", spread_by=["id"]
    )
    rescored = materialize(score_accounts(apply_corrections(sender_txns, changes)))
    affected_accounts = senders.select(
        col("name_orig").alias("account_id"), lit(True).alias("touched")
    )

    with store.commit() as commit:
        old_scores = commit.read(SCORES)
        removed_accounts = affected_accounts.join(rescored, "account_id", "left_anti")
        commit.upsert(SCORES, rescored, ["account_id"], removed=removed_accounts)

    new_scores = store.read(SCORES).select(
        "account_id", col("risk_score").alias("new_score")
    )
    outcome = (
        when(col("new_score").isNull(), "REMOVED")
        .when(col("touched"), "RESCORED")
        .otherwise("KEPT")
    )
    return (
        old_scores.select("account_id", col("risk_score").alias("old_score"))
        .join(new_scores, "account_id", "left")
        .join(affected_accounts, "account_id", "left")
        .select("account_id", "old_score", "new_score", outcome.alias("outcome"))
    )
