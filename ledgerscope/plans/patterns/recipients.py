"""Recipient patterns: fraud exposure and cash-outs shortly after an incoming transfer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    last,
    max_by,
    struct,
    when,
)

from ledgerscope.functions.money import sum_amount
from ledgerscope.functions.risk import OUTFLOW_TYPES, is_type
from ledgerscope.functions.steps import STEPS_PER_DAY, step_as_long
from ledgerscope.operators.skew import HotKeys, salted_join


def recipient_exposure(transactions: DataFrame) -> DataFrame:
    """Aggregate total receipts, fraudulent receipts and distinct senders per recipient.

    `tainted_senders` counts the recipient's senders that have ever sent fraud to any account.
    """
    pair_totals = transactions.groupBy("name_dest", "name_orig").agg(
        count("*").alias("rows"),
        sum_amount().alias("volume"),
        count_if("is_fraud").alias("frauds"),
        sum_amount(where=col("is_fraud")).alias("fraud_volume"),
    )
    fraud_senders = (
        transactions.filter("is_fraud").select("name_orig", "is_fraud").distinct()
    )
    hot_keys = HotKeys(transactions, ["name_orig"])
    return (
        salted_join(
            pair_totals,
            fraud_senders,
            ["name_orig"],
            "left",
            spread_by=["name_dest"],
            hot=hot_keys,
        )
        .groupBy(col("name_dest").alias("account_id"))
        .agg(
            F.sum("rows").alias("received_count"),
            sum_amount("volume").alias("received_volume"),
            count("*").alias("senders"),
            F.sum("frauds").alias("fraud_count"),
            sum_amount("fraud_volume").alias("fraud_volume"),
            count("is_fraud").alias("tainted_senders"),
        )
    )


def match_cash_outs(
    transactions: DataFrame, max_steps: int = STEPS_PER_DAY
) -> DataFrame:
    """As-of join each cash-out to its account's latest incoming transfer up to `max_steps` earlier.

    Both sides are pre-aggregated to one row per account and hour, which avoids joining each
    cash-out to all of its candidate transfers.
    """
    is_transfer = is_type("TRANSFER")
    join_keys = ["account_id", "step"]
    account_id = when(is_transfer, col("name_dest")).otherwise(col("name_orig"))
    transfer = struct("id", "name_orig", "step", "amount")
    account_window = Window.partitionBy("account_id").orderBy("step")
    latest_transfers = (
        transactions.filter(is_type(*OUTFLOW_TYPES))
        .groupBy(account_id.alias("account_id"), "step")
        .agg(
            max_by(transfer, when(is_transfer, col("id"))).alias("transfer"),
            bool_or(~is_transfer).alias("cashes_out"),
        )
        .withColumn("transfer", last("transfer", ignorenulls=True).over(account_window))
        .filter(
            col("cashes_out") & (step_as_long() - col("transfer.step") <= max_steps)
        )
        .select(*join_keys, "transfer")
    )
    cash_outs = transactions.filter(is_type("CASH_OUT")).select(
        "id", col("name_orig").alias("account_id"), "step", "amount", "is_fraud"
    )
    return salted_join(
        cash_outs, latest_transfers, join_keys, "left", spread_by=["id"]
    ).select(
        col("id").alias("cash_out_id"),
        "account_id",
        "is_fraud",
        col("transfer.id").alias("transfer_id"),
        col("transfer.name_orig").alias("source_account"),
        (col("step") - col("transfer.step")).alias("steps_between"),
        (col("amount") == col("transfer.amount")).alias("same_amount"),
    )
