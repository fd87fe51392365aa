"""Account balance checks and daily flow statements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from ledgerscope.functions.money import sum_amount
from ledgerscope.functions.risk import is_drain, is_type
from ledgerscope.functions.steps import simulated_day
from ledgerscope.operators.ordered import lag, with_window_columns
from ledgerscope.schemas import VOLUME

_GAP_TYPE = "decimal(20,2)"


def to_account_entries(transactions: DataFrame) -> DataFrame:
    """Explode each transaction into one row per `side`: ORIG (sender) and DEST (recipient).

    Adds that side's `account_id`, its balance `before` and `after`, and an `incoming` flag.
    The recipient is credited, except for a CASH_IN, which credits the sender.
    """

    def build_entry(side: str, incoming: Column) -> Column:
        return struct(
            lit(side.upper()).alias("side"),
            col(f"name_{side}").alias("account_id"),
            col(f"balance_{side}_before").alias("before"),
            col(f"balance_{side}_after").alias("after"),
            incoming.alias("incoming"),
        )

    is_cash_in = is_type("CASH_IN")
    entries = array(build_entry("orig", is_cash_in), build_entry("dest", ~is_cash_in))
    return transactions.select("*", inline(entries))


def find_draining_transactions(transactions: DataFrame) -> DataFrame:
    """Find transactions that drained the sender's account, flagging those for the exact balance."""
    is_whole_balance = col("amount") == col("balance_orig_before")
    return transactions.filter(is_drain()).select(
        "id",
        "step",
        "type",
        "name_orig",
        "amount",
        "balance_orig_before",
        "is_fraud",
        is_whole_balance.alias("whole_balance"),
    )


def find_balance_mismatches(transactions: DataFrame) -> DataFrame:
    """Find entries whose balance change does not match the transaction amount.

    A recipient balance of 0 both before and after is treated as unreported and skipped.
    """
    before = col("before")
    after = col("after")
    amount = col("amount")
    expected = before + when(col("incoming"), amount).otherwise(-amount)
    is_unreported = (col("side") == "DEST") & (before == 0) & (after == 0)
    return (
        to_account_entries(transactions)
        .filter((after != expected) & ~is_unreported)
        .select(
            "id",
            "side",
            "account_id",
            expected.cast(_GAP_TYPE).alias("expected_after"),
            after.alias("actual_after"),
            (after - expected).cast(_GAP_TYPE).alias("gap"),
            "is_fraud",
        )
    )


def find_continuity_breaks(transactions: DataFrame) -> DataFrame:
    """Find entries whose opening balance differs from the account's previous closing balance."""
    entries = to_account_entries(transactions).select(
        "account_id",
        "step",
        "id",
        (col("side") == "DEST").alias("is_dest"),
        "before",
        "after",
    )
    with_previous = with_window_columns(
        entries,
        ["account_id"],
        ["step", "id", "is_dest"],
        cut_on="id",
        last=lag(struct("id", "after")),
    )
    gap = col("before") - col("last.after")
    return with_previous.filter(gap != 0).select(
        "id",
        when(col("is_dest"), "DEST").otherwise("ORIG").alias("side"),
        "account_id",
        col("last.id").alias("previous_id"),
        gap.cast(_GAP_TYPE).alias("gap"),
    )


def compute_daily_flows(transactions: DataFrame) -> DataFrame:
    """Compute inflow, outflow and running net flow per account and active day."""
    incoming = col("incoming")
    account_window = Window.partitionBy("account_id").orderBy("simulated_day")
    running_net = F.sum(col("inflow") - col("outflow")).over(account_window)
    return (
        to_account_entries(transactions)
        .groupBy("account_id", simulated_day())
        .agg(
            sum_amount(where=incoming).alias("inflow"),
            sum_amount(where=~incoming).alias("outflow"),
        )
        .withColumn("running_net", running_net.cast(VOLUME))
    )
