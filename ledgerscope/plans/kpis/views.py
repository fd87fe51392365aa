"""The six KPI views. Window functions run on one row per type or tier, not on raw transactions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    posexplode,
    when,
)

from ledgerscope.functions.money import mean_amount, percent
from ledgerscope.functions.risk import RISK_GRADES, is_drain, is_type, with_risk_tier
from ledgerscope.functions.steps import simulated_day
from ledgerscope.schemas import VOLUME

TOP_ACCOUNTS = 20


def preaggregate(transactions: DataFrame) -> DataFrame:
    """Build a small aggregate that gives identical results in all views but `suspicious_accounts`.

    Transactions are grouped by the dimensions the views use, with the count in `rows`. Additional
    rows, which represent no transactions, hold the daily and overall distinct sender counts.
    """
    aggregates = (
        _with_row_weights(transactions)
        .groupBy(
            "simulated_day",
            "type",
            "risk_tier",
            "is_fraud",
            "is_flagged_fraud",
            "drains",
        )
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    # Shuffle by sender once. Each sender adds to the overall count on just one of its active days.
    sender_counts = (
        transactions.select("name_orig", simulated_day())
        .groupBy("name_orig")
        .agg(collect_set("simulated_day").alias("days"))
        .select(posexplode("days").alias("place", "simulated_day"))
        .groupBy("simulated_day")
        .agg(
            count("*").alias("day_senders"),
            count_if(col("place") == 0).alias("senders"),
        )
    )
    return aggregates.unionByName(sender_counts, allowMissingColumns=True)


def executive_summary(transactions: DataFrame) -> DataFrame:
    """Compute nine overall KPIs. Empty input gives 0 transactions and senders, null elsewhere."""
    is_fraud = col("is_fraud")
    is_flagged = col("is_flagged_fraud")
    txn_count, volume = _count(), _volume()
    return _with_row_weights(transactions).agg(
        txn_count.alias("total_transactions"),
        volume.alias("total_volume"),
        _count_if_or_null(is_fraud).alias("total_fraud_cases"),
        percent(_count_if_or_null(is_fraud), txn_count, 4).alias("fraud_rate_pct"),
        _count_if_or_null(is_flagged).alias("total_flagged"),
        percent(
            _count_if_or_null(is_fraud & is_flagged), _count_if_or_null(is_fraud), 2
        ).alias("detection_recall_pct"),
        _count_if_or_null(col("risk_tier") == "HIGH").alias("high_risk_count"),
        _distinct_senders(transactions, "senders").alias("unique_senders"),
        mean_amount(volume, txn_count).alias("avg_transaction_amount"),
    )


def fraud_by_type(transactions: DataFrame) -> DataFrame:
    """Compute count, volume, fraud rate and share per type, ordered by descending volume."""
    txn_count = _count()
    volume = _volume()
    fraud_count = _count(col("is_fraud"))
    return (
        _with_row_weights(transactions)
        .filter(col("rows") > 0)
        .groupBy(col("type").alias("transaction_type"))
        .agg(
            txn_count.alias("total_count"),
            volume.alias("total_volume"),
            fraud_count.alias("fraud_count"),
            percent(fraud_count, txn_count, 4).alias("fraud_rate_pct"),
            mean_amount(volume, txn_count).alias("avg_amount"),
        )
        .withColumn("pct_of_total_txns", _share_of_total("total_count"))
        .orderBy(_order_by_volume())
    )


def volume_trend(transactions: DataFrame) -> DataFrame:
    """Compute transaction count, volume, fraud and distinct senders for each day with data."""
    return (
        _with_row_weights(transactions)
        .groupBy("simulated_day")
        .agg(
            _count().alias("daily_transactions"),
            _volume().alias("daily_volume"),
            _count(col("is_fraud")).alias("daily_fraud"),
            _distinct_senders(transactions, "day_senders").alias("active_customers"),
        )
        .orderBy(_order_by_day())
    )


def suspicious_accounts(
    transactions: DataFrame, top_n: int = TOP_ACCOUNTS
) -> DataFrame:
    """Return the `top_n` senders by confirmed fraud count.

    All metrics cover fraud rows only, so the fraud rate is always 100%. For an account's full
    history, see `scoring.accounts.profile_accounts`.
    """
    txn_count, volume = count("*"), F.sum("amount")
    return (
        transactions.filter("is_fraud")
        .groupBy(col("name_orig").alias("account_id"))
        .agg(
            txn_count.alias("total_transactions"),
            txn_count.alias("fraud_count"),
            lit(100).cast("decimal(5,2)").alias("personal_fraud_rate_pct"),
            volume.alias("total_volume"),
            mean_amount(volume, txn_count).alias("avg_amount"),
            F.max("amount").alias("max_fraud_amount"),
            count_if(is_type("TRANSFER")).alias("transfer_count"),
            count_if(is_type("CASH_OUT")).alias("cash_out_count"),
        )
        .orderBy(by_fraud_count())
        .limit(top_n)
    )


def risk_distribution(transactions: DataFrame) -> DataFrame:
    """Compute count, volume, fraud and share per risk tier, excluding rows with a null tier."""
    return (
        _with_row_weights(transactions)
        .filter(col("risk_tier").isNotNull())
        .groupBy("risk_tier")
        .agg(
            _count().alias("count"),
            _volume().alias("total_volume"),
            _count(col("is_fraud")).alias("fraud_in_tier"),
        )
        .withColumn("pct_of_total", _share_of_total("count"))
        .orderBy(_order_by_severity())
    )


def balance_drain_analysis(transactions: DataFrame) -> DataFrame:
    """Compute each type's balance drain rate and fraudulent drain count (null if no drains)."""
    txn_count = _count()
    drain_count = _count(col("drains"))
    return (
        _with_row_weights(transactions)
        .filter(col("rows") > 0)
        .groupBy("type")
        .agg(
            drain_count.alias("balance_drain_count"),
            txn_count.alias("total_count"),
            percent(drain_count, txn_count, 2).alias("drain_rate_pct"),
            _count_if_or_null(when(col("drains"), col("is_fraud"))).alias(
                "confirmed_fraud_drains"
            ),
        )
        .orderBy(_order_by_drain_rate())
    )


def by_fraud_count() -> list[Column]:
    """Return the sort order used to rank suspicious accounts."""
    return [desc("fraud_count"), desc("total_volume"), asc("account_id")]


def _order_by_volume() -> list[Column]:
    return [desc("total_volume"), asc("transaction_type")]


def _order_by_day() -> list[Column]:
    return [asc("simulated_day")]


def _order_by_severity() -> list[Column]:
    position = array_position(lit(list(RISK_GRADES)), col("risk_tier"))
    return [position == 0, position, asc("risk_tier")]


def _order_by_drain_rate() -> list[Column]:
    return [desc("drain_rate_pct"), asc("type")]


def _is_preaggregated(transactions: DataFrame) -> bool:
    return "day_senders" in transactions.columns


def _with_row_weights(transactions: DataFrame) -> DataFrame:
    """Add the dimensions and `rows` weight that `preaggregate` outputs, unless pre-aggregated."""
    if _is_preaggregated(transactions):
        return transactions
    derived_cols = {
        "simulated_day": simulated_day(),
        "drains": is_drain(),
        "rows": lit(1),
    }
    return with_risk_tier(transactions).withColumns(derived_cols)


def _distinct_senders(transactions: DataFrame, count_col: str) -> Column:
    if _is_preaggregated(transactions):
        return coalesce(F.sum(count_col), lit(0))
    return count_distinct("name_orig")


def _count_if_or_null(condition: Column) -> Column:
    """Count matching transactions; return null if there are no rows or `condition` is all null."""
    return F.sum(condition.cast("long") * col("rows"))


def _count(condition: Column | None = None) -> Column:
    return coalesce(
        F.sum("rows") if condition is None else _count_if_or_null(condition), lit(0)
    )


def _volume() -> Column:
    return F.sum("amount").cast(VOLUME)


def _share_of_total(count_col: str) -> Column:
    return percent(col(count_col), F.sum(count_col).over(Window.partitionBy()), 2)


class KpiView(NamedTuple):
    """A view's compute function and sort order (None for a single-row view)."""

    compute: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column]] | None
    takes_condensed: bool = True


KPI_VIEWS = {
    "executive_summary": KpiView(executive_summary, None),
    "fraud_by_type": KpiView(fraud_by_type, _order_by_volume),
    "volume_trend": KpiView(volume_trend, _order_by_day),
    "suspicious_accounts": KpiView(
        suspicious_accounts, by_fraud_count, takes_condensed=False
    ),
    "risk_distribution": KpiView(risk_distribution, _order_by_severity),
    "balance_drain_analysis": KpiView(balance_drain_analysis, _order_by_drain_rate),
}
