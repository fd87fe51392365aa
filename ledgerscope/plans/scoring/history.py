"""Point-in-time risk scores and backtesting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit

from ledgerscope.functions.money import percent, sum_amount
from ledgerscope.functions.risk import history_aggregates
from ledgerscope.operators.skew import salted_join
from ledgerscope.plans.scoring.accounts import with_score

MID_MONTH_STEP = 360


def point_in_time_scores(transactions: DataFrame) -> DataFrame:
    """Score each transaction's sender using only strictly earlier steps.

    Transactions are pre-aggregated, so the window processes only one row per sender and hour.
    """
    hourly_keys = ["name_orig", "step"]
    prior_window = (
        Window.partitionBy("name_orig")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histories = (
        transactions.groupBy(*hourly_keys)
        .agg(*history_aggregates())
        .select(
            *hourly_keys,
            coalesce(F.sum("total_txns").over(prior_window), lit(0)).alias(
                "total_txns"
            ),
            F.sum("fraud_txns").over(prior_window).alias("fraud_txns"),
            F.sum("total_volume").over(prior_window).alias("total_volume"),
            F.max("has_balance_drain").over(prior_window).alias("has_balance_drain"),
        )
    )
    scores = with_score(histories).select(
        *hourly_keys, col("total_txns").alias("prior_txns"), "risk_score", "risk_level"
    )
    txns = transactions.select("id", *hourly_keys)
    return salted_join(txns, scores, hourly_keys, spread_by=["id"]).select(
        "id", *scores.columns
    )


def build_histories_and_outcomes(
    transactions: DataFrame, split_step: int = MID_MONTH_STEP
) -> DataFrame:
    """Aggregate prior history and holdout outcomes for each sender active before `split_step`."""
    is_holdout = col("step") >= split_step
    is_holdout_fraud = is_holdout & col("is_fraud")
    return (
        transactions.groupBy("name_orig")
        .agg(
            *history_aggregates(where=~is_holdout),
            bool_or(is_holdout).alias("active_later"),
            bool_or(is_holdout_fraud).alias("fraud_later"),
            sum_amount(where=is_holdout_fraud).alias("later_fraud_volume"),
        )
        .filter(col("total_txns") > 0)
    )


def backtest_scores(
    transactions: DataFrame, split_step: int = MID_MONTH_STEP
) -> DataFrame:
    """Group senders by their score as of `split_step` and count how many later sent fraud."""
    account_count = count("*")
    fraud_sender_count = count_if("fraud_later")
    return (
        with_score(build_histories_and_outcomes(transactions, split_step))
        .groupBy("risk_score", "risk_level")
        .agg(
            account_count.alias("accounts"),
            count_if("active_later").alias("active_later"),
            fraud_sender_count.alias("fraud_later"),
            sum_amount("later_fraud_volume").alias("later_fraud_volume"),
            percent(fraud_sender_count, account_count, 2).alias("later_fraud_pct"),
        )
    )
