"""Account profiles and risk scores over the full transaction history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from ledgerscope.functions.money import mean_amount
from ledgerscope.functions.risk import history_aggregates, risk_level, risk_score
from ledgerscope.operators.skew import prefilter, salted_join

SCORE_COLUMNS = (
    "account_id",
    "risk_score",
    "risk_level",
    "total_txns",
    "fraud_txns",
    "avg_amount",
    "max_amount",
    "has_balance_drain",
)
REVIEW_QUEUE_SIZE = 20


def profile_accounts(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions into one profile row per sender."""
    return (
        transactions.groupBy(col("name_orig").alias("account_id"))
        .agg(*history_aggregates(), F.max("amount").alias("max_amount"))
        .withColumn("avg_amount", mean_amount(col("total_volume"), col("total_txns")))
    )


def with_score(histories: DataFrame) -> DataFrame:
    """Add `risk_score` and `risk_level` to rows that have the `history_aggregates` columns."""
    return histories.withColumn("risk_score", risk_score()).withColumn(
        "risk_level", risk_level(col("risk_score"))
    )


def score_accounts(transactions: DataFrame) -> DataFrame:
    """Profile and score every sender."""
    return with_score(profile_accounts(transactions)).select(*SCORE_COLUMNS)


def score_requests(requests: DataFrame, transactions: DataFrame) -> DataFrame:
    """Score the `account_id` of each request. A null or unknown account has an empty history."""
    requested_accounts = requests.select("request_id", "account_id")
    profiles = profile_accounts(
        prefilter(
            transactions,
            requested_accounts.select(col("account_id").alias("name_orig")),
        )
    )
    with_profiles = salted_join(
        requested_accounts, profiles, ["account_id"], "left", spread_by=["request_id"]
    )
    return with_score(with_profiles.fillna({"total_txns": 0})).select(
        "request_id", *SCORE_COLUMNS
    )


def get_riskiest_accounts(
    transactions: DataFrame, top_n: int = REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Return the `top_n` senders by risk score, breaking ties by fraud count, then volume."""
    sort_order = [
        desc("risk_score"),
        desc("fraud_txns"),
        desc("total_volume"),
        "account_id",
    ]
    return (
        with_score(profile_accounts(transactions))
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("rank_no"),
            "account_id",
            "risk_score",
            "risk_level",
            "total_txns",
            "fraud_txns",
            "total_volume",
        )
    )
