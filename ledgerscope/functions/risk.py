"""Rules for transaction risk tiers and account risk scores."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, least, lit, when

RISK_GRADES = ("HIGH", "MEDIUM", "LOW")

# Transaction types used to move stolen funds out of an account.
OUTFLOW_TYPES = ("TRANSFER", "CASH_OUT")


@dataclass(frozen=True)
class TierThresholds:
    """Exclusive lower bounds on the transaction amount for each risk tier."""

    high_outflow: int = 200_000
    medium_outflow: int = 50_000
    medium_any: int = 100_000


TIER_THRESHOLDS = TierThresholds()

# Account scoring: points per signal, signal thresholds and the minimum score for each risk level.
SIGNAL_POINTS = {
    "any_fraud": 50,
    "any_drain": 30,
    "high_mean": 15,
    "medium_mean": 5,
    "few_txns": 10,
}
HIGH_MEAN_THRESHOLD = 200_000
MEDIUM_MEAN_THRESHOLD = 50_000
FEW_TXNS_THRESHOLD = 3
MAX_SCORE = 100
HIGH_RISK_MIN_SCORE = 70
MEDIUM_RISK_MIN_SCORE = 40


def is_type(*types: str) -> Column:
    """Check whether `type` exactly matches one of `types`."""
    return col("type").isin(*types)


def is_drain() -> Column:
    """Check whether a transaction emptied the sender's account. Null balances can yield null."""
    return (col("balance_orig_before") > 0) & (col("balance_orig_after") == 0)


def is_known_drain() -> Column:
    """Return `is_drain`, treating null as false."""
    return coalesce(is_drain(), lit(False))


def balance_delta() -> Column:
    """Return the decrease in the sender's balance."""
    return col("balance_orig_before") - col("balance_orig_after")


def risk_tier(thresholds: TierThresholds = TIER_THRESHOLDS) -> Column:
    """Assign a risk tier: HIGH for large or draining outflows, else MEDIUM or LOW by amount."""
    amount = col("amount")
    is_outflow = is_type(*OUTFLOW_TYPES)
    high = is_outflow & ((amount > thresholds.high_outflow) | is_drain())
    medium = (is_outflow & (amount > thresholds.medium_outflow)) | (
        amount > thresholds.medium_any
    )
    return when(high, "HIGH").when(medium, "MEDIUM").otherwise("LOW")


def with_risk_tier(transactions: DataFrame) -> DataFrame:
    """Add the `risk_tier` column if it is missing, preserving any tier stored at load time."""
    if "risk_tier" in transactions.columns:
        return transactions
    return transactions.withColumn("risk_tier", risk_tier())


def history_aggregates(where: Column | None = None) -> list[Column]:
    """Return the aggregates needed for risk scoring, over the transactions matching `where`."""

    def apply_filter(value: Column) -> Column:
        return value if where is None else when(where, value)

    return [
        count(apply_filter(lit(1))).alias("total_txns"),
        F.sum(apply_filter(col("is_fraud").cast("long"))).alias("fraud_txns"),
        F.sum(apply_filter(col("amount"))).alias("total_volume"),
        bool_or(apply_filter(is_drain())).alias("has_balance_drain"),
    ]


def score_signals() -> dict[str, Column]:
    """Return non-null boolean risk signals derived from the `history_aggregates` columns."""

    def mean_above(threshold: int) -> Column:
        return col("total_volume") > col("total_txns").cast("decimal(19,0)") * threshold

    signals = {
        "any_fraud": col("fraud_txns") > 0,
        "any_drain": col("has_balance_drain"),
        "high_mean": mean_above(HIGH_MEAN_THRESHOLD),
        "medium_mean": mean_above(MEDIUM_MEAN_THRESHOLD)
        & ~mean_above(HIGH_MEAN_THRESHOLD),
        "few_txns": col("total_txns") < FEW_TXNS_THRESHOLD,
    }
    return {name: coalesce(signal, lit(False)) for name, signal in signals.items()}


def risk_score() -> Column:
    """Sum an account's points from the `history_aggregates` columns, capped at `MAX_SCORE`."""
    points = [
        signal.cast("int") * SIGNAL_POINTS[name]
        for name, signal in score_signals().items()
    ]
    return least(sum(points), lit(MAX_SCORE))


def risk_level(score: Column) -> Column:
    """Map an account's risk score to a risk level."""
    return (
        when(score >= HIGH_RISK_MIN_SCORE, "HIGH")
        .when(score >= MEDIUM_RISK_MIN_SCORE, "MEDIUM")
        .otherwise("LOW")
    )
