"""Entry points that run ML jobs on a data directory's ledger. Models are saved to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerscope.functions.steps import STEPS_PER_DAY
from ledgerscope.plans.models import anomalies, score_weights, tier_rules
from ledgerscope.plans.models.classifier import train_and_score
from ledgerscope.plans.models.forecast import forecast_traffic
from ledgerscope.plans.models.segments import segment_accounts
from ledgerscope.sources.store import TableStore
from ledgerscope.sources.tables import read_ledger

TRAINING_STEPS = 24 * STEPS_PER_DAY


def fraud_classifier(
    spark: SparkSession, sf_dir: str, split_step: int = TRAINING_STEPS
) -> DataFrame:
    """Train on the first 24 days and return the fraud probability of each later transaction."""
    return train_and_score(
        TableStore.temporary(spark), read_ledger(spark, sf_dir), split_step
    )


def fit_score_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the odds ratio of subsequent fraud for each account score signal."""
    return score_weights.fit_score_weights(read_ledger(spark, sf_dir))


def account_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each sender to one of eight behavioural segments."""
    return segment_accounts(TableStore.temporary(spark), read_ledger(spark, sf_dir))


def anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an anomaly score for each transaction to surface unconfirmed fraud."""
    return anomalies.anomaly_scores(read_ledger(spark, sf_dir))


def hourly_traffic_forecast(
    spark: SparkSession,
    sf_dir: str,
    first_step: int = 28 * STEPS_PER_DAY,
    days: int = 3,
) -> DataFrame:
    """Return forecast and actual hourly counts per type for the three days after week four."""
    return forecast_traffic(
        read_ledger(spark, sf_dir), first_step, days * STEPS_PER_DAY
    )


def learn_tier_rules(
    spark: SparkSession, sf_dir: str, split_step: int = TRAINING_STEPS
) -> DataFrame:
    """Learn risk tier rules from the first 24 days and evaluate each on the later rows."""
    ledger = read_ledger(spark, sf_dir)
    rules = tier_rules.learn_rules(ledger.filter(col("step") < split_step))
    return tier_rules.evaluate_rules(rules, ledger, split_step)
