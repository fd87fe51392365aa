"""Unsupervised anomaly scoring for transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, log

from ledgerscope.operators.skew import salted_join
from ledgerscope.plans.models.features import transaction_features
from ledgerscope.sources.scratch import materialize

ANOMALY_FEATURES = (
    "size",
    "time_of_day",
    "share_of_balance",
    "drains_sender",
    "recipient_was_empty",
    "does_not_add_up",
)


def anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Score rows by the negative log-likelihood (nats) of their type and features given the type.

    `anomaly_score` is the histogram-based outlier score (Goldstein and Dengel, 2012). Window
    functions run on one row per combination of bins, regardless of ledger size.
    """
    features = transaction_features()
    bin_cols = ["kind", *ANOMALY_FEATURES]
    binned = transactions.select(
        "id", "is_fraud", *[features[c].bin.alias(c) for c in bin_cols]
    )

    def count_over(*partition_cols: str) -> Column:
        return F.sum("rows").over(Window.partitionBy(*partition_cols))

    neg_log_likelihood = log(count_over() / count_over("kind")) + sum(
        log(count_over("kind") / count_over("kind", feature))
        for feature in ANOMALY_FEATURES
    )
    bin_counts = binned.groupBy(*bin_cols).agg(count("*").alias("rows"))
    model = materialize(
        bin_counts.select(*bin_cols, neg_log_likelihood.alias("anomaly_score"))
    )
    scored = salted_join(binned, model, bin_cols, "left", spread_by=["id"])
    return scored.select("id", "is_fraud", "anomaly_score")
