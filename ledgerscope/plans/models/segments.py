"""Behavioural clustering of senders, for comparing risk within peer groups."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from ledgerscope.functions.risk import is_drain, is_type
from ledgerscope.sources.scratch import materialize_measuring
from ledgerscope.sources.store import TableStore

MEMBERS = "account_segments"
CENTRES = "segment_centres"
SENDER_FEATURES = (
    "log_txns",
    "log_mean_amount",
    "transfer_share",
    "cash_out_share",
    "drain_share",
)

logger = logging.getLogger(__name__)


def build_sender_features(transactions: DataFrame) -> DataFrame:
    """Compute five clustering features per sender, plus `sent_fraud`, which is not a feature."""
    txn_count = count("*")
    avg_amount = (F.sum("amount") / txn_count).cast("double")
    return transactions.groupBy(col("name_orig").alias("account_id")).agg(
        txn_count.alias("total_txns"),
        bool_or("is_fraud").alias("sent_fraud"),
        log(txn_count).alias("log_txns"),
        log1p(greatest(avg_amount, lit(0.0))).alias("log_mean_amount"),
        (count_if(is_type("TRANSFER")) / txn_count).alias("transfer_share"),
        (count_if(is_type("CASH_OUT")) / txn_count).alias("cash_out_share"),
        (count_if(is_drain()) / txn_count).alias("drain_share"),
    )


def segment_accounts(
    store: TableStore,
    transactions: DataFrame,
    k: int = 8,
    seed: int = 0,
    max_iterations: int = 50,
    tolerance: float = 0.01,
) -> DataFrame:
    """Run k-means on the standardised features and return each sender's `segment`.

    Stops when no centroid moves by more than `tolerance` standard deviations, or with a warning
    after `max_iterations`.

    Also writes `segment_centres` to the store: feature means, size and fraud senders per segment.
    """
    stddevs = [
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in SENDER_FEATURES
    ]
    sender_features = build_sender_features(transactions).sortWithinPartitions(
        "account_id"
    )
    senders, stddevs = materialize_measuring(sender_features, array(*stddevs))
    # Skip mean-centring and drop constant features, since neither affects distances.
    scaled = [
        col(name) / stddev
        for name, stddev in zip(SENDER_FEATURES, stddevs, strict=True)
        if stddev
    ]
    if scaled:
        features_df = senders.withColumn("features", array_to_vector(array(*scaled)))
        model = KMeans(
            k=k,
            seed=seed,
            maxIter=max_iterations,
            tol=tolerance,
            predictionCol="segment",
        ).fit(features_df)
        if model.summary.numIter >= max_iterations:
            logger.warning(
                "k-means stopped at its limit of %d iterations", max_iterations
            )
        assignments = model.transform(features_df)
    else:
        assignments = senders.withColumn("segment", lit(0))

    with store.commit() as commit:
        members = commit.replace(
            MEMBERS, assignments.select(*senders.columns, "segment")
        )
        centroids = members.groupBy("segment").agg(
            *[avg(feature).alias(feature) for feature in SENDER_FEATURES],
            count("*").alias("accounts"),
            count_if("sent_fraud").alias("fraud_senders"),
        )
        commit.replace(CENTRES, centroids)
    return members.select("account_id", "total_txns", "segment")
