"""Fraud ring and community detection. Each group is identified by its minimum account ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ledgerscope.functions.money import sum_amount
from ledgerscope.operators.clustering import (
    connected_components,
    modularity_communities,
)
from ledgerscope.operators.skew import salted_join
from ledgerscope.plans.network.transfers import (
    get_fraud_senders,
    get_non_self_transfers,
)
from ledgerscope.sources.scratch import materialize


def fraud_rings(transactions: DataFrame) -> DataFrame:
    """Find connected components of fraud transfers and return each account with its ring totals."""
    edges = get_non_self_transfers(transactions).filter("is_fraud")
    outflows = edges.groupBy(col("source").alias("node")).agg(
        count("*").alias("transfers"), F.sum("amount").alias("amount")
    )
    members = materialize(
        connected_components(_to_undirected_edges(edges)).join(outflows, "node", "left")
    )
    ring_stats = members.groupBy("group").agg(
        F.min("node").alias("ring_id"),
        count("*").alias("ring_accounts"),
        F.sum("transfers").alias("ring_transfers"),
        sum_amount().alias("ring_volume"),
    )
    return _join_group_stats(members.select("group", "node"), ring_stats)


def transfer_communities(transactions: DataFrame) -> DataFrame:
    """Assign accounts to transfer graph communities, with each one's size and fraud senders."""
    fraud_senders = get_fraud_senders(transactions).withColumn("sent_fraud", lit(True))
    members = materialize(
        modularity_communities(
            _to_undirected_edges(get_non_self_transfers(transactions))
        )
        .join(fraud_senders, "node", "left")
        .fillna({"sent_fraud": False})
    )
    community_stats = members.groupBy("group").agg(
        F.min("node").alias("community_id"),
        count("*").alias("community_size"),
        count_if("sent_fraud").alias("community_fraud_senders"),
    )
    return _join_group_stats(members, community_stats)


def _to_undirected_edges(transfers: DataFrame) -> DataFrame:
    return transfers.select("source", "target").toDF("a", "b")


def _join_group_stats(members: DataFrame, group_stats: DataFrame) -> DataFrame:
    joined = salted_join(members, group_stats, ["group"], spread_by=["node"])
    return joined.drop("group").withColumnRenamed("node", "account_id")
