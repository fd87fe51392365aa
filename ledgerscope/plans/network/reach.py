"""Fraud proximity, reachability and PageRank over the transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, stack, struct, when

from ledgerscope.functions.money import sum_amount
from ledgerscope.functions.risk import OUTFLOW_TYPES, is_type
from ledgerscope.operators.graph import pagerank
from ledgerscope.operators.skew import salted_join
from ledgerscope.operators.spreading import propagate_min_labels
from ledgerscope.plans.network.transfers import (
    get_fraud_senders,
    get_transfer_edges,
    get_non_self_transfers,
)


def fraud_proximity(transactions: DataFrame) -> DataFrame:
    """Compute each account's undirected hop distance to the nearest fraud sender.

    Ties go to the smallest sender name. `hops` and `nearest_source` are null if none is reachable.
    """
    both_directions = stack(lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    edges = get_transfer_edges(transactions).select(both_directions)
    seeds = get_fraud_senders(transactions).withColumn(
        "label", struct(lit(0).alias("hops"), col("node").alias("nearest_source"))
    )
    nearest_senders = propagate_min_labels(
        seeds,
        edges.distinct().withColumn("passage", lit(1)),
        offer=lambda label, hops: label.withField("hops", label["hops"] + hops),
        chain=lambda first, second: first + second,
    )
    accounts = edges.select(col("source").alias("node")).distinct()
    return accounts.join(nearest_senders, "node", "full").select(
        col("node").alias("account_id"), "label.hops", "label.nearest_source"
    )


def trace_fraud_funds(transactions: DataFrame) -> DataFrame:
    """Find the accounts stolen funds could have reached, when, and how much they cashed out since.

    A transfer is tainted if it is fraudulent or its sender had received a tainted one by that step.
    """
    transfers = get_transfer_edges(transactions)
    step = col("step")
    seeds = transfers.filter("is_fraud").select(
        col("target").alias("node"), step.alias("label")
    )
    non_fraud_edges = transfers.filter(~col("is_fraud")).select(
        "source",
        "target",
        struct(step.alias("arrives"), step.alias("leaves")).alias("passage"),
    )
    reached = propagate_min_labels(
        seeds,
        non_fraud_edges.distinct(),
        offer=lambda reached_step, path: when(
            reached_step <= path["leaves"], path["arrives"]
        ),
        chain=lambda first, second: when(
            first["arrives"] <= second["leaves"],
            first.withField("arrives", second["arrives"]),
        ),
    )

    outflows = transactions.filter(is_type(*OUTFLOW_TYPES))
    tainted_senders = reached.select(col("node").alias("name_orig"), "label")
    is_transfer = is_type("TRANSFER")
    account_id = when(is_transfer, col("name_dest")).otherwise(col("name_orig"))
    return (
        salted_join(outflows, tainted_senders, ["name_orig"], "left", spread_by=["id"])
        .filter((step >= col("label")) | (is_transfer & col("is_fraud")))
        .groupBy(account_id.alias("account_id"))
        .agg(
            F.min(when(is_transfer, step)).alias("reached_step"),
            count_if(is_transfer).alias("tainted_transfers"),
            sum_amount(where=~is_transfer).alias("cashed_out"),
        )
    )


def money_flow_rank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank weighted by transfer amount; accounts where funds converge rank highest."""
    weighted_edges = (
        get_non_self_transfers(transactions)
        .filter(col("amount") > 0)
        .groupBy("source", "target")
        .agg(F.sum("amount").alias("weight"))
    )
    return pagerank(weighted_edges, iterations, damping).toDF("account_id", "flow_rank")
