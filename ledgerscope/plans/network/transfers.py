"""Edges and seed nodes of the transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerscope.functions.risk import is_type


def get_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Return all transfers, with the sender as `source` and the recipient as `target`."""
    return transactions.filter(is_type("TRANSFER")).withColumnsRenamed(
        {"name_orig": "source", "name_dest": "target"}
    )


def get_non_self_transfers(transactions: DataFrame) -> DataFrame:
    """Return the transfer edges, excluding self-loops."""
    return get_transfer_edges(transactions).filter(col("source") != col("target"))


def get_fraud_senders(transactions: DataFrame) -> DataFrame:
    """Return the distinct senders of confirmed fraud of any transaction type, as `node`."""
    return (
        transactions.filter("is_fraud")
        .select(col("name_orig").alias("node"))
        .distinct()
    )
