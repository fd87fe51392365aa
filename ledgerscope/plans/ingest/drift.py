"""Detect data drift between deliveries and the ledger that risk tiers and models are based on."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    when,
    zip_with,
)

from ledgerscope.functions.money import nan_to_null
from ledgerscope.operators.percentiles import percentiles_of_large_groups
from ledgerscope.plans.ingest.records import rename_to_ledger
from ledgerscope.schemas import BALANCE_COLUMNS, TRANSACTION_TYPES

MONEY_FEATURES = ("amount", *BALANCE_COLUMNS)
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_SHARE = 0.0001

_DECILES = {f"cut_{k}": 10 * k for k in range(1, 10)}
# Bin 0 is for nulls and unknown types.
_BINS = range(len(_DECILES) + 2)

BinEdges = Mapping[str, Sequence[float]]


def compute_stability_indexes(feed: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each delivery's types, amounts and balances.

    Monetary features are binned at the ledger's exact deciles, treating NaN as null. Invalid
    records are included. PSI is 0 for identical distributions and null if the ledger is empty;
    0.1 is a common warning threshold. Only histograms are shuffled.
    """
    bin_edges = _compute_deciles(transactions)
    expected = _build_histograms(transactions, bin_edges).select(
        "feature", col("shares").alias("expected")
    )
    psi_terms = zip_with("shares", "expected", lambda p, q: (p - q) * log(p / q))
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return (
        _build_histograms(rename_to_ledger(feed), bin_edges, "batch_id")
        # Safe to broadcast: one row per feature, regardless of ledger size.
        .join(broadcast(expected), "feature", "left").select(
            "batch_id", "feature", "records", psi.alias("stability_index")
        )
    )


def _compute_deciles(transactions: DataFrame) -> BinEdges:
    """Return the nine decile boundaries of each monetary feature that has non-null values."""
    values = transactions.unpivot("id", MONEY_FEATURES, "feature", "value").dropna(
        subset="value"
    )
    deciles = percentiles_of_large_groups(
        values, ["feature"], "value", _DECILES, row_id="id"
    )
    return dict(
        deciles.select("feature", array(*_DECILES).cast("array<double>")).collect()
    )


def _build_histograms(
    df: DataFrame, bin_edges: BinEdges, *group_keys: str
) -> DataFrame:
    """Compute the row count (`records`) and bin proportions (`shares`) per group and feature."""
    type_index = array_position(lit(list(TRANSACTION_TYPES)), col("type")).cast("int")
    bins = {"type": coalesce(type_index, lit(0))}
    bins |= {name: _money_bin(name, bin_edges.get(name, ())) for name in MONEY_FEATURES}
    total = count("*")
    shares = [
        greatest(count_if(col("bin") == n) / total, lit(MIN_SHARE)) for n in _BINS
    ]
    return (
        df.withColumns(bins)
        .unpivot(list(group_keys), list(bins), "feature", "bin")
        .groupBy(*group_keys, "feature")
        .agg(total.alias("records"), array(*shares).alias("shares"))
    )


def _money_bin(col_name: str, edges: Sequence[float]) -> Column:
    value = nan_to_null(col(col_name).cast("double"))
    return when(value.isNull(), 0).otherwise(
        1 + sum((value > edge).cast("int") for edge in edges)
    )
