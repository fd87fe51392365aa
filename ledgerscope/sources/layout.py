"""A copy of the ledger laid out for partition pruning and data skipping."""

from pyspark.sql import DataFrame

from ledgerscope.functions.risk import with_risk_tier
from ledgerscope.functions.steps import simulated_day

PARTITION_COLUMNS = ("is_fraud", "risk_tier")


def write_for_lookups(transactions: DataFrame, location: str) -> DataFrame:
    """Write and return a table optimized for lookups by fraud label, tier, type, step and sender.

    Partitions by fraud label and risk tier (six combinations). Each partition is sorted by type,
    day and sender, so readers can skip row groups and pages using Parquet min/max statistics.
    `id` is the last sort key, which lets a skewed sender span multiple files.
    """
    df = with_risk_tier(transactions)
    sort_keys = [*PARTITION_COLUMNS, "type", simulated_day(), "name_orig", "id"]
    (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .write.partitionBy(*PARTITION_COLUMNS)
        .parquet(location)
    )
    return df.sparkSession.read.schema(df.schema).parquet(location).select(df.columns)
