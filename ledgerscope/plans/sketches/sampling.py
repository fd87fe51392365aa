"""Stratified sampling of unflagged transactions for manual review, with sampling weights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from ledgerscope.functions.risk import RISK_GRADES, with_risk_tier


def sample_for_review(
    transactions: DataFrame, rows_per_tier: int = 500, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `rows_per_tier` unflagged rows from each risk tier.

    Selects the rows with the lowest id hashes, so a given seed yields the same sample regardless of
    row order. `weight` is the number of unflagged rows in the tier that each sampled row represents.
    """
    tier = col("risk_tier")
    tier_rows = col("tier_rows")
    df = with_risk_tier(transactions).filter(~col("is_flagged_fraud"))
    counts = df.agg(
        *[count_if(tier == grade).alias(grade) for grade in RISK_GRADES]
    ).first()
    tier_count = coalesce(
        *[when(tier == grade, counts[grade]) for grade in RISK_GRADES]
    )
    # Each task shuffles only its top k, for k up to spark.sql.optimizer.windowGroupLimitThreshold.
    id_hash = xxhash64(lit(seed), "id")
    rank = row_number().over(Window.partitionBy(tier).orderBy(id_hash, "id"))
    return (
        df.select("id", "amount", tier, tier_count.cast("long").alias("tier_rows"))
        .withColumn("place", rank)
        .filter(col("place") <= rows_per_tier)
        .withColumn("weight", tier_rows / least(tier_rows, lit(rows_per_tier)))
        .drop("place")
    )
