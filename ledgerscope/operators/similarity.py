"""Set similarity self-join that avoids an all-pairs comparison.

Candidate pairs of large sets come from MinHash LSH banding, which has a low false negative rate.
Small sets would collide under LSH on their frequent members alone, so they use prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006), which has no false negatives: with members sorted by ascending
frequency, the first three that two similar sets share fall within a short prefix of both. Every
candidate pair is then verified exactly.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from ledgerscope.operators.ordered import group_sum, row_number, with_window_columns
from ledgerscope.operators.skew import two_sided_salted_join, salted_join
from ledgerscope.sources.scratch import materialize

MAX_SMALL_SET_SIZE = 16
COMBINATION_LENGTH = 3
# For two large sets exactly at the threshold: the probability of matching in a given band, or in none.
BAND_MATCH_PROBABILITY = 0.15
FALSE_NEGATIVE_RATE = 0.005


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the pairs of sets whose Jaccard similarity is at least `threshold`.

    `memberships` has the columns `owner` and `member`. Returns `owner_a` < `owner_b`, `shared` and
    `similarity` for sets of at least `min_size` members. Sets never need to be collected in full.
    """
    if min_size * 2 * threshold / (1 + threshold) <= COMBINATION_LENGTH - 1:
        raise ValueError(
            "similar sets of the smallest size must share a whole combination"
        )
    members = materialize(
        _rank_members_by_frequency(memberships).filter(col("size") >= min_size)
    )
    candidates = materialize(_candidates(members, threshold))

    x_members = members.filter(col("popularity") > 1).select(
        col("owner").alias("x"), "member"
    )
    y_members = members.select(col("owner").alias("y"), "member")
    candidate_members = two_sided_salted_join(
        candidates, x_members, ["x"], left_id="y", right_id="member"
    )
    overlap = col("shared")
    union_size = col("x_size") + col("y_size") - col("shared")
    return (
        candidate_members.join(y_members, ["y", "member"], "left_semi")
        .groupBy("x", "y", "x_size", "y_size")
        .agg(count("*").alias("shared"))
        .filter(_meets_ratio(overlap, union_size, threshold))
        .select(
            least("x", "y").alias("owner_a"),
            greatest("x", "y").alias("owner_b"),
            overlap,
            (overlap / union_size).alias("similarity"),
        )
    )


def _rank_members_by_frequency(memberships: DataFrame) -> DataFrame:
    """Deduplicate memberships and add frequency (`popularity`), rank (`place`) and set `size`."""
    deduplicated = materialize(memberships.select("owner", "member").distinct())
    frequencies = deduplicated.groupBy("member").agg(count("*").alias("popularity"))
    # A hash-based fraction breaks frequency ties, so a very large set can be split into ranges.
    sort_key = col("popularity") + pmod(xxhash64("member"), lit(2**24)) / 2**24
    with_frequency = salted_join(
        deduplicated, frequencies, ["member"], spread_by=["owner"]
    )
    return with_window_columns(
        materialize(with_frequency.withColumn("rarity", sort_key)),
        ["owner"],
        ["rarity", "member"],
        place=row_number(),
        size=group_sum(lit(1)),
    ).drop("rarity")


def _candidates(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return set pairs (smaller `x`, larger `y`) that share a signature and pass the size filter."""
    bands = materialize(
        _minhash_band_signatures(
            members.filter(col("size") > MAX_SMALL_SET_SIZE), threshold
        )
    )
    x_signatures = _prefix_signatures(
        members, 2 * threshold / (1 + threshold), MAX_SMALL_SET_SIZE
    ).union(bands)
    y_signatures = _prefix_signatures(
        members, threshold, int(MAX_SMALL_SET_SIZE / threshold)
    ).union(bands)
    x_size, y_size = col("x_size"), col("y_size")
    return (
        two_sided_salted_join(
            materialize(x_signatures.toDF("x", "x_size", "signature")),
            materialize(y_signatures.toDF("y", "y_size", "signature")),
            ["signature"],
            left_id="x",
            right_id="y",
        )
        .filter((x_size < y_size) | ((x_size == y_size) & (col("x") < col("y"))))
        .filter(_meets_ratio(x_size, y_size, threshold))
        .drop("signature")
        .distinct()
    )


def _minhash_band_signatures(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one LSH signature per set and band by hashing the band's MinHash values."""
    similarity = min(float(threshold), 0.9)
    hashes_per_band = max(int(math.log(BAND_MATCH_PROBABILITY, similarity)), 1)
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE, 1 - similarity**hashes_per_band)
    )
    minhashes = [
        F.min(xxhash64("member_hash", "band", lit(n))) for n in range(hashes_per_band)
    ]
    return (
        members.withColumn("member_hash", xxhash64("member"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("owner", "size", "band")
        .agg(xxhash64(*minhashes).alias("signature"))
        .drop("band")
    )


def _prefix_signatures(
    members: DataFrame, min_overlap_ratio: Fraction, max_size: int
) -> DataFrame:
    """Hash the member combinations in each set's prefix, sized for `min_overlap_ratio`."""
    size = col("size")
    max_overlap = size - col("place") + COMBINATION_LENGTH
    prefixes = (
        members.filter((size <= max_size) & (col("popularity") > 1))
        .filter(_meets_ratio(max_overlap, size, min_overlap_ratio))
        .groupBy("owner", "size")
        .agg(sort_array(collect_list(xxhash64("member"))).alias("choices"))
    )
    return _hash_combinations(prefixes, COMBINATION_LENGTH)


def _hash_combinations(prefixes: DataFrame, length: int) -> DataFrame:
    """Return one row per combination of `length` elements of `choices`, hashed as `signature`."""
    combinations = prefixes.withColumn("signature", lit(0))
    for _ in range(length):
        combinations = combinations.select(
            "*", posexplode("choices").alias("index", "choice")
        ).select(
            "owner",
            "size",
            xxhash64("signature", "choice").alias("signature"),
            F.slice("choices", col("index") + 2, F.size("choices")).alias("choices"),
        )
    return combinations.drop("choices")


def _meets_ratio(part: Column, total: Column, min_ratio: Fraction) -> Column:
    return part * min_ratio.denominator >= total * min_ratio.numerator
