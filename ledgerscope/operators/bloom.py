"""A distributed Bloom filter, stored as a DataFrame so it can scale beyond one machine.

Each value sets a few bits in a single 64-bit word, so building the filter is an aggregation and
probing it is one join. It uses four bytes per value, with a false positive rate of about 0.05%.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ledgerscope.operators.skew import salted_join

VALUES_PER_WORD = 2
BITS_PER_VALUE = 7
MIN_WORDS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A filter of `word_count` words that stores only the non-zero `words` (`word_no`, `bits`)."""

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, df: DataFrame, column: str) -> Self:
        """Build a filter from the non-null values of a string column."""
        values = df.select(column).dropna()
        distinct_count = values.agg(approx_count_distinct(column)).first()[0]
        word_count = max(math.ceil(distinct_count / VALUES_PER_WORD), MIN_WORDS)
        words = values.groupBy(_word_index(column, word_count).alias("word_no")).agg(
            bit_or(_bit_mask(column)).alias("bits")
        )
        return cls(words, word_count)

    def probe(
        self, df: DataFrame, column: str, output_col: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Add the membership flag `output_col`: true for every inserted value, false for null."""
        indexed = df.withColumn("word_no", _word_index(column, self.word_count))
        all_bits_set = (
            col("bits").bitwiseAND(_bit_mask(column)).eqNullSafe(_bit_mask(column))
        )
        return salted_join(
            indexed, self.words, ["word_no"], "left", spread_by=spread_by
        ).select(
            *df.columns, (col(column).isNotNull() & all_bits_set).alias(output_col)
        )


def _word_index(column: str, word_count: int) -> Column:
    return pmod(xxhash64(column), lit(word_count))


def _bit_mask(column: str) -> Column:
    """Return the value's 64-bit mask, using six bits of a second hash for each bit position."""
    second_hash = xxhash64(xxhash64(column))
    one = lit(1).cast("long")
    positions = [
        shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_VALUE)
    ]
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
