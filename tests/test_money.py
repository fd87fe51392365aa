import math
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerscope.functions.money import (
    from_cents,
    mean_amount,
    percent,
    to_cents,
    to_money,
)
from tests.builders import collect_tuples

# Each example runs a Spark job, so use few examples and batch many values into each.
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
counts = st.integers(0, 10**14)


def divide_half_up(numerator, denominator, scale):
    if denominator == 0:
        return None
    with localcontext(prec=80):
        return (Decimal(numerator) / denominator).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP
        )


@few_examples
@given(st.lists(st.tuples(counts, counts).map(sorted), min_size=50, max_size=200))
@example([[23, 160], [0, 0], [1, 3], [2, 3], [499_975, 10**10], [10**14, 10**14]])
def test_percent_avoids_double_rounding(spark, pairs):
    input_df = spark.createDataFrame(pairs, "part long, whole long")
    result_df = input_df.select(
        [percent(col("part"), col("whole"), scale) for scale in (2, 4)]
    )
    assert collect_tuples(result_df) == [
        (divide_half_up(100 * part, whole, 2), divide_half_up(100 * part, whole, 4))
        for part, whole in pairs
    ]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(1 - 10**18, 10**18 - 1), counts),
        min_size=50,
        max_size=200,
    )
)
@example([(19_999, 40_000), (1, 2), (-1, 2), (-1, 3), (10**18 - 1, 1), (5, 0)])
def test_mean_rounds_half_away_from_zero(spark, pairs):
    pairs = [(Decimal(cents).scaleb(-2), count) for cents, count in pairs]
    input_df = spark.createDataFrame(pairs, "total decimal(28,2), n long")
    result_df = input_df.select(mean_amount(col("total"), col("n")))
    assert collect_tuples(result_df) == [
        (divide_half_up(total, count, 2),) for total, count in pairs
    ]


@few_examples
@given(st.lists(st.floats(-9e15, 9e15), min_size=50, max_size=200))
@example([1.005, -1.005, 2.675, 0.004, 0.005, -0.0, 9999999999999998.0, 1e-320])
def test_doubles_round_from_shortest_decimal_representation(spark, values):
    money_col = to_money(col("value"))
    result_df = spark.createDataFrame(values, "double").select(
        money_col, from_cents(to_cents(money_col))
    )
    assert collect_tuples(result_df) == [
        (divide_half_up(repr(value), 1, 2),) * 2 for value in values
    ]


def test_money_out_of_range_is_null(spark):
    input_df = spark.createDataFrame([1e16, -1e16, math.inf, math.nan], "double")
    assert collect_tuples(input_df.select(to_money(col("value")))) == [(None,)] * 4
