"""Test that skew-safe operators match native Spark and distribute hot keys across partitions."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerscope.operators import ordered
from ledgerscope.operators.percentiles import percentiles, percentiles_of_large_groups
from ledgerscope.operators.skew import (
    HotKeys,
    two_sided_salted_join,
    prefilter,
    repeated_join,
    salted_join,
)
from ledgerscope.sources.scratch import materialize
from tests.builders import collect_tuples
from tests.comparison import assert_same_rows

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def rows(spark):
    """Half of the rows have key 0; positions are unique, sparse and partly negative."""
    row_id = col("id")
    return materialize(
        spark.range(ROW_COUNT).select(
            row_id,
            when(row_id % 2 == 0, 0).otherwise(row_id % 997).alias("key"),
            xxhash64(row_id).alias("position"),
            (row_id * 7919 % 1013 - 500).alias("value"),
            when(row_id % 1500 < 2, row_id).alias("rare"),
        )
    )


@pytest.fixture
def many_tasks(configure, no_broadcast):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def get_max_task_share(df):
    partition_counts_df = df.groupBy(spark_partition_id()).count()
    return partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0]


def test_only_frequent_keys_are_hot(rows):
    assert collect_tuples(
        rows.filter(HotKeys(rows, ["key"]).contains()).select("key").distinct()
    ) == [(0,)]
    assert not HotKeys(rows, ["id"])


def test_many_hot_keys_are_all_split(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2000"})
    df = spark.range(1200 * 2000).select((col("id") % 1200).alias("key"))
    hot_keys = HotKeys(df, ["key"])
    assert df.filter(~hot_keys.contains() | (hot_keys.pieces() < 2)).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(rows, no_broadcast, how):
    lookup_df = rows.filter("id < 600").select(
        (col("id") % 300).cast("int").alias("key"), col("id").alias("match")
    )
    joined_df = salted_join(rows, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(joined_df.collect(), rows.join(lookup_df, "key", how).collect())


def test_joins_distribute_hot_key_across_partitions(rows, many_tasks):
    totals_df = rows.groupBy("key").agg(F.sum("id").alias("total")).filter("total >= 0")
    assert get_max_task_share(rows.join(totals_df, "key")) > 0.5
    assert (
        get_max_task_share(salted_join(rows, totals_df, ["key"], spread_by=["id"]))
        < 0.2
    )
    with repeated_join(rows, ["key"], spread_by=["id"]) as join:
        assert get_max_task_share(join(totals_df)) < 0.2
        assert_same_rows(
            join(totals_df).collect(), rows.join(totals_df, "key").collect()
        )


def test_two_sided_salted_join_distributes_hot_keys_on_both_sides(rows, many_tasks):
    left_df = rows.select("key", "id")
    right_df = rows.select((1 - col("key")).alias("key"), col("id").alias("other_id"))
    joined_df = two_sided_salted_join(
        left_df, right_df, ["key"], left_id="id", right_id="other_id"
    )
    checksum_aggs = [count("*"), bit_xor(xxhash64("key", "id", "other_id"))]
    assert (
        joined_df.agg(*checksum_aggs).first()
        == left_df.join(right_df, "key").agg(*checksum_aggs).first()
    )
    assert get_max_task_share(joined_df) < 0.2


def test_prefilter_applies_only_when_keys_are_broadcastable(rows, configure):
    keys_df = rows.filter("id = 1").select("key")
    assert prefilter(rows, keys_df).count() == rows.filter("key = 1").count()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert prefilter(rows, keys_df) is rows


@pytest.mark.parametrize(
    "keys", [["key"], ["value"], []], ids=["hot", "even", "whole-table"]
)
def test_window_columns_match_native_window(rows, no_broadcast, keys):
    value, rare = col("value"), col("rare")
    window = Window.partitionBy(*keys).orderBy("position")
    measures = {
        "number": (ordered.row_number(), row_number().over(window)),
        "running": (ordered.running_sum(value), F.sum(value).over(window)),
        "total": (
            ordered.group_sum(value),
            F.sum(value).over(Window.partitionBy(*keys)),
        ),
        "highest": (
            ordered.max_before(rare),
            F.max(rare).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        "filled": (
            ordered.last_non_null(rare),
            last(rare, ignorenulls=True).over(window),
        ),
        "before": (ordered.lag(rare), lag(rare).over(window)),
        "after": (ordered.lead(value), lead(value).over(window)),
    }
    actual_df = ordered.with_window_columns(
        rows, keys, ["position"], **{name: pair[0] for name, pair in measures.items()}
    )
    expected_df = rows.withColumns({name: pair[1] for name, pair in measures.items()})
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_distribute_large_group_across_partitions(
    rows, many_tasks, keys
):
    numbered_df = ordered.with_window_columns(
        rows, keys, ["position"], number=ordered.row_number()
    )
    assert get_max_task_share(numbered_df.filter("number > 0")) < 0.1


def test_rows_are_numbered_without_gaps(rows):
    numbered_df = ordered.number_rows(
        rows, "position", "number", after=2**40
    ).orderBy("position")
    assert [row.number for row in numbered_df.collect()] == list(
        range(2**40 + 1, 2**40 + ROW_COUNT + 1)
    )


def test_both_percentile_methods_match_nearest_rank(rows, no_broadcast):
    percentile_levels = {"lowest": 0, "median": 50, "tail": 99, "highest": 100}
    groups = {}
    for key, value in collect_tuples(rows.orderBy("value"), "key", "value"):
        groups.setdefault(key, []).append(value)
    expected = [
        (
            key,
            len(v),
            *[
                v[max(math.ceil(p * len(v) / 100), 1) - 1]
                for p in percentile_levels.values()
            ],
        )
        for key, v in groups.items()
    ]
    assert_same_rows(
        percentiles(rows, ["key"], "value", percentile_levels).collect(), expected
    )
    binned_df = percentiles_of_large_groups(
        rows, ["key"], "value", percentile_levels, "id"
    )
    assert_same_rows(binned_df.collect(), expected)
