"""Detect round-trip transfers, whose funds can return to the sender."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sort_array,
    stack,
    struct,
)

from ledgerscope.functions.steps import STEPS_PER_DAY, step_as_long
from ledgerscope.operators.graph import find_three_cycles
from ledgerscope.operators.skew import HotKeys, salted_join
from ledgerscope.plans.network.transfers import get_non_self_transfers
from ledgerscope.sources.scratch import materialize

_DEPARTURE_KEYS = ["source", "target", "step"]


def round_trip_transfers(
    transactions: DataFrame, max_steps: int = 3 * STEPS_PER_DAY
) -> DataFrame:
    """Find transfers that start a round trip to their sender, directly or via one intermediary.

    Trips are counted without being enumerated. Each account pair is aggregated into a timeline of
    hourly counts, cycles are found among the pairs, and the counts along a cycle are multiplied.
    """
    transfers = get_non_self_transfers(transactions).select("id", *_DEPARTURE_KEYS)
    timelines = materialize(
        transfers.groupBy(*_DEPARTURE_KEYS)
        .agg(count("*").alias("rows"))
        .groupBy("source", "target")
        .agg(sort_array(collect_list(struct("step", "rows"))).alias("hours"))
    )
    trip_counts = (
        _count_direct_trips(timelines, max_steps)
        .unionByName(
            _count_indirect_trips(timelines, max_steps), allowMissingColumns=True
        )
        .filter(col("returns_at").isNotNull())
        .fillna(0, ["direct", "indirect"])
        .groupBy(*_DEPARTURE_KEYS)
        .agg(
            F.sum("direct").alias("direct_trips"),
            F.sum("indirect").alias("indirect_trips"),
            F.min("returns_at").alias("first_return_step"),
        )
    )
    return salted_join(
        transfers, materialize(trip_counts), _DEPARTURE_KEYS, spread_by=["id"]
    ).select(
        "id",
        col("source").alias("name_orig"),
        "step",
        "direct_trips",
        "indirect_trips",
        "first_return_step",
    )


def _count_direct_trips(timelines: DataFrame, max_steps: int) -> DataFrame:
    routes = timelines.join(
        timelines.toDF("target", "source", "back"), ["source", "target"]
    )
    return_leg = col("back")
    return _explode_departures(routes, ["back"], max_steps).select(
        *_DEPARTURE_KEYS,
        _sum_row_counts(return_leg).alias("direct"),
        _first_step(return_leg).alias("returns_at"),
    )


def _count_indirect_trips(timelines: DataFrame, max_steps: int) -> DataFrame:
    cycles = materialize(find_three_cycles(timelines))
    node_columns = ["first", "second", "third"]
    rotations = [node_columns[i:] + node_columns[:i] for i in range(3)]
    with_timelines, stack_columns = cycles, []
    for start, end, opposite in rotations:
        leg = timelines.toDF(start, end, f"from_{start}")
        hot_keys = HotKeys(cycles, [start, end])
        with_timelines = salted_join(
            with_timelines, leg, [start, end], spread_by=[opposite], hot=hot_keys
        )
        stack_columns += [
            start,
            end,
            f"from_{start}",
            f"from_{end}",
            f"from_{opposite}",
        ]
    routes = with_timelines.select(
        stack(lit(3), *stack_columns).alias(
            "source", "target", "hours", "onward", "back"
        )
    )

    def filter_return_leg(min_step: Column) -> Column:
        return F.filter("back", lambda hour: hour["step"] >= min_step)

    trip_count = aggregate(
        "onward",
        lit(0).cast("long"),
        lambda acc, hour: acc
        + hour["rows"] * _sum_row_counts(filter_return_leg(hour["step"])),
    )
    returns_at = _first_step(filter_return_leg(_first_step(col("onward"))))
    return _explode_departures(routes, ["onward", "back"], max_steps).select(
        *_DEPARTURE_KEYS, trip_count.alias("indirect"), returns_at.alias("returns_at")
    )


def _explode_departures(
    routes: DataFrame, leg_columns: list[str], max_steps: int
) -> DataFrame:
    """Explode each route's first leg by hour and filter later legs to the `max_steps` window."""

    def is_within_window(hour: Column) -> Column:
        return hour["step"].between(col("step"), step_as_long() + max_steps)

    return routes.select(
        "source", "target", explode(col("hours.step")).alias("step"), *leg_columns
    ).withColumns({leg: F.filter(leg, is_within_window) for leg in leg_columns})


def _sum_row_counts(timeline: Column) -> Column:
    return aggregate(
        timeline, lit(0).cast("long"), lambda acc, hour: acc + hour["rows"]
    )


def _first_step(timeline: Column) -> Column:
    return get(timeline, 0)["step"]
