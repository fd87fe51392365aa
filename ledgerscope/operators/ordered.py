"""Skew-tolerant window functions over groups of any size.

A Spark window sorts each group in one task. Here a hot key's group, or the whole table if there is
no key, is range-partitioned into ordered slices instead. The window runs within each slice, a
second window runs over one summary row per slice, and the results are combined. Other groups are
not split and cost no more than a plain window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ledgerscope.operators.skew import HotKeys, sample_for_bucketing

_RANGE_COL = "_range"
_SLICE_COL = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be computed per slice.

    Attributes:
        within: Computes the value within the row's slice, given that slice's window.
        summary: Aggregates a whole slice, given each row's sort key.
        across: Computes the other slices' contribution from their summaries and a window over them.
        combine: Merges `within` and `across` (which is null if no other slice contributes).
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group, as a long."""
    return running_sum(lit(1))


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        summary=lambda sort_key: F.sum(value),
        across=lambda sums, window: F.sum(sums).over(_cumulative_window(window, -1)),
        combine=lambda local, preceding: local + coalesce(preceding, lit(0)),
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum of a value over the entire group."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        summary=lambda sort_key: F.sum(value),
        across=lambda sums, window: F.sum(sums).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        combine=lambda local, total: coalesce(total, local),
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum value over the preceding rows, or null for the first row."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(_cumulative_window(window, -1)),
        summary=lambda sort_key: F.max(value),
        across=lambda maxima, window: F.max(maxima).over(
            _cumulative_window(window, -1)
        ),
        combine=greatest,
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda last_values, window: last(last_values, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        combine=coalesce,
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value, or null for the first row."""
    return _offset_function(value, F.lag, max_by)


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, or null for the last row."""
    return _offset_function(value, F.lead, min_by)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    cut_on: str | None = None,
    hot: HotKeys | None = None,
    row_count: int | None = None,
    **window_fns: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by `keys` and sorted ascending by `order`.

    Key and order columns must not be null, and `order` must be unique within a group. Hot groups
    are range-partitioned on `cut_on`, a high-cardinality numeric order column (by default the
    first); order columns before it must have low cardinality. `rows` is evaluated more than once,
    so it must be deterministic and should be cheap to compute or materialized. Pass `hot` and
    `row_count` if they are already known.
    """
    keys, order = list(keys), list(order)
    if keys and hot is None:
        hot = HotKeys(rows, keys)
    if keys and not hot:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {
                name: f.combine(f.within(window), lit(None))
                for name, f in window_fns.items()
            }
        )

    cut_on = cut_on or order[0]
    should_slice = hot.contains() if keys else lit(True)
    slice_id = when(should_slice, struct(*order[: order.index(cut_on)], _RANGE_COL))
    sliced = _with_range_id(rows, cut_on, row_count).withColumn(_SLICE_COL, slice_id)

    across_spec = Window.partitionBy(*keys).orderBy(_SLICE_COL)
    cross_slice_values = (
        sliced.filter(should_slice)
        .groupBy(*keys, _SLICE_COL)
        .agg(*[f.summary(struct(*order)).alias(name) for name, f in window_fns.items()])
        .select(
            *keys,
            _SLICE_COL,
            *[
                f.across(col(n), across_spec).alias(f"_across_{n}")
                for n, f in window_fns.items()
            ],
        )
    )
    within_spec = Window.partitionBy(*keys, _SLICE_COL).orderBy(*order)
    return (
        sliced.withColumns(
            {f"_within_{n}": f.within(within_spec) for n, f in window_fns.items()}
        )
        .join(cross_slice_values, [*keys, _SLICE_COL], "left")
        .select(
            *[name for name in rows.columns if name not in window_fns],
            *[
                f.combine(col(f"_within_{name}"), col(f"_across_{name}")).alias(name)
                for name, f in window_fns.items()
            ],
        )
    )


def number_rows(
    rows: DataFrame, order: str, name: str, after: int = 0, row_count: int | None = None
) -> DataFrame:
    """Number all rows consecutively from `after + 1`, ordered by a unique numeric column."""
    numbered = with_window_columns(
        rows, [], [order], row_count=row_count, **{name: row_number()}
    )
    return numbered.withColumn(name, col(name) + after)


def _with_range_id(rows: DataFrame, column: str, row_count: int | None) -> DataFrame:
    """Add a range ID by bucketing `column` into quantiles with roughly equal row counts."""
    n_bins, sample = sample_for_bucketing(
        rows.select(col(column).cast("double")), total=row_count
    )
    bounds = []
    if n_bins > 1:
        bounds = sample.approxQuantile(
            column, [i / n_bins for i in range(1, n_bins)], 0.1 / n_bins
        )
    splits = [-math.inf, *sorted(set(bounds) or {0.0}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=column, outputCol=_RANGE_COL
    ).transform(rows)
    return bucketed.withColumn(_RANGE_COL, col(_RANGE_COL).cast("int"))


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _offset_function(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish an adjacent null value from no adjacent row in this slice.
    wrapped = struct(value.alias("value"))
    return SlicedWindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda boundary_values, window: offset_fn(boundary_values).over(window),
        combine=lambda local, adjacent: coalesce(local, adjacent)["value"],
    )
