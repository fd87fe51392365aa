"""A seasonal forecast of hourly traffic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
)

from ledgerscope.functions.risk import is_type
from ledgerscope.functions.steps import (
    DAYS_PER_WEEK,
    STEPS_PER_DAY,
    hour_of_day,
    simulated_day,
)
from ledgerscope.schemas import TRANSACTION_TYPES

_STEPS_PER_WEEK = DAYS_PER_WEEK * STEPS_PER_DAY
# Pseudo-count that shrinks each type's hourly profile towards the profile across all types.
_SHAPE_PRIOR_ROWS = 50


def forecast_traffic(
    transactions: DataFrame, first_step: int, horizon: int
) -> DataFrame:
    """Return forecast and actual counts per type for `horizon` hours, fitted on earlier hours.

    The forecast is the type's level over the last week, multiplied by hour-of-day and day-of-week
    seasonal factors. Days with no rows are treated as outages (missing data), not as zero traffic.
    After the first aggregation, all processing runs on one row per hour and type.
    """
    step = col("step")
    actual = col("actual_count")
    end_step = first_step + horizon
    hourly_counts = (
        transactions.filter(
            is_type(*TRANSACTION_TYPES) & (step >= 1) & (step < end_step)
        )
        .groupBy("step", "type")
        .agg(count("*").alias("actual_count"))
    )
    time_spine = transactions.sparkSession.range(1, end_step).select(
        col("id").cast("int").alias("step"),
        explode(lit(list(TRANSACTION_TYPES))).alias("type"),
    )
    is_train = step < first_step
    observed = col("seen")

    def sum_over(value: Column, *partition_cols: str) -> Column:
        return F.sum(value).over(Window.partitionBy(*partition_cols))

    def avg_over(*partition_cols: str) -> Column:
        return avg(observed).over(Window.partitionBy(*partition_cols))

    def seasonality(period_col: str) -> Column:
        return coalesce(try_divide(avg_over(period_col), avg_over()), lit(1.0))

    expected = when(observed.isNotNull(), col("expected"))
    type_hour_factor = (sum_over(observed, "type", "hour") + _SHAPE_PRIOR_ROWS) / (
        sum_over(expected, "type", "hour") + _SHAPE_PRIOR_ROWS
    )
    is_recent = step >= first_step - _STEPS_PER_WEEK
    recent_level = try_divide(
        sum_over(when(is_recent, observed), "type"),
        sum_over(when(is_recent, expected), "type"),
    )
    return (
        time_spine.join(hourly_counts, ["step", "type"], "left")
        .fillna({"actual_count": 0})
        .withColumns({"day": simulated_day(), "hour": hour_of_day()})
        .withColumn("weekday", col("day") % DAYS_PER_WEEK)
        .withColumn(
            "seen",
            when(is_train & (sum_over(when(is_train, actual), "day") > 0), actual),
        )
        .withColumn(
            "expected", avg_over("type") * seasonality("hour") * seasonality("weekday")
        )
        .withColumn("expected", col("expected") * coalesce(type_hour_factor, lit(1.0)))
        .withColumn(
            "forecast_count", col("expected") * coalesce(recent_level, lit(1.0))
        )
        .filter(~is_train)
        .select("step", "type", "actual_count", "forecast_count")
        .fillna({"forecast_count": 0.0})
    )
