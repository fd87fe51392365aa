"""Time expressions derived from the ledger's `step` column, where one step is one hour."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod

STEPS_PER_DAY = 24
DAYS_PER_WEEK = 7


def simulated_day() -> Column:
    """Return the 1-based day of `step`. Division truncates toward zero; step 24 starts day 2."""
    return expr(f"step div {STEPS_PER_DAY} + 1").cast("int").alias("simulated_day")


def hour_of_day() -> Column:
    """Return the hour of `step`, from 0 to 23 even for negative steps."""
    return pmod("step", lit(STEPS_PER_DAY)).alias("hour_of_day")


def step_as_long() -> Column:
    """Cast `step` to long so that adding an interval cannot overflow."""
    return col("step").cast("long")
