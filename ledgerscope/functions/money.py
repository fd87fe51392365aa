"""Exact arithmetic on monetary amounts and counts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    log1p,
    nanvl,
    rint,
    signum,
    when,
)
from pyspark.sql.types import DecimalType

from ledgerscope.schemas import MONEY, VOLUME

_INTEGER_DECIMAL = DecimalType(19, 0)
# Decimals with up to 15 significant digits round-trip through a double without loss.
_EXACT_CENTS_LIMIT = 1e13


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise order it above every number."""
    return nanvl(value, lit(None).cast("double"))


def to_money(value: Column) -> Column:
    """Round a double's shortest decimal representation to cents, half away from zero.

    For example, 1.005 rounds to 1.01. Returns null on overflow.
    """
    # Fast path: values that are already whole cents skip the cast's slow string conversion.
    cents = rint(value * 100)
    is_whole_cents = (cents / 100 == value) & (F.abs(value) < _EXACT_CENTS_LIMIT)
    exact_amount = cents.cast("long").cast("decimal(15,0)") * lit(Decimal("0.01"))
    return when(is_whole_cents, exact_amount).otherwise(value.try_cast(MONEY))


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return _shift_decimal_point(cents, 2).cast(MONEY)


def sum_amount(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Sum the amounts of rows matching `where`, returning 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else when(where, amount)
    return coalesce(F.sum(filtered_amount), lit(0)).cast(VOLUME)


def percent(count: Column, total: Column, scale: int) -> Column:
    """Return `count` as a percentage of `total`, rounded half up, or null if `total` is 0."""
    ratio = _rounded_ratio(count.cast(_INTEGER_DECIMAL) * 100, total, scale)
    return ratio.cast(DecimalType(3 + scale, scale))


def mean_amount(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to cents, half away from zero, or null if `count` is 0."""
    return _rounded_ratio(total, count, 2).cast(MONEY)


def signed_log(value: Column) -> Column:
    """Apply a monotonic log transform that also handles zero and negative values."""
    number = value.cast("double")
    return signum(number) * log1p(F.abs(number))


def _rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round to `scale` decimal places without double rounding.

    Decimal `/` and `avg` first round to a slightly larger scale, which can make a value just below
    the midpoint round up. Integer division avoids that intermediate rounding.
    """
    bias = when(numerator < 0, -denominator).otherwise(denominator)
    unscaled = call_function("div", numerator * (2 * 10**scale) + bias, denominator * 2)
    return when(denominator != 0, _shift_decimal_point(unscaled, scale))


def _shift_decimal_point(unscaled: Column, scale: int) -> Column:
    return unscaled.cast(_INTEGER_DECIMAL) * lit(Decimal(1).scaleb(-scale))
