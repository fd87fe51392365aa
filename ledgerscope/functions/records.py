"""Validation rules for incoming records and storage constraints for the ledger table."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnan, length, lit, when

from ledgerscope.schemas import (
    MAX_LENGTHS,
    MONEY_COLUMNS,
    REQUIRED_COLUMNS,
    TRANSACTION_TYPES,
)

# The smallest magnitude that overflows a decimal(18,2) column.
MONEY_LIMIT = 10**16

REJECT_REASONS = ("invalid_amount", "invalid_type", "missing_account")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, lit(False))


def has_positive_amount() -> Column:
    """Check that `amount` is greater than 0 and is neither null nor NaN."""
    amount = F.col("amount")
    return amount.isNotNull() & (amount > 0) & ~isnan(amount)


def has_known_type() -> Column:
    """Check that `type` is one of the five transaction types (case-sensitive, no trimming)."""
    return F.col("type").isNotNull() & F.col("type").isin(*TRANSACTION_TYPES)


def has_both_accounts() -> Column:
    """Check that the sender and recipient accounts are both non-null."""
    return F.col("nameorig").isNotNull() & F.col("namedest").isNotNull()


def is_valid() -> Column:
    """Check that a raw record passes all three validation rules. Supports predicate pushdown."""
    return has_positive_amount() & has_known_type() & has_both_accounts()


def reject_reason() -> Column:
    """Return the first validation rule that a raw record fails, or null if it is valid."""
    rules = (has_positive_amount(), has_known_type(), has_both_accounts())
    return coalesce(
        *[
            when(~passed, reason)
            for passed, reason in zip(rules, REJECT_REASONS, strict=True)
        ]
    )


def to_flag(value: Column, default: bool = True) -> Column:
    """Convert a numeric flag to a boolean: 0 is false, nonzero is true and null is `default`."""
    return coalesce(value != 0, lit(default))


def is_storable(columns: Mapping[str, Column]) -> Column:
    """Check that `columns`, keyed by ledger column name, satisfy the storage constraints."""
    return ~any_of(_storage_violation_conditions(columns).values())


def storage_violation(columns: Mapping[str, Column]) -> Column:
    """Return the first constraint violated by `columns` (keyed by ledger column name), or null."""
    return coalesce(
        *[
            when(violated, name)
            for name, violated in _storage_violation_conditions(columns).items()
        ]
    )


def _storage_violation_conditions(columns: Mapping[str, Column]) -> dict[str, Column]:
    required = [col for name, col in columns.items() if name in REQUIRED_COLUMNS]
    limits = [
        (col, MAX_LENGTHS[name]) for name, col in columns.items() if name in MAX_LENGTHS
    ]
    magnitudes = [F.abs(col) for name, col in columns.items() if name in MONEY_COLUMNS]
    return {
        "null_required": any_of(col.isNull() for col in required),
        "too_long": any_of(length(col) > max_length for col, max_length in limits),
        "overflow": (
            greatest(lit(0), *magnitudes) >= MONEY_LIMIT if magnitudes else lit(False)
        ),
    }
