"""Model features derived from a transaction's own fields, excluding both fraud flags.

Every feature is discretised into a few bins, so one aggregation reduces a ledger of any size to
counts for a bounded number of bin combinations. The models train on those counts.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit, when, width_bucket

from ledgerscope.functions.money import signed_log
from ledgerscope.functions.risk import is_drain
from ledgerscope.functions.steps import hour_of_day
from ledgerscope.schemas import BALANCE_COLUMNS, TRANSACTION_TYPES


class BinnedFeature(NamedTuple):
    """A feature's bin index, from 0 to `bins - 1` and never null, and its number of bins."""

    bin: Column
    bins: int


def transaction_features() -> dict[str, BinnedFeature]:
    """Return binned features for stored rows, or enriched records with arbitrary double amounts."""
    amount = col("amount").cast("double")
    orig_before, orig_after, dest_before, dest_after = (
        col(name).cast("double") for name in BALANCE_COLUMNS
    )

    def mismatches_amount(balance_delta: Column) -> Column:
        return F.abs(F.abs(balance_delta) - amount) > 0.005

    received = dest_after - dest_before
    type_index = array_position(lit(list(TRANSACTION_TYPES)), col("type"))
    return {
        "kind": BinnedFeature(type_index.cast("int"), len(TRANSACTION_TYPES) + 1),
        "time_of_day": BinnedFeature((hour_of_day() / 3).cast("int"), 8),
        "size": _equal_width_feature(signed_log(amount), 6, 15, 9),
        "share_of_balance": _equal_width_feature(
            when(orig_before > 0, amount / orig_before), 1 / 6, 1, 5
        ),
        "sender_balance": _equal_width_feature(signed_log(orig_before), 8, 18, 5),
        "recipient_balance": _equal_width_feature(signed_log(dest_before), 8, 18, 5),
        "drains_sender": _binary_feature(is_drain()),
        "recipient_was_empty": _binary_feature(dest_before == 0),
        "round_amount": _binary_feature(amount % 100 == 0),
        "does_not_add_up": _binary_feature(
            mismatches_amount(orig_before - orig_after)
            | (mismatches_amount(received) & (received != 0))
        ),
    }


def _equal_width_feature(
    value: Column, low: float, high: float, num_buckets: int
) -> BinnedFeature:
    """Build equal-width bins from `low` to `high`, plus null, underflow and overflow bins."""
    bucket = width_bucket(value, lit(low), lit(high), num_buckets)
    return BinnedFeature(coalesce(bucket + 1, lit(0)).cast("int"), num_buckets + 3)


def _binary_feature(condition: Column) -> BinnedFeature:
    return BinnedFeature(when(condition, 1).otherwise(0), 2)
