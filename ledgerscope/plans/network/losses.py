"""Attribute stolen funds to their final destinations, exact to the cent.

Tracing uses first-in, first-out (FIFO) allocation. An account's incoming transfers form a queue
ordered by step and id. Payments are funded from the front of that queue, then from the account's
own funds once the queue is empty. Each cent follows a single path, which keeps the number of traced
intervals small, whereas pro rata allocation would fan out across the whole network.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ledgerscope.functions.money import sum_amount
from ledgerscope.functions.risk import is_type
from ledgerscope.operators.ordered import (
    lead,
    last_non_null,
    max_before,
    running_sum,
    with_window_columns,
)
from ledgerscope.operators.skew import HotKeys, repeated_join, salted_join
from ledgerscope.plans.patterns.balances import to_account_entries
from ledgerscope.schemas import VOLUME
from ledgerscope.sources.scratch import materialize, materialize_measuring, release

SINGLE_HOPS = 10

_ALLOCATIONS_PER_BIN = 16
_PASSED_ON = "PASSED_ON"
_THEFT_COLUMNS = ("fraud_id", "victim_account")
# Columns that locate an interval of funds after a number of hops.
_LEG_COLUMNS = ("outcome", "account_id", "out_id", "out_start", "amount", "hops")


def attribute_fraud_losses(transactions: DataFrame) -> DataFrame:
    """Attribute each theft's amount to its final destinations.

    A theft is a fraudulent transfer, excluding any part funded by another fraudulent transfer.
    Returns one row per theft (`fraud_id`, `victim_account`) and destination: `account_id`
    CASHED_OUT or SPENT the `amount` in `final_txn_id`, or still HELD it. `hops` is the minimum
    number of transfers to that destination. A theft's amounts sum to the total stolen.
    """
    fifo_intervals = materialize(_build_fifo_intervals(transactions))
    allocations = materialize(_allocate_receipts_to_payments(fifo_intervals))
    terminal_legs = list(
        _trace_intervals(
            _find_theft_intervals(fifo_intervals, allocations), allocations
        )
    )
    release(fifo_intervals, allocations)
    return (
        reduce(DataFrame.unionByName, terminal_legs)
        .groupBy(
            *_THEFT_COLUMNS,
            "outcome",
            "account_id",
            col("out_id").alias("final_txn_id"),
        )
        .agg(F.min("hops").alias("hops"), sum_amount().alias("amount"))
    )


def _trace_intervals(pieces: DataFrame, allocations: DataFrame) -> Iterator[DataFrame]:
    """Trace intervals through the allocations, yielding those that terminate in each iteration.

    Most intervals terminate within a few hops. The rest use path doubling: the allocations are
    composed with themselves, so each further iteration covers twice as many hops as the last.
    """
    # Bin receipts with many allocations so that an interval only joins to nearby allocations.
    bin_width = (
        F.max(col("in_start") + col("amount")) * _ALLOCATIONS_PER_BIN / count("*")
    )
    bin_widths = materialize(
        allocations.groupBy("in_id")
        .agg(
            when(count("*") > _ALLOCATIONS_PER_BIN, bin_width)
            .cast("double")
            .alias("width")
        )
        .dropna()
    )
    paths = allocations.withColumn("hops", lit(1)).select(
        "in_id", "in_start", *_LEG_COLUMNS
    )
    for iterations in chain([SINGLE_HOPS], repeat(1)):
        binned = _explode_into_bins(paths, bin_widths).select(
            "in_id", "bin", struct("*").alias("path")
        )
        with repeated_join(binned, ["in_id", "bin"], spread_by=["path"]) as join_paths:
            for _ in range(iterations):
                legs, active_count = materialize_measuring(
                    _extend_legs(pieces, join_paths, bin_widths).select(
                        *_THEFT_COLUMNS, *_LEG_COLUMNS
                    ),
                    count_if(_is_passed_on()),
                )
                yield legs.filter(~_is_passed_on())
                if not active_count:
                    release(paths, bin_widths)
                    return
                pieces = legs.filter(_is_passed_on())
            extended = _extend_legs(
                paths.filter(_is_passed_on()), join_paths, bin_widths
            )
            extended = extended.withColumn(
                "in_start", expr("in_start + skipped").cast(VOLUME)
            )
            doubled = materialize(
                extended.select(paths.columns).union(paths.filter(~_is_passed_on()))
            )
        release(paths)
        paths = doubled


def _extend_legs(
    legs: DataFrame, join_paths: Callable[[DataFrame], DataFrame], bin_widths: DataFrame
) -> DataFrame:
    """Extend each leg along its overlapping paths; `skipped` is the overlap's offset in the leg."""
    incoming_intervals = legs.select(
        col("out_id").alias("in_id"),
        col("out_start").alias("in_start"),
        "amount",
        struct("*").alias("leg"),
    )
    start = greatest("in_start", "path.in_start")
    end = least(col("in_start") + col("amount"), expr("path.in_start + path.amount"))
    return (
        join_paths(_explode_into_bins(incoming_intervals, bin_widths))
        .filter((start < end) & (_bin_index(start) == col("bin")))
        .select(
            *[
                col("leg")[name].alias(name)
                for name in legs.columns
                if name not in _LEG_COLUMNS
            ],
            *("path.outcome", "path.account_id", "path.out_id"),
            (start + expr("path.out_start - path.in_start"))
            .cast(VOLUME)
            .alias("out_start"),
            (end - start).cast(VOLUME).alias("amount"),
            expr("leg.hops + path.hops").alias("hops"),
            (start - col("in_start")).cast(VOLUME).alias("skipped"),
        )
    )


def _explode_into_bins(intervals: DataFrame, bin_widths: DataFrame) -> DataFrame:
    """Explode each receipt interval into one row per `bin` it spans."""
    start = col("in_start")
    bins = sequence(_bin_index(start), _bin_index(start + col("amount")))
    with_width = salted_join(
        intervals, bin_widths, ["in_id"], "left", spread_by=["in_start"]
    )
    return with_width.withColumn("bin", explode(bins))


def _bin_index(place: Column) -> Column:
    return coalesce(floor(place / col("width")), lit(0))


def _is_passed_on() -> Column:
    return col("outcome") == _PASSED_ON


def _build_fifo_intervals(transactions: DataFrame) -> DataFrame:
    """Assign each receipt and payment its interval [`start`, `end`) in the account's FIFO queue."""
    incoming = col("incoming")
    amount = col("amount")
    zero = lit(0)
    eligible_txns = transactions.filter(
        (amount > 0) & (col("name_orig") != col("name_dest"))
    )
    entries = (
        to_account_entries(eligible_txns)
        .filter(~incoming | is_type("TRANSFER"))
        .select("account_id", "step", "id", "type", "is_fraud", "incoming", "amount")
    )
    window_kwargs = {
        "keys": ["account_id"],
        "order": ["step", "id"],
        "cut_on": "id",
        "hot": HotKeys(entries, ["account_id"]),
    }
    running_totals = with_window_columns(
        entries,
        **window_kwargs,
        received=running_sum(when(incoming, amount).otherwise(zero)),
        paid=running_sum(when(incoming, zero).otherwise(amount)),
    )
    # Own funds used so far are the running maximum of cumulative payments minus receipts.
    received, paid = col("received"), col("paid")
    with_own_funds = with_window_columns(
        materialize(running_totals),
        **window_kwargs,
        own_money=max_before(paid - received),
        next_id=lead(col("id")),
    )
    paid_from_queue = paid - greatest("own_money", zero)
    queue_head = least(paid_from_queue, received)
    return with_own_funds.select(
        *entries.columns,
        (when(incoming, received).otherwise(paid_from_queue) - amount).alias("start"),
        when(incoming, received).otherwise(queue_head).alias("end"),
        when(col("next_id").isNull() & (queue_head < received), queue_head).alias(
            "held_from"
        ),
    )


def _allocate_receipts_to_payments(fifo_intervals: DataFrame) -> DataFrame:
    """Map each part of a receipt (`in_`) to the part of a payment (`out_`) it funds, or to HELD."""
    incoming = col("incoming")
    outcome = (
        when(is_type("TRANSFER"), _PASSED_ON)
        .when(is_type("CASH_OUT"), "CASHED_OUT")
        .otherwise("SPENT")
    )
    non_empty = fifo_intervals.filter(col("start") < col("end")).withColumn(
        "outcome", outcome
    )
    held = fifo_intervals.filter(col("held_from").isNotNull()).select(
        "account_id",
        col("held_from").alias("start"),
        lit(False).alias("incoming"),
        lit("HELD").alias("outcome"),
    )
    # Receipts and payments each cover the queue without gaps, so every overlap begins at a `start`.
    interval = struct("id", "is_fraud", "outcome", "start", "end")
    boundaries = with_window_columns(
        non_empty.unionByName(held, allowMissingColumns=True),
        ["account_id"],
        ["start", "incoming"],
        receipt=last_non_null(when(incoming, interval)),
        payment=last_non_null(when(~incoming, interval)),
    )
    start = col("start")
    end = least("receipt.end", "payment.end")
    return boundaries.filter(col("receipt").isNotNull() & (start < end)).select(
        "account_id",
        col("receipt.id").alias("in_id"),
        col("receipt.is_fraud").alias("in_fraud"),
        (start - col("receipt.start")).cast(VOLUME).alias("in_start"),
        col("payment.id").alias("out_id"),
        col("payment.is_fraud").alias("out_fraud"),
        (start - col("payment.start")).cast(VOLUME).alias("out_start"),
        (end - start).cast(VOLUME).alias("amount"),
        "payment.outcome",
    )


def _find_theft_intervals(
    fifo_intervals: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Return the intervals of fraudulent transfers not funded by another fraudulent transfer."""
    amount = col("amount")
    is_outgoing_fraud = is_type("TRANSFER") & col("is_fraud") & ~col("incoming")
    from_own_funds = fifo_intervals.filter(is_outgoing_fraud).select(
        "id", "account_id", col("end") - col("start"), amount
    )
    from_non_fraud_receipts = allocations.filter(
        (col("outcome") == _PASSED_ON) & col("out_fraud") & ~col("in_fraud")
    ).select("out_id", "account_id", "out_start", col("out_start") + amount)
    theft_intervals = from_own_funds.union(from_non_fraud_receipts).toDF(
        *_THEFT_COLUMNS, "start", "end"
    )
    return theft_intervals.select(
        *_THEFT_COLUMNS,
        col("fraud_id").alias("out_id"),
        col("start").cast(VOLUME).alias("out_start"),
        (col("end") - col("start")).cast(VOLUME).alias("amount"),
        lit(0).alias("hops"),
    )
