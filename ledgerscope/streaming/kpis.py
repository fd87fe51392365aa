"""Streaming jobs that maintain KPI tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from ledgerscope.functions.money import sum_amount
from ledgerscope.functions.steps import STEPS_PER_DAY, step_as_long, simulated_day
from ledgerscope.operators.lookup import look_up, small_pages
from ledgerscope.operators.ordered import max_before, with_window_columns
from ledgerscope.operators.skew import salted_join
from ledgerscope.plans.audit.corrections import (
    CORRECTABLE_COLUMNS,
    apply_net_changes,
    compute_net_changes,
)
from ledgerscope.sources.scratch import materialize
from ledgerscope.sources.store import Commit
from ledgerscope.streaming.ingest import countable_records
from ledgerscope.streaming.runner import StreamJob
from ledgerscope.streaming.state import aggregate_with_new_key_flag, cached

VOLUME_TREND = "volume_trend"
HOURLY_TOTALS = "hourly_totals"
LATE_RECORDS = "late_records"
USED_RECORDS = "used_records"
DELIVERY_HOURS = "delivery_hours"
KPIS_BY_TYPE = "kpis_by_type"
NET_CHANGES = "net_changes"
ORIGINAL_ROWS = "original_rows"


def volume_trend(feed: DataFrame) -> StreamJob:
    """Build a job that maintains daily transactions, volume, fraud and exact distinct senders.

    Each record is aggregated twice: by day for the totals, and by day and sender to detect senders
    new to that day. Late records update their day like any other record.
    """
    keyed = countable_records(feed).select(
        simulated_day(),
        explode(array(lit(None), "name_orig")).alias("sender"),
        "amount",
        "is_fraud",
    )
    totals = {
        "daily_transactions": count("*"),
        "daily_volume": F.sum("amount"),
        "daily_fraud": count_if("is_fraud"),
    }
    updates = aggregate_with_new_key_flag(
        keyed,
        ["simulated_day", "sender"],
        *[total.alias(name) for name, total in totals.items()],
    )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        is_daily_total = col("sender").isNull()
        daily_totals = batch_df.groupBy("simulated_day").agg(
            *[F.max(when(is_daily_total, col(name))).alias(name) for name in totals],
            count_if(~is_daily_total & col("is_new")).alias("active_customers"),
        )
        stored_counts = commit.read_or_empty(VOLUME_TREND, daily_totals.schema).select(
            "simulated_day", col("active_customers").alias("known_customers")
        )
        customer_count = col("active_customers") + coalesce("known_customers", lit(0))
        updated_totals = daily_totals.join(
            stored_counts, "simulated_day", "left"
        ).select("simulated_day", *totals, customer_count.alias("active_customers"))
        commit.upsert(VOLUME_TREND, updated_totals, ["simulated_day"])

    return StreamJob(VOLUME_TREND, updates, write_batch)


def build_hourly_close_job(
    feed: DataFrame, grace_steps: int = STEPS_PER_DAY
) -> StreamJob:
    """Build a job that totals each hour, closes it after `grace_steps` and separates late records.

    A record is late if an earlier delivery (a lower `batch_id`) was already more than `grace_steps`
    ahead of it. Unlike a watermark, this retains late records and is independent of arrival order
    and micro-batch boundaries: totals are stored per delivery and hour, and lateness is recomputed
    on each micro-batch. All records are stored too, as an out-of-order delivery can make them late.
    """

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        history = commit.read_or_empty(USED_RECORDS, batch_df.schema)
        batch_df = commit.append(USED_RECORDS, batch_df)
        increments = batch_df.select(
            "batch_id", "step", lit(1).alias("records"), "amount"
        )
        stored_hours = commit.read(DELIVERY_HOURS) if DELIVERY_HOURS in commit else None
        delivery_hours = commit.replace(
            DELIVERY_HOURS, _flag_late_hours(increments, stored_hours, grace_steps)
        )

        is_late = col("late")
        join_keys = ["batch_id", "step"]
        late_records = salted_join(
            batch_df,
            delivery_hours.filter(is_late),
            join_keys,
            "left_semi",
            spread_by=["record_id"],
        )
        newly_late_hours = delivery_hours.filter(is_late & col("was_on_time"))
        if (
            min_batch_id := newly_late_hours.agg(F.min("batch_id")).first()[0]
        ) is not None:
            candidates = history.filter(col("batch_id") >= min_batch_id)
            late_records = late_records.unionByName(
                salted_join(
                    candidates,
                    newly_late_hours,
                    join_keys,
                    "left_semi",
                    spread_by=["record_id"],
                )
            )
        commit.append(LATE_RECORDS, late_records.select(batch_df.columns))

        max_step = delivery_hours.agg(F.max(step_as_long())).scalar()
        commit.replace(
            HOURLY_TOTALS,
            delivery_hours.groupBy("step")
            .agg(
                F.sum(col("records") * (~is_late).cast("int")).alias("on_time_count"),
                sum_amount(where=~is_late).alias("on_time_volume"),
                F.sum(col("records") * is_late.cast("int")).alias("late_count"),
                sum_amount(where=is_late).alias("late_volume"),
            )
            .withColumn("closed", col("step") < max_step - grace_steps),
        )

    return StreamJob(HOURLY_TOTALS, countable_records(feed), write_batch)


def build_corrected_kpis_job(changes: DataFrame, transactions: DataFrame) -> StreamJob:
    """Build a job that updates KPIs by type as corrections to `transactions` arrive in any order.

    The state is the net change per row. When it changes, the row's previous contribution is
    retracted from the KPIs and its new contribution is added. The first micro-batch stores the
    rows sorted by id, so later micro-batches can look up only the affected rows.
    """

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        with cached(batch_df), small_pages(batch_df.sparkSession), small_pages(
            commit.spark
        ):
            if KPIS_BY_TYPE in commit:
                kpis = commit.read(KPIS_BY_TYPE)
                previous_changes = look_up(commit.read(NET_CHANGES), "id", batch_df)
            else:
                originals = transactions.select("id", *CORRECTABLE_COLUMNS)
                stored_rows = commit.replace(ORIGINAL_ROWS, originals.orderBy("id"))
                kpis, previous_changes = _compute_kpi_contributions(
                    stored_rows, 1
                ), batch_df.limit(0)
            affected_rows = look_up(commit.read(ORIGINAL_ROWS), "id", batch_df)
            commit.upsert(NET_CHANGES, batch_df.repartitionByRange("id"), ["id"])
            commit.replace(
                KPIS_BY_TYPE,
                kpis.union(
                    _compute_kpi_contributions(
                        apply_net_changes(affected_rows, previous_changes), -1
                    )
                )
                .union(
                    _compute_kpi_contributions(
                        apply_net_changes(affected_rows, batch_df), 1
                    )
                )
                .groupBy("transaction_type")
                .agg(
                    F.sum("total_count").alias("total_count"),
                    sum_amount("total_volume").alias("total_volume"),
                    F.sum("fraud_count").alias("fraud_count"),
                    F.sum("flagged_count").alias("flagged_count"),
                )
                .filter(col("total_count") > 0),
            )

    return StreamJob(KPIS_BY_TYPE, compute_net_changes(changes), write_batch)


def _flag_late_hours(
    increments: DataFrame, stored_hours: DataFrame | None, grace_steps: int
) -> DataFrame:
    """Total `records` and `amount` per delivery and step, with `late` and `was_on_time` flags."""
    increments = increments.withColumn("late", lit(None).cast("boolean"))
    delivery_hours = materialize(
        (
            increments
            if stored_hours is None
            else increments.union(stored_hours.select(increments.columns))
        )
        .groupBy("batch_id", "step")
        .agg(
            F.sum("records").alias("records"),
            sum_amount().alias("amount"),
            bool_or(~col("late")).alias("was_on_time"),
        )
    )
    delivery_max_steps = materialize(
        delivery_hours.groupBy("batch_id").agg(F.max("step").alias("step"))
    )
    cutoffs = with_window_columns(
        delivery_max_steps,
        [],
        ["batch_id"],
        open_from=max_before(step_as_long() - grace_steps),
    ).drop("step")
    is_late = coalesce(col("step") < col("open_from"), lit(False))
    return (
        delivery_hours.join(cutoffs, "batch_id")
        .withColumn("late", is_late)
        .drop("open_from")
    )


def _compute_kpi_contributions(transactions: DataFrame, sign: int) -> DataFrame:
    """Return each row's contribution to the KPIs of its type; a negative `sign` retracts it."""
    return transactions.select(
        col("type").alias("transaction_type"),
        lit(sign).alias("total_count"),
        (col("amount") * sign).alias("total_volume"),
        (col("is_fraud").cast("int") * sign).alias("fraud_count"),
        (col("is_flagged_fraud").cast("int") * sign).alias("flagged_count"),
    )
