"""Test that each streaming job matches its batch result across micro-batches and two crashes."""

import os
import time
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerscope import schemas
from ledgerscope.check_sql import get_check_sql
from ledgerscope.plans.models.classifier import FraudModel
from ledgerscope.sources.store import TableStore
from ledgerscope.sources.tables import read_ledger, stream_parquet
from ledgerscope.streaming import accounts, alerts, ingest, kpis
from tests.builders import (
    HEADER,
    make_arrow_table,
    collect_as_text,
    make_feed_record,
    make_txn,
)
from tests.comparison import assert_matches_sql
from tests.crashes import crash
from tests.work import measured


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


@pytest.fixture
def feed(spark, inbox):
    return stream_parquet(spark, str(inbox), schemas.FEED, files_per_trigger=1)


@pytest.fixture
def deliveries(odd_dir):
    """Split the edge-case feed into three chunks in delivery order, with mid-delivery boundaries."""
    return split_into_thirds(
        pq.read_table(f"{odd_dir}/txn_feed.parquet").sort_by("batch_id")
    )


def split_into_thirds(table):
    chunk_size = len(table) // 3
    return [
        table[:chunk_size],
        table[chunk_size : 2 * chunk_size],
        table[2 * chunk_size :],
    ]


def deliver(inbox, table):
    """Write a Parquet file atomically, as the streaming file source requires."""
    pq.write_table(table, inbox / "_draft")
    (inbox / "_draft").rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")


def run_with_crashes(job, store, inbox, chunks):
    """Run the job on three chunks, crashing before and just after the second is published.

    The third chunk arrives before the final restart.
    """
    first, second, third = chunks
    deliver(inbox, first)
    job.run(store)
    deliver(inbox, second)
    for after_publishing in (False, True):
        with crash(after_publishing):
            job.run(store)
    deliver(inbox, third)
    return job.run(store)


@pytest.mark.parametrize(
    "make_job", [ingest.incremental_load, ingest.incremental_csv_load]
)
def test_backdated_file_is_loaded_exactly_once(spark, ledger, inbox, make_job):
    job = make_job(spark, str(inbox))
    for days_old in (0, 30):
        path = inbox / f"aged-{days_old}"
        if make_job is ingest.incremental_load:
            pq.write_table(
                make_arrow_table(schemas.FEED, [make_feed_record(step=days_old)]), path
            )
        else:
            path.write_text(f"{HEADER}\n{days_old},DEBIT,5,C1,,,B1,,,0,0\n")
        os.utime(path, (time.time() - days_old * 86_400,) * 2)
        job.run(ledger)
    assert sorted(collect_as_text(job.run(ledger), "step")) == ["0", "30"]


def test_resent_records_are_deduplicated_across_restarts(
    odd_dir, store, inbox, feed, deliveries
):
    job = ingest.build_deduplication_job(feed)
    run_with_crashes(job, store, inbox, deliveries)
    resent = deliveries[0]
    deliver(
        inbox,
        resent.set_column(0, "record_id", pc.subtract(resent["record_id"], 2**50)),
    )
    expected_sql = (
        f"SELECT * EXCLUDE (record_id) FROM ({get_check_sql('stream_drop_resent')})"
    )
    assert_matches_sql(job.run(store), odd_dir, expected_sql)


@pytest.mark.parametrize("direction", [1, -1], ids=["in-order", "backwards"])
def test_hourly_close(odd_dir, store, inbox, feed, deliveries, direction):
    totals_df = run_with_crashes(
        kpis.build_hourly_close_job(feed), store, inbox, deliveries[::direction]
    )
    assert assert_matches_sql(
        totals_df, odd_dir, get_check_sql("stream_hourly_close")
    ) == ["closed"]
    assert (
        store.read(kpis.LATE_RECORDS).count()
        == sum(r.late_count for r in totals_df.collect())
        > 0
    )


def test_high_risk_alerts(spark, odd_dir, store, inbox, feed, deliveries):
    job = alerts.build_high_risk_alerts_job(feed, read_ledger(spark, odd_dir))
    result = run_with_crashes(job, store, inbox, deliveries)
    assert_matches_sql(result, odd_dir, get_check_sql("stream_high_risk_alerts"))


def test_fraud_scoring(odd_dir, store, inbox, feed, deliveries):
    job = alerts.build_fraud_scoring_job(
        feed, FraudModel(-3.0, {"drains_sender": [0.0, 2.0]})
    )
    result = run_with_crashes(job, store, inbox, deliveries)
    assert_matches_sql(
        result, odd_dir, f"SELECT record_id FROM ({get_check_sql('countable_records')})"
    )


def test_out_of_order_corrections(spark, odd_dir, store, inbox):
    changes_df = stream_parquet(spark, str(inbox), schemas.CHANGES, files_per_trigger=1)
    ledger_df = read_ledger(spark, odd_dir)
    job = kpis.build_corrected_kpis_job(changes_df, ledger_df)
    assert sum(row.total_count for row in job.run(store).collect()) == ledger_df.count()
    unordered_chunks = split_into_thirds(
        pq.read_table(f"{odd_dir}/txn_changes.parquet")
    )
    result = run_with_crashes(job, store, inbox, unordered_chunks)
    assert_matches_sql(result, odd_dir, get_check_sql("stream_corrected_kpis"))


def test_resume_fails_when_checkpoint_is_missing(spark, ledger, inbox):
    with ledger.commit() as commit:
        commit.notes["micro_batch/transactions"] = 0
    with pytest.raises(RuntimeError, match="is missing"):
        ingest.incremental_load(spark, str(inbox)).run(ledger)


def test_late_record_merges_two_sessions_in_running_job(store, inbox, feed):
    query = accounts.build_sender_sessions_job(feed).start(
        store, interval="100 milliseconds"
    )

    def ingest_and_get_sessions(*steps):
        deliver(
            inbox,
            make_arrow_table(
                schemas.FEED, [make_feed_record(step=step) for step in steps]
            ),
        )
        query.processAllAvailable()
        sessions_df = store.read(accounts.SESSIONS)
        return sorted(
            collect_as_text(sessions_df, "first_step", "last_step", "txn_count")
        )

    try:
        assert ingest_and_get_sessions(1, 5, 9) == ["1,1,1", "5,5,1", "9,9,1"]
        assert ingest_and_get_sessions(3, 0) == ["0,5,4", "9,9,1"]
    finally:
        query.stop()


@pytest.mark.parametrize("job", ["sessions", "alerts", "cash_outs", "corrections"])
def test_small_micro_batch_does_not_scan_full_history(spark, tmp_path, job):
    schema = schemas.CHANGES if job == "corrections" else schemas.FEED

    def make_batch(ids):
        if job == "corrections":
            return make_arrow_table(
                schema, [{"txn_id": n, "operation": "UPDATE"} for n in ids]
            )
        cash_out = {"type": "CASH_OUT", "amount": 3e5}
        return make_arrow_table(
            schema, [make_feed_record(nameorig=f"C{n}", **cash_out) for n in ids]
        )

    def count_rows_read(history_size):
        (inbox := tmp_path / f"inbox-{history_size}").mkdir()
        ledger_table = make_arrow_table(
            schemas.LEDGER, [make_txn(name_orig=f"C{n}") for n in range(history_size)]
        )
        pq.write_table(ledger_table, path := f"{inbox}.parquet")
        stream_df = stream_parquet(spark, str(inbox), schema)
        ledger_df = spark.read.parquet(path)
        streaming_job = {
            "sessions": lambda: accounts.build_sender_sessions_job(stream_df),
            "alerts": lambda: alerts.build_high_risk_alerts_job(stream_df, ledger_df),
            "cash_outs": lambda: alerts.build_transfer_cash_outs_job(stream_df),
            "corrections": lambda: kpis.build_corrected_kpis_job(stream_df, ledger_df),
        }[job]()
        for ids in (range(history_size), range(1, history_size, history_size // 20)):
            deliver(inbox, make_batch(ids))
            with measured(spark) as metrics:
                streaming_job.run(TableStore(spark, f"{inbox}-store"))
        return metrics.read

    assert count_rows_read(50_000) < 1.5 * count_rows_read(5_000)
