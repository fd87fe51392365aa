"""Incrementally load CSV deliveries and track each one in the delivery register."""

from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from ledgerscope.functions.records import REJECT_REASONS
from ledgerscope.plans.ingest.load import (
    DELIVERIES,
    DELIVERIES_PER_COMMIT,
    Staged,
    last_delivery,
    stage_files,
)
from ledgerscope.plans.ingest.quality import table_counts
from ledgerscope.plans.ingest.records import (
    DEFAULT_ENRICHMENT_CONFIG,
    EnrichmentConfig,
    unloadable_reason,
)
from ledgerscope.schemas import LONG, STRING, table_schema
from ledgerscope.sources import csv_files
from ledgerscope.sources.csv_files import DeliveryFile
from ledgerscope.sources.ledger import TRANSACTIONS, Ledger
from ledgerscope.sources.scratch import short_lived_scratch
from ledgerscope.sources.store import Snapshot

REGISTER = "delivery_register"
REGISTER_ENTRIES = table_schema(
    file_id=LONG,
    source=STRING,
    status=STRING,
    records=LONG,
    malformed_records=LONG,
    discarded_records=LONG,
    unstorable_records=LONG,
    first_bad_line=LONG,
    rows_loaded=LONG,
    frauds_loaded=LONG,
)


def load_new_deliveries(
    ledger: Ledger,
    location: str,
    config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
    deliveries_per_commit: int = DELIVERIES_PER_COMMIT,
    multi_line: bool = False,
) -> DataFrame:
    """Load each unprocessed delivery under `location` atomically.

    Deliveries are identified by path, so a corrected delivery needs a new name. Rows and register
    entries are committed together, one group of deliveries at a time. An interrupted run keeps
    the groups already committed, and reruns are idempotent.

    Returns the full register. Each entry also includes `table_rows` and `table_frauds`, recomputed
    from the stored table.
    """
    pending = _list_pending_files(ledger.snapshot(), location)
    deliveries = [list(parts) for _, parts in groupby(pending, attrgetter("batch_id"))]
    for offset in range(0, len(deliveries), deliveries_per_commit):
        group = deliveries[offset : offset + deliveries_per_commit]
        files = [file for parts in group for file in parts]
        with ledger.commit() as commit, short_lived_scratch(ledger.spark):
            staged = stage_files(commit, files, grading=config, multi_line=multi_line)
            commit.create_if_absent(REGISTER, REGISTER_ENTRIES)
            commit.append(REGISTER, _build_register_entries(staged, files, multi_line))

    snapshot = ledger.snapshot()
    row_count, fraud_count = table_counts(snapshot.read(TRANSACTIONS)).first()
    return snapshot.read_or_empty(REGISTER, REGISTER_ENTRIES).withColumns(
        {
            "table_rows": lit(row_count).cast(LONG),
            "table_frauds": lit(fraud_count or 0).cast(LONG),
        }
    )


def _list_pending_files(snapshot: Snapshot, location: str) -> list[DeliveryFile]:
    """List the files of unprocessed deliveries, assigning each delivery a unique batch id."""
    files = csv_files.list_files(snapshot.spark, location)
    if DELIVERIES not in snapshot:
        return csv_files.number_deliveries(files)
    candidates = {(f.batch_id, f.source) for f in csv_files.number_deliveries(files)}
    candidates = snapshot.spark.createDataFrame(
        list(candidates), "batch_id long, path string"
    )
    reports = snapshot.read(DELIVERIES)
    processed = reports.filter(col("status") != "NOT_RUN")
    processed_paths = {
        row.path for row in candidates.join(processed, "path", "left_semi").collect()
    }
    pending = [
        (path, size)
        for path, size in files
        if csv_files.delivery_source(path) not in processed_paths
    ]
    folder_ids = {csv_files.folder_number(path) for path, _ in pending} - {None}
    folder_ids = snapshot.spark.createDataFrame(
        [(batch_id,) for batch_id in folder_ids], "batch_id long"
    )
    used_ids = {
        row.batch_id
        for row in folder_ids.join(reports, "batch_id", "left_semi").collect()
    }
    return csv_files.number_deliveries(pending, last_delivery(snapshot), used_ids)


def _build_register_entries(
    staged: Staged, files: Sequence[DeliveryFile], multi_line: bool
) -> DataFrame:
    """Build a commit's register entries. Only failed deliveries are reread, to locate bad lines."""
    counts = staged.rows.groupBy("batch_id").agg(
        count("*").alias("rows_loaded"), count_if("is_fraud").alias("frauds_loaded")
    )
    entries = staged.deliveries.join(counts, "batch_id", "left").fillna(
        0, counts.columns
    )
    if staged.failed:
        failed_ids = {
            row.batch_id
            for row in staged.deliveries.filter("status = 'FAILED'").collect()
        }
        failed_files = [file for file in files if file.batch_id in failed_ids]
        bad_lines = csv_files.first_lines_where(
            entries.sparkSession, failed_files, _is_fatal, multi_line
        )
        entries = entries.join(
            bad_lines.toDF("batch_id", "first_bad_line"), "batch_id", "left"
        )
    return entries.withColumns(
        {
            "file_id": col("batch_id"),
            "source": col("path"),
            "records": col("input_rows"),
            "malformed_records": col("malformed"),
            "discarded_records": sum(map(col, REJECT_REASONS)),
            "unstorable_records": col("unstorable") - col("malformed"),
        }
    )


def _is_fatal(feed: DataFrame) -> Column:
    return ~unloadable_reason(feed).isin(*REJECT_REASONS)
