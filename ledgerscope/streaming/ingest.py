"""Streaming ingestion of the transaction feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from ledgerscope.functions.money import nan_to_null, to_money
from ledgerscope.functions.records import MONEY_LIMIT, is_valid
from ledgerscope.operators.skew import salted_join
from ledgerscope.plans.ingest.load import last_delivery, stage_feed, stage_files
from ledgerscope.plans.ingest.records import (
    DEFAULT_ENRICHMENT_CONFIG,
    EnrichmentConfig,
    enrich,
)
from ledgerscope.schemas import (
    DOUBLE,
    FEED,
    LONG,
    RAW_COLUMNS,
    RAW_FIELDS,
    STRING,
    table_schema,
)
from ledgerscope.sources import csv_files
from ledgerscope.sources.ledger import TRANSACTIONS
from ledgerscope.sources.scratch import materialize_measuring
from ledgerscope.sources.store import Commit
from ledgerscope.sources.tables import stream_parquet
from ledgerscope.streaming.runner import StreamJob, build_append_job
from ledgerscope.streaming.state import aggregate_with_new_key_flag

# Tracks files already loaded with their delivery, possibly before the stream reached them.
DELIVERY_PARTS = "delivery_parts"
_DELIVERY_PART_SCHEMA = table_schema(batch_id=LONG, path=STRING)


def countable_records(feed: DataFrame) -> DataFrame:
    """Return valid, enriched records with a step and an in-range amount, rounded to cents."""
    is_aggregatable = (
        is_valid() & col("step").isNotNull() & (col("amount") < MONEY_LIMIT)
    )
    return enrich(feed.filter(is_aggregatable)).withColumn(
        "amount", to_money(col("amount"))
    )


def incremental_load(
    spark: SparkSession,
    location: str,
    files_per_trigger: int | None = None,
    grading: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
) -> StreamJob:
    """Build a job that validates, enriches and loads Parquet records into a `Ledger` exactly once.

    Invalid and unstorable records go to `rejected_records` in the same commit. All available files
    of a delivery are committed together, even if that exceeds `files_per_trigger`.
    """

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        if files_per_trigger or DELIVERY_PARTS in commit:
            batch_df = _read_unloaded_delivery_parts(
                commit,
                batch_df,
                _with_file_metadata(spark.read.schema(FEED).parquet(location)),
            )
        stage_feed(commit, batch_df.select(FEED.names), grading=grading)

    feed = stream_parquet(spark, location, FEED, files_per_trigger)
    return StreamJob(TRANSACTIONS, _with_file_metadata(feed), write_batch)


def incremental_csv_load(
    spark: SparkSession,
    location: str,
    files_per_trigger: int | None = None,
    grading: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
) -> StreamJob:
    """Build a job that loads CSV deliveries from `location` into a `Ledger` exactly once.

    Deliveries are atomic: one with a malformed or unstorable record is reported in `deliveries`
    and loads no rows. As with a file, move a delivery folder into place only once it is complete:
    its first file triggers loading of the whole folder, regardless of `files_per_trigger`. Files
    added later are validated separately.
    """

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        listed_files = set(batch_df.collect())
        folders = {csv_files.delivery_folder(path) for path, _ in listed_files} - {None}
        if folders and files_per_trigger:
            listed_files |= set(
                csv_files.list_files(spark, list(map(csv_files.as_pattern, folders)))
            )
        files = csv_files.number_deliveries(listed_files, last_delivery(commit))
        if folders and (files_per_trigger or DELIVERY_PARTS in commit):
            in_batch_range = col("batch_id").between(
                files[0].batch_id, files[-1].batch_id
            )
            loaded_parts = set(
                commit.read_or_empty(DELIVERY_PARTS, _DELIVERY_PART_SCHEMA)
                .filter(in_batch_range)
                .collect()
            )
            files = [file for file in files if file[:2] not in loaded_parts]
            if not files:
                return
            commit.append(
                DELIVERY_PARTS,
                spark.createDataFrame([f[:2] for f in files], _DELIVERY_PART_SCHEMA),
            )
        stage_files(commit, files, grading=grading)

    file_stream = csv_files.stream_files(spark, location, files_per_trigger)
    return StreamJob(TRANSACTIONS, file_stream, write_batch, name="csv_load")


def build_deduplication_job(feed: DataFrame) -> StreamJob:
    """Build a job that emits each transaction's first occurrence and drops all later duplicates."""
    normalized_doubles = {
        f.name: nan_to_null(f.name) for f in RAW_FIELDS if f.data_type == DOUBLE
    }
    transactions = aggregate_with_new_key_flag(
        feed.withColumns(normalized_doubles),
        RAW_COLUMNS,
        F.min("record_id").alias("record_id"),
    )
    deduplicated = transactions.filter("is_new").select("record_id", *RAW_COLUMNS)
    return build_append_job("distinct_records", deduplicated)


def _with_file_metadata(feed: DataFrame) -> DataFrame:
    metadata = col("_metadata")
    return feed.withColumns(
        {"path": metadata.file_path, "modified": metadata.file_modification_time}
    )


def _read_unloaded_delivery_parts(
    commit: Commit, batch_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Read the unloaded parts of a micro-batch's deliveries and record them as loaded."""
    bounds = struct(
        F.min("batch_id"), F.max("batch_id"), unix_micros(F.min("modified"))
    )
    deliveries, (min_batch_id, max_batch_id, min_modified) = materialize_measuring(
        batch_df.groupBy("batch_id").agg(F.min("modified").alias("modified")), bounds
    )
    in_batch_range = col("batch_id").between(min_batch_id, max_batch_id)
    # The stream reads the oldest files first, so files older than this micro-batch can be skipped.
    records = source_df.filter(
        in_batch_range
        & (col("modified") >= timestamp_micros(lit(min_modified).cast(LONG)))
    )
    loaded_parts = commit.read_or_empty(DELIVERY_PARTS, _DELIVERY_PART_SCHEMA).filter(
        in_batch_range
    )
    records = salted_join(
        records, deliveries, ["batch_id"], "left_semi", spread_by=["record_id"]
    )
    records = salted_join(
        records,
        loaded_parts,
        _DELIVERY_PART_SCHEMA.names,
        "left_anti",
        spread_by=["record_id"],
    )
    commit.append(
        DELIVERY_PARTS, records.select(_DELIVERY_PART_SCHEMA.names).distinct()
    )
    return records
