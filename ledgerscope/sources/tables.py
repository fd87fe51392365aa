"""Readers for the input tables in a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerscope import schemas
from ledgerscope.sources.csv_files import write_deliveries
from ledgerscope.sources.files import file_stream_options, is_file
from ledgerscope.sources.scratch import scratch_path

TABLE_SCHEMAS = {
    "txn_ledger": schemas.LEDGER,
    "txn_feed": schemas.FEED,
    "feed_lines": schemas.FEED_LINES,
    "txn_changes": schemas.CHANGES,
    "audit_log": schemas.AUDIT_ENTRIES,
    "score_requests": schemas.SCORE_REQUESTS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored transactions."""
    return read_table(spark, folder, "txn_ledger")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the incoming records, which are parsed but not validated."""
    return read_table(spark, folder, "txn_feed")


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corrections not yet applied to the ledger."""
    return read_table(spark, folder, "txn_changes")


def read_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the updates and deletes already applied to the ledger."""
    return read_table(spark, folder, "audit_log")


def unpack_deliveries(spark: SparkSession, folder: str) -> str:
    """Write the deliveries in `feed_lines` to a scratch folder as CSV and return its path."""
    location = scratch_path(spark, "deliveries")
    write_deliveries(read_table(spark, folder, "feed_lines"), location)
    return location


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the files of an input table as a stream."""
    return stream_parquet(spark, f"{folder}/{name}.parquet", TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the files arriving in a folder (oldest first)."""
    if is_file(spark, location):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        parent, _, name = location.rpartition("/")
        location = f"{parent}/{{{name}}}"
    return spark.readStream.load(
        location, "parquet", schema, **file_stream_options(files_per_trigger)
    )
