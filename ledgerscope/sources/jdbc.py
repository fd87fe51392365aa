"""Read and write ledger tables in a relational database over JDBC."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import urlparse
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from ledgerscope import schemas
from ledgerscope.operators.skew import salted_join
from ledgerscope.session import is_local
from ledgerscope.sources.scratch import materialize, scratch_path

SETTINGS_PREFIX = "spark.ledgerscope.jdbc."
ROWS_PER_REQUEST = 10_000
WRITE_ATTEMPTS = 3
DELIVERIES_PER_STAGING = 1_000

_SQL_TYPES = {
    schemas.LONG: "BIGINT",
    schemas.INT: "INTEGER",
    schemas.STRING: "VARCHAR(4000)",
    schemas.MONEY: "DECIMAL(18,2)",
    schemas.BOOLEAN: "BOOLEAN",
    schemas.TIMESTAMP: "TIMESTAMP",
}
# Control table that tracks the deliveries committed under each load key, with their maximum ids.
_RECEIPTS_SCHEMA = schemas.table_schema(
    id=schemas.LONG, load_key=schemas.STRING, path=schemas.STRING
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties and the maximum number of parallel connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self:
        """Return the database configured by `spark.ledgerscope.jdbc.url`.

        `connections` under the same prefix limits parallelism; all other settings under it, such
        as `user` or `password`, are connection properties. A local session without a URL falls
        back to an embedded database.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in settings:
            url = settings.pop("url")
            connections = settings.pop("connections", cls.connections)
            return cls(url, settings, int(connections))
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Return a new Derby database for local development, visible only to this process."""
        scheme, _, path, *_ = urlparse(scratch_path(spark, "derby"))
        if not is_local(spark) or scheme not in ("", "file"):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database every executor can reach"
            )
        spark._jvm.System.setProperty("derby.stream.error.file", f"{path}.log")
        return cls(f"jdbc:derby:{path};create=true", connections=4)


def write_ledger(transactions: DataFrame, database: Database, table: str) -> None:
    """Insert rows with new ids, creating the table with `id` as its primary key if needed.

    A new table also includes `balance_delta` and `risk_tier` if the input has them.

    Each id range is written in one database transaction. If an executor is lost just after
    committing, its retried task violates the primary key; the next attempt then inserts only the
    missing rows.
    """
    spark = transactions.sparkSession
    is_empty = _create_if_absent(spark, database, table, _export_fields(transactions))
    _insert_missing(transactions, database, table, is_empty)


def append_deliveries(
    transactions: DataFrame,
    deliveries: DataFrame,
    database: Database,
    table: str,
    load_key: str | None = None,
) -> DataFrame:
    """Append each delivery in its own database transaction and read back the inserted rows.

    `deliveries` maps `batch_id` to `path`. The ids in `transactions` must be positive and increase
    with `batch_id`; they are offset by the table's maximum id. A `load_key` makes the load
    idempotent: each delivery is recorded in `<table>_receipts`, and those already recorded under
    that key are skipped. Concurrent loads into the same table are not supported.

    Rows are written to a staging table in parallel, so a large delivery does not bottleneck on one
    task. Each delivery is then copied to the target table with a server-side INSERT ... SELECT.
    """
    spark = transactions.sparkSession
    fields = _export_fields(transactions)
    receipts_table = None
    _create_if_absent(spark, database, table, fields)
    id_offset = max(_get_id_range(spark, database, table)[1] or 0, 0)
    df = transactions.withColumn("id", col("id") + id_offset)
    if load_key:
        receipts_table = f"{table}_receipts"
        _create_if_absent(spark, database, receipts_table, _RECEIPTS_SCHEMA.fields)
        loaded_df = (
            _jdbc_reader(spark, database)
            .option("dbtable", _quote_identifier(receipts_table))
            .load()
        )
        pending_df = deliveries.join(
            loaded_df.filter(col("load_key") == load_key), "path", "left_anti"
        )
        pending_df = materialize(pending_df.select("batch_id"))
        df = salted_join(df, pending_df, ["batch_id"], "left_semi", spread_by=["id"])
    # Safe to collect: one row per delivery, so no larger than the file listing.
    id_ranges = sorted(
        df.groupBy("batch_id")
        .agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
        .join(deliveries.select("batch_id", "path"), "batch_id")
        .collect()
    )
    for start in range(0, len(id_ranges), DELIVERIES_PER_STAGING):
        chunk = id_ranges[start : start + DELIVERIES_PER_STAGING]
        in_chunk = col("id").between(chunk[0].lowest, chunk[-1].highest)
        with (
            _staging_table(df.filter(in_chunk), database) as staging_table,
            _connect(spark, database) as connection,
        ):
            for id_range in chunk:
                with _transaction(connection):
                    _insert_from_staging(
                        connection, staging_table, table, fields, id_range
                    )
                    if receipts_table:
                        insert_sql = f"INSERT INTO {_quote_identifier(receipts_table)} VALUES (?, ?, ?)"
                        _execute(
                            connection,
                            insert_sql,
                            id_range.highest,
                            load_key,
                            id_range.path,
                        )
    return read_ledger(spark, database, table).filter(col("id") > id_offset)


def count_rows_and_frauds(
    spark: SparkSession, database: Database, table: str
) -> tuple[int, int]:
    """Return the total and fraud row counts, pushing the aggregation down to the database."""
    aggregates = (
        'COUNT(*) AS row_count, COUNT(CASE WHEN "is_fraud" THEN 1 END) AS fraud_count'
    )
    return tuple(_select_one(spark, database, aggregates, table))


def read_ledger(spark: SparkSession, database: Database, table: str) -> DataFrame:
    """Read a ledger table in parallel, with one id range partition per connection."""
    min_id, max_id = _get_id_range(spark, database, table)
    reader = _jdbc_reader(spark, database).option("dbtable", _quote_identifier(table))
    if min_id is not None:
        reader = reader.options(
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=database.connections,
        )
    df = reader.load()
    return df.select(
        [col(column.name).cast(column.dataType) for column in _export_fields(df)]
    )


def _export_fields(rows: DataFrame) -> list[StructField]:
    derived_columns = [
        name for name in ("balance_delta", "risk_tier") if name in rows.columns
    ]
    return [
        *schemas.LEDGER,
        *(schemas.STORED_TRANSACTIONS[name] for name in derived_columns),
    ]


def _jdbc_reader(spark: SparkSession, database: Database):
    return spark.read.format("jdbc").options(
        url=database.url,
        fetchsize=ROWS_PER_REQUEST,
        preferTimestampNTZ=True,
        **database.properties,
    )


def _select_one(
    spark: SparkSession, database: Database, aggregates: str, table: str
) -> Row:
    query = f"SELECT {aggregates} FROM {_quote_identifier(table)}"
    return _jdbc_reader(spark, database).option("query", query).load().first()


def _get_id_range(spark: SparkSession, database: Database, table: str) -> Row:
    return _select_one(
        spark, database, 'MIN("id") AS lowest, MAX("id") AS highest', table
    )


def _connect(spark: SparkSession, database: Database) -> closing[JavaObject]:
    properties = spark._jvm.java.util.Properties()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    return closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    )


@contextmanager
def _transaction(connection: JavaObject) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
    except BaseException:
        connection.rollback()
        raise
    connection.commit()


def _execute(connection: JavaObject, sql: str, *values: int | str) -> None:
    with closing(connection.prepareStatement(sql)) as statement:
        for index, value in enumerate(values, start=1):
            (statement.setString if isinstance(value, str) else statement.setLong)(
                index, value
            )
        statement.executeUpdate()


@contextmanager
def _staging_table(rows: DataFrame, database: Database) -> Iterator[str]:
    """Load `rows` into a new staging table, yield its name and drop it on exit."""
    spark = rows.sparkSession
    table_name = f"staging_{uuid4().hex}"
    _create_if_absent(spark, database, table_name, _export_fields(rows))
    try:
        _insert_missing(rows, database, table_name, is_empty=True)
        yield table_name
    finally:
        with _connect(spark, database) as connection:
            _execute(connection, f"DROP TABLE {_quote_identifier(table_name)}")


def _insert_from_staging(
    connection: JavaObject,
    staging_table: str,
    table: str,
    fields: list[StructField],
    id_range: Row,
) -> None:
    columns = ", ".join(_quote_identifier(column.name) for column in fields)
    select_sql = f'SELECT {columns} FROM {_quote_identifier(staging_table)} WHERE "id" BETWEEN ? AND ?'
    insert_sql = f"INSERT INTO {_quote_identifier(table)} ({columns}) {select_sql}"
    _execute(connection, insert_sql, id_range.lowest, id_range.highest)


def _insert_missing(
    transactions: DataFrame, database: Database, table: str, is_empty: bool
) -> None:
    spark = transactions.sparkSession
    target_df = transactions if is_empty else read_ledger(spark, database, table)
    source_df = transactions.select(
        [c.name for c in _export_fields(transactions) if c.name in target_df.columns]
    )
    for attempt in range(1, WRITE_ATTEMPTS + 1):
        missing_df = source_df
        if not is_empty:
            existing_ids = materialize(read_ledger(spark, database, table).select("id"))
            missing_df = source_df.join(existing_ids, "id", "left_anti")
        try:
            _insert(missing_df, database, table)
            return
        except (Py4JJavaError, PySparkException):
            if attempt == WRITE_ATTEMPTS:
                raise
            logger.warning("writing %s failed; resuming with the rows it lacks", table)
            is_empty = False


def _insert(rows: DataFrame, database: Database, table: str) -> None:
    # Sorted, disjoint id ranges avoid index page contention between connections.
    partitioned_df = rows.repartitionByRange(
        database.connections, "id"
    ).sortWithinPartitions("id")
    partitioned_df.write.options(batchsize=ROWS_PER_REQUEST).jdbc(
        database.url, _quote_identifier(table), "append", dict(database.properties)
    )


def _create_if_absent(
    spark: SparkSession, database: Database, table: str, fields: list[StructField]
) -> bool:
    """Create the table if it does not exist and return whether it was created.

    Uses explicit DDL because Spark's JDBC writer cannot declare a primary key.
    """
    column_defs = [
        f"{_quote_identifier(column.name)} {_SQL_TYPES[column.dataType]}"
        + (" NOT NULL" if column.name in ("id", *schemas.REQUIRED_COLUMNS) else "")
        for column in fields
    ]
    with _connect(spark, database) as connection:
        result_set = connection.getMetaData().getTables(
            None, connection.getSchema(), table, None
        )
        while result_set.next():
            if result_set.getString("TABLE_NAME") == table:
                return False
        table_def = f'{", ".join(column_defs)}, PRIMARY KEY ("id")'
        _execute(connection, f"CREATE TABLE {_quote_identifier(table)} ({table_def})")
        return True


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
