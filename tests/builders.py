"""Test data builders. All accounts and amounts in the tests are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from ledgerscope import schemas

HEADER = ",".join(field.header for field in schemas.RAW_FIELDS)
LOADED_AT = datetime(2025, 3, 9, 2, 30, 0, 123456)


def make_txn(**values) -> dict:
    """Build a ledger row, defaulting to a non-fraudulent payment of 10."""
    return {
        "step": 1,
        "type": "PAYMENT",
        "amount": 10,
        "name_orig": "C1",
        "name_dest": "M1",
        "is_fraud": False,
        "is_flagged_fraud": False,
        "loaded_at": LOADED_AT,
        **values,
    }


def make_transfer(sender: str, recipient: str, **values) -> dict:
    """Build a ledger row of type TRANSFER."""
    return make_txn(type="TRANSFER", name_orig=sender, name_dest=recipient, **values)


def make_feed_record(**values) -> dict:
    """Build a feed record, defaulting to a valid payment of 10."""
    return {
        "batch_id": 1,
        "step": 1,
        "type": "PAYMENT",
        "amount": 10.0,
        "nameorig": "C1",
        "namedest": "M1",
        "isfraud": 0,
        "isflaggedfraud": 0,
        **values,
    }


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. The first column defaults to a 1-based row number, others to null."""
    decimal_cols = [
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    ]
    normalized_rows = [
        {
            schema.names[0]: row_number,
            **row,
            **{
                name: Decimal(str(row[name]))
                for name in decimal_cols
                if row.get(name) is not None
            },
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(normalized_rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the same defaults as `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_ledger_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of ledger rows."""
    return make_df(spark, schemas.LEDGER, rows)


def make_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of feed records."""
    return make_df(spark, schemas.FEED, rows)


def read_rows(folder: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and optionally selecting columns."""
    return [tuple(row) for row in df.select(*(columns or "*")).collect()]


def collect_as_text(df: DataFrame, *columns: str) -> list[str]:
    """Collect rows as comma-separated strings, which makes decimal scale visible."""
    return [",".join(map(str, row)) for row in collect_tuples(df, *columns)]
