"""Parquet tables bucketed and sorted by a join key, so that joins do not shuffle them."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.llm.support.frames import shuffle_file_cleanup
from ledgerscope.sources.files import make_folder


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table stored in `folder`, with a DDL `schema` and Parquet writer `options`.

    Spark reads bucketing metadata only from its catalog, so each operation temporarily registers
    the folder as a table. No catalog entry is left behind, and any session can open the table.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: str
    buckets: int
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        with self._registered() as table_name:
            return self.spark.table(table_name)

    def append(self, df: DataFrame) -> None:
        """Append `df`, which must have the table's columns in the same order."""
        with self._registered() as table_name, shuffle_file_cleanup(self.spark):
            df.write.insertInto(table_name)

    @contextmanager
    def _registered(self) -> Iterator[str]:
        table_name = f"bucketed_{uuid4().hex}"
        options = ", ".join(f"'{key}' '{value}'" for key, value in self.options.items())
        make_folder(self.spark, self.folder)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet"
            f" {options and f'OPTIONS ({options})'}"
            f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS"
            " LOCATION {folder}",
            folder=self.folder,
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
