"""Atomic commits across multiple Parquet tables.

A change and its audit entries, or a micro-batch and its progress marker, must be committed
atomically. Plain Parquet writes cannot guarantee that, so every write goes to a new directory, and
a small manifest, written last, lists the directories that make up each table:

    <location>/data/<table>/<random name>/*.parquet
    <location>/manifests/<version>.json

A failed job leaves only orphan directories that no manifest references. Nothing is overwritten or
deleted, so readers get snapshot isolation. A store supports one writer at a time.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from ledgerscope.schemas import BOOLEAN, INT, table_schema
from ledgerscope.sources import files
from ledgerscope.sources.scratch import materialize, scratch_path

# Compact an upserted table once a read would have to merge this many directories.
MAX_UPSERT_FOLDERS = 16
# Rewrite the whole table once a read would have to skip more than this many superseded files.
MAX_SUPERSEDED_FILES = 10_000

_WRITE_SEQUENCE = "_write_no"
_TOMBSTONE = "_removed"
_UPSERT_COLUMNS = table_schema(**{_WRITE_SEQUENCE: INT, _TOMBSTONE: BOOLEAN})

Transform = Callable[[DataFrame], DataFrame]


class Snapshot:
    """A store's tables and metadata (`notes`, small JSON values) at one version."""

    def __init__(
        self, spark: SparkSession, location: str, version: int, manifest: dict[str, Any]
    ):
        self.spark = spark
        self.version = version
        self.notes: dict[str, Any] = manifest["notes"]
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]
        self._location = location

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        """Read a table. Upserts are merged on read, keeping the latest record for each key."""
        schema = self._schema(table)
        entry = self._tables[table]
        read_schema = (
            StructType([*schema, *_UPSERT_COLUMNS]) if entry["key"] else schema
        )
        df = self._scan(read_schema, entry["folders"])
        if entry["superseded"]:
            df = df.filter(~_is_in_files(entry["superseded"]))
        return (
            _get_latest_records(df, entry["key"]).select(schema.names)
            if entry["key"]
            else df
        )

    def read_or_empty(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with `schema` if the table does not exist."""
        return (
            self.read(table) if table in self else create_empty_df(self.spark, schema)
        )

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self._location}/{data_dir}" for data_dir in folders]
        return self.spark.read.schema(schema).parquet(*paths)


class Commit(Snapshot):
    """A pending store version. It reads its own writes, which others cannot see until committed."""

    def create_if_absent(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        empty_entry = {
            "schema": schema.jsonValue(),
            "folders": [],
            "superseded": [],
            "key": [],
        }
        self._tables.setdefault(table, empty_entry)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append `rows`, creating the table if needed, and return the stored rows."""
        self.create_if_absent(table, rows.schema)
        schema = self._schema(table)
        return self._scan(
            schema, [self._add_folder(table, _conform_to_schema(rows, schema))]
        )

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and return the stored rows."""
        self.create_if_absent(table, rows.schema)
        self._tables[table].update(folders=[], superseded=[], key=[])
        return self.append(table, rows)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace multiple independent tables, running their jobs concurrently."""
        with_job_group = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = {
                table: pool.submit(with_job_group(self.replace), table, df)
                for table, df in tables.items()
            }
        return {table: future.result() for table, future in futures.items()}

    def rewrite(self, table: str, affected: Transform, change: Transform) -> DataFrame:
        """Apply `change` to the files containing `affected` rows (copy-on-write).

        `change` must preserve unaffected rows. Returns the affected rows as they were before the
        change, materialized in scratch storage.
        """
        entry, df = self._tables[table], self.read(table)
        max_files = MAX_SUPERSEDED_FILES - len(entry["superseded"])
        file_col = (
            col("_metadata.file_name")
            if entry["folders"] and not entry["key"]
            else lit("")
        )
        affected_df = materialize(affected(df.withColumn("_file", file_col)))
        file_names = [
            name
            for (name,) in affected_df.select("_file").distinct().take(max_files + 1)
        ]
        if len(file_names) > max_files or "" in file_names:
            self.replace(table, change(df))
        elif file_names:
            self.append(table, change(df.filter(_is_in_files(file_names))))
            entry["superseded"] += file_names
        return affected_df.drop("_file")

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` by `key` and delete the `removed` keys, writing only the changes."""
        self.create_if_absent(table, rows.schema)
        entry = self._tables[table]
        if not entry["folders"]:
            self.append(table, rows.sortWithinPartitions(*key))
            return
        changes_df = _conform_to_schema(rows, self._schema(table))
        if removed is not None:
            tombstones_df = removed.select(*key, lit(True).alias(_TOMBSTONE))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        entry["key"] = list(key)
        sequenced_df = changes_df.withColumn(
            _WRITE_SEQUENCE, lit(len(entry["folders"]))
        )
        self._add_folder(table, sequenced_df.sortWithinPartitions(*key))
        if len(entry["folders"]) >= MAX_UPSERT_FOLDERS:
            self.replace(table, self.read(table).orderBy(*key))

    def compact(self, table: str) -> None:
        """Compact a table built from many small writes into a single directory."""
        self.replace(table, self.read(table))

    def drop(self, table: str) -> None:
        """Drop a table from this version if it exists."""
        self._tables.pop(table, None)

    def _add_folder(self, table: str, rows: DataFrame) -> str:
        data_dir = f"data/{table}/{uuid4().hex}"
        rows.write.parquet(f"{self._location}/{data_dir}")
        self._tables[table]["folders"].append(data_dir)
        return data_dir


class TableStore:
    """A directory of versioned tables with atomic multi-table commits."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._seen_version = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create a store in scratch storage."""
        return cls(spark, scratch_path(spark, "store"))

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version = self._version()
        return Snapshot(
            self.spark, self.location, version, json.loads(self._manifest(version))
        )

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically commit all writes in the context on exit, or none if it raises.

        Raises `FileExistsError` if a concurrent writer committed first.
        """
        version = self._version()
        original_json = self._manifest(version)
        manifest = json.loads(original_json)
        yield Commit(self.spark, self.location, version + 1, manifest)
        updated_json = json.dumps(manifest)
        if updated_json != original_json:
            path = self._manifest_path(version + 1)
            files.publish_text(
                self.spark, path, updated_json, f"{self.location}/drafts"
            )

    def _version(self) -> int:
        """Return the latest version, listing manifests once and then probing for newer ones."""
        if not files.is_file(self.spark, self._manifest_path(self._seen_version)):
            latest_file = files.find_last_glob_match(
                self.spark, f"{self.location}/manifests/[0-9]*.json"
            )
            self._seen_version = (
                int(latest_file.removesuffix(".json")) if latest_file else 0
            )
        while files.is_file(
            self.spark, self._manifest_path(next_version := self._seen_version + 1)
        ):
            self._seen_version = next_version
        return self._seen_version

    def _manifest(self, version: int) -> str:
        if version == 0:
            return json.dumps({"tables": {}, "notes": {}})
        return files.read_text(self.spark, self._manifest_path(version))

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/manifests/{version:010d}.json"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return _conform_to_schema(spark.range(0).drop("id"), schema)


def _is_in_files(names: Sequence[str]) -> Column:
    return expr(f"_metadata.file_name IN ({', '.join(map(repr, names))})")


def _get_latest_records(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    value_struct = struct(*rows.drop(*key).columns)
    return (
        rows.groupBy(*key)
        .agg(max_by(value_struct, coalesce(_WRITE_SEQUENCE, lit(0))).alias("_last"))
        .select(*key, "_last.*")
        .filter(col(_TOMBSTONE).isNull())
    )


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with nulls."""
    input_columns = set(rows.columns)
    exprs = {
        name: col(name) if name in input_columns else lit(None) for name in schema.names
    }
    return rows.select(
        [exprs[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )
