"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerscope.sources.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_folders: dict[str, TemporaryFolder] = {}
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh location under `spark.checkpoint.dir` that lasts until the application ends."""
    return f"{_current_folder(spark).location}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope new scratch storage to this context and delete it on exit."""
    temp_dir = TemporaryFolder(spark, _shared_folder(spark))
    token = _block_folder.set(temp_dir)
    try:
        yield
    finally:
        _block_folder.reset(token)
        temp_dir.remove()


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write `df` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage and gives the optimizer accurate size statistics. `options` are
    passed to the Parquet writer.
    """
    spark = df.sparkSession
    temp_dir = TemporaryFolder(spark, _current_folder(spark))
    df.write.options(**options).parquet(temp_dir.location)
    materialized_df = spark.read.schema(df.schema).parquet(temp_dir.location)
    _table_folders[materialized_df] = temp_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`; ignore other DataFrames."""
    for df in dfs:
        if temp_dir := _table_folders.pop(df, None):
            temp_dir.remove()


def materialize_measuring(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Materialize `df` and return the result along with the value of `agg_expr`.

    The aggregate is computed from the written data rather than observed during the write: an
    `Observation` waits for a listener event, which a busy cluster may drop.
    """
    materialized_df = materialize(df)
    return materialized_df, materialized_df.agg(agg_expr).first()[0]


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    if scoped_dir := _block_folder.get():
        return scoped_dir
    shared_dir = _shared_folder(spark)
    if shared_dir not in _run_folders:
        _run_folders[shared_dir] = TemporaryFolder(spark, shared_dir)
    return _run_folders[shared_dir]


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    is_single_node = spark.sparkContext.master.startswith("local")
    if not is_single_node:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
