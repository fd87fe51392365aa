"""DataFrame helpers for document tables."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from ledgerscope.session import overriding
from ledgerscope.sources.scratch import materialize


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup on job completion instead of garbage collection."""
    return overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stage(df: DataFrame, **options: str) -> DataFrame:
    """Materialize `df` in shared scratch storage and clean up its shuffle files."""
    with shuffle_file_cleanup(df.sparkSession):
        return materialize(df, **options)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text` with nulls replaced by empty strings."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(column, lit(""))


def document_key() -> Column:
    """Build a composite key from `doc_id` and a hash of the text.

    The key distinguishes documents with null or reused ids. Duplicate rows share a key.
    """
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash)


def one_row_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Deduplicate `df` by `key`, keeping only the keys listed in the single-column `keys_df`."""
    key_col = "key" + "_" * max(len(column) for column in df.columns)
    deduplicated = df.withColumn(key_col, key).dropDuplicates([key_col])
    return deduplicated.join(keys_df.toDF(key_col), key_col, "left_semi").drop(key_col)
