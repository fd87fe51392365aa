"""Exact deduplication against a persistent digest index, using only built-in Spark functions."""

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from ledgerscope.llm.support.buckets import BucketedTable
from ledgerscope.llm.support.frames import (
    document_key,
    one_row_per_key,
    stage,
    text_or_empty,
)
from ledgerscope.operators.skew import salted_join
from ledgerscope.session import shuffle_partitions
from ledgerscope.sources.files import is_file, publish_text, read_text
from ledgerscope.sources.scratch import release


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 text, lowercasing only ASCII letters."""
    text = text_or_empty(text)
    is_ascii = octet_length(text) == length(text)
    ascii_lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return unhex(sha2(when(is_ascii, lower(text)).otherwise(ascii_lowered), 256))


class DigestIndex:
    """Persistent index of all accepted texts, stored in a table bucketed and sorted by digest.

    Each batch is compared with the index using a sort-merge anti-join that shuffles only the
    batch's digests. The index persists across sessions and can be reopened from its `location`.
    `buckets` applies only when the index is created. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        layout_path = f"{location}/layout.json"
        if not is_file(spark, layout_path):
            layout = {"buckets": buckets or shuffle_partitions(spark)}
            publish_text(spark, layout_path, json.dumps(layout), f"{location}/drafts")
        self.buckets = int(json.loads(read_text(spark, layout_path))["buckets"])
        schema = "digest binary, keep_id long"
        self._table = BucketedTable(
            spark, f"{location}/digests", schema, "digest", self.buckets
        )

    def entries(self) -> DataFrame:
        """Return each indexed `digest` with the `keep_id` of its retained document."""
        return self._table.read()

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, documents: DataFrame) -> DataFrame:
        """Flag duplicates in a batch and append its new digests to the index.

        Returns, per input row: `doc_id`, `keep_id` (the document retained for that text),
        `group_size` (rows in this batch with that text), `kept`, `text_sha256` and document `key`.

        An already indexed document takes precedence; otherwise the largest `doc_id` is retained,
        with null ranked lowest. Null text equals empty text. Exactly one of any identical rows is
        kept. Idempotent: retrying a batch after a crash gives the same result with no duplicates.
        """
        rows = stage(
            documents.select(
                document_key().alias("key"),
                text_digest(col("text")).alias("digest"),
                monotonically_increasing_id().alias("row"),
            )
        )
        # Materialize, or the optimizer could push the anti-join down and shuffle every duplicate.
        digest_groups = stage(
            rows.groupBy("digest").agg(
                F.max(struct("key", "row")).alias("best"),
                count("*").alias("group_size"),
            )
        )
        new_groups = self.unseen(digest_groups).withColumns(
            {"keep_id": col("best.key.doc_id"), "is_new": lit(True)}
        )
        existing_groups = digest_groups.join(self.entries().hint("merge"), "digest")
        resolved = stage(
            new_groups.unionByName(existing_groups.withColumn("is_new", lit(False)))
        )
        release(digest_groups)
        new_entries = resolved.filter("is_new").select("digest", "keep_id")
        self._table.append(new_entries.repartition(self.buckets, "digest"))

        is_best = col("row") == col("best.row")
        return salted_join(rows, resolved, ["digest"], spread_by=["row"]).select(
            "key.doc_id",
            "keep_id",
            "group_size",
            (is_best & col("keep_id").eqNullSafe(col("key.doc_id"))).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "key",
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Add a batch to the index and return its deduplicated rows with all their columns."""
        retained_keys = self.add(documents).filter("kept").select("key")
        return one_row_per_key(documents, document_key(), retained_keys)
