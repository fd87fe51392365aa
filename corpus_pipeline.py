"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the data directory. Every stage except the last preserves its input columns, including
extra ones. All stages accept null and empty texts, null ids, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from ledgerscope.llm.bpe.tokenizer import BpeTokenizer
from ledgerscope.llm.exact_dedup import DigestIndex
from ledgerscope.llm.jaccard.join import JaccardJoin
from ledgerscope.llm.packing.sequences import split_documents, place_pieces
from ledgerscope.llm.pii.detector import PiiDetector
from ledgerscope.llm.pii.examples import generate_synthetic_examples
from ledgerscope.llm.support.frames import stage
from ledgerscope.llm.toxicity.classifier import train_classifier
from ledgerscope.sources.scratch import release, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on `labels.parquet` and drop documents scoring 0.7 or higher.

    Documents with no words are kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return train_classifier(docs, labels).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null counts as empty."""
    return DigestIndex(spark, scratch_path(spark, "digests")).drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster, and all texts with no words."""
    return JaccardJoin().drop_near_copies(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and update `n_chars` to match. No rows are dropped."""
    redacted = PiiDetector.fit(generate_synthetic_examples(spark)).redact(col("text"))
    updates = {"text": redacted}
    if "n_chars" in docs.columns:
        is_changed = redacted != col("text")
        updates["n_chars"] = when(is_changed, length(redacted)).otherwise(
            col("n_chars")
        )
    return docs.withColumns(updates)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most 4,096 tokens.

    Each piece includes its token `ids` for `assemble_sequences`. Empty text yields one EOS token.
    """
    pieces = split_documents(docs, BpeTokenizer()).withColumn("ids_crc32", crc32("ids"))
    return place_pieces(pieces).select(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "padded_length", "ids"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet` in `sf_dir`, materializing each stage's output."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, transform in STAGES:
        previous = docs
        docs = stage(transform(spark, docs, sf_dir))
        release(previous)
    return docs
