"""Jobs that run the corpus operators on a data folder with production parameters.

The folder contains `documents`, `labels`, `embeddings` and `pages`, each as `<name>.parquet`. Large
outputs (token ids, cleaned texts, payloads) are reported as digests so that two runs can be
compared cheaply. Models, indexes and archives are built in scratch space.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from ledgerscope.llm.bpe.tokenizer import BpeTokenizer
from ledgerscope.llm.exact_dedup import DigestIndex
from ledgerscope.llm.jaccard.join import JaccardJoin
from ledgerscope.llm.katz.corpus import encode_corpus
from ledgerscope.llm.katz.model import train_model
from ledgerscope.llm.packing.sequences import split_documents, place_pieces
from ledgerscope.llm.passages.dedup import PassageDedup
from ledgerscope.llm.pii.candidates import STRICT_KINDS
from ledgerscope.llm.pii.detector import PiiDetector
from ledgerscope.llm.pii.examples import generate_synthetic_examples
from ledgerscope.llm.toxicity.classifier import REJECT_THRESHOLD, train_classifier
from ledgerscope.llm.vectors.dedup import find_near_duplicates
from ledgerscope.llm.warc import WarcArchive
from ledgerscope.sources.scratch import scratch_path


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into sequences of at most 4,096 tokens and return their positions."""
    chunks_df = split_documents(_table(spark, folder, "documents"), BpeTokenizer())
    checksum = crc32("ids").alias("ids_crc32")
    return place_pieces(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a Katz trigram model trained with one of seven folds held out."""
    held_out = _in_fold(2, of=7)
    corpus = encode_corpus(_table(spark, folder, "documents"), training=~held_out)
    scores_df = train_model(corpus, scratch_path(spark, "model")).score_corpus(corpus)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges and component within its label at cosine similarity 0.98."""
    return find_near_duplicates(_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return JaccardJoin().classes(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and hash the remaining text."""
    cleaned_df = PassageDedup().clean(_table(spark, folder, "documents"))
    return cleaned_df.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    index = DigestIndex(spark, scratch_path(spark, "digests"))
    return index.add(_table(spark, folder, "documents")).drop("key")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a new WARC archive and read back each page's record."""
    archive = WarcArchive(spark, scratch_path(spark, "archive"))
    archive.write(_table(spark, folder, "pages"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return archive.read().select(columns)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = BpeTokenizer().round_trip(col("text")).alias("tokens")
    return (
        _table(spark, folder, "documents")
        .select("doc_id", tokens)
        .select(
            "doc_id",
            size("tokens.ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("tokens.ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one of three label folds from training."""
    documents_df = _table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    classifier = train_classifier(
        documents_df, _table(spark, folder, "labels").filter(~held_out)
    )
    return documents_df.select(
        "doc_id",
        held_out.alias("held_out"),
        classifier.score(col("text")).alias("score"),
    ).withColumn("predicted", (col("score") >= REJECT_THRESHOLD).cast("int"))


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's strict PII matches, plus all detected spans."""
    detected = (
        PiiDetector.fit(generate_synthetic_examples(spark))
        .spans(col("text"))
        .alias("found")
    )

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter("found.certain.kind", lambda k: k == kind)).cast("long")

    def format_spans(column: str) -> Column:
        entries = transform(
            column, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return (
        _table(spark, folder, "documents")
        .select("doc_id", detected)
        .select(
            "doc_id",
            *[count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS],
            sha2(format_spans("found.certain"), 256).alias("base_sha256"),
            format_spans("found.all").alias("spans"),
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `of` equals `fold`; false for a null id."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
