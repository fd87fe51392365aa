"""Train, store and apply a Katz backoff model.

An observed n-gram's probability is its Good-Turing discounted count divided by its context's count.
Any other word gets the context's backoff weight times its probability given the next shorter
context. No n-grams are pruned.

Counts and weights are Parquet tables bucketed by shard, so scoring never shuffles the model: each
text chunk sends its distinct n-grams to the shards and scores its tokens from the responses.
"""

import json
import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, posexplode, xxhash64

from ledgerscope.llm.katz.corpus import Corpus, WordCounts, encode_corpus
from ledgerscope.llm.katz.ngrams import good_turing_discounts
from ledgerscope.llm.katz.shards import (
    COUNT_SCHEMA,
    SCORE_SCHEMA,
    WEIGHT_SCHEMA,
    Estimator,
    ShardLayout,
)
from ledgerscope.llm.support.buckets import BucketedTable
from ledgerscope.llm.support.exchange import (
    BLOCK_SCHEMA,
    LARGE_ROW_WRITE_OPTIONS,
    Exchange,
)
from ledgerscope.llm.support.frames import stage
from ledgerscope.session import shuffle_partitions
from ledgerscope.sources.files import publish_text, read_text
from ledgerscope.sources.scratch import release

SHARD_TOKENS = 1_000_000

_MAX_BUCKETS = 50_000
# Python task startup costs about as much as scanning a shard, so each task handles several shards.
_SHARDS_PER_BUCKET = 4
# Score in sequential passes (waves) to limit how many requests and responses are on disk at once.
_WAVES = 4
_MIN_WAVE_TOKENS = 30_000_000
_MAX_WAVE_TOKENS_PER_SHARD = 10_000_000


class KatzModel:
    """A Katz backoff model loaded from the `location` written by `train_model`."""

    def __init__(self, spark: SparkSession, location: str):
        metadata = json.loads(read_text(spark, f"{location}/model.json"))
        self.vocabulary = spark.read.parquet(f"{location}/vocabulary")
        layout = ShardLayout(
            metadata["order"], metadata["shards"], WordCounts.of(self.vocabulary)
        )
        self._estimator = Estimator(layout, np.array(metadata["losses"]))
        num_buckets = metadata.get("buckets", layout.shards)
        count_table = _shard_table(
            spark, f"{location}/counts", COUNT_SCHEMA, num_buckets
        )
        weight_table = _shard_table(
            spark, f"{location}/weights", WEIGHT_SCHEMA, num_buckets
        )
        self._shards = (
            count_table.read()
            .drop("tallies")
            .join(weight_table.read().hint("merge"), "key")
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` per row.

        `score` is the log10 probability of the text's words and end token. `base_score` is the same
        under a unigram model with add-one smoothing, and `n_known` counts in-vocabulary tokens.
        All out-of-vocabulary words map to one token. A null or blank text is scored on its end
        token alone, and a model trained on an empty corpus scores every text as 0.
        """
        corpus = encode_corpus(documents, vocabulary=self.vocabulary)
        scores = self.score_corpus(corpus)
        release(corpus.chunks)
        return scores

    def score_corpus(self, corpus: Corpus, waves: int | None = None) -> DataFrame:
        """Score documents already encoded with this model's vocabulary. See `score`."""
        layout = self._estimator.layout
        num_chunks, num_tokens = corpus.chunks.agg(
            F.count("*"), F.sum("tokens")
        ).first()
        waves = waves or max(
            min(_WAVES, math.ceil((num_tokens or 1) / _MIN_WAVE_TOKENS)),
            math.ceil((num_tokens or 1) / layout.shards / _MAX_WAVE_TOKENS_PER_SHARD),
        )
        wave_id = pmod(xxhash64("key"), lit(waves))
        response_exchange = Exchange(num_chunks // waves)
        scores = [
            stage(self._wave(corpus.chunks.filter(wave_id == n), response_exchange))
            for n in range(waves)
        ]
        train_tokens = lit(layout.words.tokens).cast("long").alias("train_tokens")
        return reduce(DataFrame.union, scores).select(
            "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
        )

    def _wave(self, chunks: DataFrame, response_exchange: Exchange) -> DataFrame:
        estimator = self._estimator
        layout = self._estimator.layout
        requests = chunks.select("key", "block").mapInArrow(
            layout.send_requests, BLOCK_SCHEMA
        )
        responses = (
            self._shards.groupBy("key")
            .cogroup(Exchange(layout.shards).deliver(requests).groupBy("key"))
            .applyInArrow(
                lambda shard, blocks: estimator.answer(
                    shard, blocks, response_exchange
                ),
                BLOCK_SCHEMA,
            )
        )
        return (
            chunks.groupBy("key")
            .cogroup(response_exchange.deliver(responses).groupBy("key"))
            .applyInArrow(
                lambda chunk, blocks: estimator.score(chunk, blocks), SCORE_SCHEMA
            )
        )


def train_model(
    corpus: Corpus, location: str, order: int = 3, shard_tokens: int = SHARD_TOKENS
) -> KatzModel:
    """Train a model on the training documents of `corpus`, without deduplicating them.

    The vocabulary must have been built from `corpus` itself, and `location` must be new. The model
    is complete once its `model.json` exists.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    spark = corpus.chunks.sparkSession
    word_counts = WordCounts.of(corpus.vocabulary)
    num_shards = max(
        math.ceil(word_counts.tokens / shard_tokens), shuffle_partitions(spark)
    )
    layout = ShardLayout(order, num_shards, word_counts)
    exchange = Exchange(num_shards)
    parallelism = spark.sparkContext.defaultParallelism
    num_buckets = max(
        math.ceil(num_shards / _SHARDS_PER_BUCKET), min(num_shards, parallelism)
    )

    ngrams = corpus.chunks.select("key", "block").mapInArrow(
        layout.send_ngrams, BLOCK_SCHEMA
    )
    by_shard = exchange.deliver(ngrams).groupBy("key")
    count_table = _shard_table(spark, f"{location}/counts", COUNT_SCHEMA, num_buckets)
    count_table.append(
        by_shard.applyInArrow(lambda blocks: layout.add_up(blocks), COUNT_SCHEMA)
    )
    ngram_counts = count_table.read()

    discounts = _compute_discounts(word_counts, ngram_counts, order)
    estimator = Estimator(layout, np.array(discounts))
    masses = ngram_counts.select("counts").mapInArrow(
        estimator.send_masses, BLOCK_SCHEMA
    )
    weights = (
        ngram_counts.drop("tallies")
        .groupBy("key")
        .cogroup(exchange.deliver(masses).groupBy("key"))
        .applyInArrow(
            lambda shard, blocks: estimator.weigh(shard, blocks), WEIGHT_SCHEMA
        )
    )
    _shard_table(spark, f"{location}/weights", WEIGHT_SCHEMA, num_buckets).append(
        weights
    )
    corpus.vocabulary.write.parquet(f"{location}/vocabulary")
    metadata = json.dumps(
        {
            "order": order,
            "shards": num_shards,
            "buckets": num_buckets,
            "losses": discounts,
        }
    )
    publish_text(spark, f"{location}/model.json", metadata, f"{location}/drafts")
    return KatzModel(spark, location)


def _compute_discounts(
    word_counts: WordCounts, ngram_counts: DataFrame, order: int
) -> list[list[float]]:
    """Compute the discounts for each n-gram order from the counts of counts across all shards."""
    histograms = [
        dict(zip(word_counts.counts.tolist(), word_counts.words.tolist(), strict=True))
    ]
    histograms += [{} for _ in range(order - 1)]
    counts_of_counts = (
        ngram_counts.select(posexplode("tallies").alias("above_bigram", "tally"))
        .select("above_bigram", posexplode("tally").alias("count", "ngrams"))
        .groupBy("above_bigram", "count")
        .agg(F.sum("ngrams"))
    )
    for order_offset, count, num_ngrams in counts_of_counts.collect():
        histograms[order_offset + 1][count] = num_ngrams
    return [good_turing_discounts(histogram) for histogram in histograms]


def _shard_table(
    spark: SparkSession, folder: str, schema: str, num_buckets: int
) -> BucketedTable:
    return BucketedTable(
        spark,
        folder,
        schema,
        "key",
        min(num_buckets, _MAX_BUCKETS),
        LARGE_ROW_WRITE_OPTIONS,
    )
