import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from ledgerscope.llm.katz.corpus import encode_corpus
from ledgerscope.llm.katz.model import KatzModel, train_model
from ledgerscope.llm.katz.ngrams import good_turing_discounts
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for *context, token in self.ngrams(text):
                for start in range(order):
                    self.followers[tuple(context[start:])][token] += 1
        self.losses = [
            good_turing_discounts(
                Counter(
                    n
                    for history, counts in self.followers.items()
                    if len(history) == k
                    for n in counts.values()
                )
            )
            for k in range(order)
        ]
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        self.weight = cache(self._weight)

    def ngrams(self, text):
        tokens = ["start"] * (self.order - 1) + split_words(text) + ["end"]
        return zip(*(tokens[shift:] for shift in range(self.order)), strict=False)

    def probability(self, context, token):
        if count := self.followers.get(context, {}).get(token):
            return (count - self.losses[len(context)][min(count, 6)]) / self.totals[
                context
            ]
        return self.weight(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def _weight(self, context):
        observed = self.followers.get(context, ())
        leftover_mass = 1 - math.fsum(
            self.probability(context, token) for token in observed
        )
        lower_order_mass = (
            math.fsum(self.probability(context[1:], token) for token in observed)
            if context
            else 0
        )
        return leftover_mass / (1 - lower_order_mass)

    def row(self, doc_id, text):
        unigram_counts = self.followers[()]
        ngrams = list(self.ngrams(text))
        counts = [unigram_counts[ngram[-1]] for ngram in ngrams]
        total = self.totals[()]
        base_score = math.fsum(
            math.log10((n + 1) / (total + len(unigram_counts) + 1)) for n in counts
        )
        score = math.fsum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return doc_id, len(counts), sum(n > 0 for n in counts), total, base_score, score


def assert_scores(result_df, reference, rows):
    def sort_rows(scored_rows):
        return sorted(scored_rows, key=lambda row: (repr(row[:3]), row[4]))

    expected = sort_rows(reference.row(*row) for row in rows)
    for actual_row, expected_row in zip(
        sort_rows(map(tuple, result_df.collect())), expected, strict=True
    ):
        assert actual_row[:4] == expected_row[:4]
        assert actual_row[4:] == pytest.approx(expected_row[4:], rel=1e-9)


def test_total_discount_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = good_turing_discounts(count_of_counts)
    assert sum(
        discounts[count] * count_of_counts[count] for count in range(1, 6)
    ) == pytest.approx(count_of_counts[1])
    assert good_turing_discounts({2: 7})[1:6] == [0.5] * 5


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_normalized_reference_model(spark, tmp_path, no_broadcast, order):
    rng = Random(order)
    rows = make_edge_case_rows(5000) + [
        (100 + n, generate_text(rng, 80, 300)) for n in range(150)
    ]
    is_training = col("doc_id") % 4 != 1
    corpus = encode_corpus(
        make_documents_df(spark, rows), is_training, chunk_bytes=20_000
    )
    model = train_model(corpus, str(tmp_path / "model"), order, shard_tokens=3000)

    reference = ReferenceKatzModel(
        [text for n, text in rows if n is not None and n % 4 != 1], order
    )
    assert_scores(model.score_corpus(corpus, waves=order - 1), reference, rows)
    for context in rng.sample(sorted(reference.followers, key=repr), 30):
        tokens = [*reference.followers[()], "unknown"]
        assert math.fsum(
            reference.probability(context, t) for t in tokens
        ) == pytest.approx(1, abs=1e-9)


def test_persisted_model_scores_new_documents(spark, tmp_path):
    texts = ["a b c"] * 9 + ["b c d", "c"]
    model_path = str(tmp_path / "model")
    train_model(encode_corpus(make_documents_df(spark, enumerate(texts))), model_path)
    rows = [(1, "a b d"), (2, "never seen"), (3, None), (4, "A B C")]
    assert_scores(
        KatzModel(spark, model_path).score(make_documents_df(spark, rows)),
        ReferenceKatzModel(texts, 3),
        rows,
    )


def test_training_processes_multiple_shards_per_task(spark, tmp_path):
    rng = Random(0)
    parallelism = spark.sparkContext.defaultParallelism
    rows = [
        (n, " ".join(rng.choices("abcdefghijkl", k=99))) for n in range(4 * parallelism)
    ]
    corpus = encode_corpus(make_documents_df(spark, rows))
    model = train_model(corpus, str(tmp_path / "model"), shard_tokens=100)
    assert 0 < len(list(tmp_path.glob("model/weights/*.parquet"))) <= parallelism
    assert_scores(
        model.score_corpus(corpus),
        ReferenceKatzModel([text for _, text in rows], 3),
        rows,
    )


def test_fully_held_out_corpus_scores_zero(spark, tmp_path):
    corpus = encode_corpus(
        make_documents_df(spark, [(1, "a b"), (2, None)]), training=lit(False)
    )
    scores_df = train_model(corpus, str(tmp_path / "model")).score_corpus(corpus)
    assert sorted(scores_df.collect()) == [
        (1, 3, 0, 0, 0.0, 0.0),
        (2, 1, 0, 0, 0.0, 0.0),
    ]


def test_model_trained_on_empty_corpus_scores_zero(spark, tmp_path):
    corpus = encode_corpus(make_documents_df(spark, []))
    model = train_model(corpus, str(tmp_path / "model"))
    assert model.score_corpus(corpus).collect() == []
    assert model.score(make_documents_df(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]
