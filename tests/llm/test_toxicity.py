from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerscope.llm.toxicity.classifier import train_classifier
from ledgerscope.llm.toxicity.kneser_ney import SYMBOL_BITS
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_word,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(rng):
    """Generate text with a few synthetic toxic words, including rare variants of one stem."""
    words = generate_text(rng, 100).split()
    for index in rng.sample(range(100), 4):
        words[index] = rng.choice(
            ["Zounds!", "wretch", "quazz" + make_word(rng.randrange(10**5))]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(0)
    rows = [
        (n, generate_toxic_text(rng) if n % 8 == 0 else generate_text(rng, 100))
        for n in range(100, 900)
    ]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows]
    labels += [
        (None, 1),
        (1, 0),
        (2, None),
        (8, 0),
        (8, 0),
        (10, 0),
        (104, 0),
        (5000, 1),
    ]
    return train_classifier(
        make_documents_df(spark, rows + make_edge_case_rows()),
        make_documents_df(spark, labels, LABEL_SCHEMA),
    )


def test_classifies_unseen_texts_of_any_length(spark, classifier):
    rng = Random(1)
    toxic_texts = [generate_toxic_text(rng) for _ in range(50)] + [
        generate_toxic_text(rng) * 500,
        "a quazzling",
    ]
    clean_texts = [generate_text(rng, rng.randint(1, 300)) for _ in range(200)]
    clean_texts.append(generate_text(rng, 30_000) + " wretch")
    input_df = make_documents_df(spark, enumerate(toxic_texts + clean_texts))
    filtered_df = classifier.drop_toxic(input_df)
    assert filtered_df.columns == input_df.columns
    retained_texts = {row.text for row in filtered_df.collect()}
    assert set(clean_texts) <= retained_texts and retained_texts.isdisjoint(
        toxic_texts[50:]
    )
    assert len(retained_texts.intersection(toxic_texts)) <= 0.05 * len(toxic_texts)


def test_both_class_models_are_normalized_for_any_context(classifier):
    symbols = np.arange(len(classifier.models.lexicon) + 2)
    for context in (0, 1, 2, 1 << SYMBOL_BITS | 1, 3 << SYMBOL_BITS | 2):
        for is_toxic in (False, True):
            probs = classifier.models.probabilities(
                context << SYMBOL_BITS | symbols, is_toxic
            )
            assert probs.sum() == pytest.approx(1) and probs[1:].all()


def test_edge_cases_score_low_and_blank_texts_score_zero(spark, classifier):
    scored = (
        make_documents_df(spark, make_edge_case_rows())
        .select("text", classifier.score(col("text")))
        .collect()
    )
    assert len(scored) == len(make_edge_case_rows())
    assert all(
        0 < score < 0.7 if (text or "").strip() else score == 0
        for text, score in scored
    )


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), ([(1, "a b"), (2, "c")], [(1, 0), (2, 0)])]
)
def test_keeps_all_rows_when_training_set_lacks_a_class(spark, rows, labels):
    trivial_classifier = train_classifier(
        make_documents_df(spark, rows), make_documents_df(spark, labels, LABEL_SCHEMA)
    )
    assert trivial_classifier.drop_toxic(make_documents_df(spark, rows)).count() == len(
        rows
    )
    assert (
        trivial_classifier.drop_toxic(
            make_documents_df(spark, [(3, "any words")])
        ).count()
        == 1
    )
