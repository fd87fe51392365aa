from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerscope.llm.jaccard.join import JaccardJoin
from ledgerscope.llm.jaccard.shingles import ShingleSets
from ledgerscope.llm.jaccard.tiles import Tile
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    compute_component_ids,
    split_words,
    make_word,
)


def make_shingle_set(text, width=5):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, threshold):
    pairs = combinations(
        [(index, shingles) for index, shingles in enumerate(shingle_sets) if shingles],
        2,
    )
    return {(i, j) for (i, a), (j, b) in pairs if len(a & b) >= threshold * len(a | b)}


def compute_expected_clusters(rows, join):
    shingle_sets = [make_shingle_set(text, join.shingle_words) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    components = compute_component_ids(
        ids, find_similar_pairs(shingle_sets, join.threshold)
    )
    return list(zip(ids, map(len, shingle_sets), components, strict=True))


def generate_text_variants(rng, count, num_words, max_edits):
    """Generate edited and truncated variants of one text, some below the similarity threshold."""
    original = generate_text(rng, num_words).split()
    texts = []
    for _ in range(count):
        edited = original[: num_words - rng.randrange(num_words // 8 + 1)]
        for _ in range(rng.randint(1, max_edits)):
            edited[rng.randrange(len(edited))] = make_word(rng.randrange(10**6))
        texts.append(" ".join(edited))
    return texts


def test_bitmap_filter_keeps_all_similar_pairs_and_prunes_most_others():
    texts = sorted(
        generate_text_variants(Random(0), 150, 140, 6),
        key=lambda text: len(make_shingle_set(text)),
    )
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    columns = {
        "band": [6] * len(texts),
        "size": shingle_sets.sizes,
        "signature": shingle_sets.signatures(),
    }
    tile = Tile(pa.record_batch(columns), Fraction(4, 5))
    candidates = {
        (a, b) for a in range(150) for b in tile.may_link(a, np.arange(a + 1, 150))
    }
    similar_pairs = find_similar_pairs(
        [make_shingle_set(text) for text in texts], Fraction(4, 5)
    )
    assert (
        similar_pairs
        and similar_pairs <= candidates
        and len(candidates) < 0.2 * 150 * 149 / 2
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(tile_sets=12, common_shingles=5),
        JaccardJoin(shingle_words=2, threshold=Fraction(2, 5), tile_shingles=2000),
    ],
)
def test_clusters_match_brute_force(spark, no_broadcast, join):
    rng = Random(0)
    texts = generate_text_variants(rng, 160, 70, 3)
    for num_words in (8, 20, 37, 69, 135, 270):
        texts += generate_text_variants(rng, 10, num_words, 1 + num_words // 30)
    boilerplate = generate_text(rng, 50)
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 30))}" for _ in range(60)
    ]
    rows = make_edge_case_rows(3000) + list(
        zip(rng.sample(range(100, 999), len(texts)), texts, strict=True)
    )
    assert_same_rows(
        join.classes(make_documents_df(spark, rows)).collect(),
        compute_expected_clusters(rows, join),
    )


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    def make_text(start, num_shingles):
        return " ".join(make_word(start + n) for n in range(num_shingles + 4))

    chained_rows = [
        (3, make_text(0, 100)),
        (2, make_text(0, 80)),
        (1, make_text(0, 64)),
        (1, make_text(0, 64)),
    ]
    unmatched_rows = [
        (4, make_text(500, 100)),
        (5, make_text(500, 79)),
        (6, None),
        (7, " "),
        (None, "alone"),
    ]
    input_df = make_documents_df(spark, chained_rows + unmatched_rows)
    deduped_df = JaccardJoin().drop_near_copies(input_df)
    assert deduped_df.columns == input_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        [chained_rows[-1], *unmatched_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(make_documents_df(spark, [])).collect() == []
