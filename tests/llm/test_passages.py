import math
import os
import tracemalloc
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest

from ledgerscope.llm.passages.dedup import PassageDedup
from ledgerscope.llm.passages.induced_sort import sort_suffixes
from ledgerscope.llm.passages.spill import Workspace
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def remove_repeats_brute_force(rows, window):
    texts = [(math.inf if n is None else n, (text or "").encode()) for n, text in rows]
    min_rank_by_window = {}
    for rank, data in sorted(texts):
        for start in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[start : start + window], rank)
    for (doc_id, _), (rank, data) in zip(rows, texts, strict=True):
        removed_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                removed_mask[start : start + window] = [True] * window
        cleaned = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), sum(
            is_removed for is_removed, _ in groupby(removed_mask)
        ), cleaned


def test_suffix_and_lcp_arrays_match_naive_sort():
    rng = Random(0)
    for _ in range(150):
        period = rng.choices(range(1, rng.randint(2, 5)), k=rng.choice([1, 3, 7, 120]))
        text, max_lcp = (period * 120)[: rng.randrange(120)] + [0], rng.randint(1, 40)
        workspace = Workspace(
            memory_bytes=rng.choice([64, 10**6]), block=rng.randint(1, 60)
        )
        result = sort_suffixes(np.array(text, np.uint16), 5, max_lcp, workspace)
        suffixes = sorted(text[start:] for start in range(len(text)))
        lcp_lengths = [
            min(len(os.path.commonprefix(pair)), max_lcp) for pair in pairwise(suffixes)
        ]
        assert result.positions.tolist() == [
            len(text) - len(suffix) for suffix in suffixes
        ]
        assert result.commons.tolist() == [0, *lcp_lengths]


def test_suffix_sort_spills_to_disk_when_over_memory_budget():
    text = np.append(np.random.default_rng(0).integers(1, 5, 300_000), 0).astype(
        np.uint16
    )
    tracemalloc.start()
    spilled_result = sort_suffixes(
        text, 5, 20, Workspace(memory_bytes=4096, block=2048)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < spilled_result.positions.nbytes / 4
    assert all(
        map(np.array_equal, spilled_result, sort_suffixes(text, 5, 20, Workspace()))
    )


@pytest.mark.parametrize(
    "dedup",
    [
        PassageDedup(),
        PassageDedup(shard_bytes=9000, chunk_bytes=5000, space=Workspace(1024, 500)),
        PassageDedup(window=13, chunk_bytes=5000),
        PassageDedup(window=250, chunk_bytes=5000),
    ],
)
def test_removed_bytes_match_brute_force(spark, no_broadcast, dedup):
    rng = Random(0)
    source, texts = generate_text(rng, 600), []
    for _ in range(80):
        start = rng.randrange(len(source) - 400)
        passage = source[start : start + rng.choice([48, 49, 50, 51, 90, 400])]
        texts.append(
            f"{generate_text(rng, rng.randrange(12))}é{passage}è{generate_text(rng, 3)}"
        )
    texts += [
        f"{generate_text(rng, 4)}{source[:52]}{generate_text(rng, 4)}"
        for _ in range(200)
    ]
    texts += [
        source[1000:1030],
        source[1030:1060],
        source[1000:1060],
        "ab" * 90,
        "a" * 50,
    ]
    rows = make_edge_case_rows(3000) + list(
        zip(rng.sample(range(100, 999), len(texts)), texts, strict=True)
    )
    cleaned = [
        (*row[:4], bytes(row.kept))
        for row in dedup.clean(make_documents_df(spark, rows)).collect()
    ]
    assert_same_rows(cleaned, remove_repeats_brute_force(rows, dedup.window))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_same_rows(
        PassageDedup().clean(make_documents_df(spark, rows)).collect(),
        remove_repeats_brute_force(rows, 50),
    )
