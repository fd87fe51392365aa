import math
from dataclasses import replace

import numpy as np

from ledgerscope.llm.vectors import dedup
from ledgerscope.llm.vectors.dedup import GraphSearchConfig, find_near_duplicates
from ledgerscope.llm.vectors.graph import (
    build_graph,
    greedy_search,
    find_medoids,
    robust_prune,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents_df, compute_component_ids

SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_test_vectors():
    """Return embedding rows and their ground-truth adjacency matrix.

    Includes random vectors, neighbors on both sides of the similarity threshold,
    a dense cluster and exact duplicates.
    """
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(900, 32)))
    neighbors = base[:400] + rng.uniform(0.01, 0.045, (400, 1)) * rng.normal(
        size=(400, 32)
    )
    dense_cluster = base[0] + 0.02 * rng.normal(size=(500, 32))
    vectors = np.vstack(
        [base, 3 * neighbors, dense_cluster, base[:50], base[:50]]
    ).astype(np.float32)
    labels = np.concatenate(
        [np.arange(1300) % 2, np.zeros(550, int), np.arange(50) % 2]
    )
    normalized = l2_normalize(vectors.astype(np.float64))
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return (
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True)),
        adjacency,
    )


def test_robust_prune_drops_occluded_neighbor():
    angles = np.array([0, 0.3, 0.35, -0.5])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbors = robust_prune(
        vectors, np.array([0]), np.array([[2, 1, 3, 0, 1, -1]]), 3, 1.2
    )
    assert neighbors.tolist() == [[1, 3, -1]]


def test_greedy_search_from_medoids_finds_nearest_neighbor():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(1500, 64))).astype(np.float32)
    queries = l2_normalize(vectors[:300] + 0.02 * rng.normal(size=(300, 64))).astype(
        np.float32
    )
    entry_points = np.tile(find_medoids(vectors), (300, 1))
    visited = greedy_search(
        vectors, build_graph(vectors, 20, 20, 1.2), queries, entry_points, 20
    )
    assert (visited == np.arange(300)[:, None]).any(axis=1).mean() >= 0.9
    assert (visited >= 0).sum(axis=1).mean() < 50


def test_recall_against_brute_force_over_many_shards(spark, no_broadcast):
    rows, adjacency = generate_test_vectors()
    config = GraphSearchConfig(shard_size=300)
    result = sorted(
        find_near_duplicates(make_documents_df(spark, rows, SCHEMA), config).collect()
    )
    actual_counts = np.array([row.n_links for row in result])
    expected_counts = adjacency.sum(axis=1)
    assert (actual_counts <= expected_counts).all()
    recall = (
        actual_counts[expected_counts > 0] / expected_counts[expected_counts > 0]
    ).mean()
    assert recall >= 0.98 and math.isclose(
        result[0].audited_recall, recall, abs_tol=0.01
    )
    components = compute_component_ids(
        list(range(len(rows))), zip(*np.nonzero(adjacency), strict=True)
    )
    assert all(components[row.component_id] == components[row.vec_id] for row in result)
    assert (
        np.mean([row.component_id == components[row.vec_id] for row in result]) >= 0.99
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)


def test_failed_recall_audit_retries_with_wider_beam(spark, monkeypatch, caplog):
    beam_widths, original_search = [], dedup._search

    def miss_on_first_attempt(points, config):
        beam_widths.append(config.beam)
        return original_search(
            points, config if len(beam_widths) > 1 else replace(config, cosine=0.9999)
        )

    monkeypatch.setattr(dedup, "_search", miss_on_first_attempt)
    result_df = find_near_duplicates(
        make_documents_df(spark, [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)], SCHEMA)
    )
    assert beam_widths == [20, 40] and "recall 0.000" in caplog.text
    assert sorted(result_df.collect()) == [(1, 1, 1, True, 1.0), (2, 1, 1, False, 1.0)]


def test_parallel_vectors_are_fully_linked_across_shards(spark):
    rows = [(n, [float(n + 1), 0.0], 0) for n in range(60)]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows, SCHEMA), GraphSearchConfig(shard_size=40)
    )
    assert {(row.n_links, row.component_id) for row in result_df.collect()} == {(59, 0)}


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    expected = [(n, 0, n, True) for n in range(len(rows))]
    for row, expected_row in [
        ((20, [1.0, 0.0], None), (20, 0, 20, True)),
        ((21, [1.0, 0.0], None), (21, 0, 21, True)),
        ((22, [1.0, 0.0], 1), (22, 0, 22, True)),
        ((23, [1.0, 0.0, 0.0], 0), (23, 0, 23, True)),
        ((24, [3e38, 1e36], 0), (24, 3, 24, True)),
        ((25, [1e-40, 0.0], 0), (25, 3, 24, False)),
        ((25, [1e-40, 0.0], 0), (25, 3, 24, False)),
        ((None, [1.0, 0.1], 0), (None, 3, 24, False)),
    ]:
        rows.append(row)
        expected.append(expected_row)
    result_df = find_near_duplicates(make_documents_df(spark, rows, SCHEMA)).drop(
        "audited_recall"
    )
    assert_same_rows(result_df.collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [], SCHEMA)).collect() == []
