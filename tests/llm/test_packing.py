from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerscope.llm.packing.cutting_stock import (
    best_patterns,
    plan_cuts,
    solve_relaxation,
)
from ledgerscope.llm.packing.sequences import (
    assemble_sequences,
    split_documents,
    place_pieces,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
)


def validate_and_get_lengths(pieces, capacity):
    """Assert that sequences are contiguous and correctly padded; return their unpadded lengths."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    lengths = []
    for sequence_pieces in sequences.values():
        total = 0
        for piece in sorted(sequence_pieces, key=lambda piece: piece.offset):
            assert piece.offset == total
            total += piece.length
        assert total <= capacity
        assert {p.padded_length for p in sequence_pieces} == {
            total if total.bit_count() == 1 else capacity
        }
        lengths.append(total)
    return lengths


def test_knapsack_finds_optimal_pattern_containing_each_size():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.1, 0.19, -0.2, 0.41])
    feasible = np.array([p for p in product(range(9), repeat=4) if sizes @ p <= 26])
    for item, pattern in enumerate(best_patterns(sizes, prices, 26)):
        assert pattern[item] and sizes @ pattern <= 26
        assert prices @ pattern == pytest.approx(
            (feasible[feasible[:, item] > 0] @ prices).max()
        )


def test_column_generation_is_optimal_on_first_fit_worst_case():
    # First fit decreasing needs 11,000 bins here.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6000, 6000, 6000])
    assert solve_relaxation(sizes, demand, 100, 0).repeats.sum() == pytest.approx(9000)
    assert plan_cuts(sizes, demand, 100, 0).repeats.sum() == 9000


@pytest.mark.parametrize("most", [3, 1000, 10**11])
def test_cutting_plans_meet_demand_exactly(most):
    for seed in range(10):
        rng = np.random.default_rng(seed)
        sizes = np.unique(rng.integers(1, 257, 40))
        demand = rng.integers(1, most, len(sizes))
        plan = plan_cuts(sizes, demand, 256, 1e-4)
        assert (plan.repeats @ plan.patterns == demand).all()
        assert (plan.patterns @ sizes <= 256).all()


def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer, library_tokenizer
):
    rows = make_edge_case_rows()
    packed_df = place_pieces(
        split_documents(make_documents_df(spark, rows), tokenizer, 256), 256
    )
    pieces = packed_df.collect()
    validate_and_get_lengths(pieces, 256)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(len(sequences[p.sequence_id]) == p.padded_length for p in pieces)
    expected = Counter()
    for doc_id, text in rows:
        ids = (*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 256])
            for start in range(0, len(ids), 256)
        )
    assert expected == Counter(
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            tuple(sequences[p.sequence_id][p.offset :][: p.length]),
        )
        for p in pieces
    )


def test_packs_skewed_lengths_efficiently_and_preserves_other_columns(spark):
    rng = Random(0)
    rows = [(n, 700 if n % 3 == 0 else rng.randint(1, 2000)) for n in range(6000)]
    pieces_df = make_documents_df(spark, rows, "doc_id long, n long").withColumn(
        "length", col("n")
    )
    packed = place_pieces(pieces_df, max_sizes=128).collect()
    lengths = validate_and_get_lengths(packed, 4096)
    assert sorted((piece.doc_id, piece.length) for piece in packed) == rows
    assert sum(lengths) > 0.99 * 4096 * len(lengths)
    assert all(
        packed[0][name] == name
        for name in set(CONFLICTING_COLUMNS) - {"length", "offset", "sequence_id"}
    )


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert (
        place_pieces(split_documents(make_documents_df(spark, []), tokenizer)).collect()
        == []
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = spark.createDataFrame(
        [(1, 4097), (2, None), (3, 5)], "doc_id long, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(pieces_df)
