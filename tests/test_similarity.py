from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa

from ledgerscope.operators import similarity


def test_dense_sets_yield_few_candidates_with_high_recall(spark, monkeypatch):
    rng = Random(0)
    sets = [
        rng.sample(range(500), rng.choice([12, 17, 40, 70, 70, 70]))
        for _ in range(1700)
    ]
    sets += [members[rng.randrange(len(members) // 3) :] for members in sets[:300]]
    owners, members = np.array(
        [(n, member) for n, items in enumerate(sets) for member in items]
    ).T
    candidate_counts = []
    find_candidates = similarity._candidates

    def candidates_spy(*args):
        candidates_df = find_candidates(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(similarity, "_candidates", candidates_spy)
    memberships_df = spark.createDataFrame(
        pa.table({"owner": owners, "member": members})
    )
    actual = set(
        map(
            tuple,
            similarity.find_similar_sets(memberships_df, Fraction(7, 10), 5).collect(),
        )
    )

    matrix = np.zeros((len(sets), 500))
    matrix[owners, members] = 1
    intersection = matrix @ matrix.T
    union = matrix.sum(axis=1) + matrix.sum(axis=1)[:, None] - intersection
    pairs = zip(*np.nonzero(np.triu(10 * intersection >= 7 * union, 1)), strict=True)
    expected = {
        (a, b, intersection[a, b], intersection[a, b] / union[a, b]) for a, b in pairs
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 200
    assert candidate_counts[0] < 0.002 * len(sets) ** 2 / 2
