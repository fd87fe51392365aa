"""Task-local n-gram tries and Good-Turing discounts.

N-grams are stored as columns of word ids in reverse order. The first k columns of a row are thus
the lower-order n-gram it backs off to, and all columns but the first are its context.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ledgerscope.llm.support.arrays import is_run_start, run_ids
from ledgerscope.llm.support.exchange import Records

# Counts above this are considered reliable (Katz, 1987).
MAX_DISCOUNTED_COUNT = 5
# Discount applied even to reliable counts, so every context reserves some mass for unseen words.
RESERVED_MASS = 0.01


@dataclass(frozen=True)
class Trie:
    """An n-gram trie storing, per depth, the nodes' backoff `parents` and the `words` they add.

    Depth 0 holds unigrams. Nodes are sorted by parent and then by word, and ids are below `span`.
    """

    span: int
    parents: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def of(
        cls, columns: Sequence[np.ndarray], span: int
    ) -> tuple["Trie", list[np.ndarray]]:
        """Build a trie from sorted n-grams and return it with each node's first row, per depth."""
        parents, words, first_rows = [], [], []
        is_parent_start = np.zeros(len(columns[0]), bool)
        for column in columns:
            is_node_start = is_parent_start | is_run_start(column)
            first_rows.append(np.flatnonzero(is_node_start))
            words.append(column.take(first_rows[-1]).astype(np.int64))
            parents.append(
                run_ids(is_parent_start.take(first_rows[-1])).astype(np.int64)
            )
            is_parent_start = is_node_start
        return cls(span, parents, words), first_rows

    @classmethod
    def from_records(cls, records: Records, span: int, order: int) -> "Trie":
        """Deserialise a trie from the output of `to_records`."""
        parents = [records[f"parent{depth}"] for depth in range(order)]
        return cls(span, parents, [records[f"word{depth}"] for depth in range(order)])

    def to_records(self) -> Records:
        """Serialise the nodes in a form that compresses well."""
        records = {}
        for depth, nodes in enumerate(zip(self.parents, self.words, strict=True)):
            records[f"parent{depth}"], records[f"word{depth}"] = nodes
        return records

    def columns(self, depth: int, nodes: np.ndarray) -> list[np.ndarray]:
        """Return the n-grams of the given `nodes` at `depth` as columns of word ids."""
        parent_columns = (
            self.columns(depth - 1, self.parents[depth].take(nodes)) if depth else []
        )
        return [*parent_columns, self.words[depth].take(nodes)]

    def ending_in(self, word: int, depth: int) -> slice:
        """Return the slice of nodes at `depth` whose n-grams end in `word`."""
        bounds = self.words[0].searchsorted([word, word + 1])
        for parents in self.parents[1 : depth + 1]:
            bounds = parents.searchsorted(bounds)
        return slice(*bounds)

    def find(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each n-gram's node per depth, or -1 if absent. The trie must not be empty."""
        nodes_by_depth, nodes = [], 0
        for parents, words, column in zip(
            self.parents, self.words, columns, strict=False
        ):
            node_keys = parents * self.span + words
            lookup_keys = nodes * self.span + column
            nodes = np.searchsorted(node_keys, lookup_keys)
            nodes[node_keys.take(nodes, mode="clip") != lookup_keys] = -1
            nodes_by_depth.append(nodes)
        return nodes_by_depth


def good_turing_discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Return the discounts to subtract from counts 0, 1, 2 ...; the last covers all higher counts.

    Falls back to 0.5 where the counts of counts are too irregular to give a valid discount.
    """
    num_ngrams = [
        counts_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    cutoff_ratio = (
        (MAX_DISCOUNTED_COUNT + 1) * num_ngrams[-1] / num_ngrams[1]
        if num_ngrams[1]
        else 1
    )
    discounts = [0.0]
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        discount = 0.0
        if num_ngrams[count] and cutoff_ratio < 1:
            discount = (
                count - (count + 1) * num_ngrams[count + 1] / num_ngrams[count]
            ) / (1 - cutoff_ratio)
        discounts.append(discount if 0 < discount < count else 0.5)
    return [*discounts, RESERVED_MASS]
