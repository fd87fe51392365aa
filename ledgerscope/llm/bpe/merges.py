"""Batched BPE: tokenize words greedily, verify, and fall back to exact merging on failure.

A token sequence is the byte-pair encoding of a word if and only if re-encoding each adjacent pair
on its own leaves it unchanged (Berglund and van der Merwe, 2023). A cheap candidate tokenization
can therefore be verified pair by pair.

Words are passed as a flat array of base tokens, one per byte, plus their lengths. A tokenization is
an array of the same size with each token at the position of its first byte and -1 elsewhere.
"""

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from ledgerscope.llm.support.arrays import (
    segment_offsets,
    is_run_start,
    segment_ids,
    concat_ranges,
)

NO_MERGE_RANK = np.iinfo(np.int32).max
# Longer words almost always fail verification and would stall the rest of the vectorized batch.
MAX_CANDIDATE_LENGTH = 128


class MergeTable:
    """The BPE merge rules of a vocabulary, with a trie of the tokens they can produce.

    Args:
        merges: rows of (left, right, merged) token ids, in priority order.
        size: the number of token ids.
        reserved: special tokens that represent a whole word, mapped to that word's base tokens.
    """

    def __init__(
        self, merges: np.ndarray, size: int, reserved: Mapping[int, Sequence[int]]
    ):
        self._size = size
        self._left, self._right, self._made = merges.astype(np.int64).T
        self._pairs = pd.Index(self._left * size + self._right)
        self._made_at = np.full(size, -1)
        self._made_at[self._made] = ranks = np.arange(len(merges))
        max_input_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._made] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError("each merge must make a new token out of earlier ones")
        self._build_trie({**self._producible_spellings(), **reserved})

    def encode(
        self, base_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the flattened tokens and the token count per word."""
        starts = segment_offsets(lengths)[:-1]
        is_short = lengths <= MAX_CANDIDATE_LENGTH
        tokens = self.propose(base_ids, starts[is_short], lengths[is_short])
        word_ids = segment_ids(lengths)
        failed = self.failing_words(tokens, word_ids)
        positions = concat_ranges(starts[failed], lengths[failed])
        tokens[positions] = self.merge_exactly(base_ids[positions], lengths[failed])
        for start, end in zip(
            starts[~is_short], (starts + lengths)[~is_short], strict=True
        ):
            tokens[start:end] = self._merge_long_word(base_ids[start:end].tolist())
        is_token = tokens >= 0
        return tokens[is_token], np.bincount(word_ids[is_token], minlength=len(lengths))

    def propose(
        self, base_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Build a candidate tokenization of each word by greedy longest-prefix matching."""
        tokens = np.full(len(base_ids), -1, np.int32)
        ends = starts + lengths
        while len(starts):
            best_token = base_ids[starts].astype(np.int64)
            match_end = starts + 1
            active = np.arange(len(starts))
            node = best_token.copy()
            pos = match_end.copy()
            while len(active):
                pending = np.flatnonzero(pos < ends[active])
                edge = self._steps.get_indexer(
                    node[pending] * self._size + base_ids[pos[pending]]
                )
                pending = pending[edge >= 0]
                edge = edge[edge >= 0]
                active = active[pending]
                node = edge + self._size
                pos = pos[pending] + 1
                terminal = np.flatnonzero(self._token_after[edge] >= 0)
                best_token[active[terminal]] = self._token_after[edge[terminal]]
                match_end[active[terminal]] = pos[terminal]
            tokens[starts] = best_token
            starts = match_end[match_end < ends]
            ends = ends[match_end < ends]
        return tokens

    def failing_words(self, candidate: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        positions = np.flatnonzero(candidate >= 0)
        tokens = candidate[positions].astype(np.int64)
        words = word_ids[positions]
        pair_starts = np.flatnonzero(words[:-1] == words[1:])
        codes, pairs = pd.factorize(
            tokens[pair_starts] * self._size + tokens[pair_starts + 1]
        )
        failed = words[
            pair_starts[~self.compatible(*np.divmod(pairs, self._size))[codes]]
        ]
        return failed[is_run_start(failed)]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is unchanged by re-encoding.

        Merges at the token boundary are undone in reverse order. A pair is incompatible if, at any
        step, the two boundary tokens could have merged before the merge that was just undone.
        """
        result = np.ones(len(left), bool)
        active = np.arange(len(left))
        rank_limit = np.full(len(left), NO_MERGE_RANK)
        while len(active):
            crosses_boundary = self._rank(left, right) < rank_limit
            result[active[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            split_left = left_rank > right_rank
            unresolved = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            left = np.where(split_left, self._right[left_rank], left)[unresolved]
            right = np.where(split_left, right, self._left[right_rank])[unresolved]
            # When ranks are tied, the leftmost merge is applied first.
            rank_limit = np.where(split_left, left_rank, right_rank + 1)[unresolved]
            active = active[unresolved]
        return result

    def merge_exactly(self, base_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run standard BPE: apply each word's highest-priority merge until none remain."""
        tokens = base_ids.astype(np.int32)
        pos = np.arange(len(base_ids))
        ranks = self._rank(tokens, np.roll(tokens, -1))
        ranks[segment_offsets(lengths)[1:] - 1] = NO_MERGE_RANK
        while len(lengths):
            starts = segment_offsets(lengths)[:-1]
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            active = best >> 32 < NO_MERGE_RANK
            keep_mask = np.repeat(active, lengths)
            idx = best[active] & 0xFFFFFFFF
            starts = starts[active]
            lengths = lengths[active] - 1
            tokens[pos[idx]], tokens[pos[idx + 1]] = self._made[ranks[idx]], -1
            ranks[idx], keep_mask[idx + 1] = NO_MERGE_RANK, False
            with_prev = idx[idx > starts]
            with_next = idx[idx + 1 < starts + lengths]
            ranks[with_prev - 1] = self._rank(
                tokens[pos[with_prev - 1]], tokens[pos[with_prev]]
            )
            ranks[with_next] = self._rank(
                tokens[pos[with_next]], tokens[pos[with_next + 2]]
            )
            pos, ranks = pos[keep_mask], ranks[keep_mask]
        return tokens

    def _merge_long_word(self, tokens: list[int]) -> list[int]:
        """Compute `merge_exactly` for a single word in O(n log n) time, using a heap."""
        end = len(tokens)
        rank_by_pair = self._rank_by_pair
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rank(pos: int) -> int | None:
            if pos >= 0 and next_pos[pos] < end:
                return rank_by_pair.get((tokens[pos], tokens[next_pos[pos]]))
            return None

        heap = [
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._made[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return tokens

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        pairs = zip(self._left.tolist(), self._right.tolist(), strict=True)
        return {pair: rank for rank, pair in enumerate(pairs)}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) * self._size + right)
        ranks[ranks < 0] = NO_MERGE_RANK
        return ranks

    def _producible_spellings(self) -> dict[int, list[int]]:
        """Map merged tokens to their base tokens, keeping those that re-encode to themselves."""
        expansions = {}
        for left, right, merged in np.column_stack(
            [self._left, self._right, self._made]
        ).tolist():
            expansions[merged] = expansions.get(left, [left]) + expansions.get(
                right, [right]
            )
        lengths = np.array([len(expansion) for expansion in expansions.values()])
        base_ids = np.array(
            [base_id for expansion in expansions.values() for base_id in expansion]
        )
        encoded = self.merge_exactly(base_ids, lengths)[segment_offsets(lengths)[:-1]]
        return {
            token: expansions[token]
            for token in self._made[encoded == self._made].tolist()
        }

    def _build_trie(self, expansions: Mapping[int, Sequence[int]]) -> None:
        """Build the token trie. Base token ids are node ids; edge `i` leads to node `size + i`."""
        edges, token_by_edge = {}, {}
        for token, (node, *rest) in expansions.items():
            for base_id in rest:
                node = self._size + edges.setdefault(
                    node * self._size + base_id, len(edges)
                )
            token_by_edge[node - self._size] = token
        self._steps = pd.Index(list(edges))
        self._token_after = np.full(len(edges), -1, np.int32)
        self._token_after[list(token_by_edge)] = list(token_by_edge.values())
