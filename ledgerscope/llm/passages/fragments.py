"""Split texts into fragments so that identical byte windows can be co-located in one shard.

A window's anchor is its minimizer, the minimum hash of its shorter substrings, so identical windows
have the same anchor regardless of position. A fragment is a run of consecutive windows that share
an anchor.
"""

from dataclasses import dataclass

import numpy as np

from ledgerscope.llm.support.arrays import (
    GOLDEN_GAMMA,
    mix64,
    is_run_start,
    segment_ids,
    concat_ranges,
)
from ledgerscope.llm.support.exchange import Records, take
from ledgerscope.llm.support.words import octets

# Fragment verdicts. OPEN: no match so far. COPY: fully duplicated in an earlier document.
# CONTESTED: shares its anchor with a different fragment, so it needs a suffix sort to resolve.
OPEN, COPY, CONTESTED = range(3)

# A fragment's bitmask uses one bit per window and must fit in a long.
_MAX_WINDOWS = 62
_CACHE_BLOCK_POSITIONS = 1 << 15


@dataclass(frozen=True)
class Fragmenter:
    """Splits text into fragments using sliding windows of `window` bytes."""

    window: int

    def fragments(
        self, data: bytes, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> Records:
        """Return each fragment's `anchor`, `content` hash, `doc`, `start` and `windows` count."""
        words = octets(data)
        n_windows = len(data) - self.window + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.maximum(offsets - self.window + 1, 0)] = (
            True
        )
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for block_start in range(0, n_windows, _CACHE_BLOCK_POSITIONS):
            first = max(block_start - 1, 0)
            stop = min(block_start + _CACHE_BLOCK_POSITIONS, n_windows)
            min_hashes = self._anchors(words[first : stop + self.window - 8])
            run_starts = block_start + np.flatnonzero(
                (is_run_start(min_hashes) | is_boundary[first:stop])[
                    block_start - first :
                ]
            )
            starts.append(run_starts)
            anchors.append(min_hashes[run_starts - first])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)

        doc_idx = np.searchsorted(offsets, starts, side="right") - 1
        run_lengths = np.diff(starts, append=n_windows) * (
            starts + self.window <= offsets[doc_idx + 1]
        )
        fragment_counts = -(-run_lengths // _MAX_WINDOWS)
        run_idx = segment_ids(fragment_counts)
        run_offsets = concat_ranges(0, fragment_counts) * _MAX_WINDOWS
        starts = starts[run_idx] + run_offsets
        window_counts = np.minimum(run_lengths[run_idx] - run_offsets, _MAX_WINDOWS)
        return {
            "anchor": mix64(anchors[run_idx]).view(np.int64),
            "content": _content_hashes(words, starts, window_counts + self.window - 1),
            "doc": doc_ids[doc_idx[run_idx]],
            "start": starts,
            "windows": window_counts,
            "verdict": np.full(len(starts), OPEN),
        }

    def anchors_at(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        """Return the anchors of the windows at the given start offsets."""
        if not len(starts):
            return starts
        return mix64(self._anchors(octets(data))[starts]).view(np.int64)

    def _anchors(self, words: np.ndarray) -> np.ndarray:
        """Compute each window's anchor. Substrings of about 2/3 its length rarely match by chance."""
        words_per_substring = max(self.window // 12, 1)
        word_hashes = words * GOLDEN_GAMMA
        word_hashes ^= word_hashes >> np.uint64(29)
        n_hashes = len(words) - 8 * (words_per_substring - 1)
        min_hashes = word_hashes[:n_hashes] * GOLDEN_GAMMA
        for word_idx in range(1, words_per_substring):
            min_hashes += word_hashes[8 * word_idx :][:n_hashes]
            min_hashes *= GOLDEN_GAMMA
        n_covered = 1
        n_substrings = self.window - 8 * words_per_substring + 1
        while n_covered < n_substrings:
            step = min(n_covered, n_substrings - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return min_hashes


def classify_fragments(fragments: Records) -> np.ndarray:
    """Update each `verdict` in place and return a mask of the representative fragments.

    Each anchor keeps a single representative so that frequent anchors do not cause skew. The other
    fragments are either marked as duplicates or left for the suffix sort to resolve.
    """
    is_representative = np.ones(len(fragments["anchor"]), bool)
    order = np.argsort(fragments["anchor"])
    is_group_start = is_run_start(fragments["anchor"][order])
    order = order[~(is_group_start & np.roll(is_group_start, -1))]
    order = order[
        np.lexsort([fragments[name][order] for name in ("doc", "content", "anchor")])
    ]
    candidates = take(fragments, order)

    is_new_anchor = is_run_start(candidates["anchor"])
    is_new_content = is_new_anchor | is_run_start(candidates["content"])
    is_duplicate = (
        candidates["doc"]
        > candidates["doc"][is_new_content][np.cumsum(is_new_content) - 1]
    )
    has_conflict = (~is_new_anchor & ~is_duplicate) | (
        candidates["verdict"] == CONTESTED
    )
    anchor_idx = np.cumsum(is_new_anchor) - 1
    is_unresolved = np.bincount(anchor_idx, has_conflict)[anchor_idx] > 0
    fragments["verdict"][order] = np.select(
        [is_duplicate, is_unresolved], [COPY, CONTESTED], OPEN
    )
    is_representative[order] = is_new_anchor
    return is_representative


def _content_hashes(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute 56-bit hashes, which only need to distinguish fragments with the same anchor."""
    hashes = lengths.astype(np.uint64)
    last_word_starts = starts + lengths - 8
    for offset in range(0, lengths.max(initial=0), 8):
        updated_hashes = mix64(
            words[np.minimum(starts + offset, last_word_starts)] ^ hashes
        )
        np.copyto(hashes, updated_hashes, where=offset < lengths)
    return (hashes >> np.uint64(8)).view(np.int64)
