"""Suffix and LCP arrays by external induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is S-type if it is smaller than the next suffix, and L-type otherwise. An LMS (leftmost
S-type) suffix is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, an
ascending pass through a priority queue induces the order of the L-type suffixes, and a descending
pass that of the S-type suffixes. Each tuple stores the length of its longest common prefix (LCP)
with its predecessor. The LMS suffixes are sorted by recursing on a reduced text with one name
(rank) per LMS substring.

All arrays that grow with the text are allocated in a `Workspace`, so memory stays bounded.
"""

from typing import NamedTuple

import numpy as np

from ledgerscope.llm.passages.spill import SuffixQueue, Workspace
from ledgerscope.llm.support.arrays import is_run_start, stable_sort

_UNKNOWN_LCP = -1


class SortedSuffixes(NamedTuple):
    """A suffix array (`positions`) and each suffix's LCP with its predecessor (`commons`)."""

    positions: np.ndarray
    commons: np.ndarray


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, space: Workspace
) -> SortedSuffixes:
    """Build the suffix and LCP arrays of `text`, capping LCP values at `max_lcp`.

    The text must consist of integers below `alphabet_size` and end in a unique 0 sentinel.
    """
    if len(text) == 1:
        return SortedSuffixes(space.zeros(1), space.zeros(1, np.int16))
    level = _RecursionLevel(text, alphabet_size, space)
    names, num_distinct = level.name_stretches()
    if num_distinct < len(names):
        # LMS positions are at least two symbols apart, so half as many names cover `max_lcp`.
        reduced = sort_suffixes(names, num_distinct, (max_lcp + 1) // 2, space)
    else:
        reduced = SortedSuffixes(
            space.zeros(num_distinct), space.zeros(num_distinct, np.int16)
        )
        for block in space.blocks(num_distinct):
            reduced.positions[names[block]] = np.arange(block.start, block.stop)
    return level.induce(level.sorted_valleys(reduced, max_lcp), max_lcp)


class _RecursionLevel:
    """The text at one recursion level. Its last position counts as LMS but not as S-type."""

    def __init__(self, text: np.ndarray, alphabet_size: int, space: Workspace):
        self._text = text
        self._symbols = alphabet_size
        self._space = space
        self._rises = space.zeros(len(text), bool)
        self._counts = {
            False: space.zeros(alphabet_size),
            True: space.zeros(alphabet_size),
        }
        for block in reversed(space.blocks(len(text) - 1)):
            current, following = text[block], text[1:][block]
            next_mismatch = np.where(
                current != following, np.arange(len(current)), len(current)
            )
            next_mismatch = np.minimum.accumulate(next_mismatch[::-1])[::-1]
            is_s_type = np.append(current < following, self._rises[block.stop])[
                next_mismatch
            ]
            self._rises[block] = is_s_type
            for s_type, counts in self._counts.items():
                np.add.at(counts, current[is_s_type == s_type], 1)

        lms, count = space.zeros(len(text) // 2 + 1), 0
        for block in space.blocks(len(text) - 1):
            starts = (
                block.start
                + 1
                + np.flatnonzero(self._rises[1:][block] > self._rises[block])
            )
            lms[count : count + len(starts)] = starts
            count += len(starts)
        lms[count] = len(text) - 1
        self._valleys = lms[: count + 1]

    def name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct substrings."""
        space, lms = self._space, self._valleys
        suffixes = self.induce(SortedSuffixes(lms, space.zeros(len(lms), np.int16)), 0)
        lms_index = space.zeros(len(self._text) // 2 + 1)
        for block in space.blocks(len(lms)):
            lms_index[lms[block] // 2] = np.arange(block.start, block.stop)

        names = space.zeros(len(lms))
        last_name = 0
        last_start = lms[-1]
        for block in space.blocks(len(self._text)):
            starts = suffixes.positions[block]
            starts = starts[
                (starts > 0) & (self._rises[starts] > self._rises[starts - 1])
            ]
            if len(starts):
                prev = np.append(last_start, starts[:-1])
                indices = lms_index[starts // 2]
                lengths = lms[indices + 1] - starts + 1
                prev_ends = lms.take(lms_index[prev // 2] + 1, mode="clip")
                limits = np.where(prev_ends - prev + 1 == lengths, lengths, 0)
                ranks = last_name + np.cumsum(
                    self._common_prefix(prev, starts, limits) < lengths
                )
                names[indices], last_name, last_start = (
                    ranks,
                    int(ranks[-1]),
                    starts[-1],
                )
        return names, last_name + 1

    def sorted_valleys(self, reduced: SortedSuffixes, max_lcp: int) -> SortedSuffixes:
        """Map the sorted suffixes of the reduced text back to LMS suffixes of this text."""
        space, lms = self._space, self._valleys
        result = SortedSuffixes(space.zeros(len(lms)), space.zeros(len(lms), np.int16))
        result.positions[0] = lms[-1]
        for block in space.blocks(len(lms) - 1):
            prev = reduced.positions[block]
            curr = reduced.positions[1:][block]
            name_lcps = reduced.commons[1:][block]
            base = np.minimum(lms[curr + name_lcps] - lms[curr], max_lcp)
            tail = self._common_prefix(
                lms[prev + name_lcps], lms[curr + name_lcps], max_lcp - base
            )
            result.positions[1:][block], result.commons[1:][block] = (
                lms[curr],
                base + tail,
            )
        return result

    def induce(self, lms_suffixes: SortedSuffixes, max_lcp: int) -> SortedSuffixes:
        """Induce the order of all suffixes from the order of the LMS suffixes."""
        l_suffixes, count = self._sweep(lms_suffixes, False, max_lcp), 0
        for block in self._space.blocks(len(l_suffixes.positions)):
            l_indices = np.flatnonzero(~self._rises[l_suffixes.positions[block]])
            for column in l_suffixes:
                column[count : count + len(l_indices)] = column[block][l_indices]
            count += len(l_indices)
        seeds = self._reversed(
            SortedSuffixes(*(column[:count] for column in l_suffixes))
        )
        return self._reversed(self._sweep(seeds, True, max_lcp))

    def _sweep(
        self, seeds: SortedSuffixes, s_type: bool, max_lcp: int
    ) -> SortedSuffixes:
        """Merge the seeds with the induced L-type (ascending) or S-type (descending) suffixes."""
        queue = self._seeded_queue(seeds, s_type)
        minima = _RunningMinima(self._space, self._symbols, max_lcp)
        for slots in queue.drain():
            positions = queue.positions[slots]
            lcps = queue.commons[slots]
            if max_lcp and len(
                boundaries := slots.start + (lcps == _UNKNOWN_LCP).nonzero()[0]
            ):
                pair = queue.positions[boundaries - 1], queue.positions[boundaries]
                queue.commons[boundaries] = self._common_prefix(
                    *pair, max_lcp * (boundaries > 0)
                )
            sources = (
                (self._rises[positions - 1] == s_type) & (positions > 0)
            ).nonzero()[0]
            if len(sources):
                symbols, order = self._by_priority(positions[sources] - 1, s_type)
                sources = sources[order]
                induced_lcps = (
                    minima.induced(symbols, sources, lcps, slots.start)
                    if max_lcp
                    else 0
                )
                queue.push(symbols, positions[sources] - 1, induced_lcps)
            if max_lcp:
                minima.advance(lcps, slots.start)
        return SortedSuffixes(queue.positions, queue.commons)

    def _seeded_queue(self, seeds: SortedSuffixes, s_type: bool) -> SuffixQueue:
        blocks = self._space.blocks(len(seeds.positions))
        counts = self._space.zeros(self._symbols)
        for block in blocks:
            np.add.at(counts, self._text[seeds.positions[block]], 1)
        step = -1 if s_type else 1
        queue = SuffixQueue(self._space, self._counts[s_type][::step], counts[::step])
        for block in blocks:
            symbols, order = self._by_priority(seeds.positions[block], s_type)
            # A bucket's first seed follows its induced suffixes, if any, so its LCP is not yet known.
            lcps = seeds.commons[block][order]
            lcps[(lcps == 0) & (self._counts[s_type][::step][symbols] > 0)] = (
                _UNKNOWN_LCP
            )
            queue.push(symbols, seeds.positions[block][order], lcps, seeds=True)
        return queue

    def _by_priority(
        self, positions: np.ndarray, s_type: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes' sorted priorities and the indices that stably sort them."""
        symbols = self._text[positions].astype(np.int64)
        return stable_sort(self._symbols - 1 - symbols if s_type else symbols)

    def _reversed(self, suffixes: SortedSuffixes) -> SortedSuffixes:
        lcps = self._space.zeros(len(suffixes.commons), np.int16)
        lcps[1:] = suffixes.commons[:0:-1]
        return SortedSuffixes(suffixes.positions[::-1], lcps)

    def _common_prefix(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of each pair of distinct suffixes by direct comparison, up to `limits`."""
        lengths = np.zeros(len(a), np.int64)
        active = limits.nonzero()[0]
        depth = 0
        while len(active):
            offsets = (
                depth
                + np.arange(min(max(2048 // len(active), 1), 2 * depth + 8))[:, None]
            )
            same = self._text.take(a[active] + offsets, mode="clip")
            same = same == self._text.take(b[active] + offsets, mode="clip")
            matched = (
                np.logical_and.accumulate(same).sum(axis=0)
                if len(offsets) > 1
                else same[0]
            )
            lengths[active] += matched
            depth += len(offsets)
            active = active[(matched == len(offsets)) & (limits[active] > depth)]
        return np.minimum(lengths, limits)


class _RunningMinima:
    """Range minimum queries over the LCP values scanned so far in a pass.

    The LCP of two suffixes induced consecutively into a bucket is 1, for their shared first symbol,
    plus the minimum LCP in the range between the two suffixes that induced them.
    """

    def __init__(self, space: Workspace, alphabet_size: int, max_lcp: int):
        self._cap = max_lcp
        self._values = np.arange(max_lcp + 1, dtype=np.int16)
        # Slots are 1-based here so that 0 can mean unset.
        self._last_source = space.zeros(alphabet_size)
        self._last_at_most = np.zeros(max_lcp + 1, np.int64)

    def induced(
        self, symbols: np.ndarray, sources: np.ndarray, lcps: np.ndarray, start: int
    ) -> np.ndarray:
        """Return the LCPs induced by `sources`, grouped by symbol, in the batch at `start`."""
        run_starts = is_run_start(symbols).nonzero()[0]
        prev_slots = self._last_source[symbols[run_starts]]
        minima = np.empty(len(sources), np.int16)
        minima[1:] = np.minimum.reduceat(np.concatenate((lcps, lcps[:1])), sources + 1)[
            :-1
        ]
        prev_min = np.where(
            prev_slots > 0, self._last_at_most.searchsorted(prev_slots, "right"), -1
        )
        minima[run_starts] = np.minimum(
            prev_min, np.minimum.accumulate(lcps)[sources[run_starts]]
        )
        self._last_source[symbols[run_starts - 1]] = start + 1 + sources[run_starts - 1]
        return np.minimum(minima + 1, self._cap)

    def advance(self, lcps: np.ndarray, start: int) -> None:
        """Update the running minima with the batch at `start`."""
        last_slots = np.minimum.accumulate(lcps[::-1])[::-1].searchsorted(
            self._values, "right"
        )
        np.copyto(self._last_at_most, start + last_slots, where=last_slots > 0)
