"""Shingle sets for a batch of texts, with the signatures and prefixes used to filter candidates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerscope.llm.support.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_offsets,
    is_run_start,
    segment_ids,
    concat_ranges,
)
from ledgerscope.llm.support.batches import binary_array, list_array
from ledgerscope.llm.support.words import Words

# A set in size band `b` has 2 ** b to 2 ** (b + 1) - 1 shingles, and 2 ** (b + 2) signature bits.
_SIGNATURE_BITS_PER_SHINGLE = 4
# The high bits of a sort key encode the shingle's frequency.
_RARITY_SHIFT = np.uint64(58)


def signature_words(band: np.ndarray | int) -> np.ndarray:
    """Return the signature width for a size band, in 64-bit words."""
    return np.maximum((_SIGNATURE_BITS_PER_SHINGLE << band) // 64, 1)


@dataclass(frozen=True)
class ShingleOrder:
    """A global shingle ordering: those not in `common` first, then the rest by ascending count.

    The ordering does not affect which sets match. This one keeps boilerplate out of set prefixes.
    """

    common: np.ndarray
    counts: np.ndarray

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the sort key of each shingle. `common` must be sorted in ascending order."""
        sort_keys = shingles >> (np.uint64(64) - _RARITY_SHIFT)
        maybe_common = np.zeros(1 << 23, bool)
        maybe_common[self.common >> np.uint64(41)] = True
        candidates = np.flatnonzero(maybe_common[shingles >> np.uint64(41)])
        positions = np.searchsorted(self.common, shingles[candidates], side="right") - 1
        is_common = self.common[positions] == shingles[candidates]
        log_counts = np.minimum(
            2 * np.log2(self.counts[positions[is_common]]), 63
        ).astype(np.uint64)
        sort_keys[candidates[is_common]] |= log_counts << _RARITY_SHIFT
        return sort_keys


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of each text, concatenated into one flat array."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingles of `width` words. A shorter text yields one shingle, a blank text none."""
        words = Words.of(texts)
        word_counts = words.per_text
        offsets = segment_offsets(np.maximum(word_counts, width))
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
        hashes = padded[:-width].copy()
        for shift in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes ^= hashes >> np.uint64(32)
            hashes += padded[shift : shift - width]
        sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
        shingles = _sort_segments(
            mix64(hashes[concat_ranges(offsets[:-1], sizes)]), sizes
        )
        text_ids = segment_ids(sizes)
        is_first = is_run_start(text_ids, shingles)
        return cls(
            shingles[is_first], np.bincount(text_ids[is_first], minlength=len(sizes))
        )

    def arrays(self) -> pa.BinaryArray:
        """Return each set as raw bytes."""
        return binary_array(self.shingles, self.sizes)

    def signatures(self) -> pa.BinaryArray:
        """Return a bitmap signature for each set, built by XORing one bit per shingle.

        Shared shingles flip the same bits, so the Hamming distance between two bitmaps is at most
        the size of the sets' symmetric difference. XORing the two halves of a bitmap gives the
        signature of half the width.
        """
        widths = signature_words(np.log2(np.maximum(self.sizes, 1)).astype(np.int64))
        offsets = segment_offsets(widths)
        bit_indices = self.shingles.view(np.int64) & np.repeat(
            64 * widths - 1, self.sizes
        )
        bitmaps = np.zeros(offsets[-1], np.int64)
        np.bitwise_xor.at(
            bitmaps,
            np.repeat(offsets[:-1], self.sizes) + (bit_indices >> 6),
            1 << (bit_indices & 63),
        )
        return binary_array(bitmaps, widths)

    def fronts(self, order: ShingleOrder, lengths: np.ndarray) -> pa.ListArray:
        """Return each set's prefix under `order`: the `lengths[i]` smallest sort keys of set i."""
        sort_keys = _sort_segments(order.keys(self.shingles), self.sizes)
        return list_array(
            sort_keys[concat_ranges(segment_offsets(self.sizes)[:-1], lengths)].view(
                np.int64
            ),
            lengths,
        )


def _sort_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    for segment in np.split(values, np.cumsum(sizes)):
        segment.sort()
    return values
