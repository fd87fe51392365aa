"""Vectorised word tokenization and hashing for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerscope.llm.support.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_offsets,
    concat_ranges,
)
from ledgerscope.llm.support.batches import string_bytes

WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def octets(data: bytes) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset of `data` as a little-endian uint64."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


@dataclass(frozen=True)
class Words:
    """ASCII-lowercased words from a batch of texts, stored as byte ranges in a shared buffer."""

    octets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Tokenize texts on the ASCII `separators`, which must include the space character."""
        data, offsets = string_bytes(texts)
        data = data.translate(
            bytes.maketrans(separators, b" " * len(separators)).lower()
        )
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte > continues_word[1:]) + 1 - starts
        return cls(
            octets(data), starts, lengths, np.diff(np.searchsorted(starts, offsets))
        )

    def heads(self, width: int) -> np.ndarray:
        """Return the first `width` (at most 8) bytes of each word as an integer."""
        return (
            self.octets[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, width)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads(8)) + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            extra_chunks = (self.lengths[long_words] - 1) // 8
            word = np.repeat(long_words, extra_chunks)
            offsets = 8 * concat_ranges(1, extra_chunks)
            chunks = self.octets[self.starts[word] + offsets]
            chunks &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word] - offsets, 8)]
            chunks = mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA)
            hashes[long_words] += np.add.reduceat(
                chunks, segment_offsets(extra_chunks)[:-1]
            )
        return hashes
