"""Column functions that encode and decode text with a word-level BPE vocabulary."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from ledgerscope.llm.bpe.merges import MergeTable
from ledgerscope.llm.support.arrays import segment_offsets, segment_ids
from ledgerscope.llm.support.batches import (
    list_array,
    value_lengths,
    sliced_udf,
    string_bytes,
)

# Printable Latin characters, which all Unicode versions normalize and classify identically.
_LATIN = "^[!-~¡-ſ]*$"
# Bytes that map to their own code point in a vocabulary file; the rest map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class BpeTokenizer:
    """BPE tokenizer whose output matches the `tokenizers` library for the same tokenizer file.

    Supports byte-level vocabularies that lowercase text, drop whitespace and use an end-of-word
    suffix. Special tokens are recognized in the input but never added. Null and empty text both
    encode to an empty array. Each distinct word is encoded only once per batch.

    Args:
        path: path to a tokenizer file, read only on the driver. Defaults to
            `word_bpe_49k.json` in the `TOKENIZER_DIR` directory.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix")
        if (
            not word_suffix
            or (spec["normalizer"] or {}).get("normalizers") != _NORMALIZER
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE vocabulary with word ends"
            )

        self._word_pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"][
            "Regex"
        ]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special_pattern = "|".join(
            map(re.escape, sorted(special_ids, key=len, reverse=True))
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_ids).items()
        }
        self._names = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )

        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        chars = [
            chr(256 + unprintable.index(b)) if b in unprintable else chr(b)
            for b in range(256)
        ]
        self._inner = np.array([vocab[char] for char in chars], np.int32)
        self._final = np.array([vocab[char + word_suffix] for char in chars], np.int32)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]),
            len(self._names),
            {
                i: self.spell(pa.array([token]))[0].tolist()
                for token, i in special_ids.items()
            },
        )

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids."""
        return sliced_udf(self.encode_batch, "array<int>")(make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to space-separated vocabulary entries, skipping unknown ids."""
        return sliced_udf(self.decode_batch, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in a single pass, returning a struct of `ids` and `decoded`."""

        def encode_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["ids", "decoded"]
            )

        return sliced_udf(encode_decode, "ids array<int>, decoded string")(
            make_valid_utf8(text)
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow batch of texts. This is the executor-side implementation of `encode`."""
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        chunk_dict = chunks.flatten().dictionary_encode()
        ids = self._encode_chunks(chunk_dict.dictionary).take(chunk_dict.indices)
        return _concat_lists(ids, value_lengths(chunks))

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Decode an Arrow batch of ids. This is the executor-side implementation of `decode`."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        lengths = value_lengths(ids)
        in_vocab = (tokens >= 0) & (tokens < len(self._names))
        if not in_vocab.all():
            tokens = tokens[in_vocab]
            lengths = np.bincount(segment_ids(lengths)[in_vocab], minlength=len(ids))
        return pc.binary_join(list_array(self._names.take(tokens), lengths), " ")

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened byte-level tokens of non-empty words and the count per word."""
        data, offsets = string_bytes(words)
        data = np.frombuffer(data, np.uint8)
        last_pos = offsets[1:] - 1
        base_ids = self._inner[data]
        base_ids[last_pos] = self._final[data[last_pos]]
        return base_ids, np.diff(offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode text chunks that contain no ASCII whitespace."""
        fast_path = pc.match_substring_regex(chunks, _LATIN)
        if self._special_pattern:
            fast_path = pc.and_not(
                fast_path, pc.match_substring_regex(chunks, self._special_pattern)
            )
        slow_path = pc.invert(fast_path)
        parts = [
            self._split_latin(chunks.filter(fast_path)),
            self._split(chunks.filter(slow_path)),
        ]
        words = pa.concat_arrays(parts)
        word_dict = words.flatten().dictionary_encode()
        ids = list_array(*self.merges.encode(*self.spell(word_dict.dictionary))).take(
            word_dict.indices
        )
        inverse_order = np.empty(len(chunks), np.int64)
        inverse_order[pc.sort_indices(slow_path).to_numpy()] = np.arange(len(chunks))
        return _concat_lists(ids, value_lengths(words)).take(inverse_order)

    def _split_latin(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize Latin chunks into words with a single regex pass over the batch."""
        lines = "\n".join([*chunks.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(
            regex.findall(f"\n|{self._word_pattern}", lines), pa.string()
        )
        is_word = pc.not_equal(matches, "\n")
        line_ends = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
        return list_array(matches.filter(is_word), np.diff(line_ends, prepend=-1) - 1)

    def _split(self, chunks: pa.Array) -> pa.ListArray:
        """Split any chunks into words and special tokens using the `tokenizers` Unicode tables."""
        normalizers = tokenizers.normalizers
        normalize = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        pattern = tokenizers.Regex(self._word_pattern)
        split = tokenizers.pre_tokenizers.Split(
            pattern, "removed", invert=True
        ).pre_tokenize_str
        special_regex = re.compile(f"({self._special_pattern or '(?!)'})")

        def pre_tokenize(chunk: str) -> list[str]:
            words = []
            for i, part in enumerate(special_regex.split(chunk)):
                words += (
                    [part] if i % 2 else [word for word, _ in split(normalize(part))]
                )
            return words

        return pa.array(
            [pre_tokenize(chunk) for chunk in chunks.to_pylist()], pa.list_(pa.string())
        )


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by `counts`."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(segment_offsets(counts)), lists.values
    )
