"""Kneser-Ney models for toxic and ordinary text, with a shared lexicon and base distribution.

A word that is too rare to discriminate between the classes backs off to its stem, and then to a
single out-of-vocabulary symbol. The word's probability given that symbol is the same in both
classes, so it cancels out. An n-gram backs off to its class's continuation counts, and then to
the pooled continuation counts of both classes.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerscope.llm.support.arrays import mix64, concat_ranges, segment_sums
from ledgerscope.llm.support.words import WHITESPACE, Words

ORDER = 3
STEM_BYTES = 5
SYMBOL_BITS = 20
DISCOUNT = 0.75

_START, _SHARED, _FIRST_FORM = range(3)
_SEPARATORS = WHITESPACE + string.punctuation.encode()


@dataclass(frozen=True)
class Forms:
    """Word hashes, stem hashes and word counts (`per_text`) for a batch of texts."""

    words: np.ndarray
    stems: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Forms":
        """Tokenize texts on ASCII whitespace and punctuation."""
        words = Words.of(texts, _SEPARATORS)
        stems = mix64(words.heads(STEM_BYTES))
        return cls(words.hashes().view(np.int64), stems.view(np.int64), words.per_text)

    def ngrams(self, lexicon: pd.Index) -> np.ndarray:
        """Return the bit-packed n-gram ending at each word, with that word in the lowest bits."""
        word_ids = lexicon.get_indexer(self.words)
        stem_ids = lexicon.get_indexer(self.stems)
        symbols = np.where(word_ids >= 0, word_ids, stem_ids) + _FIRST_FORM
        ngrams = symbols.copy()
        positions = concat_ranges(0, self.per_text)
        for lag in range(1, ORDER):
            ngrams |= (
                np.where(positions >= lag, np.roll(symbols, lag), _START)
                << SYMBOL_BITS * lag
            )
        return ngrams


class ClassModels:
    """Per-class language models built from distinct `ngrams` and their ordinary/toxic `counts`."""

    def __init__(self, lexicon: pd.Index, ngrams: np.ndarray, counts: np.ndarray):
        self.lexicon = lexicon
        self._classes = [
            _count_by_order(ngrams[column > 0], column[column > 0])
            for column in counts.T
        ]
        bigrams = np.unique(_ngram_suffix(ngrams[counts.any(axis=1)], 2))
        pooled = (
            np.bincount(_ngram_suffix(bigrams, 1), minlength=len(lexicon) + _FIRST_FORM)
            + 1.0
        )
        pooled[_START] = 0
        self._shared = pooled / pooled.sum()

    def probabilities(self, ngrams: np.ndarray, toxic: bool) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context and the class."""
        probabilities = self._shared[_ngram_suffix(ngrams, 1)]
        for order, level in enumerate(self._classes[toxic], 1):
            probabilities = level.interpolate(
                _ngram_suffix(ngrams, order), probabilities
            )
        return probabilities

    def margins(self, forms: Forms) -> np.ndarray:
        """Return each text's toxic/ordinary log-likelihood ratio per word; 0 if it has no words."""
        codes, ngrams = pd.factorize(forms.ngrams(self.lexicon))
        log_ratios = np.log(
            self.probabilities(ngrams, True) / self.probabilities(ngrams, False)
        )
        return segment_sums(log_ratios[codes], forms.per_text) / np.maximum(
            forms.per_text, 1
        )


class _NgramCounts:
    """Discounted probabilities and backoff weights for one n-gram order and class.

    A trailing sentinel entry handles unseen n-grams and contexts.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        context_ids, contexts = pd.factorize(ngrams >> SYMBOL_BITS)
        totals = np.bincount(context_ids, counts)
        self._ngrams = pd.Index(ngrams)
        self._contexts = pd.Index(contexts)
        self._own = np.append((counts - DISCOUNT) / totals[context_ids], 0)
        self._left_over = np.append(DISCOUNT * np.bincount(context_ids) / totals, 1)

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        backoff_weights = self._left_over[
            self._contexts.get_indexer(ngrams >> SYMBOL_BITS)
        ]
        return (
            self._own[self._ngrams.get_indexer(ngrams)]
            + backoff_weights * lower_order_probs
        )


def _count_by_order(ngrams: np.ndarray, counts: np.ndarray) -> list[_NgramCounts]:
    """Build the counts for each n-gram order, lowest first.

    Lower orders use continuation counts: the number of distinct preceding symbols.
    """
    levels = []
    for order in range(ORDER, 0, -1):
        levels.insert(0, _NgramCounts(ngrams, counts))
        ngrams, counts = np.unique_counts(_ngram_suffix(ngrams, order - 1))
    return levels


def _ngram_suffix(ngrams: np.ndarray, num_symbols: int) -> np.ndarray:
    return ngrams & ((1 << SYMBOL_BITS * num_symbols) - 1)
