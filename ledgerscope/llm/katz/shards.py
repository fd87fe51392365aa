"""Executor-side operations on text chunks and n-gram table shards.

N-grams are sharded by their last two words (Brants et al., 2007), which co-locates them with the
lower-order n-grams they back off to. This limits skew: a frequent word is spread over all shards,
and each chunk emits only its distinct n-grams. A unigram is stored as the pair (word, NOTHING).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerscope.llm.katz.corpus import FIRST_WORD, NOTHING, START, WordCounts
from ledgerscope.llm.katz.ngrams import MAX_DISCOUNTED_COUNT, Trie
from ledgerscope.llm.support.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_offsets,
    is_run_start,
    argsort_rows,
    run_ids,
)
from ledgerscope.llm.support.exchange import (
    Exchange,
    Records,
    group_blocks,
    pack,
    unpack,
    unpack_all,
)

COUNT_SCHEMA = "key long, counts binary, tallies array<array<long>>"
WEIGHT_SCHEMA = "key long, weights binary"
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

_REQUEST_BYTES = 4 << 20
# Hashing takes about a dozen passes, which are cheap as long as the rows fit in the CPU cache.
_CACHE_BLOCK_ROWS = 1 << 14


@dataclass(frozen=True)
class ShardedNgrams:
    """N-grams sorted by shard and then by word ids, so that duplicates are adjacent.

    Attributes:
        order: the original index of each sorted row.
        opens: whether each row starts a new run of equal n-grams.
    """

    exchange: Exchange
    shards: np.ndarray
    columns: list[np.ndarray]
    order: np.ndarray
    opens: np.ndarray

    def ranks(self) -> np.ndarray:
        """Return the zero-based dense rank of each n-gram, in input order."""
        sorted_ranks = run_ids(self.opens)
        ranks = np.empty_like(sorted_ranks)
        ranks[self.order] = sorted_ranks
        return ranks.astype(np.int64)

    def send(self, **values: np.ndarray) -> pa.RecordBatch:
        """Emit one record per distinct n-gram, with the given value columns, keyed by shard."""
        run_starts = np.flatnonzero(self.opens)
        words = {
            f"word{depth}": column.take(run_starts)
            for depth, column in enumerate(self.columns)
        }
        return self.exchange.send(self.shards.take(run_starts), words | values)


@dataclass(frozen=True)
class ShardLayout:
    """A model's n-gram order, shard count and word counts."""

    order: int
    shards: int
    words: WordCounts

    @property
    def span(self) -> int:
        """The exclusive upper bound on word ids."""
        return int(self.words.first_ids[-1])

    def send_ngrams(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the training n-grams in each chunk and partition them by shard."""
        for _, content in _unpack_chunks(chunks):
            is_training = content["training"].astype(bool)
            ids = content["ids"][np.repeat(is_training, content["length"])]
            ngrams, word_indices = self.chunk_ngrams(
                content["words"], ids, content["length"][is_training]
            )
            run_starts = np.flatnonzero(ngrams.opens)
            counts = np.diff(run_starts, append=len(ngrams.order))
            yield ngrams.send(
                count=counts * (ngrams.order < len(word_indices)).take(run_starts)
            )

    def add_up(self, blocks: pa.Table) -> pa.Table:
        """Sum a shard's counts and compute `tallies`, a histogram of small counts per order >= 2."""
        records = unpack_all(blocks["block"])
        order = argsort_rows(*_word_columns(records))
        columns = [
            _reorder(column, order, self.span) for column in _word_columns(records)
        ]
        trie, run_starts = Trie.of(columns, self.span)
        shard_data = trie.to_records()
        counts_of_counts = []
        prefix_sums = segment_offsets(records["count"].take(order))
        for depth in range(1, self.order):
            shard_data[f"count{depth}"] = np.diff(
                prefix_sums.take(run_starts[depth]), append=prefix_sums[-1]
            )
            is_small = shard_data[f"count{depth}"] <= MAX_DISCOUNTED_COUNT + 1
            is_small[trie.ending_in(START, depth)] = False
            counts_of_counts.append(
                np.bincount(shard_data[f"count{depth}"][is_small], minlength=1).tolist()
            )
        return pa.table(
            {
                "key": blocks["key"][:1],
                "counts": [pack(shard_data)],
                "tallies": [counts_of_counts],
            }
        )

    def send_requests(
        self, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit a shard lookup request for each distinct n-gram in each chunk."""
        for key, content in _unpack_chunks(chunks):
            ngrams, _ = self.chunk_ngrams(
                content["words"], content["ids"], content["length"]
            )
            ranks = np.arange(np.count_nonzero(ngrams.opens))
            yield ngrams.send(chunk=np.full_like(ranks, key), rank=ranks)

    def chunk_ngrams(
        self, words: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[ShardedNgrams, np.ndarray]:
        """Build the n-gram at each position of the START-prefixed texts, then a unigram per word.

        Also returns the index into `words` of the token at each position.
        """
        word_indices = np.insert(ids, segment_offsets(lengths)[:-1], 0)
        columns = np.full((self.order, len(word_indices) + len(words)), NOTHING)
        text_columns = columns[:, : len(word_indices)]
        text_starts = segment_offsets(lengths + 1)[:-1]
        text_columns[0], columns[0, len(word_indices) :] = (
            words.take(word_indices),
            words,
        )
        for column, lagged in pairwise(text_columns):
            lagged[1:] = column[:-1]
            lagged[text_starts] = START
        return self.address(columns), word_indices

    def address(self, columns: Sequence[np.ndarray]) -> ShardedNgrams:
        """Hash-partition n-grams by their last two words, then sort by shard and word ids."""
        shards = np.empty_like(columns[0])
        for start in range(0, len(shards), _CACHE_BLOCK_ROWS):
            rows = slice(start, start + _CACHE_BLOCK_ROWS)
            shard_keys = columns[0][rows].view(np.uint64) * GOLDEN_GAMMA + columns[1][
                rows
            ].view(np.uint64)
            shards[rows] = mix64(shard_keys) % np.uint64(self.shards)
        order = argsort_rows(shards, *columns)
        shards = _reorder(shards, order, self.shards)
        columns = [_reorder(column, order, self.span) for column in columns]
        return ShardedNgrams(
            Exchange(self.shards), shards, columns, order, is_run_start(*columns)
        )


@dataclass(frozen=True)
class Estimator:
    """Katz backoff estimator over a shard layout. `losses` holds the discount by depth and count."""

    layout: ShardLayout
    losses: np.ndarray

    def send_masses(self, shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit per-context sums of discounts (`freed`) and discounted lower-order counts (`taken`)."""
        for block in (block for batch in shards for block in batch["counts"]):
            trie, counts = self._open(block)
            for depth in range(1, self.layout.order):
                is_observed = counts[depth] > 0
                is_observed[trie.ending_in(START, depth)] = False
                nodes = np.flatnonzero(is_observed)
                lower_order_counts = counts[depth - 1] - self._loss(
                    counts[depth - 1], depth - 1
                )
                padding = [
                    np.full_like(nodes, NOTHING)
                    for _ in range(depth, self._context_depths)
                ]
                contexts = self.layout.address(trie.columns(depth, nodes)[1:] + padding)
                ranks = contexts.ranks()
                yield contexts.send(
                    freed=np.bincount(
                        ranks, self._loss(counts[depth].take(nodes), depth)
                    ),
                    taken=np.bincount(
                        ranks, lower_order_counts.take(trie.parents[depth].take(nodes))
                    ),
                )

    def weigh(self, shard: pa.Table, masses: pa.Table) -> pa.Table:
        """Compute the backoff weights that normalize each context's probabilities to sum to one."""
        trie, counts = self._open(shard["counts"][0])
        weights = {
            d: np.ones(len(trie.words[d])) for d in range(1, self._context_depths)
        }
        if len(masses):
            records = unpack_all(masses["block"])
            columns = _word_columns(records)
            nodes = trie.find(columns)
            lengths = sum(column != NOTHING for column in columns)
            for depth, weight in weights.items():
                at_depth = np.maximum(lengths - 1, 1) == depth
                discount_mass, lower_order_mass = (
                    np.bincount(
                        nodes[depth][at_depth], records[name][at_depth], len(weight)
                    )
                    for name in ("freed", "taken")
                )
                total = counts[depth]
                lower_order_total = counts[depth - 1][trie.parents[depth]]
                is_unigram = trie.words[depth] == NOTHING
                total = np.where(is_unigram, lower_order_total, total)
                lower_order_total = np.where(
                    is_unigram, self.layout.words.tokens, lower_order_total
                )
                idx = np.flatnonzero(discount_mass)
                weight[idx] = (discount_mass[idx] / total[idx]) / (
                    1 - lower_order_mass[idx] / lower_order_total[idx]
                )
        weight_data = {f"weight{depth}": weight for depth, weight in weights.items()}
        return pa.table({"key": shard["key"], "weights": [pack(weight_data)]})

    def answer(
        self, shard: pa.Table, requests: pa.Table, chunk_exchange: Exchange
    ) -> pa.Table:
        """Look up the counts and backoff weights available for the requested n-grams."""
        responses = []
        if len(shard) and len(requests):
            trie, counts = self._open(shard["counts"][0])
            weights = unpack(shard["weights"][0].as_py())
            for blocks in group_blocks(requests.to_batches(), _REQUEST_BYTES):
                requested = unpack_all(blocks)
                nodes = trie.find(_word_columns(requested))
                matched_rows = np.flatnonzero(nodes[1] >= 0)
                results = {"rank": requested["rank"].take(matched_rows)}
                for depth in range(1, self.layout.order):
                    node_ids = nodes[depth].take(matched_rows)
                    results[f"count{depth}"] = _values_at(counts[depth], node_ids, 0)
                    if (name := f"weight{depth}") in weights:
                        results[name] = _values_at(weights[name], node_ids, 1)
                responses.append(
                    chunk_exchange.send(requested["chunk"].take(matched_rows), results)
                )
        return pa.Table.from_batches(responses) if responses else requests[:0]

    def score(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        """Evaluate the backoff recursion per token and sum the log probabilities per document."""
        content = unpack(chunk["block"][0].as_py())
        words = self.layout.words
        lengths = content["length"]
        ngrams, word_indices = self.layout.chunk_ngrams(
            content["words"], content["ids"], lengths
        )
        ranks, word_ranks = np.split(ngrams.ranks(), [len(word_indices)])
        results = unpack_all(responses["block"]) if len(responses) else {}
        text_starts = segment_offsets(lengths + 1)[:-1]

        def scatter_results(name: str, default: float) -> np.ndarray:
            values = np.full(len(ngrams.order), default)
            if results:
                values[results["rank"]] = results[name]
            return values

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            values[text_starts] = 0
            return np.add.reduceat(values, text_starts)

        unigram_counts = self._word_counts(content["words"])
        weights = scatter_results("weight1", 1.0)
        counts = unigram_counts.take(word_indices)
        probability = self._unigram_probability(unigram_counts).take(word_indices)
        weight = weights.take(word_ranks).take(word_indices)
        for depth in range(1, self.layout.order):
            if depth > 1:
                weight = (
                    scatter_results(f"weight{depth - 1}", 1.0) if depth > 2 else weights
                ).take(ranks)
            context_counts = np.maximum(counts[:-1], 1)
            counts = scatter_results(f"count{depth}", 0).take(ranks)
            ngram_counts = counts[1:]
            probability[1:] *= weight[:-1]
            np.putmask(
                probability[1:],
                ngram_counts > 0,
                (ngram_counts - self._loss(ngram_counts, depth)) / context_counts,
            )

        add_one_probability = (unigram_counts + 1) / (
            words.tokens + self.layout.span - FIRST_WORD + 1
        )
        return pa.table(
            {
                "doc_id": chunk["doc_ids"][0].values,
                "n_tokens": lengths,
                "n_known": sum_by_document((unigram_counts > 0).take(word_indices)),
                "base_score": sum_by_document(
                    np.log10(add_one_probability).take(word_indices)
                ),
                "score": sum_by_document(np.log10(probability)),
            }
        )

    @property
    def _context_depths(self) -> int:
        return max(self.layout.order - 1, 2)

    def _open(self, block: pa.BinaryScalar) -> tuple[Trie, list[np.ndarray]]:
        """Deserialize a shard into its trie and the count of each node, by depth."""
        shard_data = unpack(block.as_py())
        order = self.layout.order
        trie = Trie.from_records(shard_data, self.layout.span, order)
        higher_order_counts = [shard_data[f"count{depth}"] for depth in range(1, order)]
        return trie, [self._word_counts(trie.words[0]), *higher_order_counts]

    def _word_counts(self, ids: np.ndarray) -> np.ndarray:
        return np.where(ids == START, self.layout.words.texts, self.layout.words[ids])

    def _unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, assigning all discount mass to the unknown word."""
        words = self.layout.words
        if not words.tokens:
            return np.ones(len(counts))
        discount_mass = self._loss(words.counts, 0) @ words.words
        return (
            np.where(counts > 0, counts - self._loss(counts, 0), discount_mass)
            / words.tokens
        )

    def _loss(self, counts: np.ndarray, depth: int) -> np.ndarray:
        return self.losses[depth].take(counts, mode="clip")


def _unpack_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Records]]:
    for batch in chunks:
        for key, block in zip(batch["key"].to_pylist(), batch["block"], strict=True):
            yield key, unpack(block.as_py())


def _reorder(values: np.ndarray, order: np.ndarray, upper_bound: int) -> np.ndarray:
    """Reorder values below `upper_bound`, downcasting them first to reduce cache misses."""
    return values.astype(np.min_scalar_type(-upper_bound)).take(order)


def _values_at(values: np.ndarray, nodes: np.ndarray, default: int) -> np.ndarray:
    selected = values.take(nodes)
    selected[nodes < 0] = default
    return selected


def _word_columns(records: Records) -> list[np.ndarray]:
    return [values for name, values in records.items() if name.startswith("word")]
