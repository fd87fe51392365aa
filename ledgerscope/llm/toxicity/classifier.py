"""Train per-class language models on labelled documents and use them to score a corpus.

Spark aggregates the word and n-gram counts. The models are bounded in size and shipped in task
closures, so scoring takes a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    greatest,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from ledgerscope.llm.jaccard.shingles import ShingleSets
from ledgerscope.llm.support.arrays import segment_offsets, is_run_start, segment_ids
from ledgerscope.llm.support.batches import sliced_udf, slice_batches, small_batches
from ledgerscope.llm.support.calibration import Calibration
from ledgerscope.llm.support.frames import document_key, select_id_and_text, stage
from ledgerscope.llm.toxicity.kneser_ney import SYMBOL_BITS, ClassModels, Forms
from ledgerscope.sources.scratch import release

REJECT_THRESHOLD = 0.7
FOLDS = 4

# Words are counted per fold and class, with cell index = 2 * fold + toxic.
_CELL_COLUMNS = [f"cell_{cell}" for cell in range(2 * FOLDS)]
_CLASSES = ["ordinary", "toxic"]
# Training folds per model. The last uses all folds; the others each hold one out for calibration.
_TRAINING_FOLD_MASK = ~np.eye(FOLDS + 1, FOLDS, dtype=bool)
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores text by the per-word log-likelihood ratio of the toxic and ordinary models."""

    models: ClassModels
    calibration: Calibration

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or has no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            forms = Forms.of(texts)
            return pa.array(
                self.calibration(self.models.margins(forms)) * (forms.per_text > 0)
            )

        return sliced_udf(score_batch, "double")(text)

    def drop_toxic(
        self, documents: DataFrame, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns."""
        return documents.where(self.score(col("text")) < threshold)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 500_000,
    max_forms: int = 100_000,
    max_ngrams: int = 2_000_000,
    min_keyness: float = 20.0,
    min_ratio: float = 4.0,
) -> ToxicityClassifier:
    """Train a toxicity classifier on the full text of the labelled documents.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. Most
    near-duplicates are counted once; otherwise every word of a heavily duplicated toxic text would
    look toxic. If either class is missing, all texts containing words get the same score.

    Args:
        documents: input documents; only the text is used for features.
        labels: `doc_id` and `toxic` (0 or 1).
        max_labels: maximum number of labelled ids. Larger inputs are sampled by id hash.
        max_forms: maximum number of words and stems assigned their own symbol.
        max_ngrams: maximum number of n-grams to keep, most frequent first. The rest back off.
        min_keyness: minimum log-likelihood ratio (Dunning, 1993) between the classes for a word
            or stem to get its own symbol.
        min_ratio: minimum ratio between its document frequency rates in the two classes. Needed
            because even a negligible difference is significant in a large sample.
    """
    if max_forms > 2**SYMBOL_BITS - 2:
        raise ValueError(f"at most {2**SYMBOL_BITS - 2} forms fit in a symbol")
    with small_batches(documents.sparkSession):
        examples = stage(_select_training_examples(documents, labels, max_labels))
        lexicons = _build_lexicons(examples, max_forms, min_keyness, min_ratio)
        *fold_models, final_models = _train_class_models(examples, lexicons, max_ngrams)
        calibration = Calibration.fit(*_held_out_margins(examples, fold_models))
    release(examples)
    return ToxicityClassifier(final_models, calibration)


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Select one labelled `text` per MinHash and class, with its fold/class index, `cell`.

    Both broadcast tables are limited to `max_labels` rows.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    texts = select_id_and_text(documents).withColumn("key", document_key())
    example_keys = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .withColumn("family", sliced_udf(_compute_minhashes, "long")(col("text")))
        .groupBy("family", "toxic")
        .agg(F.min("key").alias("key"))
        .orderBy("family", "toxic")
        .limit(max_labels)
    )
    cell = 2 * pmod("family", lit(FOLDS)) + col("toxic")
    examples = texts.join(broadcast(example_keys), "key").dropDuplicates(["key"])
    return examples.select("text", cell.alias("cell"))


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which most of its near-duplicates share."""
    sets = ShingleSets.of(texts, _SHINGLE_WORDS)
    minhashes = np.append(sets.shingles.view(np.int64), 0)[
        segment_offsets(sets.sizes)[:-1]
    ]
    return pa.array(minhashes * (sets.sizes > 0))


def _build_lexicons(
    examples: DataFrame, max_forms: int, min_keyness: float, min_ratio: float
) -> list[pd.Index]:
    """For each model, select the words and stems whose document frequency separates the classes."""

    def count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            forms = Forms.of(batch["text"])
            for hashes in (forms.words, forms.stems):
                codes, uniques = pd.factorize(hashes)
                occurrences = np.sort(codes * len(batch) + segment_ids(forms.per_text))
                form, row = np.divmod(
                    occurrences[is_run_start(occurrences)], len(batch)
                )
                yield _count_batch(
                    uniques, form, batch["cell"].to_numpy()[row], _CELL_COLUMNS
                )

    doc_counts = np.zeros(len(_CELL_COLUMNS), np.int64)
    for cell, num_docs in examples.groupBy("cell").count().collect():
        doc_counts[cell] = num_docs
    keyness = array(
        *[
            _keyness(doc_counts, np.flatnonzero(mask), min_ratio)
            for mask in _TRAINING_FOLD_MASK
        ]
    )
    top_forms = (
        _sum_counts(examples.mapInArrow(count_forms, _schema(_CELL_COLUMNS)), "item")
        .select("item", keyness.alias("keyness"))
        .where(array_max("keyness") >= min_keyness)
        .orderBy(array_max("keyness").desc(), "item")
        .limit(max_forms)
        .toArrow()
    )
    selected = top_forms["keyness"].combine_chunks().flatten().to_numpy() >= min_keyness
    forms = top_forms["item"].to_numpy()
    return [
        pd.Index(forms[column])
        for column in selected.reshape(-1, len(_TRAINING_FOLD_MASK)).T
    ]


def _keyness(doc_counts: np.ndarray, folds: np.ndarray, min_ratio: float) -> Column:
    class_sizes = [int(doc_counts[2 * folds + toxic].sum()) for toxic in (0, 1)]
    observed = [
        sum(col(_CELL_COLUMNS[2 * fold + toxic]) for fold in folds) for toxic in (0, 1)
    ]
    if not all(class_sizes):
        return lit(0.0)
    expected = [sum(observed) * (size / sum(class_sizes)) for size in class_sizes]
    terms = (
        when(n > 0, n * log(n / e)).otherwise(0)
        for n, e in zip(observed, expected, strict=True)
    )
    rates = [n / size for n, size in zip(observed, class_sizes, strict=True)]
    return when(
        greatest(*rates) >= min_ratio * least(*rates), 2 * sum(terms)
    ).otherwise(0)


def _train_class_models(
    examples: DataFrame, lexicons: list[pd.Index], max_ngrams: int
) -> list[ClassModels]:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            forms = Forms.of(batch["text"])
            fold, toxic = np.divmod(
                np.repeat(batch["cell"].to_numpy(), forms.per_text), 2
            )
            for model, lexicon in enumerate(lexicons):
                train_mask = _TRAINING_FOLD_MASK[model, fold]
                codes, uniques = pd.factorize(forms.ngrams(lexicon)[train_mask])
                counts = _count_batch(uniques, codes, toxic[train_mask], _CLASSES)
                yield counts.append_column(
                    "model", pa.array(np.full(len(counts), model, np.int8))
                )

    top_ngrams = stage(
        _sum_counts(
            examples.mapInArrow(count_ngrams, f"{_schema(_CLASSES)}, model byte"),
            "model",
            "item",
        )
        .orderBy(sum(map(col, _CLASSES)).desc(), "item", "model")
        .limit(max_ngrams)
    )
    models = []
    for model, lexicon in enumerate(lexicons):
        table = top_ngrams.where(col("model") == model).toArrow()
        counts = np.column_stack([table[name].to_numpy() for name in _CLASSES])
        models.append(ClassModels(lexicon, table["item"].to_numpy(), counts))
    release(top_ngrams)
    return models


def _held_out_margins(
    examples: DataFrame, fold_models: list[ClassModels]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the out-of-fold margin and label of each example that contains words."""

    def score_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            fold_ids, toxic = np.divmod(batch["cell"].to_numpy(), 2)
            for fold, models in enumerate(fold_models):
                forms = Forms.of(batch["text"].filter(fold_ids == fold))
                columns = {
                    "margin": models.margins(forms),
                    "toxic": toxic[fold_ids == fold],
                }
                yield pa.record_batch(columns).filter(forms.per_text > 0)

    table = examples.mapInArrow(score_folds, "margin double, toxic long").toArrow()
    return table["margin"].to_numpy(), table["toxic"].to_numpy()


def _count_batch(
    items: np.ndarray, codes: np.ndarray, column_indices: np.ndarray, names: list[str]
) -> pa.RecordBatch:
    """Cross-tabulate codes and column indices into one row per `item` and one column per name."""
    counts = np.bincount(
        column_indices * len(items) + codes, minlength=len(names) * len(items)
    )
    return pa.record_batch(
        [items, *counts.reshape(len(names), len(items))], ["item", *names]
    )


def _schema(count_columns: list[str]) -> str:
    return ", ".join(f"{name} long" for name in ["item", *count_columns])


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in counts.drop(*keys).columns]
    )
