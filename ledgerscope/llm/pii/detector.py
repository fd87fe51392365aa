"""Train the span classifier and use it to detect and redact PII."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, xxhash64

from ledgerscope.llm.pii.boosting import BoostedTrees
from ledgerscope.llm.pii.candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_strict_spans,
    propose,
)
from ledgerscope.llm.pii.examples import SPANS_TYPE
from ledgerscope.llm.pii.features import extract_features
from ledgerscope.llm.support.batches import sliced_udf, slice_batches, string_bytes
from ledgerscope.llm.support.calibration import Calibration
from ledgerscope.llm.support.frames import text_or_empty

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_LABELED_SCHEMA = pa.schema(
    [
        ("lot", pa.int64()),
        ("kind", pa.string()),
        ("features", pa.binary()),
        ("true", pa.bool_()),
    ]
)
# Keep slices small because numeric tables yield several candidates per byte.
_SLICE_BYTES = 256 << 10
_CANDIDATES_PER_BATCH = 20_000


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII as strict matches plus candidates that meet their kind's probability threshold."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        precision: float = 0.98,
        max_candidates: int = 200_000,
    ) -> "PiiDetector":
        """Train on rows of `text` and ground-truth `spans` (`kind`, `start`, `end`).

        Uses at most `max_candidates` candidates, sampled by the hash of their text. A quarter of
        the texts is held out to calibrate the trees and to select, for each kind, the lowest
        threshold of at least 0.5 that achieves `precision`. Raises `ValueError` if there are no
        candidates.
        """
        text = make_valid_utf8(text_or_empty())
        table = (
            annotated_df.select(
                xxhash64(text).alias("lot"), text.alias("text"), "spans"
            )
            .mapInArrow(
                _label_candidates,
                "lot long, kind string, features binary, true boolean",
            )
            .orderBy(*_LABELED_SCHEMA.names)
            .limit(max_candidates)
            .toArrow()
        )
        if not len(table):
            raise ValueError(
                "the annotated texts hold nothing that resembles personal data"
            )
        feature_bytes, _ = string_bytes(table["features"].combine_chunks())
        rows = np.frombuffer(feature_bytes, np.uint8).reshape(len(table), -1)
        labels, kinds = table["true"].to_numpy(), table["kind"].to_numpy()
        held_out = table["lot"].to_numpy() % 4 == 0

        trees = BoostedTrees.fit(rows[~held_out], labels[~held_out])
        margins, labels, kinds = (
            trees.margins(rows[held_out]),
            labels[held_out],
            kinds[held_out],
        )
        calibration = Calibration.fit(margins, labels)
        probs = calibration(margins)
        thresholds = {
            k: _threshold_for_precision(
                probs[kinds == k], labels[kinds == k], precision
            )
            for k in PII_KINDS
        }
        return cls(trees, calibration, thresholds)

    def spans(self, text: Column) -> Column:
        """Return a struct of the strict matches (`certain`) and all detected spans (`all`).

        Both arrays are sorted by kind, then start, and are empty for null or empty text.
        """

        def find_spans(texts: pa.Array) -> pa.Array:
            strict_spans = [[]] * len(texts)
            all_spans = [[]] * len(texts)
            for row_id, _, row_strict_spans, row_spans in self._search(texts):
                strict_spans[row_id], all_spans[row_id] = row_strict_spans, row_spans
            fields = [
                pa.array(strict_spans, SPANS_TYPE),
                pa.array(all_spans, SPANS_TYPE),
            ]
            return pa.StructArray.from_arrays(fields, ["certain", "all"])

        spans_udf = sliced_udf(
            find_spans, f"certain {_SPANS_SCHEMA}, all {_SPANS_SCHEMA}", _SLICE_BYTES
        )
        return spans_udf(make_valid_utf8(text))

    def redact(self, text: Column) -> Column:
        """Replace each span with a placeholder for its kind, such as `[EMAIL]`, preserving nulls."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            redacted = texts.to_pylist()
            for row_id, original, _, spans in self._search(texts):
                redacted[row_id] = _redact_spans(original, spans)
            return pa.array(redacted, pa.string())

        return sliced_udf(redact_batch, "string", _SLICE_BYTES)(make_valid_utf8(text))

    def _search(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
        """Yield (row index, text, strict spans, all spans) for texts that pass the prefilter."""
        row_ids = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
        matched_texts = texts.take(row_ids).to_pylist()
        candidates = [list(propose(text)) for text in matched_texts]
        features = [
            extract_features(text, spans[start : start + _CANDIDATES_PER_BATCH])
            for text, spans in zip(matched_texts, candidates, strict=True)
            for start in range(0, len(spans), _CANDIDATES_PER_BATCH)
        ]
        probs = iter(
            self.calibration(self.trees.margins(np.vstack(features)))
            if features
            else ()
        )
        for row_id, text, spans in zip(
            row_ids.to_pylist(), matched_texts, candidates, strict=True
        ):
            scored = [(next(probs), span) for span in spans]
            accepted = [
                (prob, span)
                for prob, span in scored
                if prob >= self.thresholds[span.kind]
            ]
            strict_spans = find_strict_spans(text)
            yield row_id, text, strict_spans, _resolve_overlaps(
                strict_spans, accepted, len(text)
            )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        labeled = []
        for row in batch.to_pylist():
            true_spans = {
                Span(s["kind"], s["start"], s["end"]) for s in row["spans"] or () if s
            }
            if spans := list(propose(row["text"])):
                for span, features in zip(
                    spans, extract_features(row["text"], spans), strict=True
                ):
                    labeled.append(
                        (row["lot"], span.kind, features.tobytes(), span in true_spans)
                    )
        yield pa.RecordBatch.from_struct_array(
            pa.array(labeled, pa.struct(_LABELED_SCHEMA))
        )


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(0.5, 1, 0.01).tolist():
        accepted = labels[probs >= threshold]
        if accepted.sum() >= precision * len(accepted):
            return threshold
    return 1.0


def _resolve_overlaps(
    strict_spans: list[Span], candidates: list[tuple[float, Span]], length: int
) -> list[Span]:
    """Merge strict spans with candidates, keeping the most probable of overlapping candidates.

    A selected candidate is dropped if the strict spans already cover it completely.
    """
    covered = np.zeros(length, bool)
    occupied = np.zeros(length, bool)
    selected = []
    for span in strict_spans:
        covered[span.start : span.end] = True
    for _, span in sorted(
        candidates, key=lambda pair: (-pair[0], pair[1].start - pair[1].end)
    ):
        if not occupied[span.start : span.end].any():
            occupied[span.start : span.end] = True
            if not covered[span.start : span.end].all():
                selected.append(span)
    return sorted(
        strict_spans + selected,
        key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end),
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
