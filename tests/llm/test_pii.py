"""All addresses and numbers in these tests are synthetic or are published test values."""

import re
import time
from random import Random

import pytest
from pyspark.sql.functions import col

from ledgerscope.llm.pii.candidates import PREFILTER_PATTERN, find_strict_spans, propose
from ledgerscope.llm.pii.detector import PiiDetector
from ledgerscope.llm.pii.examples import generate_synthetic_examples
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def passes_luhn(digits):
    return (
        sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


def find_reference_spans(text):
    """Find strict-format PII spans using unoptimized reference regexes."""
    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_examples(spark))


def test_strict_spans_match_reference_patterns():
    rng = Random(0)
    parts = [
        *"a@._+- (é0",
        "1.",
        "25",
        "256",
        "0007",
        "4111 ",
        "1111",
        "b.c",
        "+1",
        "x@y.z",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(5000)]
    texts += ["".join(rng.choices("0123456789 .", k=25)) for _ in range(5000)]
    assert {span[0] for text in texts for span in find_reference_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert all(find_strict_spans(text) == find_reference_spans(text) for text in texts)


def test_prefilter_matches_every_text_with_candidates():
    rng = Random(0)
    parts = ["ab", "é", ".", ":", " ", " at ", " AT ", "[at]", " dot ", "(dot)"]
    texts = ["".join(rng.choices(parts, k=6)) for _ in range(20_000)]
    candidate_texts = [text for text in texts if any(propose(text))]
    assert candidate_texts and all(
        re.search(PREFILTER_PATTERN, text) for text in candidate_texts
    )


@pytest.mark.parametrize("unit", ["a", "1", "a.", "+1 ", "a at ", "f:"])
def test_scans_repetitive_input_in_linear_time(unit):
    text = unit * 50_000 + " @ 1.2.3." + "0" * 5000
    start_time = time.process_time()
    assert find_strict_spans(text)[-1].kind == "ip"
    list(propose(text))
    assert time.process_time() - start_time < 3


def test_held_out_precision_and_recall(spark, detector):
    held_out_df = generate_synthetic_examples(spark, 600, first_seed=3000)
    rows = held_out_df.select("spans", detector.spans(col("text"))).collect()
    expected = {(n, *span) for n, (spans, _) in enumerate(rows) for span in spans}
    predicted = {
        (n, *span) for n, (_, result) in enumerate(rows) for span in result.all
    }
    strict_spans = {
        (n, *span) for n, (_, result) in enumerate(rows) for span in result.certain
    }
    assert strict_spans <= predicted and len(strict_spans & expected) < 0.3 * len(
        expected
    )
    assert len(predicted & expected) >= 0.93 * max(len(expected), len(predicted))


def test_redaction_depends_on_context_and_format(spark, detector):
    expected_redactions = {
        "🙂 jo.doe@mail.example.com, 192.0.2.17": "🙂 [EMAIL], [IP]",
        "write to jo [at] example [dot] org today": "write to [EMAIL] today",
        "please call 2125550147 now": "please call [PHONE] now",
        "so +1 (212) 555-0147 4111111111111111 then": "so [PHONE] [CARD] then",
        "paid from GB82 WEST 1234 5698 7654 32.": "paid from [IBAN].",
        "they were born on 1984-03-17 there": "they were born on [BIRTH_DATE] there",
    }
    non_pii_texts = [
        "your order 2125550147 has left",
        "it was published on 1984-03-17 there",
        "Licensed under version 2.0. See pages 210-234, 1914-1918, or look at example.com",
        *(text for _, text in make_edge_case_rows()),
    ]
    expected = expected_redactions | {text: text for text in non_pii_texts}
    redacted_df = make_documents_df(spark, enumerate(expected)).select(
        "text", detector.redact(col("text"))
    )
    assert dict(redacted_df.collect()) == expected


def test_edge_cases_and_empty_input_have_no_spans(spark, detector):
    spans_col = detector.spans(col("text"))
    assert [
        row[0]
        for row in make_documents_df(spark, make_edge_case_rows())
        .select(spans_col)
        .collect()
    ] == [([], [])] * 19
    assert make_documents_df(spark, []).select(spans_col).collect() == []


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="nothing that resembles"):
        PiiDetector.fit(generate_synthetic_examples(spark, 0))
