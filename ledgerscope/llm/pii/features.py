"""Format and context features for classifying candidate PII spans."""

import re
from collections.abc import Sequence

import numpy as np

from ledgerscope.llm.pii.candidates import PII_KINDS, Span, digit_groups, is_well_formed

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
PII_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": (
        "ssn",
        "security",
        "taxpayer",
        "passport",
        "ausweis",
        "passeport",
        "pasaporte",
    ),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
}
# Context keywords that precede non-PII numbers.
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "serial",
        "ref",
        "total",
        "price",
        "pages",
    ),
    *("published", "updated", "population", "rechnung", "facture", "factura"),
)
# Exclusive upper bound on the integer feature values.
FEATURE_BINS = 64

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 4
_SEPARATORS = (" ", "-", ".", "/", "(", "[", "+", ":", "@", "dot")
_WORD = re.compile(r"[^\W\d_]+")


def extract_features(text: str, spans: Sequence[Span]) -> np.ndarray:
    """Return a feature matrix with one row per span. `spans` must not be empty."""
    return np.minimum(
        [_span_features(text, span) for span in spans], FEATURE_BINS - 1
    ).astype(np.uint8)


def _span_features(text: str, span: Span) -> list[int]:
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    groups = digit_groups(value)
    group_sizes = [len(group) for group in groups] or [0]
    words_before = _WORD.findall(left_context.lower())[::-1]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        is_well_formed(span.kind, value),
        len(value),
        len(groups),
        sum(group_sizes),
        min(group_sizes),
        max(group_sizes),
        *(group_sizes + [0, 0])[:3],
        group_sizes[-1],
        int(groups[0][0]) if groups else 0,
        *map(value.lower().count, _SEPARATORS),
        *_boundary_features(left_context[::-1]),
        *_boundary_features(right_context),
        _keyword_distance(words_before, PII_KEYWORDS[span.kind]),
        _keyword_distance(words_before, NON_PII_KEYWORDS),
    ]


def _boundary_features(context: str) -> tuple[int, int]:
    """Return how tightly the context attaches to a span (0-3) and the adjacent digit group's size.

    `context` is read outward from the span, so left context must be reversed.
    """
    nearest = context[:1].strip()
    attachment = (
        3 if nearest.isalnum() else bool(nearest) * (1 + context[1:2].isalnum())
    )
    next_group = re.match(r"[ ()./-]{1,3}([0-9]+)", context)
    return attachment, len(next_group[1]) if next_group else 0


def _keyword_distance(words: list[str], keywords: Sequence[str]) -> int:
    return next(
        (i for i, word in enumerate(words[:_CONTEXT_WORDS]) if word in keywords),
        _CONTEXT_WORDS,
    )
