"""Small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "key_",
        "row",
        "size",
        "digest",
        "score",
        "kept",
        "length",
        "start",
        "offset",
    ),
    *(
        "ids",
        "count",
        "cell",
        "payload",
        "training",
        "sequence_id",
        "found",
        "first",
        "root",
    ),
)


def generate_text(rng: Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    return " ".join(
        make_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def make_word(word_id: int) -> str:
    """Map an integer to a unique pronounceable word."""
    return "".join(
        "bdfgklmnrs"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
    )


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Build null, blank, long, duplicate and non-Latin texts with null, reused and extreme ids."""
    rng = Random(1)
    duplicate_text = generate_text(rng, 60)
    long_text = generate_text(rng, long_text_words)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "One"),
        (5, "oNE"),
        (6, "Ünï ÉCOLE İstanbul ΣΟΦΟΣ 日本語 🙂 é no break \x00 \x1c"),
        (7, "ünï École İstanbul ΣΟΦΟΣ 日本語 🙂 é no break \x00 \x1c"),
        (8, duplicate_text),
        (8, duplicate_text),
        (9, duplicate_text.upper()),
        (10, generate_text(rng, 40)),
        (10, generate_text(rng, 40)),
        (None, generate_text(rng, 40)),
        (None, duplicate_text),
        (None, None),
        (-(2**62), long_text),
        (2**62, long_text + " tail"),
        (11, "a" * 20_000),
        (12, "ab" * 40 + "a" * 70),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
):
    """Build a multi-partition DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            for row in (merged := components[a] | components[b]):
                components[row] = merged
    return [
        min((ids[r] for r in component if ids[r] is not None), default=None)
        for component in components
    ]
