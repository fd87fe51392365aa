"""Synthetic training data for corpora without PII annotations. All values are randomly generated."""

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerscope.llm.pii.candidates import (
    PII_KINDS,
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)
from ledgerscope.llm.pii.features import PII_KEYWORDS, NON_PII_KEYWORDS
from ledgerscope.llm.support.frames import stage

SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

# Placeholders: # digit, % digit 2-9, & hex digit, ^ uppercase letter, ~ word, < month, > day.
_DATE_TEMPLATES = ("19##-<->", "</>/19##", ">.<.19##", ">/</200#", "200#-<->")
_PII_TEMPLATES = {
    "email": (
        *(
            "~@~.~",
            "~.~##@~#.~.com",
            "~é~@~.fr",
            "~ @ ~.com",
            "~ [at] ~ [dot] com",
            "~[at]~.org",
        ),
        *(
            "~.~(at)~(dot)de",
            "~ at ~ dot com",
            "~ dot ~ at ~ dot org",
            "~## AT ~ DOT net",
        ),
    ),
    "ip": (
        "2&&&:&&&&:&&&:&&&&:&&:&&&&:&&&&:&&&&",
        "2001:&&&::&&&&:&&&:&&&&",
        "2&&&:&&&&:&&::#",
    ),
    "card": (
        *(
            "4###############",
            "5### #### #### ####",
            "4###-####-####-####",
            "4############",
        ),
        *(
            "37#############",
            "34## ###### #####",
            "36## ###### ####",
            "6###.####.####.####",
        ),
    ),
    "phone": (
        *(
            "+1 (%##) %##-####",
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "1-%##-%##-####",
        ),
        *(
            "+%# ## #### ####",
            "+%##########",
            "0%# #### ####",
            "0% ## ## ## ##",
            "0%##/#######",
        ),
    ),
    "iban": (
        *(
            "DE00 #### #### #### #### ##",
            "GB00 ^^^^ #### #### #### ##",
            "NL00^^^^##########",
        ),
        *("FR00 #### #### #### #### #### ###", "ES00" + "#" * 20, "DE00" + "#" * 18),
    ),
    "national_id": ("%0#-%#-###%", "1##-#%-%###", "0%#-0%-%###"),
    "birth_date": (),
}
# These formats only count as PII when preceded by a context keyword.
_CONTEXTUAL_PII_TEMPLATES = {
    "phone": ("%##-####", "%#########", "%## ### ###", "%## ### ####"),
    "national_id": ("1##%####%",),
    "birth_date": _DATE_TEMPLATES,
}
_NON_PII_TEMPLATES = (
    *_DATE_TEMPLATES,
    *(
        "201#-<->",
        "20##-<-> 1#:%#:%#",
        "1#:%#:%#",
        "19##-20##",
        "(19##-19##)",
        "%##-%##",
    ),
    *(
        "#.#",
        "#.##.####",
        "%#.######",
        "0.##########",
        "%.###.###",
        "% ### ###",
        "%####.##",
    ),
    *(
        "978-#-###-#####-#",
        "978##########",
        "0-###-#####-#",
        "10.####/#######",
        "^^-#######",
    ),
    *(
        "#######",
        "########",
        "#########",
        "%#########",
        "############",
        "################",
    ),
    *(
        "# ## ## # ### ##",
        "### ### ### ###",
        "#### #### #### ####",
        "## ## ## ## ## ## ## ##",
    ),
    *(
        "&" * 18,
        "&" * 40,
        "^^##^^^#^^^^##^^#^^^",
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    ),
    *("~ at ~.com", "~ at ~.~.org", "~ @ #.##", "~::add", "~ at #.#"),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 3000, first_seed: int = 0
) -> DataFrame:
    """Generate rows of `text` and ground-truth `spans`, mixing PII, hard negatives and filler."""
    schema = pa.schema([("text", pa.string()), ("spans", SPANS_TYPE)])

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_generate_example(Random(seed)) for seed in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    seeds_df = spark.range(first_seed, first_seed + count)
    # Materialize so training doesn't chain two Python steps and double each executor's workers.
    return stage(seeds_df.mapInArrow(generate_batches, from_arrow_schema(schema)))


def _generate_example(rng: Random) -> dict:
    text, spans = "", []
    for _ in range(3):
        text += _fill_template("~ " * rng.choice([0, 1, 4, 6, 8]), rng)
        kind = rng.choice([*PII_KINDS, "phone", *[None] * 7])
        has_keyword = rng.random() < 0.5
        if has_keyword := has_keyword or (
            kind is not None and not _PII_TEMPLATES[kind]
        ):
            keyword = rng.choice(PII_KEYWORDS.get(kind, NON_PII_KEYWORDS))
            text += keyword + _fill_template(
                rng.choice([" ", ": ", " ~ ", " ~ ~ ", " ~ at "]), rng
            )
        templates = (
            _PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)
            + _CONTEXTUAL_PII_TEMPLATES.get(kind, ()) * has_keyword
        )
        value = _with_checksum(kind, _fill_template(rng.choice(templates), rng))
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", " ", ", ", ". ", "\n"])
    return {"text": text, "spans": spans}


def _fill_template(template: str, rng: Random) -> str:
    charsets = {
        "#": string.digits,
        "%": string.digits[2:],
        "&": string.hexdigits[:16],
        "^": string.ascii_uppercase,
    }

    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        if char in "<>":
            return f"{rng.randint(1, 12 if char == '<' else 28):02}"
        return rng.choice(charsets.get(char, char))

    return "".join(map(expand_placeholder, template))


def _with_checksum(kind: str | None, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(-luhn_remainder(extract_digits(value[:-1]) + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
