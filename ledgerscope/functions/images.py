"""Row images: ledger rows serialized as JSON objects for the audit log."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_variant_get,
    when,
)

from ledgerscope.schemas import (
    BOOLEAN,
    INT,
    LEDGER,
    LEDGER_COLUMNS,
    LONG,
    MONEY,
    STRING,
    TIMESTAMP,
)

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The variant types accepted for each column type, as reported by `schema_of_variant`.
_ACCEPTED_VARIANT_TYPES = {
    LONG: ("BIGINT",),
    INT: ("BIGINT",),
    MONEY: ("BIGINT", "DECIMAL", "DOUBLE"),
    STRING: ("STRING",),
    BOOLEAN: ("BOOLEAN",),
    TIMESTAMP: ("STRING",),
}


def row_image() -> Column:
    """Serialize the ledger row to JSON, preserving nulls, exact decimals and microseconds."""
    return to_json(struct(*LEDGER_COLUMNS), _WRITE_OPTIONS)


def image_field(image: Column, name: str) -> Column:
    """Extract a ledger column from a row image parsed by `try_parse_json`.

    Returns null if the field is missing or has the wrong type: the string "12" is not a valid
    amount and the number 1 is not a valid boolean, although Spark would cast both.
    """
    data_type = LEDGER[name].dataType
    path = f"$.{name}"
    variant_type = substring_index(
        schema_of_variant(try_variant_get(image, path, "variant")), "(", 1
    )
    value = try_variant_get(image, path, data_type.simpleString())
    return when(variant_type.isin(*_ACCEPTED_VARIANT_TYPES[data_type]), value).alias(
        name
    )
