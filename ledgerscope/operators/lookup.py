"""Point lookups on a large Parquet table.

When a table is sorted by key and written in small pages, the page index lets the reader skip all
but about one page per key. Lookup cost then scales with the micro-batch size, not the table size.
"""

from contextlib import AbstractContextManager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerscope.session import overriding
from ledgerscope.sources.scratch import materialize

PAGE_ROWS = 128
# Above this many keys, fall back to a semi join against the full table.
MAX_LISTED_KEYS = 2_000

# Parquet evaluates an IN list as nested comparisons, so the predicate depth must stay small.
_KEYS_PER_LIST = 250


def small_pages(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Parquet writes for point lookups. Rows must be sorted by key."""
    conf = {
        "parquet.page.row.count.limit": str(PAGE_ROWS),
        "parquet.enable.dictionary": "false",
    }
    return overriding(spark, conf)


def look_up(table: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Materialize the rows whose `key` occurs in `lookup_keys` as a scratch table.

    `lookup_keys` may be evaluated more than once.
    """
    keys = lookup_keys.select(key).distinct()
    key_values = [value for (value,) in keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) > MAX_LISTED_KEYS:
        return materialize(table.join(keys, key, "left_semi").select(table.columns))
    chunks = (
        key_values[i : i + _KEYS_PER_LIST]
        for i in range(0, len(key_values), _KEYS_PER_LIST)
    )
    predicate = reduce(or_, map(col(key).isin, chunks), lit(False))
    pushdown_conf = {
        "spark.sql.parquet.pushdown.inFilterThreshold": str(_KEYS_PER_LIST)
    }
    with overriding(table.sparkSession, pushdown_conf):
        return materialize(table.filter(predicate))
