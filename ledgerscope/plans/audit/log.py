"""Write and parse audit log entries.

An UPDATE logs only the row's after image, and a DELETE only its before image. Inserts are not logged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    max_by,
    struct,
    try_parse_json,
    when,
)

from ledgerscope.functions.images import image_field, row_image
from ledgerscope.operators.ordered import number_rows
from ledgerscope.schemas import LEDGER_COLUMNS
from ledgerscope.sources.ledger import (
    AUDIT_LOG,
    TRANSACTIONS,
    Ledger,
    append_with_ids,
    get_last_id,
)
from ledgerscope.sources.store import Commit

UPDATE = "UPDATE"
DELETE = "DELETE"


def commit_audited_change(
    ledger: Ledger,
    change_key: str,
    apply_change: Callable[[Commit], DataFrame],
    order_by: str = "id",
) -> DataFrame:
    """Apply a change and log it in one commit, unless `change_key` is already committed.

    `apply_change` writes to the commit and returns one row per event: the ledger columns for the
    row image, `operation`, `changed_at` and `changed_by`. Audit ids follow the `order_by` column.
    Returns the change's entries from the stored log, so a retry gives the same result.
    """
    metadata_key = f"audit_ids/{change_key}"
    with ledger.commit() as commit:
        if metadata_key not in commit.notes:
            last_id = get_last_id(commit, AUDIT_LOG)
            events = apply_change(commit)
            num_events = events.count()
            entries = _with_row_images(
                number_rows(events, order_by, "audit_id", last_id, num_events)
            )
            append_with_ids(commit, AUDIT_LOG, entries, highest=last_id + num_events)
            commit.notes[metadata_key] = [last_id + 1, last_id + num_events]
    return commit.read(AUDIT_LOG).filter(
        col("audit_id").between(*commit.notes[metadata_key])
    )


def parse_audit_entries(audit_log: DataFrame) -> DataFrame:
    """Return the ledger's valid audit entries, with row images parsed into the 13 ledger columns.

    An entry is valid if it is an UPDATE or DELETE whose image is a JSON object with an integer id.
    """
    operation = col("operation")
    image = when(operation == DELETE, col("old_data")).otherwise(col("new_data"))
    return (
        audit_log.filter(
            (col("table_name") == TRANSACTIONS) & operation.isin(UPDATE, DELETE)
        )
        # The explode blocks predicate pushdown, so each image is parsed only once.
        .withColumn("document", explode(array(try_parse_json(image))))
        .select(
            *audit_log.columns,
            *[image_field(col("document"), c) for c in LEDGER_COLUMNS],
        )
        .filter(col("id").isNotNull())
    )


def get_latest_audit_entries(audit_log: DataFrame) -> DataFrame:
    """Return the latest `audit_id`, `operation` and row image for each transaction in the log."""
    entry = struct("audit_id", "operation", *[c for c in LEDGER_COLUMNS if c != "id"])
    return (
        parse_audit_entries(audit_log)
        .groupBy("id")
        .agg(max_by(entry, "audit_id").alias("entry"))
        .select("id", "entry.*")
    )


def _with_row_images(events: DataFrame) -> DataFrame:
    is_delete = col("operation") == DELETE
    return events.withColumns(
        {
            "table_name": lit(TRANSACTIONS),
            "txn_id": col("id"),
            "old_data": when(is_delete, row_image()),
            "new_data": when(~is_delete, row_image()),
        }
    )
