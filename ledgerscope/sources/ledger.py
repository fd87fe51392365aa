"""Ledger storage: transactions and their audit log, committed atomically."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.functions.risk import balance_delta, with_risk_tier
from ledgerscope.sources.store import Commit, Snapshot, TableStore

TRANSACTIONS = "transactions"
AUDIT_LOG = "audit_log"

_ID_COLUMNS = {TRANSACTIONS: "id", AUDIT_LOG: "audit_id"}


class Ledger(TableStore):
    """A table store with the `transactions` and `audit_log` tables."""

    def __init__(self, spark: SparkSession, location: str):
        """Open the ledger at `location`, creating missing tables and preserving existing data."""
        super().__init__(spark, location)
        with self.commit() as commit:
            commit.create_if_absent(TRANSACTIONS, schemas.STORED_TRANSACTIONS)
            commit.create_if_absent(AUDIT_LOG, schemas.STORED_AUDIT_ENTRIES)

    @classmethod
    def working_copy(
        cls, transactions: DataFrame, audit_log: DataFrame | None = None
    ) -> Self:
        """Create a ledger in scratch storage, initialized with a copy of the given tables."""
        ledger = cls.temporary(transactions.sparkSession)
        ledger.import_tables(transactions, audit_log)
        return ledger

    def import_tables(
        self, transactions: DataFrame, audit_log: DataFrame | None = None
    ) -> None:
        """Import existing rows into a new ledger, preserving their ids."""
        with self.commit() as commit:
            if any(
                _last_id_metadata_key(table) in commit.notes for table in _ID_COLUMNS
            ):
                raise ValueError(f"the ledger at {self.location} already has rows")
            append_with_ids(commit, TRANSACTIONS, with_derived_columns(transactions))
            if audit_log is not None:
                append_with_ids(commit, AUDIT_LOG, audit_log)

    def transactions(self) -> DataFrame:
        """Read the transactions from the latest snapshot."""
        return self.read(TRANSACTIONS)

    def audit_log(self) -> DataFrame:
        """Read the audit log from the latest snapshot."""
        return self.read(AUDIT_LOG)


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add the stored table's derived columns, `risk_tier` and `balance_delta`."""
    return with_risk_tier(df).withColumn(
        "balance_delta", balance_delta().try_cast(schemas.MONEY)
    )


def get_last_id(snapshot: Snapshot, table: str) -> int:
    """Return the id high-water mark of a ledger table, or 0 if it has never had rows.

    It is stored in snapshot metadata, so no table scan is needed and deleted ids are never reused.
    """
    return snapshot.notes.get(_last_id_metadata_key(table), 0)


def append_with_ids(
    commit: Commit, table: str, df: DataFrame, highest: int | None = None
) -> DataFrame:
    """Append rows with preassigned ids, update the high-water mark and return the stored rows.

    `highest` is their maximum id; if omitted, it is computed from the stored rows.
    """
    stored_df = commit.append(table, df)
    if highest is None:
        highest = stored_df.agg(F.max(_ID_COLUMNS[table])).first()[0]
    if highest is not None:
        metadata_key = _last_id_metadata_key(table)
        commit.notes[metadata_key] = max(
            highest, commit.notes.get(metadata_key, highest)
        )
    return stored_df


def _last_id_metadata_key(table: str) -> str:
    return f"last_id/{table}"
