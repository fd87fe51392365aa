"""Expose the ledger's tables, six `vw_` views and scoring routine in Spark SQL."""

from typing import Any

from pyspark.sql import DataFrame

from ledgerscope.plans.kpis.views import KPI_VIEWS
from ledgerscope.plans.scoring.routine import define_score_routine
from ledgerscope.sources.ledger import AUDIT_LOG, TRANSACTIONS, Ledger


def define_views(transactions: DataFrame) -> None:
    """Create or replace a `vw_<name>` temporary view for each KPI."""
    for name, view in KPI_VIEWS.items():
        view.compute(transactions).createOrReplaceTempView(f"vw_{name}")


class LedgerCatalog:
    """Registers a ledger's SQL objects in its session and syncs them with the latest commit.

    All ledgers use the same object names, so a session supports only one catalog.
    """

    def __init__(self, ledger: Ledger):
        self._ledger = ledger
        self._version: int | None = None
        self.refresh()

    def refresh(self) -> None:
        """Re-register all SQL objects against the latest snapshot if the ledger has changed."""
        snapshot = self._ledger.snapshot()
        if snapshot.version == self._version:
            return
        transactions = snapshot.read(TRANSACTIONS)
        transactions.createOrReplaceTempView(TRANSACTIONS)
        snapshot.read(AUDIT_LOG).createOrReplaceTempView(AUDIT_LOG)
        define_views(transactions)
        define_score_routine(transactions)
        self._version = snapshot.version

    def sql(self, query: str, args: dict[str, Any] | None = None) -> DataFrame:
        """Run a query against the latest snapshot, binding `args` to its `:name` parameters."""
        self.refresh()
        return self._ledger.spark.sql(query, args)
