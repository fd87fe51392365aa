"""Serve KPIs from a persistent cache with a time to live (TTL)."""

import time
from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from ledgerscope.plans.kpis.views import KPI_VIEWS, preaggregate
from ledgerscope.sources.ledger import Ledger
from ledgerscope.sources.scratch import materialize, release
from ledgerscope.sources.store import TableStore

MAX_AGE_SECONDS = 300


class ViewSnapshot(NamedTuple):
    """A view's rows and the time they were computed."""

    rows: DataFrame
    computed_at: float


class KpiSnapshots:
    """Caches each KPI view in a table store with the time it was computed.

    `load_transactions` is called only when recomputing, so cache hits do not read the ledger.
    `clock` returns the current time in seconds.
    """

    def __init__(
        self,
        store: TableStore,
        load_transactions: Callable[[], DataFrame],
        max_age: float = MAX_AGE_SECONDS,
        clock: Callable[[], float] = time.time,
    ):
        self._store = store
        self._transactions = load_transactions
        self._max_age = max_age
        self._clock = clock

    @classmethod
    def of(cls, ledger: Ledger, max_age: float = MAX_AGE_SECONDS) -> Self:
        """Return a cache backed by the ledger's `snapshots` subdirectory."""
        store = TableStore(ledger.spark, f"{ledger.location}/snapshots")
        return cls(store, ledger.transactions, max_age)

    def refresh(self) -> None:
        """Recompute all views from a single ledger snapshot, even if they have not expired."""
        transactions = self._transactions()
        now = self._clock()
        preaggregated = materialize(preaggregate(transactions))
        with self._store.commit() as commit:
            commit.replace_all(
                {
                    name: view.compute(
                        preaggregated if view.takes_condensed else transactions
                    )
                    for name, view in KPI_VIEWS.items()
                }
            )
            commit.notes.update({f"computed_at/{name}": now for name in KPI_VIEWS})
        release(preaggregated)

    def read(self, name: str, force: bool = False) -> ViewSnapshot:
        """Return a view, recomputing it if missing or stale. `force` clears the cache first."""
        view = KPI_VIEWS[name]
        now = self._clock()
        timestamp_key = f"computed_at/{name}"
        with self._store.commit() as commit:
            if force:
                for view_name in KPI_VIEWS:
                    commit.drop(view_name)
            if name not in commit or now - commit.notes[timestamp_key] >= self._max_age:
                commit.replace(name, view.compute(self._transactions()))
                commit.notes[timestamp_key] = now
        df = commit.read(name)
        return ViewSnapshot(
            df.orderBy(view.order()) if view.order else df, commit.notes[timestamp_key]
        )
