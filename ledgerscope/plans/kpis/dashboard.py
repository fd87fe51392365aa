"""Publish the dashboard's summary tables."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from ledgerscope.plans.kpis.display import (
    build_account_report,
    format_headline_figures,
    scale_fraud_series,
)
from ledgerscope.plans.kpis.views import KPI_VIEWS, KpiView, preaggregate
from ledgerscope.sources.scratch import materialize, release
from ledgerscope.sources.store import Snapshot, TableStore


def publish_dashboard(transactions: DataFrame, location: str) -> Snapshot:
    """Write a table per KPI view, plus the headline figures, fraud series and account report.

    A DataFrame lists its files once, so all nine tables reflect the same ledger snapshot. They
    replace the previous tables in a single commit. The ledger is scanned three times: for totals,
    senders and fraud rows.
    """
    store = TableStore(transactions.sparkSession, location)
    preaggregated = materialize(preaggregate(transactions))
    with store.commit() as commit:
        views = commit.replace_all(
            {
                name: _compute_view_with_position(
                    view, preaggregated if view.takes_condensed else transactions
                )
                for name, view in KPI_VIEWS.items()
            }
        )
        commit.replace_all(
            {
                "headline_kpis": format_headline_figures(views["executive_summary"]),
                "normalized_fraud_trend": scale_fraud_series(views["volume_trend"]),
                "suspicious_accounts_report": build_account_report(
                    views["suspicious_accounts"]
                ),
            }
        )
    release(preaggregated)
    return store.snapshot()


def dashboard_metrics(snapshot: Snapshot) -> DataFrame:
    """Unpivot the six published views into one table, with a row per view, view row and measure."""
    return reduce(
        DataFrame.unionByName,
        [
            _unpivot_metrics(name, view, snapshot.read(name))
            for name, view in KPI_VIEWS.items()
        ],
    )


def _compute_view_with_position(view: KpiView, transactions: DataFrame) -> DataFrame:
    position = row_number().over(Window.orderBy(view.order())) if view.order else lit(1)
    return view.compute(transactions).withColumn("row_position", position)


def _unpivot_metrics(view_name: str, view: KpiView, df: DataFrame) -> DataFrame:
    measures = [column for column in df.columns if column != "row_position"]
    row_key = col(measures.pop(0)).cast("string") if view.order else lit("ALL")
    return df.select(
        lit(view_name).alias("view_name"),
        row_key.alias("row_key"),
        "row_position",
        *[col(measure).cast("decimal(30,4)") for measure in measures],
    ).unpivot(
        ["view_name", "row_key", "row_position"], measures, "metric", "metric_value"
    )
