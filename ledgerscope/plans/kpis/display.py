"""Format KPIs for display and export."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, concat, format_number, lit, try_divide

from ledgerscope.plans.kpis.views import by_fraud_count

# Account report columns and their default headings.
REPORT_LABELS = {
    "account_id": "Cuenta",
    "total_transactions": "Transacciones",
    "fraud_count": "Fraudes",
    "personal_fraud_rate_pct": "Tasa Fraude %",
    "total_volume": "Volumen Total ($)",
    "max_fraud_amount": "Mayor Fraude ($)",
}

# Use standard CSV quoting and disable trimming so account names round-trip unchanged.
_REPORT_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_headline_figures(summary: DataFrame) -> DataFrame:
    """Format four executive summary KPIs as strings, such as 12,345, $950,110 and 0.1250%."""
    formatted_volume = format_number(bround("total_volume", 0), 0)
    return summary.select(
        format_number("total_transactions", 0).alias("total_transactions"),
        concat(lit("$"), formatted_volume).alias("total_volume"),
        concat(col("fraud_rate_pct").cast("string"), lit("%")).alias("fraud_rate"),
        format_number("high_risk_count", 0).alias("high_risk_count"),
    )


def scale_fraud_series(trend: DataFrame) -> DataFrame:
    """Rescale daily fraud so its peak equals peak daily volume; null if there is no fraud."""
    global_window = Window.partitionBy()
    share_of_peak = try_divide("daily_fraud", F.max("daily_fraud").over(global_window))
    peak_volume = F.max("daily_volume").over(global_window).cast("double")
    return trend.select(
        "simulated_day",
        "daily_volume",
        "daily_fraud",
        (share_of_peak * peak_volume).alias("fraud_normalized"),
    ).orderBy("simulated_day")


def build_account_report(
    accounts: DataFrame, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Return suspicious accounts in rank order. `labels` overrides or extends default headings."""
    ranked = accounts.coalesce(1).sortWithinPartitions(by_fraud_count())
    return ranked.select(
        [col(name).alias(label) for name, label in _resolve_headings(labels).items()]
    )


def export_account_report(
    accounts: DataFrame, location: str, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Write the report as a single CSV file and read it back with the original column names.

    Each export is written to a new subdirectory of `location`, named with its UTC timestamp.
    """
    output_dir = f"{location}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    build_account_report(accounts, labels).write.options(
        quoteAll=True, **_REPORT_FORMAT
    ).csv(output_dir)
    return (
        accounts.sparkSession.read.schema(
            accounts.select(*_resolve_headings(labels)).schema
        )
        .options(multiLine=True, **_REPORT_FORMAT)
        .csv(output_dir)
        .fillna("")
    )


def _resolve_headings(labels: Mapping[str, str] | None) -> dict[str, str]:
    return {**REPORT_LABELS, **(labels or {})}
