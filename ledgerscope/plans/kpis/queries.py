"""KPI jobs that run on the ledger in a data directory and write only to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.plans.kpis import detectors, display, trends, views
from ledgerscope.plans.kpis.catalog import define_views
from ledgerscope.plans.kpis.dashboard import dashboard_metrics, publish_dashboard
from ledgerscope.sources.scratch import scratch_path
from ledgerscope.sources.tables import read_ledger

# Truncate to one extra decimal place before rounding to keep the percentage exact.
DRAINED_FRAUD_BY_TYPE = """
    SELECT t.transaction_type, t.total_count, t.fraud_count,
           d.balance_drain_count, d.confirmed_fraud_drains,
           CAST(d.confirmed_fraud_drains * 100000 div nullif(t.fraud_count, 0) * 0.001
                AS DECIMAL(5, 2)) AS drained_fraud_pct
    FROM vw_fraud_by_type AS t
    JOIN vw_balance_drain_analysis AS d ON d.type = t.transaction_type
"""


def executive_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return nine overall KPIs, including fraud rate and detector recall."""
    return views.executive_summary(read_ledger(spark, sf_dir))


def fraud_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate volume and fraud by transaction type."""
    return views.fraud_by_type(read_ledger(spark, sf_dir))


def volume_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate transactions, volume, fraud and active senders by day."""
    return views.volume_trend(read_ledger(spark, sf_dir))


def suspicious_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 senders by confirmed fraud count."""
    return views.suspicious_accounts(read_ledger(spark, sf_dir))


def risk_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate transactions, volume and fraud by risk tier."""
    return views.risk_distribution(read_ledger(spark, sf_dir))


def balance_drain_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often each transaction type drains the sender's balance."""
    return views.balance_drain_analysis(read_ledger(spark, sf_dir))


def headline_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four headline KPIs, formatted for display."""
    return display.format_headline_figures(executive_summary(spark, sf_dir))


def normalized_fraud_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rescale daily fraud to daily volume so both can be plotted on one axis."""
    return display.scale_fraud_series(volume_trend(spark, sf_dir))


def suspicious_accounts_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the top fraud accounts as a labelled CSV report and return its rows."""
    location = scratch_path(spark, "account-report")
    return display.export_account_report(suspicious_accounts(spark, sf_dir), location)


def sql_view_query(
    spark: SparkSession, sf_dir: str, text: str = DRAINED_FRAUD_BY_TYPE
) -> DataFrame:
    """Query the six `vw_` views; by default, report balance drains as a share of fraud by type."""
    define_views(read_ledger(spark, sf_dir))
    return spark.sql(text)


def dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the dashboard tables and return all stored measures from the six views."""
    location = scratch_path(spark, "dashboard")
    return dashboard_metrics(publish_dashboard(read_ledger(spark, sf_dir), location))


def kpi_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate KPIs by day, type and risk tier, with all subtotals."""
    return trends.kpi_cube(read_ledger(spark, sf_dir))


def hourly_fraud_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify hours of the day with elevated fraud rates for each transaction type."""
    return trends.hourly_fraud_profile(read_ledger(spark, sf_dir))


def rolling_week_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute seven-day rolling volume, fraud rate and active senders."""
    return trends.rolling_week_trend(read_ledger(spark, sf_dir))


def sender_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate activity and fraud by sender account age to show if new accounts are riskier."""
    return trends.sender_cohorts(read_ledger(spark, sf_dir))


def detector_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the upstream flag, balance drain rule and HIGH risk tier as fraud detectors."""
    return detectors.detector_scorecard(read_ledger(spark, sf_dir))


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute alert count, precision and recall for each candidate amount threshold."""
    return detectors.threshold_sweep(read_ledger(spark, sf_dir))


def amount_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact amount percentiles for fraudulent and legitimate transactions by type."""
    return detectors.amount_percentiles(read_ledger(spark, sf_dir))
