"""Entry points that run the streaming jobs over the files currently in a data folder.

Each call starts with empty state in scratch space and returns the job's output table. To resume
from a checkpoint instead, pass your own store to `StreamJob.run` or `StreamJob.start`.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.plans.models.classifier import FraudModel
from ledgerscope.schemas import ENRICHED_COLUMNS
from ledgerscope.sources.ledger import Ledger
from ledgerscope.sources.store import TableStore
from ledgerscope.sources.tables import read_ledger, stream_table, unpack_deliveries
from ledgerscope.streaming import accounts, alerts, ingest, kpis


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the feed incrementally, storing each valid record exactly once."""
    job = ingest.incremental_load(spark, f"{sf_dir}/txn_feed.parquet")
    return job.run(Ledger.temporary(spark)).select("record_id", "id", *ENRICHED_COLUMNS)


def incremental_csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV deliveries incrementally, each atomically and exactly once."""
    job = ingest.incremental_csv_load(spark, unpack_deliveries(spark, sf_dir))
    stored = job.run(Ledger.temporary(spark))
    return stored.withColumnRenamed("batch_id", "file_id").select(
        "id", "file_id", *ENRICHED_COLUMNS
    )


def stream_drop_resent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the feed by dropping resent transactions."""
    return ingest.build_deduplication_job(_read_feed_stream(spark, sf_dir)).run(
        TableStore.temporary(spark)
    )


def stream_volume_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the feed's daily trend, updating past days for late records."""
    return kpis.volume_trend(_read_feed_stream(spark, sf_dir)).run(
        TableStore.temporary(spark)
    )


def stream_hourly_close(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the feed's hourly totals, split into on-time and late records."""
    return (
        kpis.build_hourly_close_job(_read_feed_stream(spark, sf_dir))
        .run(TableStore.temporary(spark))
        .drop("closed")
    )


def stream_corrected_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ledger's KPIs by type with streamed corrections applied."""
    changes = stream_table(spark, sf_dir, "txn_changes")
    return kpis.build_corrected_kpis_job(changes, read_ledger(spark, sf_dir)).run(
        TableStore.temporary(spark)
    )


def stream_account_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the risk score of every sender in the feed."""
    return accounts.build_account_scores_job(_read_feed_stream(spark, sf_dir)).run(
        TableStore.temporary(spark)
    )


def stream_sender_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each sender's activity and flag sessions that drained the account."""
    return accounts.build_sender_sessions_job(_read_feed_stream(spark, sf_dir)).run(
        TableStore.temporary(spark)
    )


def stream_high_risk_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each HIGH-tier record, with its sender's history from the ledger."""
    job = alerts.build_high_risk_alerts_job(
        _read_feed_stream(spark, sf_dir), read_ledger(spark, sf_dir)
    )
    return job.run(TableStore.temporary(spark))


def stream_velocity_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the six-hour windows in which a sender made eight or more transactions."""
    return alerts.build_velocity_alerts_job(_read_feed_stream(spark, sf_dir)).run(
        TableStore.temporary(spark)
    )


def stream_transfer_cash_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transfers whose recipient cashed out the same amount within a day."""
    return alerts.build_transfer_cash_outs_job(_read_feed_stream(spark, sf_dir)).run(
        TableStore.temporary(spark)
    )


def stream_fraud_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each feed record's fraud probability with a model trained on the ledger."""
    store = TableStore.temporary(spark)
    model = FraudModel.load_or_train(store, read_ledger(spark, sf_dir))
    return alerts.build_fraud_scoring_job(_read_feed_stream(spark, sf_dir), model).run(
        store
    )


def _read_feed_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_table(spark, sf_dir, "txn_feed")
