"""Load CSV files and query the ledger in one call."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.plans.ingest.load import load_csv
from ledgerscope.plans.kpis.catalog import LedgerCatalog
from ledgerscope.sources.ledger import Ledger


def load_and_query(
    spark: SparkSession,
    csv_location: str,
    ledger_location: str,
    query: str = "SELECT * FROM vw_fraud_by_type",
) -> DataFrame:
    """Set up the tables, views and scoring routine, load the CSV files, and run `query`.

    Existing ledger rows are preserved.
    """
    ledger = Ledger(spark, ledger_location)
    catalog = LedgerCatalog(ledger)
    load_csv(ledger, csv_location)
    return catalog.sql(query)
