"""Risk scoring jobs that run on the tables in a data directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by

from ledgerscope.plans.scoring import accounts, history
from ledgerscope.plans.scoring.routine import call_score_routine, define_score_routine
from ledgerscope.plans.scoring.score_table import rescore_corrected, write_scores
from ledgerscope.sources.store import TableStore
from ledgerscope.sources.tables import read_changes, read_ledger, read_table


def account_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five profile metrics behind each sender's score."""
    return accounts.profile_accounts(read_ledger(spark, sf_dir)).select(
        "account_id",
        "total_txns",
        "fraud_txns",
        "avg_amount",
        "max_amount",
        "has_balance_drain",
    )


def account_risk_score(
    spark: SparkSession, sf_dir: str, account_ids: Sequence[str | None] | None = None
) -> DataFrame:
    """Call the SQL score routine once per account, numbering the calls from 1.

    Defaults to a high-activity sender, the sender of the earliest fraud, an unknown account and
    null. To score many accounts, use `score_requested_accounts`.
    """
    ledger = read_ledger(spark, sf_dir)
    if account_ids is None:
        first_fraud_sender = (
            ledger.filter("is_fraud").agg(min_by("name_orig", "id")).first()[0]
        )
        account_ids = ("C90000000001", first_fraud_sender, "NO_SUCH_ACCOUNT", None)
    define_score_routine(ledger)
    results = [
        call_score_routine(spark, account_id).select(lit(call_no).alias("call_no"), "*")
        for call_no, account_id in enumerate(account_ids, start=1)
    ]
    return reduce(DataFrame.unionByName, results)


def account_risk_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile and score every sender."""
    return accounts.score_accounts(read_ledger(spark, sf_dir))


def score_requested_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a score for every request, including those for unknown accounts."""
    requests = read_table(spark, sf_dir, "score_requests")
    return accounts.score_requests(requests, read_ledger(spark, sf_dir))


def top_risk_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 senders with the highest risk scores."""
    return accounts.get_riskiest_accounts(read_ledger(spark, sf_dir))


def point_in_time_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transaction with its sender's score as of the previous step."""
    return history.point_in_time_scores(read_ledger(spark, sf_dir))


def score_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how well mid-month scores predict fraud in the second half of the month."""
    return history.backtest_scores(read_ledger(spark, sf_dir))


def upsert_account_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all scores, upsert those affected by corrections, and return the old and new scores."""
    ledger = read_ledger(spark, sf_dir)
    store = TableStore.temporary(spark)
    write_scores(store, ledger)
    return rescore_corrected(store, ledger, read_changes(spark, sf_dir))
