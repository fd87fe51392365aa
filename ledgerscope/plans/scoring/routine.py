"""SQL table function that returns the risk score for one account id."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.functions.risk import SIGNAL_POINTS
from ledgerscope.plans.scoring.accounts import score_accounts

ROUTINE = "get_customer_risk_score"
SCORES_VIEW = "vw_account_risk_scores"

# The view has at most one row per account, and the global aggregate guarantees exactly one.
# An account with no history triggers only the `few_txns` signal.
_ROUTINE_DDL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION {ROUTINE}(account STRING)
    RETURNS TABLE
    RETURN SELECT account AS account_id, found.*
    FROM (
        SELECT coalesce(max(risk_score), {SIGNAL_POINTS["few_txns"]}) AS risk_score,
               coalesce(max(risk_level), 'LOW') AS risk_level,
               coalesce(max(total_txns), 0) AS total_txns,
               max(fraud_txns) AS fraud_txns,
               max(avg_amount) AS avg_amount,
               max(max_amount) AS max_amount,
               max(has_balance_drain) AS has_balance_drain
        FROM {SCORES_VIEW}
        WHERE account_id = account
    ) AS found
"""


def define_score_routine(transactions: DataFrame) -> None:
    """Create or replace the session's `get_customer_risk_score(account)` function.

    It always returns one row, and its account filter is pushed down to the Parquet scan.
    """
    score_accounts(transactions).createOrReplaceTempView(SCORES_VIEW)
    transactions.sparkSession.sql(_ROUTINE_DDL)


def call_score_routine(spark: SparkSession, account_id: str | None) -> DataFrame:
    """Score one account. The id is bound as a query parameter, never interpolated into the SQL."""
    return spark.sql(f"SELECT * FROM {ROUTINE}(:account)", {"account": account_id})
