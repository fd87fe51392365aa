"""Check that each job with a reference SQL query matches its columns, types and rows."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from ledgerscope.check_sql import get_check_sql, has_check_sql
from ledgerscope.plans.audit import queries as audit
from ledgerscope.plans.ingest import queries as ingest
from ledgerscope.plans.kpis import queries as kpis
from ledgerscope.plans.network import queries as network
from ledgerscope.plans.patterns import queries as patterns
from ledgerscope.plans.scoring import queries as scoring
from ledgerscope.plans.sketches import queries as sketches
from ledgerscope.streaming import queries as streaming
from tests.comparison import assert_matches_sql

QUERIES = {
    name: function
    for module in (ingest, kpis, scoring, audit, patterns, network, sketches, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and has_check_sql(name)
}

# Columns with unspecified or run-dependent values; these are covered by each job's own tests.
COLUMNS_NOT_IN_SQL = {
    "audit_delete": ["old_data", "changed_at", "changed_by"],
    "audit_log_append": ["old_data", "new_data"],
    "audit_update": ["new_data", "changed_at", "changed_by"],
    "delivery_register": ["source"],
    "incremental_csv_load": ["id", "loaded_at"],
    "incremental_load": ["id", "loaded_at"],
}

ORDERED_QUERIES = {
    "balance_drain_analysis",
    "csv_to_kpis",
    "fraud_by_type",
    "normalized_fraud_trend",
    "risk_distribution",
    "suspicious_accounts",
    "suspicious_accounts_report",
    "top_risk_accounts",
    "volume_trend",
}


def check(spark, name, folder, auto_broadcast):
    session = spark.newSession()
    if not auto_broadcast:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = QUERIES[name](session, folder)
    extra_columns = assert_matches_sql(
        result_df, folder, get_check_sql(name), ordered=name in ORDERED_QUERIES
    )
    assert extra_columns == COLUMNS_NOT_IN_SQL.get(name, [])


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since jobs this small are mostly idle."""
    # Streaming queries would otherwise race to start PySpark's callback server for `foreachBatch`.
    ensure_callback_server_started(spark.sparkContext._gateway)
    pool, futures = ThreadPoolExecutor(6), {}
    for test in request.session.items:
        if test.module is request.module:
            name = test.callspec.params["name"]
            tables = test.callspec.params["tables"]
            folder = request.getfixturevalue(tables)
            futures[name, tables] = pool.submit(
                check, spark, name, folder, tables != "odd_dir"
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["odd_dir", "data_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
