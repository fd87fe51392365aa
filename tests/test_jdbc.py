"""These tests use a database embedded in the Spark process."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id
from ledgerscope.sources import jdbc
from ledgerscope.sources.ledger import with_derived_columns
from ledgerscope.sources.tables import read_ledger
from tests.builders import make_ledger_df, make_txn
from tests.comparison import assert_same_rows
from tests.work import measured


@pytest.fixture(scope="module")
def database(spark):
    return jdbc.Database.embedded(spark)


@pytest.fixture
def rows(spark):
    return make_ledger_df(
        spark,
        [
            make_txn(),
            make_txn(),
            make_txn(name_orig=" añO ", amount="-0.01", loaded_at=None),
        ],
    )


def test_repeated_write_inserts_only_missing_rows(spark, database, rows):
    jdbc.write_ledger(rows.filter("id = 2"), database, "grown")
    jdbc.write_ledger(rows, database, "grown")
    assert_same_rows(
        jdbc.read_ledger(spark, database, "grown").collect(), rows.collect()
    )


def test_write_resumes_after_task_failure(spark, database, rows, monkeypatch):
    original_insert = jdbc._insert

    def insert_one_row_and_fail(pending_df, *args):
        monkeypatch.undo()
        original_insert(pending_df.filter("id = 1"), *args)
        raise PySparkException("simulated loss")

    monkeypatch.setattr(jdbc, "_insert", insert_one_row_and_fail)
    jdbc.write_ledger(rows, database, "resumed")
    assert_same_rows(
        jdbc.read_ledger(spark, database, "resumed").collect(), rows.collect()
    )


def test_writes_and_reads_use_parallel_connections(spark, database, data_dir):
    enriched_df = with_derived_columns(read_ledger(spark, data_dir))
    with measured(spark) as metrics:
        jdbc.write_ledger(enriched_df, database, "parallel")
    assert len(metrics.written_by_task) == database.connections > 1
    stored_df = jdbc.read_ledger(spark, database, "parallel")
    assert stored_df.select(spark_partition_id()).distinct().count() > 1
    assert_same_rows(
        stored_df.select(enriched_df.columns).collect(), enriched_df.collect()
    )


def test_id_is_primary_key(database, rows):
    jdbc.write_ledger(rows, database, "keyed")
    with pytest.raises(Exception, match="duplicate key"):
        rows.coalesce(1).write.jdbc(database.url, '"keyed"', "append")


def test_connection_is_configured_from_settings(spark, configure):
    # The URL and credentials are dummy values; no connection is opened.
    settings = {"url": "jdbc:example://db/x", "connections": "3", "password": "made-up"}
    configure({jdbc.SETTINGS_PREFIX + key: value for key, value in settings.items()})
    database = jdbc.Database.from_settings(spark)
    assert database == jdbc.Database("jdbc:example://db/x", {"password": "made-up"}, 3)
    assert "made-up" not in repr(database)
