"""Test that query plans avoid unnecessary reads and shuffles."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from ledgerscope.plans.audit.changes import delete_where, update_where
from ledgerscope.plans.ingest import queries as ingest
from ledgerscope.plans.ingest.records import prepare_loadable_rows
from ledgerscope.plans.kpis import queries as kpis
from ledgerscope.plans.kpis.dashboard import publish_dashboard
from ledgerscope.plans.kpis.trends import kpi_cube
from ledgerscope.plans.patterns import queries as patterns
from ledgerscope.plans.scoring import queries as scoring
from ledgerscope.plans.sketches import queries as sketches
from ledgerscope.sources.layout import write_for_lookups
from ledgerscope.sources.tables import read_feed, read_ledger, read_table
from ledgerscope.streaming import queries as streaming
from tests.work import measured


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            kpis.fraud_by_type,
            "struct<type:string,amount:decimal(18,2),is_fraud:boolean>",
        ),
        (kpis.suspicious_accounts, "EqualTo(is_fraud,true)"),
        (kpis.suspicious_accounts, "TakeOrderedAndProject"),
        (scoring.top_risk_accounts, "TakeOrderedAndProject"),
        (scoring.account_risk_score, "EqualTo(name_orig,NO_SUCH_ACCOUNT)"),
        (patterns.drained_transactions, "EqualTo(balance_orig_after,0.00)"),
        (sketches.review_sample, "row_number(), 500, Partial"),
        (patterns.split_transfers, "EqualTo(type,TRANSFER)"),
        (
            ingest.enrich_transactions,
            "In(type, [CASH_IN,CASH_OUT,DEBIT,PAYMENT,TRANSFER])",
        ),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(
    spark, data_dir, plan_of, query, expected
):
    assert expected in plan_of(query(spark, data_dir))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ingest.enrich_transactions, 0),
        (ingest.enforce_contract, 0),
        (patterns.balance_mismatches, 0),
        (scoring.account_risk_scores, 1),
        (scoring.score_backtest, 2),
        (kpis.kpi_cube, 3),
    ],
)
def test_number_of_shuffles(spark, data_dir, plan_of, query, shuffles):
    plan = plan_of(query(spark, data_dir))
    assert plan.count(") Exchange") == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize("rows", [10_000_000, 100_000_000])
def test_cube_partition_count_scales_with_input_size(spark, empty_dir, plan_of, rows):
    null_columns = {
        c.name: lit(None).cast(c.dataType) for c in read_ledger(spark, empty_dir).schema
    }
    ledger_df = spark.range(rows).withColumns(
        null_columns | {"name_orig": col("id").cast("string")}
    )
    shuffle_pattern = r"hashpartitioning\(name_orig#\d+, (\d+)\), (\w+)"
    ((num_partitions, shuffle_origin),) = re.findall(
        shuffle_pattern, plan_of(kpi_cube(ledger_df))
    )
    assert rows / int(num_partitions) <= 200_000
    # AQE coalesces the partitions of any other kind of shuffle.
    assert shuffle_origin == "REPARTITION_BY_NUM"


def test_incremental_load_does_not_shuffle_loaded_rows(spark, data_dir):
    with measured(spark) as metrics:
        loaded_df = streaming.incremental_load(spark, data_dir)
    assert metrics.shuffled < loaded_df.count() / 5


def test_ledger_scan_counts_for_update_delete_and_dashboard(
    spark, data_dir, ledger, store
):
    ledger.import_tables(read_ledger(spark, data_dir))
    row_count = ledger.transactions().count()
    predicate = xxhash64("id") % 100 == 0
    for job, expected_scans in [
        (lambda: update_where(ledger, predicate, {"is_fraud": lit(True)}, "mark"), 2),
        (lambda: delete_where(ledger, predicate, "remove"), 2),
        (lambda: publish_dashboard(ledger.transactions(), store.location), 3),
    ]:
        with measured(spark) as metrics:
            job()
        assert round(metrics.read / row_count) == expected_scans


def test_load_stage_codegen_stays_under_jit_limit(spark, data_dir, capsys):
    prepare_loadable_rows(read_feed(spark, data_dir)).explain("codegen")
    (method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # Methods over 8,000 bytes are not JIT-compiled. Leave headroom: a load adds IDs in this stage.
    assert int(method_size) < 7_000


def test_lookup_layout_enables_partition_pruning_and_data_skipping(
    spark, data_dir, tmp_path, configure, plan_of
):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    first_days_df = read_ledger(spark, data_dir).filter(col("step").between(0, 95))
    table_df = write_for_lookups(first_days_df, str(tmp_path / "table"))
    for column, value in (("is_fraud", True), ("risk_tier", "HIGH")):
        lookup_df = table_df.filter(col(column) == value)
        assert f"PartitionFilters: [isnotnull({column}" in plan_of(lookup_df)

    def get_candidate_file_fraction(column, value):
        footers = [
            pq.read_metadata(urlparse(path).path) for path in table_df.inputFiles()
        ]
        file_stats = [
            f.row_group(0).column(f.schema.names.index(column)).statistics
            for f in footers
        ]
        return sum(stats.min <= value <= stats.max for stats in file_stats) / len(
            file_stats
        )

    assert get_candidate_file_fraction("type", "DEBIT") < 0.25
    assert get_candidate_file_fraction("step", 30) < 0.6
    assert get_candidate_file_fraction("name_orig", "C15000000000") < 0.75
