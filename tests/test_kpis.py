import csv

import pytest
from pyspark.sql.functions import array, col, element_at, lit

from ledgerscope.plans.kpis import display, views
from ledgerscope.plans.kpis.catalog import define_views
from ledgerscope.plans.kpis.dashboard import dashboard_metrics, publish_dashboard
from ledgerscope.plans.kpis.snapshots import KpiSnapshots
from tests.builders import collect_as_text, make_ledger_df, collect_tuples, make_txn


def test_days_truncate_toward_zero(spark):
    ledger_df = make_ledger_df(
        spark, [make_txn(step=step) for step in (-24, -23, -1, 0, 23, 24)]
    )
    daily_counts = collect_tuples(
        views.volume_trend(ledger_df), "simulated_day", "daily_transactions"
    )
    assert daily_counts == [(0, 1), (1, 4), (2, 1)]


def test_top_n_breaks_ties_by_ascending_account_id(spark):
    names = [f"C{number:02}" for number in range(21)]
    ledger_df = make_ledger_df(
        spark, [make_txn(name_orig=name, is_fraud=True) for name in reversed(names)]
    )
    assert (
        collect_as_text(views.suspicious_accounts(ledger_df), "account_id")
        == names[:20]
    )


def test_risk_distribution_uses_stored_tiers(spark):
    tier_col = element_at(
        array(*map(lit, ["LOW", "CUSTOM", "HIGH", None])), col("step")
    )
    ledger_df = make_ledger_df(
        spark, [make_txn(step=step) for step in range(1, 5)]
    ).withColumn("risk_tier", tier_col)
    tier_percentages = collect_as_text(
        views.risk_distribution(ledger_df), "risk_tier", "pct_of_total"
    )
    assert tier_percentages == ["HIGH,33.33", "LOW,33.33", "CUSTOM,33.33"]


@pytest.mark.parametrize(
    ("amount", "shown"),
    [("2.50", "$2"), ("3.50", "$4"), ("-1200.49", "$-1,200"), ("-0.40", "$0")],
)
def test_headline_volume_rounds_half_to_even(spark, amount, shown):
    summary_df = views.executive_summary(
        make_ledger_df(spark, [make_txn(amount=amount)])
    )
    assert collect_tuples(display.format_headline_figures(summary_df)) == [
        ("1", shown, "0.0000%", "0")
    ]


def test_report_is_written_in_rank_order_with_custom_headers(spark, tmp_path):
    names = [' pad ,"x"', "", "two\nlines", "NULL", "#1"]
    rows = [
        make_txn(name_orig=name, amount=9 - rank, is_fraud=True)
        for rank, name in enumerate(names)
    ]
    labels = {"account_id": "Account, id", "total_volume": "Volume ($)"}
    suspicious_df = views.suspicious_accounts(make_ledger_df(spark, rows[::-1]))
    display.export_account_report(suspicious_df.limit(1), str(tmp_path / "report"))
    exported_df = display.export_account_report(
        suspicious_df, str(tmp_path / "report"), labels
    )
    assert (
        exported_df.collect() == suspicious_df.select(*display.REPORT_LABELS).collect()
    )
    with max(tmp_path.glob("report/*/*.csv")).open(newline="") as file:
        header, *lines = csv.reader(file)
    assert header == list({**display.REPORT_LABELS, **labels}.values())
    assert [line[0] for line in lines] == names


def test_define_views_replaces_existing_views(spark):
    for count in (1, 2):
        define_views(make_ledger_df(spark, [make_txn()] * count))
        assert spark.table("vw_executive_summary").first().total_transactions == count


def test_republishing_overwrites_dashboard(spark, store):
    publish_dashboard(
        make_ledger_df(spark, [make_txn(type="DEBIT", is_fraud=True)]), store.location
    )
    published = publish_dashboard(make_ledger_df(spark, [make_txn()]), store.location)
    assert set(collect_as_text(dashboard_metrics(published), "row_key")) == {
        "ALL",
        "PAYMENT",
        "1",
        "LOW",
    }
    assert published.read("suspicious_accounts_report").isEmpty()


def test_snapshots_are_cached_until_expiry_or_forced_refresh(spark, store):
    refresh_times = []

    def read_computed_at(view, now, force=False):
        def load_transactions():
            refresh_times.append(now)
            return make_ledger_df(spark, [make_txn()])

        return (
            KpiSnapshots(store, load_transactions, clock=lambda: now)
            .read(view, force)
            .computed_at
        )

    assert [read_computed_at("volume_trend", now) for now in (0, 299, 300)] == [
        0,
        0,
        300,
    ]
    assert read_computed_at("fraud_by_type", 301, force=True) == 301
    assert read_computed_at("volume_trend", 302) == 302
    assert refresh_times == [0, 300, 301, 302]


def test_forced_refresh_preserves_other_tables(spark, ledger):
    ledger.import_tables(make_ledger_df(spark, [make_txn()]))
    KpiSnapshots(ledger, ledger.transactions).read("executive_summary", force=True)
    assert ledger.transactions().count() == 1
