import pyarrow.parquet as pq

from ledgerscope import schemas
from ledgerscope.cli import main
from ledgerscope.sources import jdbc
from tests.builders import HEADER, make_arrow_table, collect_as_text, make_feed_record


def test_daily_workflow_end_to_end(spark, tmp_path, capsys, configure):
    def run_cli(command, *args):
        main([command, str(tmp_path / "ledger"), *map(str, args)])
        return capsys.readouterr().out

    csv_path, feed_path, changes_path = (
        tmp_path / name for name in ("day.csv", "feed", "queue")
    )
    csv_path.write_text(
        f"{HEADER}\n1,TRANSFER,300000,C1,,,C2,,,1,0\n1,DEBIT,5,C3,,,B1,,,0,0\n"
    )
    pq.write_table(
        make_arrow_table(schemas.FEED, [make_feed_record(nameorig="C4")]), feed_path
    )
    correction = {"txn_id": 4, "operation": "UPDATE", "new_amount": 20}
    pq.write_table(make_arrow_table(schemas.CHANGES, [correction]), changes_path)

    assert "COMMITTED" in run_cli("load", csv_path)
    assert "|3 " in run_cli("follow", feed_path, "--format", "parquet")
    assert "HIGH" in run_cli("score", "C1")
    assert "DEBIT" in run_cli("kpi", "fraud_by_type")
    run_cli(
        "update",
        "--where",
        "is_fraud",
        "--set",
        "amount",
        "amount + 1",
        "--change-key",
        "fee",
    )
    run_cli("delete", "--where", "type = 'DEBIT'", "--change-key", "debits")
    run_cli("correct", changes_path)
    assert "DEBIT" in run_cli("kpi", "fraud_by_type")
    assert "DEBIT" not in run_cli("kpi", "fraud_by_type", "--force")
    configure({f"{jdbc.SETTINGS_PREFIX}url": jdbc.Database.embedded(spark).url})
    assert "|2 " in run_cli("export", "copied")
    assert "$300,021" in run_cli("dashboard", tmp_path / "dashboard")
    run_cli(
        "sql",
        "SELECT audit_id, operation FROM audit_log",
        "--output",
        tmp_path / "answer",
    )
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert sorted(collect_as_text(result_df)) == ["1,UPDATE", "2,DELETE", "3,UPDATE"]


def test_period_workflow_from_initial_load_to_close(spark, tmp_path, capsys, configure):
    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out.replace(" ", "")

    ledger_path, csv_path, feed_path, changes_path = (
        tmp_path / n for n in ("ledger", "day.csv", "feed", "queue")
    )
    csv_path.write_text(f"{HEADER}\n1,PAYMENT,5,C3,,,B1,,,0,0\n")
    pq.write_table(make_arrow_table(schemas.FEED, [make_feed_record()]), feed_path)
    pq.write_table(make_arrow_table(schemas.CHANGES, []), changes_path)
    configure({f"{jdbc.SETTINGS_PREFIX}url": jdbc.Database.embedded(spark).url})

    assert "COMMITTED" in run_cli("load-database", csv_path, "of_record")
    assert "COMMITTED" in run_cli("register", ledger_path, csv_path)
    assert "|type|1|0.0|" in run_cli("drift", ledger_path, feed_path)
    assert "|CLOSING|1|PAYMENT|2|15.00|" in run_cli(
        "close", ledger_path, feed_path, changes_path, tmp_path / "closed"
    )
