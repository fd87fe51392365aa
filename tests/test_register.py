"""Test the delivery register using synthetic files with some deliberately corrupted lines."""

import pytest

from ledgerscope.plans.ingest.register import load_new_deliveries
from tests.builders import HEADER, collect_as_text, collect_tuples
from tests.crashes import crash

GOOD = "1,DEBIT,5,C1,,,B1,,,0,0"
FRAUD = "1,TRANSFER,9,C1,,,C2,,,1,0"
INVALID = "1,GIFT,5,C1,,,B1,,,0,0"
MALFORMED = "x" + GOOD
UNSTORABLE = GOOD[1:]


def deliver(path, *lines, header=HEADER):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines, ""]))


def test_registers_each_delivery_once_despite_crashes_and_late_arrivals(
    ledger, tmp_path
):
    inbox = tmp_path / "in box"
    deliver(inbox / "b.csv", GOOD, INVALID, FRAUD)
    deliver(inbox / "c.csv", GOOD, "", UNSTORABLE, MALFORMED)
    with crash(after_publishing=True):
        load_new_deliveries(ledger, str(inbox), deliveries_per_commit=1)
    assert ledger.transactions().count() == 2

    deliver(inbox / "a.csv")
    deliver(inbox / "file_id=1" / "part.csv", GOOD)
    register_df = load_new_deliveries(ledger, str(inbox)).orderBy("file_id")
    assert collect_as_text(register_df.drop("source")) == [
        "1,COMMITTED,3,0,1,0,None,2,1,3,1",
        "2,COMMITTED,0,0,0,0,None,0,0,3,1",
        "3,FAILED,3,1,0,1,4,0,0,3,1",
        "4,COMMITTED,1,0,0,0,None,1,0,3,1",
    ]
    source_names = [
        source.rpartition("/")[2] for (source,) in collect_tuples(register_df, "source")
    ]
    assert source_names == ["b.csv", "a.csv", "c.csv", "file_id=1"]
    assert collect_tuples(
        load_new_deliveries(ledger, str(inbox)).orderBy("file_id")
    ) == collect_tuples(register_df)


@pytest.mark.parametrize(("memo", "line_no"), [("x", 302), ('"x\ny"', 402)])
def test_lines_are_counted_across_splits_and_files(
    ledger, tmp_path, configure, memo, line_no
):
    configure({"spark.sql.files.maxPartitionBytes": "900"})
    folder = tmp_path / "inbox" / "file_id=7"
    deliver(folder / "1.csv", *[f"{GOOD},{memo}", ""] * 100, header=f"{HEADER},memo")
    deliver(folder / "2.csv", *[GOOD] * 100, MALFORMED, GOOD, MALFORMED)
    register_df = load_new_deliveries(
        ledger, str(folder.parent), multi_line="\n" in memo
    )
    assert collect_tuples(register_df, "file_id", "records", "first_bad_line") == [
        (7, 203, line_no)
    ]
