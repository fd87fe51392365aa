import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ledgerscope import schemas
from ledgerscope.check_sql import get_check_sql
from ledgerscope.plans.audit.changes import (
    delete_where,
    remove_duplicate_rows,
    update_where,
)
from ledgerscope.plans.audit.corrections import (
    IGNORED_CHANGES,
    merge_corrections,
    refresh_tiers,
    with_update_counts,
)
from ledgerscope.plans.audit.log import parse_audit_entries
from ledgerscope.plans.audit.recovery import UNRESTORABLE, reconcile, restore_deleted
from ledgerscope.sources.tables import read_changes, read_ledger
from tests.builders import (
    collect_as_text,
    make_df,
    make_ledger_df,
    make_transfer,
    collect_tuples,
    make_txn,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.crashes import crash


def test_update_reads_old_values_and_logs_after_image(spark, ledger):
    ledger.import_tables(
        make_ledger_df(spark, [make_transfer("A", "B"), make_txn(amount=11)])
    )
    assignments = {
        "amount": lit(500_000),
        "name_orig": col("name_dest"),
        "name_dest": col("name_orig"),
    }
    (entry,) = update_where(
        ledger, col("amount") == 10, assignments, "swap", "tester"
    ).collect()

    assert (entry.operation, entry.old_data, entry.changed_by) == (
        "UPDATE",
        None,
        "tester",
    )
    assert entry.changed_at is not None
    assert json.loads(entry.new_data, parse_float=Decimal) == {
        **make_transfer(
            "B", "A", id=1, amount=500_000, loaded_at="2025-03-09T02:30:00.123456"
        ),
        **dict.fromkeys(schemas.BALANCE_COLUMNS),
    }
    ledger_rows = collect_as_text(
        ledger.transactions(), "name_orig", "amount", "risk_tier"
    )
    assert sorted(ledger_rows) == ["B,500000.00,LOW", "C1,11.00,LOW"]
    assert collect_as_text(reconcile(ledger.transactions(), ledger.audit_log())) == [
        "1,1,MATCHES"
    ]
    assert collect_as_text(refresh_tiers(ledger), "id", "old_tier", "new_tier") == [
        "1,LOW,HIGH"
    ]
    assert refresh_tiers(ledger).isEmpty()


@pytest.mark.parametrize(
    ("assignment", "error"),
    [
        ({"amount": None}, "null_required"),
        ({"name_dest": "x" * 51}, "too_long"),
        ({"id": 2}, "id cannot be changed"),
    ],
)
def test_update_violating_constraints_is_not_committed(
    spark, ledger, assignment, error
):
    ledger.import_tables(make_ledger_df(spark, [make_txn()]))
    version = ledger.snapshot().version
    with pytest.raises(Exception, match=error):
        update_where(
            ledger, lit(True), {k: lit(v) for k, v in assignment.items()}, "bad"
        )
    assert ledger.snapshot().version == version


@pytest.mark.parametrize("after_publishing", [False, True])
def test_retried_update_is_applied_and_logged_exactly_once(
    spark, ledger, after_publishing
):
    ledger.import_tables(make_ledger_df(spark, [make_txn()]))

    def increment_amount():
        return update_where(ledger, lit(True), {"amount": col("amount") + 1}, "add-one")

    with crash(after_publishing):
        increment_amount()
    assert ledger.transactions().first().amount - 10 == ledger.audit_log().count()
    assert increment_amount().count() == ledger.audit_log().count() == 1
    assert ledger.transactions().first().amount == 11


def test_delete_then_restore_recovers_original_ledger(spark, odd_dir, ledger):
    original_df = read_ledger(spark, odd_dir)
    ledger.import_tables(original_df)
    deleted_count = delete_where(
        ledger, col("balance_orig_after") != 1, "nearly-all"
    ).count()
    assert 0 < ledger.transactions().count() == original_df.count() - deleted_count

    assert (
        restore_deleted(ledger).count() == deleted_count == ledger.audit_log().count()
    )
    assert_same_rows(
        ledger.transactions().select(original_df.columns).collect(),
        original_df.collect(),
    )
    assert restore_deleted(ledger).isEmpty()


def test_incomplete_row_images_are_reported_instead_of_restored(spark, ledger):
    before_image = json.dumps(
        {**make_txn(id=4, amount="ten", loaded_at=None), "step": None}
    )
    entry = {
        "table_name": "transactions",
        "operation": "DELETE",
        "old_data": before_image,
    }
    ledger.import_tables(
        make_ledger_df(spark, []), make_df(spark, schemas.AUDIT_ENTRIES, [entry])
    )
    assert restore_deleted(ledger).isEmpty()
    assert collect_tuples(ledger.read(UNRESTORABLE)) == [(1, 4, "step,amount")]


def test_duplicate_rows_are_deleted_and_logged_once(spark, ledger):
    ledger.import_tables(
        make_ledger_df(
            spark,
            [make_txn(), make_txn(loaded_at=None), make_txn(), make_txn(is_fraud=True)],
        )
    )
    assert sorted(collect_as_text(remove_duplicate_rows(ledger), "id", "kept_id")) == [
        "2,1",
        "3,1",
    ]
    assert remove_duplicate_rows(ledger).isEmpty()
    assert sorted(collect_as_text(ledger.transactions(), "id")) == ["1", "4"]
    audit_entries = collect_as_text(
        parse_audit_entries(ledger.audit_log()), "operation", "id"
    )
    assert sorted(audit_entries) == ["DELETE,2", "DELETE,3"]


def test_incremental_merge_applies_each_correction_once(spark, ledger):
    existing_audit_df = make_df(
        spark, schemas.AUDIT_ENTRIES, [{"audit_id": 40, "operation": "kept"}]
    )
    ledger.import_tables(
        make_ledger_df(spark, [make_txn(), make_txn()]), existing_audit_df
    )
    changes = [
        {"txn_id": 1, "operation": "UPDATE", "new_amount": 20},
        {"txn_id": 2, "operation": "DELETE", "new_amount": 99},
        {"txn_id": 2, "operation": "UPDATE", "new_amount": 30},
        {"txn_id": 3, "operation": "UPDATE"},
        {"txn_id": 1, "operation": "update", "new_amount": 40},
    ]
    merge_corrections(ledger, make_df(spark, schemas.CHANGES, changes))
    ignored_changes = collect_as_text(
        ledger.read(IGNORED_CHANGES), "change_id", "reason"
    )
    assert sorted(ignored_changes) == [
        "3,already_deleted",
        "4,no_such_row",
        "5,unknown_operation",
    ]

    changes.append({"txn_id": 1, "operation": "UPDATE", "new_is_fraud": True})
    assert (
        merge_corrections(ledger, make_df(spark, schemas.CHANGES, changes)).count() == 1
    )
    assert collect_as_text(ledger.transactions(), "id", "amount", "is_fraud") == [
        "1,20.00,True"
    ]
    audit_entries = collect_as_text(
        parse_audit_entries(ledger.audit_log()), "audit_id", "change_id", "amount"
    )
    assert sorted(audit_entries) == ["41,1,20.00", "42,2,10.00", "43,6,20.00"]
    assert collect_as_text(ledger.audit_log().filter("audit_id = 40"), "operation") == [
        "kept"
    ]


def test_late_arriving_change_does_not_overwrite_newer_change(spark, ledger):
    ledger.import_tables(make_ledger_df(spark, [make_txn()]))
    update = {"txn_id": 1, "operation": "UPDATE"}
    changes = [
        {**update, "change_id": 1, "new_amount": 100},
        {**update, "change_id": 2, "new_amount": 150, "new_is_fraud": True},
        {**update, "change_id": 3, "new_amount": 200},
    ]
    for batch in (changes[2:], changes):
        merge_corrections(ledger, make_df(spark, schemas.CHANGES, batch))
    assert collect_as_text(ledger.transactions(), "amount", "is_fraud") == [
        "200.00,True"
    ]
    assert collect_as_text(ledger.read(IGNORED_CHANGES), "change_id", "reason") == [
        "1,superseded"
    ]
    assert collect_as_text(reconcile(ledger.transactions(), ledger.audit_log())) == [
        "1,3,MATCHES"
    ]


def test_merging_out_of_order_batches_matches_single_merge(spark, odd_dir, ledger):
    ledger.import_tables(read_ledger(spark, odd_dir))
    for bucket_id in range(3):
        bucket_col = pmod(xxhash64("change_id"), lit(3))
        merge_corrections(
            ledger, read_changes(spark, odd_dir).filter(bucket_col == bucket_id)
        )
    assert_matches_sql(
        with_update_counts(ledger), odd_dir, get_check_sql("merge_corrections")
    )
