import pytest

from ledgerscope import schemas
from ledgerscope.plans.audit.closing import ReconciliationError, close_period
from ledgerscope.plans.kpis.views import KPI_VIEWS
from ledgerscope.sources.ledger import TRANSACTIONS
from ledgerscope.sources.store import TableStore
from tests.builders import (
    collect_as_text,
    make_feed_df,
    make_df,
    make_ledger_df,
    make_feed_record,
    make_txn,
)
from tests.crashes import crash


def test_close_period_resumes_after_crash_and_detects_tampering(spark, ledger):
    opening_df = make_ledger_df(spark, [make_txn(), make_txn(amount=20)])
    feed_df = make_feed_df(
        spark,
        [
            make_feed_record(),
            make_feed_record(amount=30.0),
            make_feed_record(amount=30.0),
            make_feed_record(amount=-1.0),
        ],
    )
    changes = [
        {"txn_id": 1, "operation": "DELETE"},
        {"txn_id": 2, "operation": "UPDATE", "new_amount": 25, "new_is_fraud": True},
        {"txn_id": 3, "operation": "DELETE"},
    ]
    inputs = (
        opening_df,
        feed_df,
        make_df(spark, schemas.CHANGES, changes),
        ledger.location,
    )

    with crash(after_publishing=True):
        close_period(*inputs)
    assert sorted(collect_as_text(close_period(*inputs))) == [
        "CLOSING,1,PAYMENT,2,55.00,1",
        "DELETED,1,PAYMENT,1,10.00,0",
        "LOADED,1,PAYMENT,1,30.00,0",
        "OPENING,1,PAYMENT,2,30.00,0",
        "UPDATED_FROM,1,PAYMENT,1,20.00,0",
        "UPDATED_TO,1,PAYMENT,1,25.00,1",
    ]
    kpi_snapshot = TableStore(spark, f"{ledger.location}/snapshots").snapshot()
    assert all(name in kpi_snapshot for name in KPI_VIEWS)
    assert collect_as_text(kpi_snapshot.read("executive_summary"))[0].startswith(
        "2,55.00,"
    )

    with ledger.commit() as commit:
        commit.replace(TRANSACTIONS, ledger.transactions().filter("id = 2"))
    with pytest.raises(ReconciliationError, match="30.00"):
        close_period(*inputs)
    assert collect_as_text(ledger.transactions(), "id", "amount") == ["2,25.00"]
    assert sorted(collect_as_text(ledger.audit_log(), "txn_id", "operation")) == [
        "1,DELETE",
        "2,UPDATE",
    ]
