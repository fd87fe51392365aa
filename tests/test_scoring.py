from ledgerscope.plans.audit.corrections import apply_corrections
from ledgerscope.plans.scoring.accounts import score_accounts
from ledgerscope.plans.scoring.routine import call_score_routine, define_score_routine
from ledgerscope.plans.scoring.score_table import (
    SCORES,
    rescore_corrected,
    write_scores,
)
from ledgerscope.sources.tables import read_changes, read_ledger
from tests.builders import collect_as_text, make_ledger_df, make_txn
from tests.comparison import assert_same_rows


def test_scores_at_threshold_boundaries(spark):
    rows = [
        make_txn(name_orig="drained", balance_orig_before=10, balance_orig_after=0),
        *[make_txn(name_orig="three frauds", amount=300_000, is_fraud=True)] * 3,
        *[make_txn(name_orig="two frauds", amount=300_000, is_fraud=True)] * 2,
        *[make_txn(name_orig="at the limit", amount=50_000)] * 3,
        *[make_txn(name_orig="a hair above", amount=50_000)] * 29_999,
        make_txn(name_orig="a hair above", amount="50000.01"),
    ]
    scores_df = score_accounts(make_ledger_df(spark, rows))
    assert sorted(
        collect_as_text(
            scores_df, "account_id", "risk_score", "risk_level", "avg_amount"
        )
    ) == [
        "a hair above,5,LOW,50000.00",
        "at the limit,0,LOW,50000.00",
        "drained,40,MEDIUM,10.00",
        "three frauds,65,MEDIUM,300000.00",
        "two frauds,75,HIGH,300000.00",
    ]


def test_score_routine_prevents_sql_injection(spark):
    define_score_routine(
        make_ledger_df(spark, [make_txn(name_orig="O'Brien"), make_txn()])
    )
    # The last two account IDs are synthetic SQL injection attempts.
    for account_id, expected_count in [
        ("O'Brien", 1),
        ("' OR '1'='1", 0),
        ("\\') --${x}", 0),
    ]:
        (result,) = call_score_routine(spark, account_id).collect()
        assert (result.account_id, result.total_txns) == (account_id, expected_count)


def test_score_upsert_is_idempotent_and_matches_full_rescore(spark, odd_dir, store):
    ledger_df = read_ledger(spark, odd_dir)
    changes_df = read_changes(spark, odd_dir)
    expected = score_accounts(apply_corrections(ledger_df, changes_df)).collect()
    write_scores(store, ledger_df)
    for _ in range(2):
        rescore_corrected(store, ledger_df, changes_df)
        assert_same_rows(store.read(SCORES).collect(), expected)
