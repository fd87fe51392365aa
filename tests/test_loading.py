import math

import pytest

from ledgerscope.functions.risk import TierThresholds
from ledgerscope.plans.audit.changes import delete_where
from ledgerscope.plans.ingest.merge import merge_feed
from ledgerscope.plans.ingest.records import (
    EnrichmentConfig,
    check_constraints,
    enrich,
    round_money,
    validate,
)
from tests.builders import (
    collect_as_text,
    make_feed_df,
    make_ledger_df,
    make_feed_record,
    collect_tuples,
    make_txn,
)

MIXED_FEED = [
    make_feed_record(batch_id=1),
    make_feed_record(batch_id=1, amount=math.nan, step=None),
    make_feed_record(batch_id=2),
    make_feed_record(batch_id=2, nameorig="x" * 51),
    make_feed_record(batch_id=3),
]


def test_validation_reports_first_failed_rule_as_reject_reason(spark):
    feed_df = make_feed_df(
        spark,
        [
            make_feed_record(amount=0.001, nameorig=""),
            make_feed_record(amount=None, type="REFUND", namedest=None),
            make_feed_record(type=None, namedest=None),
            make_feed_record(namedest=None),
        ],
    )
    accepted_df, rejected_df = validate(feed_df)
    assert accepted_df.collect() == feed_df.take(1)
    reasons = collect_as_text(rejected_df, "reject_reason")
    assert reasons == ["invalid_amount", "invalid_type", "missing_account"]


def test_enrich_converts_fraud_flag_to_boolean(spark):
    feed_df = make_feed_df(
        spark, [make_feed_record(isfraud=value) for value in (0, 1, 2, -1, None)]
    )
    assert collect_as_text(enrich(feed_df), "is_fraud") == [
        "False",
        "True",
        "True",
        "True",
        "True",
    ]
    assert (
        collect_as_text(
            enrich(feed_df, EnrichmentConfig(missing_flag=False)), "is_fraud"
        )[-1]
        == "False"
    )
    assert collect_as_text(enrich(feed_df.drop("isfraud")), "is_fraud") == ["False"] * 5


def test_risk_tiers_use_unrounded_amounts(spark):
    feed_df = make_feed_df(
        spark,
        [
            make_feed_record(type="TRANSFER", amount=200_000.004),
            make_feed_record(amount=0.004),
        ],
    )
    rounded_df = round_money(enrich(feed_df))
    assert collect_as_text(rounded_df, "amount", "risk_tier") == [
        "200000.00,HIGH",
        "0.00,LOW",
    ]
    higher_threshold_df = enrich(
        feed_df, EnrichmentConfig(limits=TierThresholds(high_outflow=300_000))
    )
    assert collect_as_text(higher_threshold_df, "risk_tier") == ["MEDIUM", "LOW"]


def test_constraint_violation_in_strict_mode_aborts_commit(spark, store):
    checked_df = check_constraints(
        enrich(
            make_feed_df(spark, [make_feed_record(), make_feed_record(amount=math.inf)])
        ),
        strict=True,
    )
    with pytest.raises(Exception, match="record 2 cannot be stored: overflow"):
        with store.commit() as commit:
            commit.append("table", checked_df.select("record_id"))
    assert "table" not in store.snapshot()


def test_merge_feed_is_idempotent(spark, ledger):
    ledger.import_tables(make_ledger_df(spark, [make_txn(id=7)]))
    feed_df = make_feed_df(
        spark,
        [
            make_feed_record(amount=10.004, isfraud=1),
            make_feed_record(step=2),
            make_feed_record(step=2),
        ],
    )
    first_result, second_result = (
        sorted(collect_as_text(merge_feed(ledger, feed_df))) for _ in range(2)
    )
    assert first_result == ["1,IN_LEDGER,7", "2,INSERTED,None", "3,REPEAT,None"]
    assert second_result == ["1,IN_LEDGER,7", "2,IN_LEDGER,8", "3,IN_LEDGER,8"]
    assert ledger.transactions().count() == 2
