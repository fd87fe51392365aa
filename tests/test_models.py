"""Tests for the machine learning jobs, evaluated on held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count_if

from ledgerscope.check_sql import get_check_sql
from ledgerscope.functions.risk import risk_tier
from ledgerscope.plans.models import queries, segments, tier_rules
from ledgerscope.plans.models.anomalies import anomaly_scores
from ledgerscope.plans.models.classifier import QUALITY, FraudModel, train_and_score
from ledgerscope.plans.models.forecast import forecast_traffic
from ledgerscope.sources.tables import read_ledger
from ledgerscope.streaming.queries import stream_fraud_scoring
from tests.builders import make_ledger_df, read_rows, collect_tuples, make_txn
from tests.comparison import assert_same_rows, run_sql


def roc_auc(labelled_scores):
    labels, scores = map(pd.Series, zip(*labelled_scores, strict=True))
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def group_by_sender(folder):
    rows_by_sender = defaultdict(list)
    for row in read_rows(folder, "txn_ledger"):
        rows_by_sender[row["name_orig"]].append(row)
    return rows_by_sender


def is_drain(row):
    return (row["balance_orig_before"] or 0) > 0 and row["balance_orig_after"] == 0


def mean_amount(rows):
    return sum(row["amount"] for row in rows) / len(rows)


def test_classifier_scores_every_holdout_row(spark, folder):
    holdout_labels = {
        r["id"]: r["is_fraud"]
        for r in read_rows(folder, "txn_ledger")
        if r["step"] >= 576
    }
    scores = collect_tuples(queries.fraud_classifier(spark, folder))
    assert sorted(row[:2] for row in scores) == sorted(holdout_labels.items())
    assert all(0 <= probability <= 1 for *_, probability in scores)


def test_classifier_detects_holdout_fraud_without_label_leakage(spark, data_dir, store):
    ledger_df = read_ledger(spark, data_dir)
    scores_df = train_and_score(store, ledger_df, 576)
    auc = roc_auc(collect_tuples(scores_df, "is_fraud", "fraud_probability"))
    assert auc >= 0.9
    metrics = store.read(QUALITY).first()
    assert metrics.model_roc_auc == pytest.approx(auc, abs=0.005)
    assert metrics.model_recall_pct > metrics.flag_recall_pct

    unlabelled_df = ledger_df.where("step >= 576").drop("is_fraud", "is_flagged_fraud")
    saved_model = FraudModel.load_or_train(store, ledger_df.limit(0))
    rescored_rows = collect_tuples(
        saved_model.score(unlabelled_df), "id", "fraud_probability"
    )
    assert_same_rows(
        rescored_rows, collect_tuples(scores_df, "id", "fraud_probability")
    )


def test_single_class_training_data_gives_constant_scores(spark, store):
    ledger_df = make_ledger_df(
        spark, [make_txn(), make_txn(step=9, amount=1), make_txn(step=9, is_fraud=True)]
    )
    first, second = collect_tuples(
        train_and_score(store, ledger_df, 5), "fraud_probability"
    )
    assert first == second == (0.5,)


def test_streamed_records_are_scored(spark, folder, data_dir):
    records_by_id = {row["record_id"]: row for row in read_rows(folder, "txn_feed")}
    expected_ids = (
        run_sql(folder, get_check_sql("countable_records"))
        .select("record_id")
        .fetchall()
    )
    scores = collect_tuples(stream_fraud_scoring(spark, folder))
    assert_same_rows([row[:1] for row in scores], expected_ids)
    assert all(0 <= probability <= 1 for _, probability in scores)
    if folder == data_dir:
        labelled_scores = [
            (records_by_id[record_id]["isfraud"], score) for record_id, score in scores
        ]
        assert (
            roc_auc(
                (label == 1, score)
                for label, score in labelled_scores
                if label in (0, 1)
            )
            >= 0.9
        )


def test_score_weights_minimise_regularised_loss(spark, folder):
    features, labels = [], []
    for rows in group_by_sender(folder).values():
        if history := [row for row in rows if row["step"] < 360]:
            mean = mean_amount(history)
            any_fraud = any(row["is_fraud"] for row in history)
            threshold_flags = (
                mean > 200_000,
                50_000 < mean <= 200_000,
                len(history) < 3,
            )
            features.append(
                (True, any_fraud, any(map(is_drain, history)), *threshold_flags)
            )
            labels.append(any(row["is_fraud"] and row["step"] >= 360 for row in rows))
    design_matrix = np.array(features, dtype=float).reshape(-1, 6)

    terms, account_counts, odds_ratios = zip(
        *collect_tuples(queries.fit_score_weights(spark, folder)), strict=True
    )
    assert terms == (
        "intercept",
        "any_fraud",
        "any_drain",
        "high_mean",
        "medium_mean",
        "few_txns",
    )
    assert list(account_counts) == design_matrix.sum(axis=0).tolist()
    if len(set(labels)) < 2:
        assert set(odds_ratios) == {None}
    else:
        weights = np.log(odds_ratios)
        errors = 1 / (1 + np.exp(-design_matrix @ weights)) - labels
        assert design_matrix.T @ errors + [0, *weights[1:]] == pytest.approx(
            np.zeros(6), abs=1e-8
        )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"], indirect=True)
def test_segmentation_converges_to_compact_clusters(spark, folder, store):
    rows_by_sender = group_by_sender(folder)
    result = segments.segment_accounts(store, read_ledger(spark, folder)).collect()
    assert {r.account_id: r.total_txns for r in result} == {
        k: len(v) for k, v in rows_by_sender.items()
    }

    def extract_features(rows):
        indicators = [
            (r["type"] == "TRANSFER", r["type"] == "CASH_OUT", is_drain(r))
            for r in rows
        ]
        return [
            np.log(len(rows)),
            np.log1p(max(float(mean_amount(rows)), 0)),
            *np.mean(indicators, 0),
        ]

    features = np.array(
        [extract_features(rows_by_sender[row.account_id]) for row in result]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assignments = np.array([row.segment for row in result])
    centroids = np.array(
        [features[assignments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[assignments]) ** 2).sum() <= 0.5 * (features**2).sum()
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.95
    assert dict(
        collect_tuples(store.read(segments.CENTRES), "segment", "accounts")
    ) == Counter(assignments)


@pytest.mark.parametrize("senders", [0, 1, 3])
def test_too_few_distinct_senders_share_one_segment(spark, store, senders):
    ledger_df = make_ledger_df(
        spark, [make_txn(name_orig=str(n), amount=-5) for n in range(senders)]
    )
    assert (
        collect_tuples(segments.segment_accounts(store, ledger_df), "segment")
        == [(0,)] * senders
    )


def test_anomaly_scores_are_finite_and_ignore_labels(spark, folder, data_dir):
    ledger_df = read_ledger(spark, folder)
    scores_df = anomaly_scores(ledger_df)
    assert (
        scores_df.where(col("anomaly_score").between(0, 1000)).count()
        == ledger_df.count()
    )
    relabelled_df = anomaly_scores(ledger_df.withColumn("is_fraud", ~col("is_fraud")))
    assert_same_rows(
        *[
            collect_tuples(df, "id", "anomaly_score")
            for df in (scores_df, relabelled_df)
        ]
    )
    if folder == data_dir:
        assert roc_auc(collect_tuples(scores_df, "is_fraud", "anomaly_score")) >= 0.8


def test_forecast_outperforms_mean_baseline(spark, folder, data_dir):
    rows = read_rows(folder, "txn_ledger")
    actual_counts = Counter((row["step"], row["type"]) for row in rows)
    train_counts = Counter(row["type"] for row in rows if 1 <= row["step"] < 672)
    result = collect_tuples(queries.hourly_traffic_forecast(spark, folder))
    assert len({row[:2] for row in result}) == len(result) == 360
    assert all(
        n == actual_counts[step, txn_type] and 0 <= predicted < 1e9
        for step, txn_type, n, predicted in result
    )
    if folder == data_dir:
        baseline_error = sum(
            abs(n - train_counts[txn_type] / 671) for _, txn_type, n, _ in result
        )
        assert (
            sum(abs(n - predicted) for *_, n, predicted in result)
            <= 0.75 * baseline_error
        )


def test_forecast_does_not_use_future_data(spark, data_dir):
    ledger_df = read_ledger(spark, data_dir)
    forecasts = [
        forecast_traffic(input_df, 660, 30)
        for input_df in (ledger_df, ledger_df.where("step < 660"))
    ]
    assert_same_rows(*[df.drop("actual_count").collect() for df in forecasts])


def test_learned_rules_cover_every_row(spark, folder):
    report = queries.learn_tier_rules(spark, folder).collect()
    assert len(report) <= 7
    assert sum(r.train_rows + r.test_rows for r in report) == len(
        read_rows(folder, "txn_ledger")
    )


def test_learned_rules_outperform_default_tiers_on_holdout(spark, data_dir):
    ledger_df = read_ledger(spark, data_dir)
    rules = tier_rules.learn_rules(ledger_df.where("step < 576"))

    def f1_score(tier_col):
        is_high_risk = tier_col == "HIGH"
        is_fraud = col("is_fraud")
        score = (
            2
            * count_if(is_high_risk & is_fraud)
            / (count_if(is_high_risk) + count_if(is_fraud))
        )
        return ledger_df.where("step >= 576").agg(score).first()[0]

    assert f1_score(tier_rules.learned_tier(rules)) > f1_score(risk_tier())


def test_training_warns_when_max_iterations_is_reached(spark, data_dir, store, caplog):
    ledger_df = read_ledger(spark, data_dir)
    FraudModel.train(ledger_df, max_iterations=2)
    segments.segment_accounts(store, ledger_df, max_iterations=2)
    assert caplog.text.count("stopped at its limit of 2 iterations") == 2
