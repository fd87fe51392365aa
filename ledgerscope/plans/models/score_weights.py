"""Validation of the account score's hand-tuned weights against subsequent fraud."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, lit, struct

from ledgerscope.functions.risk import score_signals
from ledgerscope.plans.scoring.history import (
    MID_MONTH_STEP,
    build_histories_and_outcomes,
)

_MAX_NEWTON_STEPS = 200


def fit_score_weights(
    transactions: DataFrame, split_step: int = MID_MONTH_STEP
) -> DataFrame:
    """Estimate each signal's odds ratio of subsequent fraud by L2-regularised logistic regression.

    Five binary signals give at most 32 combinations. Spark aggregates the ledger to counts per
    combination, which are sufficient statistics for the fit. The odds ratios are null unless both
    classes are present.
    """
    signals = {"intercept": lit(True), **score_signals()}
    signal_counts = (
        build_histories_and_outcomes(transactions, split_step)
        .groupBy(*[signal.alias(name) for name, signal in signals.items()])
        .agg(count("*"), count_if("fraud_later"))
        .collect()
    )
    matrix = np.array(signal_counts, dtype=np.int64).reshape(-1, len(signals) + 2)
    design = matrix[:, :-2]
    sender_counts = matrix[:, -2]
    fraud_sender_counts = matrix[:, -1]
    accounts_per_signal = (sender_counts @ design).tolist()
    odds_ratios = [None] * len(signals)
    if 0 < fraud_sender_counts.sum() < sender_counts.sum():
        odds_ratios = np.exp(
            _logistic_weights(design, sender_counts, fraud_sender_counts)
        ).tolist()
    terms = [
        struct(
            lit(term).alias("term"),
            lit(account_count).cast("long").alias("accounts"),
            lit(ratio).cast("double").alias("odds_ratio"),
        )
        for term, account_count, ratio in zip(
            signals, accounts_per_signal, odds_ratios, strict=True
        )
    ]
    return transactions.sparkSession.tvf.inline(array(*terms))


def _logistic_weights(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimise total log loss plus half the squared L2 norm of the non-intercept weights."""
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        log_loss = trials @ np.logaddexp(0, logits) - successes @ logits
        return log_loss + weights @ penalty @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (trials * probs - successes) + penalty @ weights
        hessian = design.T * (trials * probs * (1 - probs)) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-3 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-12:
            break
    return weights
