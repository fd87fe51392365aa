"""A supervised fraud classifier."""

import logging
from dataclasses import asdict, dataclass
from itertools import islice
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exp,
    expr,
    floor,
    lit,
    struct,
    try_divide,
)

from ledgerscope.functions.money import percent
from ledgerscope.plans.models.features import transaction_features
from ledgerscope.sources.scratch import materialize_measuring
from ledgerscope.sources.store import TableStore

MODEL = "fraud_model"
SCORES = "fraud_scores"
QUALITY = "model_quality"

ALERT_PROBABILITY_THRESHOLD = 0.5
_SCORE_BINS = 10_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FraudModel:
    """A scorecard model: fraud log-odds are `intercept` plus the `points` of each feature's bin."""

    intercept: float
    points: dict[str, list[float]]

    @classmethod
    def train(cls, transactions: DataFrame, max_iterations: int = 200) -> Self:
        """Fit a logistic regression on `is_fraud`. Scores are constant if either class is missing.

        Rows with identical features are aggregated into one weighted example, so the ledger is
        scanned only once. Logs a warning if the fit has not converged before `max_iterations`.
        """
        features = transaction_features()
        bin_counts = transactions.groupBy(
            col("is_fraud").cast("int").alias("label"),
            *[feature.bin.alias(name) for name, feature in features.items()],
        ).agg(count("*").alias("rows"))
        # Sort so that floating-point sums in the fit do not depend on the input row order.
        train_df, (row_count, num_classes) = materialize_measuring(
            bin_counts.sortWithinPartitions(bin_counts.columns),
            struct(F.sum("rows"), count_distinct("label")),
        )
        if num_classes < 2:
            return cls(0.0, {})
        one_hot = [
            expr(
                f"transform(sequence(0, {feature.bins - 1}), bin -> double(bin = {name}))"
            )
            for name, feature in features.items()
        ]
        estimator = LogisticRegression(
            weightCol="rows",
            regParam=1 / row_count,
            standardization=False,
            maxIter=max_iterations,
        )
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector(concat(*one_hot)))
        )
        if model.summary.totalIterations >= max_iterations:
            logger.warning(
                "the fraud model stopped at its limit of %d iterations", max_iterations
            )
        weights = iter(model.coefficients.toArray().tolist())
        points = {
            name: list(islice(weights, feature.bins))
            for name, feature in features.items()
        }
        return cls(model.intercept, points)

    @classmethod
    def load(cls, store: TableStore) -> Self:
        """Load the most recently saved model from the store."""
        return cls(**store.snapshot().notes[MODEL])

    @classmethod
    def load_or_train(cls, store: TableStore, transactions: DataFrame) -> Self:
        """Load the model from the store, training and saving one first if none exists."""
        if MODEL not in store.snapshot().notes:
            cls.train(transactions).save(store)
        return cls.load(store)

    def save(self, store: TableStore) -> None:
        """Commit the model to the store."""
        with store.commit() as commit:
            commit.notes[MODEL] = asdict(self)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `fraud_probability` column to a batch or streaming DataFrame."""
        features = transaction_features()
        points = [
            lit(weights)[features[name].bin] for name, weights in self.points.items()
        ]
        log_odds = sum(points, lit(self.intercept))
        return df.withColumn("fraud_probability", 1 / (1 + exp(-log_odds)))


def train_and_score(
    store: TableStore, transactions: DataFrame, split_step: int
) -> DataFrame:
    """Train on the rows before `split_step` and score the rest with the saved model.

    Writes the model, the scores and the `model_quality` table to the store.
    """
    FraudModel.train(transactions.filter(col("step") < split_step)).save(store)
    scored = FraudModel.load(store).score(
        transactions.filter(col("step") >= split_step)
    )
    with store.commit() as commit:
        scores = commit.replace(
            SCORES,
            scored.select("id", "is_fraud", "is_flagged_fraud", "fraud_probability"),
        )
        metrics = commit.replace(QUALITY, evaluate_model(scores))
    logger.info("quality on the scored rows: %s", metrics.first().asDict())
    return scores.drop("is_flagged_fraud")


def evaluate_model(scores: DataFrame) -> DataFrame:
    """Return one row with model ROC AUC, and precision and recall for the model and fraud flag."""
    is_fraud = col("is_fraud")
    probability = col("fraud_probability")
    alerts = {
        "model": probability >= ALERT_PROBABILITY_THRESHOLD,
        "flag": col("is_flagged_fraud"),
    }
    bins = scores.groupBy(floor(probability * _SCORE_BINS).alias("bin")).agg(
        count_if(is_fraud).alias("frauds"),
        count_if(~is_fraud).cast("double").alias("honest"),
        *[count_if(alert).alias(f"{name}_alerts") for name, alert in alerts.items()],
        *[
            count_if(alert & is_fraud).alias(f"{name}_hits")
            for name, alert in alerts.items()
        ],
    )
    negatives_below = F.sum("honest").over(Window.orderBy("bin")) - col("honest") / 2
    fraud_count = F.sum("frauds")
    auc = try_divide(
        F.sum(col("frauds") * col("outranked")), fraud_count * F.sum("honest")
    )
    metrics = []
    for name in alerts:
        true_pos = F.sum(f"{name}_hits")
        metrics.append(
            percent(true_pos, F.sum(f"{name}_alerts"), 2).alias(f"{name}_precision_pct")
        )
        metrics.append(percent(true_pos, fraud_count, 2).alias(f"{name}_recall_pct"))
    return bins.withColumn("outranked", negatives_below).agg(
        auc.alias("model_roc_auc"), *metrics
    )
