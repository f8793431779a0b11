"""Train/holdout split, and logistic regression training and evaluation."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, lit, when

from linkloom.plans.scratch import stage_with_metrics

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
REGULARISATION = 1e-3
MAX_NEWTON_STEPS = 15
SCORE_DECIMALS = 9


@dataclass(frozen=True)
class Predictions:
    """Predicted ``rows`` and the holdout metric ``quality``, which is None with too few labels."""

    rows: DataFrame
    quality: float | None


def is_held_out(key_col: str) -> Column:
    """Return whether a row is in the holdout set, whose labels are used only for evaluation."""
    return col(key_col) % HOLDOUT_MODULUS == 0


def fit_and_score_logistic(
    examples: DataFrame, key_col: str, label_col: str, features: Mapping[str, Column]
) -> Predictions:
    """Fit a logistic regression and score each example from 0 to 1; ``quality`` is holdout ROC AUC.

    Training uses only non-holdout rows labelled 0 or 1. Null features are filled with 0.
    """
    held_out = col("held_out")
    label = col("label")
    dataset, metrics = stage_with_metrics(
        examples.select(
            key_col,
            is_held_out(key_col).alias("held_out"),
            when(col(label_col).isin(0, 1), col(label_col).cast("double")).alias(
                "label"
            ),
            *[value.cast("double").alias(name) for name, value in features.items()],
        ).fillna(0.0, list(features)),
        training_rate=avg(when(~held_out, label)),
        held_out_rate=avg(when(held_out, label)),
    )
    labelled = dataset.filter(label.isNotNull())
    if _has_both_classes(metrics["training_rate"]):
        score = _fit_logistic_regression(labelled.filter(~held_out), list(features))
    else:
        score = lit(0.5)
    auc = None
    if _has_both_classes(metrics["held_out_rate"]):
        holdout_predictions = labelled.filter(held_out).select(
            score.alias("rawPrediction"), "label"
        )
        auc = BinaryClassificationEvaluator().evaluate(holdout_predictions)
        log.info("held-out area under the ROC curve for %s: %.4f", label_col, auc)
    return Predictions(dataset.select(key_col, "held_out", score.alias("score")), auc)


def _has_both_classes(positive_rate: float | None) -> bool:
    return positive_rate is not None and 0 < positive_rate < 1


def _fit_logistic_regression(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return its predicted probability as a column expression.

    With few features, Newton's method needs far fewer passes than gradient descent, and converges
    to the same weights regardless of partitioning.
    """
    vectors = train_df.select(
        array_to_vector(array(*feature_cols)).alias("features"), "label"
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARISATION, maxIter=MAX_NEWTON_STEPS
    ).fit(vectors)
    terms = (
        float(weight) * col(name)
        for weight, name in zip(model.coefficients, feature_cols)
    )
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), SCORE_DECIMALS)
