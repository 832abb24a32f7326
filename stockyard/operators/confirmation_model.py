"""Predict whether a raised alert will be confirmed as a real anomaly, based on previously labelled alerts.

The model is a logistic regression. Feature hashing keeps its size fixed and handles unseen categories, and L2
regularization shrinks the weights of categories with few labels. Uninformative features still add noise, so the
full feature set is used only if it clearly outperforms the anomaly score on the most recent labelled alerts.
Otherwise the model is a monotonically increasing function of that score and produces the same ranking.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnull,
    lit,
    percentile,
    try_divide,
)

from stockyard.functions import clock

DEFAULT_PROBABILITY = 0.5

_CATEGORICAL_COLUMNS = ("alert_type", "severity", "source", "warehouse_zone")
_HASH_BUCKETS = 4096
# The L2 penalty is equivalent to a Gaussian prior with this standard deviation on every weight.
_PRIOR_STDDEV = 0.5
# Probabilities are rounded because task completion order makes their least significant bits nondeterministic.
_ROUNDING_DIGITS = 6
_VALIDATION_FRACTION = 0.3
# Log odds per ten points of score. Within these bounds, different scores give different probabilities.
_SLOPE_RANGE = (0.01, 2.0)


def fit(alerts: DataFrame) -> LogisticRegressionModel | None:
    """Train on the labelled alerts. Return None unless both classes are present."""
    labelled = alerts.filter(col("is_confirmed").isNotNull())
    label_count, minority_count = _count_labels(labelled)
    if not minority_count:
        return None
    if _features_beat_baseline(labelled):
        return _fit_all_features(labelled, label_count)
    lower_bounds, upper_bounds = (
        Matrices.dense(1, 1, [slope]) for slope in _SLOPE_RANGE
    )
    estimator = LogisticRegression(
        lowerBoundsOnCoefficients=lower_bounds,
        upperBoundsOnCoefficients=upper_bounds,
        tol=1e-4,
    )
    return estimator.fit(
        _with_label(labelled).withColumn(
            "features", array_to_vector(array(_centred_score()))
        )
    )


def score(alerts: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add `confirm_probability` to each alert, using `DEFAULT_PROBABILITY` if there is no model."""
    if model is None:
        return alerts.withColumn("confirm_probability", lit(DEFAULT_PROBABILITY))
    if model.numFeatures == 1:
        # Round the weights rather than the probabilities to avoid introducing ties between distinct scores.
        log_odds = round(float(model.coefficients[0]), 3) * _centred_score() + round(
            model.intercept, 3
        )
        return alerts.withColumn("confirm_probability", 1 / (1 + exp(-log_odds)))
    probability = F.round(vector_to_array(col("probability"))[1], _ROUNDING_DIGITS)
    return model.transform(_with_features(alerts)).select(
        *alerts.columns, probability.alias("confirm_probability")
    )


def quality(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC and Brier score for the model and for the anomaly score baseline.

    Both predictions have low cardinality, so the window runs over a histogram of bounded size.
    """
    predictions = scored.filter(col("is_confirmed").isNotNull()).unpivot(
        "is_confirmed",
        [
            col("confirm_probability").alias("model"),
            (_anomaly_score() / 100).alias("anomaly_score"),
        ],
        "predictor",
        "prediction",
    )
    prediction = col("prediction")
    positives = col("real")
    negatives = col("false_alarms")
    histogram = predictions.groupBy("predictor", prediction).agg(
        count_if("is_confirmed").cast("double").alias("real"),
        count_if(~col("is_confirmed")).cast("double").alias("false_alarms"),
    )
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("predictor").orderBy(prediction))
        - negatives / 2
    )
    return (
        histogram.withColumn("outranked", negatives_below)
        .groupBy("predictor")
        .agg(
            F.sum(positives + negatives).cast("long").alias("labelled_rows"),
            try_divide(
                F.sum(positives * col("outranked")), F.sum(positives) * F.sum(negatives)
            ).alias("area_under_roc"),
            (
                F.sum(positives * (1 - prediction) ** 2 + negatives * prediction**2)
                / F.sum(positives + negatives)
            ).alias("brier_score"),
        )
    )


def _features_beat_baseline(labelled: DataFrame) -> bool:
    """Check whether the full model beats the anomaly score's AUC by about two standard errors.

    Uses a time-based split: train on the earlier labelled alerts and validate on the most recent.
    """
    hour = clock.epoch_units("acted_at", clock.HOUR)
    is_validation = (
        hour > labelled.select(percentile(hour, 1 - _VALIDATION_FRACTION)).first()[0]
    )
    train_df = labelled.filter(~is_validation)
    validation_df = labelled.filter(is_validation)
    (train_count, train_minority_count), (_, validation_minority_count) = _count_labels(
        train_df
    ), _count_labels(validation_df)
    if not train_minority_count or not validation_minority_count:
        return False
    metrics = quality(score(validation_df, _fit_all_features(train_df, train_count)))
    auc_by_predictor = dict(metrics.select("predictor", "area_under_roc").collect())
    return auc_by_predictor["model"] - auc_by_predictor[
        "anomaly_score"
    ] > 0.5 / math.sqrt(validation_minority_count)


def _fit_all_features(labelled: DataFrame, label_count: int) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        regParam=1 / (_PRIOR_STDDEV**2 * label_count), standardization=False, tol=1e-4
    )
    return estimator.fit(_with_features(_with_label(labelled)))


def _count_labels(labelled: DataFrame) -> tuple[int, int]:
    """Return the total label count and the minority class count."""
    label_count, confirmed_count = labelled.select(
        count("*"), count_if("is_confirmed")
    ).first()
    return label_count, min(confirmed_count, label_count - confirmed_count)


def _with_label(labelled: DataFrame) -> DataFrame:
    return labelled.withColumn("label", col("is_confirmed").cast("double"))


def _centred_score() -> Column:
    return (_anomaly_score() - 50) / 10


def _anomaly_score() -> Column:
    return coalesce(col("anomaly_score").cast("double"), lit(50.0))


def _with_features(alerts: DataFrame) -> DataFrame:
    """Add the hashed `features` vector.

    Scores are centred and scaled to a wide range so that regularization has little effect on their weights.
    """
    feature_columns = {
        "_anomaly_score": _centred_score(),
        "_confidence": (coalesce("confidence_score", lit(0.5)) - 0.5) * 10,
        "_no_confidence": isnull("confidence_score").cast("double"),
        "_after_hours": (~clock.is_business_hours_event("acted_at")).cast("double"),
        **{f"_{name}": coalesce(name, lit("")) for name in _CATEGORICAL_COLUMNS},
    }
    hasher = FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=list(feature_columns), outputCol="features"
    )
    return hasher.transform(alerts.withColumns(feature_columns))
