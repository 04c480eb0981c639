"""What the predictive models share: a split by time, track records as features, and fitting."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.delivery import PURCHASED_AT_COL
from stallbook.functions.money import zero_if_null
from stallbook.functions.times import date_of
from stallbook.operators.joins import lookup_join
from stallbook.scratch import materialize

log = logging.getLogger(__name__)

# Models learn from what was bought up to this many days before the latest purchase, and predict the rest.
HOLDOUT_DAYS = 180

# A track record is pulled toward the overall mean as if it held this many average orders besides.
PRIOR_ORDERS = 8

# Ridge penalty on standardised features. It also makes the optimum unique, so that reruns agree.
L2_REG_PARAM = 0.01


def get_training_cutoff(rows: DataFrame, holdout_days: int) -> date | None:
    """The last purchase date that a model may learn from; None if no row has a date."""
    return rows.agg(F.date_sub(F.max(date_of(PURCHASED_AT_COL)), holdout_days)).first()[
        0
    ]


def with_target_encoding(
    rows: DataFrame, key: str, outcome: str, name: str
) -> DataFrame:
    """Add how far the ``outcome`` of the other rows with the same ``key`` lies from the mean of all rows.

    The outcome must be null on rows to be predicted, so that nothing about them enters. A training row's
    own outcome is left out of its feature, or the model would learn to read its label from there.
    ``rows`` is read three times.
    """
    own = F.col(outcome) - F.lit(rows.agg(F.avg(outcome)).first()[0])
    totals = rows.groupBy(key).agg(
        F.sum(own).alias("_sum"), F.count(own).alias("_count")
    )
    others = (F.col("_sum") - zero_if_null(own)) / (
        F.col("_count") - own.isNotNull().cast("int") + PRIOR_ORDERS
    )
    return (
        lookup_join(rows, totals, key, "left")
        .withColumn(name, zero_if_null(others))
        .drop("_sum", "_count")
    )


@dataclass(frozen=True)
class ModelDataset:
    """Stored rows with a column per feature, and a ``label`` that is null on the held-out rows."""

    rows: DataFrame
    features: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keep: Sequence[str],
        label: Column,
        features: Mapping[str, Column],
    ) -> ModelDataset:
        """The ``keep`` columns of ``rows`` with their label and named features, missing ones as 0."""
        values = [
            zero_if_null(feature.cast("double")).alias(name)
            for name, feature in features.items()
        ]
        return cls(
            materialize(
                rows.select(*keep, label.cast("double").alias("label"), *values)
            ),
            list(features),
        )

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(F.isnotnull("label"))

    @property
    def held_out(self) -> DataFrame:
        return self.rows.filter(F.isnull("label"))


@dataclass(frozen=True)
class LinearModel:
    """What a regression has learnt. Scoring with it is plain arithmetic, which stays in generated code."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit_logistic_regression(examples: ModelDataset) -> Column:
    """Fit a logistic regression to the training rows; the result gives any example's probability."""
    if (constant := _get_constant_label(examples, default=0.5)) is not None:
        return F.lit(constant)
    return 1 / (
        1
        + F.exp(
            -_fit(LogisticRegression(regParam=L2_REG_PARAM, tol=1e-8), examples).score()
        )
    )


def fit_ridge_regression(examples: ModelDataset, default: float) -> LinearModel:
    """Fit a ridge regression to the training rows; without any, the model predicts ``default``."""
    if (constant := _get_constant_label(examples, default)) is not None:
        return LinearModel(constant, dict.fromkeys(examples.features, 0.0))
    return _fit(LinearRegression(regParam=L2_REG_PARAM, solver="normal"), examples)


def _get_constant_label(examples: ModelDataset, default: float) -> float | None:
    """What to predict if there is nothing to fit, because the labels are all alike or absent."""
    lowest, highest = (
        examples.rows.agg(F.min("label"), F.max("label")).fillna(default).first()
    )
    return lowest if lowest == highest else None


def _fit(
    estimator: LinearRegression | LogisticRegression, examples: ModelDataset
) -> LinearModel:
    vectors = VectorAssembler(
        inputCols=list(examples.features), outputCol="features"
    ).transform(examples.training)
    fitted = estimator.fit(vectors.select("label", "features"))
    weights = dict(
        zip(examples.features, fitted.coefficients.toArray().tolist(), strict=True)
    )
    log.info("fitted intercept %s and weights %s", fitted.intercept, weights)
    return LinearModel(fitted.intercept, weights)
