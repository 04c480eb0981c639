"""Model evaluation on holdout data."""

from __future__ import annotations

from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.models.late_delivery import late_delivery_model
from stallbook.models.repeat_purchase import repeat_purchase_model
from stallbook.models.review_score import review_score_model
from stallbook.models.training import HOLDOUT_DAYS
from stallbook.session import create_local_dataframe, run_concurrently

METRICS_SCHEMA = (
    "model string, held_out_rows bigint, metric string, value double, guessing double"
)

_AREA_UNDER_ROC = partial(BinaryClassificationEvaluator, rawPredictionCol="prediction")
_R_SQUARED = partial(RegressionEvaluator, metricName="r2")

# (model, evaluator factory, baseline score). Each model's last two columns must be the label and the prediction.
EVALUATIONS = (
    (late_delivery_model, _AREA_UNDER_ROC, 0.5),
    (repeat_purchase_model, _AREA_UNDER_ROC, 0.5),
    (review_score_model, _R_SQUARED, 0.0),
)


def model_quality(
    spark: SparkSession, feed_dir: str, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Evaluate each predictive model on its holdout set. The metric is null unless the labels vary."""

    def evaluate(model, make_evaluator, baseline: float) -> tuple:
        predictions = model(spark, feed_dir, holdout_days)
        evaluator = make_evaluator()
        eval_df = predictions.select(
            *[F.col(name).cast("double") for name in predictions.columns[-2:]]
        )
        eval_df = eval_df.toDF("label", "prediction")
        row_count, labels_vary = eval_df.agg(
            F.count("*"), F.min("label") < F.max("label")
        ).first()
        metric_value = evaluator.evaluate(eval_df) if labels_vary else None
        return (
            model.__name__,
            row_count,
            evaluator.getMetricName(),
            metric_value,
            baseline,
        )

    metrics = run_concurrently(
        spark, [partial(evaluate, *evaluation) for evaluation in EVALUATIONS]
    )
    return create_local_dataframe(spark, metrics, METRICS_SCHEMA)
