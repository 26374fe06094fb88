"""Evaluation metrics for model predictions."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from floorpulse.functions.readings import present


def area_under_roc(
    predictions: DataFrame, score_col: str, label_col: str = "label"
) -> float | None:
    """Return the area under the ROC curve, or ``None`` unless both classes are present."""
    labelled = predictions.filter(present(label_col)).select(
        score_col, col(label_col).cast("double")
    )
    if labelled.select(label_col).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col
    ).evaluate(labelled)


def mean_absolute_errors(
    predictions: DataFrame, label_col: str, *prediction_cols: str
) -> dict:
    """Return the mean absolute error of each prediction column, ignoring rows with a null label."""
    errors = [
        avg(F.abs(col(name) - col(label_col))).alias(name) for name in prediction_cols
    ]
    return predictions.agg(*errors).first().asDict()


def confusion_counts(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the confusion matrix as row counts per true and predicted class."""
    return predictions.groupBy(label_col, prediction_col).count()
