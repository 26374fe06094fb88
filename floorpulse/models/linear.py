"""Linear models fitted on Spark, stored as plain coefficients and applied as column expressions.

Column expressions support codegen and streaming, and a model is saved as one human-readable file.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    count,
    covar_pop,
    exp,
    from_json,
    lit,
    struct,
    transform,
)

_SOLVER_PARAMS = {"regParam": 1e-3, "maxIter": 50, "tol": 1e-4}
# Logit for a classifier trained on a single class; the probability is within 1e-13 of 0 or 1.
_SATURATED_LOGIT = 30.0
_MIN_VARIANCE = 1e-9
_CLASS_PARAMS_SCHEMA = (
    "array<struct<name: string, weights: array<double>, intercept: double>>"
)


@dataclass(frozen=True)
class LinearModel:
    """One or more linear functions of the same features.

    Attributes:
        means: Training mean of each feature column, used to impute nulls.
        weights: Feature coefficients of each function.
        intercepts: Intercept of each function.
        classes: Class label of each function, for multiclass models.
    """

    means: dict[str, float] = field(default_factory=dict)
    weights: list[list[float]] = field(default_factory=list)
    intercepts: list[float] = field(default_factory=list)
    classes: list[str] = field(default_factory=list)

    def estimate(self, index: int = 0) -> Column:
        """Evaluate the linear function at ``index``; null if the model had no training data."""
        if not self.intercepts:
            return lit(None).cast("double")
        terms = (
            value * weight
            for value, weight in zip(
                _impute_with_means(self.means), self.weights[index]
            )
        )
        return sum(terms, lit(self.intercepts[index]))

    def probability(self) -> Column:
        """Return the probability of the positive class."""
        return 1 / (1 + exp(-self.estimate()))

    def likeliest_class(self) -> Column:
        """Return the highest-scoring class; null if the model had no training data."""
        if not self.classes:
            return lit(None).cast("string")
        # Use one constant array so the query plan has the same shape for any number of classes.
        class_params = [
            {"name": name, "weights": weights, "intercept": intercept}
            for name, weights, intercept in zip(
                self.classes, self.weights, self.intercepts
            )
        ]

        def score_class(params: Column) -> Column:
            terms = (
                value * params["weights"][i]
                for i, value in enumerate(_impute_with_means(self.means))
            )
            margin = sum(terms, params["intercept"])
            return struct(margin.alias("margin"), params["name"].alias("name"))

        classes = from_json(lit(json.dumps(class_params)), _CLASS_PARAMS_SCHEMA)
        return array_max(transform(classes, score_class))["name"]


def fit_regression(
    df: DataFrame, features: Sequence[str], target: Column
) -> LinearModel:
    """Fit least squares on a non-null ``target``, using the normal equations to avoid iterating."""
    label_range, means, train_df = _prepare_training_data(df, features, target)
    if label_range.low is None:
        return LinearModel()
    if label_range.low == label_range.high:
        return LinearModel(weights=[[]], intercepts=[label_range.low])
    fitted = LinearRegression(solver="normal", regParam=1e-6).fit(train_df)
    return LinearModel(
        means, [fitted.coefficients.toArray().tolist()], [fitted.intercept]
    )


def fit_binary_classifier(
    df: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit logistic regression on a non-null boolean ``label``; constant if a class is missing."""
    label_range, means, train_df = _prepare_training_data(df, features, label)
    if label_range.low == label_range.high:
        margin = {None: 0.0, 0.0: -_SATURATED_LOGIT, 1.0: _SATURATED_LOGIT}[
            label_range.low
        ]
        return LinearModel(weights=[[]], intercepts=[margin])
    fitted = LogisticRegression(family="binomial", **_SOLVER_PARAMS).fit(train_df)
    return LinearModel(
        means, [fitted.coefficients.toArray().tolist()], [fitted.intercept]
    )


def fit_multiclass_classifier(
    df: DataFrame, features: Sequence[str], label_col: str
) -> LinearModel:
    """Fit linear discriminant analysis on a non-null string column, with one class per label.

    Per-class means and covariances come from a single aggregation, so no iteration is needed.
    """
    _, means, _ = _prepare_training_data(df, features, lit(0))
    values = _impute_with_means(means)
    moments = df.groupBy(label_col).agg(
        count("*"),
        array(*map(avg, values)),
        array(*(covar_pop(x, y) for x in values for y in values)),
    )
    class_stats = sorted(moments.collect())
    if not class_stats:
        return LinearModel()
    classes, counts, centroids, covariances = map(list, zip(*class_stats))
    pooled_cov = np.average(covariances, axis=0, weights=counts).reshape(
        len(values), -1
    )
    ridge = (
        _SOLVER_PARAMS["regParam"] * (pooled_cov.diagonal() + np.var(centroids, axis=0))
        + _MIN_VARIANCE
    )
    global_mean = np.array(list(means.values()))
    weights = np.linalg.solve(
        pooled_cov + np.diag(ridge), (centroids - global_mean).T
    ).T
    intercepts = np.log(counts) - (weights * (centroids + global_mean)).sum(axis=1) / 2
    return LinearModel(means, weights.tolist(), intercepts.tolist(), classes)


def _prepare_training_data(
    df: DataFrame, features: Sequence[str], label: Column
) -> tuple[Row, dict[str, float], DataFrame]:
    """Return the label range, the feature means and the training DataFrame in MLlib format."""
    label = label.cast("double")
    label_range_expr = struct(F.min(label).alias("low"), F.max(label).alias("high"))
    label_range, *averages = df.agg(label_range_expr, *map(avg, features)).first()
    means = {name: average or 0.0 for name, average in zip(features, averages)}
    vector = array_to_vector(array(*_impute_with_means(means)))
    return label_range, means, df.select(label.alias("label"), vector.alias("features"))


def _impute_with_means(means: dict[str, float]) -> list[Column]:
    return [coalesce(name, lit(mean)) for name, mean in means.items()]
