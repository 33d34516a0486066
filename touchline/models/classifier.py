"""Fit an MLlib classifier on named columns and return it as column expressions that score rows in the JVM."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, exp, greatest, lit

from touchline.models.moments import linear_combination

# Light L2 regularisation keeps the coefficients finite when a small training set is perfectly separable.
_RIDGE_PENALTY = 1e-3
# Probability mass spread uniformly over the classes, so that none has zero probability.
_SMOOTHING = 1e-6


def fit_class_probabilities(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: Sequence[str],
) -> dict[str, Column]:
    """Fit a multinomial logistic regression and return each class's probability (uniform if `train_df` is empty)."""
    if train_df.isEmpty():
        return dict.fromkeys(classes, lit(1 / len(classes)))
    class_index = array_position(lit(list(classes)), col(label)) - 1
    labelled = train_df.select(*features, class_index.cast("double").alias("label"))
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)
    # Declare the number of classes so that the model includes those missing from the training data.
    assembled = assembled.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    )
    model = LogisticRegression(
        family="multinomial", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(assembled)

    class_params = zip(
        model.coefficientMatrix.toArray(),
        model.interceptVector.toArray().clip(-100, 100),
    )
    logits = [
        linear_combination(features, coefficients, intercept)
        for coefficients, intercept in class_params
    ]
    max_logit = greatest(*logits)
    weights = [exp(logit - max_logit) for logit in logits]
    total = reduce(operator.add, weights)
    return {
        name: (1 - _SMOOTHING) * weight / total + _SMOOTHING / len(classes)
        for name, weight in zip(classes, weights)
    }
