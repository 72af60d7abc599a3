"""Linear models fitted with MLlib and applied as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit

# A small ridge penalty keeps the fit well-defined when features are constant, collinear or separate the classes.
RIDGE_PENALTY = 1e-4
# Task completion order varies, which adds floating-point noise to the fit. Rounding makes reruns deterministic.
COEFFICIENT_DECIMALS = 6


def _fit_glm(
    examples: DataFrame, features: Sequence[str], label: Column, family: str
) -> tuple[float, Column | None]:
    """Return the mean label and the fitted linear predictor, which is None with fewer than two distinct labels."""
    labelled = examples.select(*features, label.cast("double").alias("label")).dropna()
    mean, has_variance = labelled.agg(
        avg("label"), F.min("label") < F.max("label")
    ).first()
    mean = round(mean or 0.0, COEFFICIENT_DECIMALS)
    if not has_variance:
        return mean, None
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        labelled
    )
    model = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
        vectors
    )
    intercept = round(model.intercept, COEFFICIENT_DECIMALS)
    weights = model.coefficients.toArray().round(COEFFICIENT_DECIMALS).tolist()
    return mean, sum(
        (weight * col(name) for weight, name in zip(weights, features)), lit(intercept)
    )


def fit_linear_regression(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a least-squares regression and return a column that predicts `label`. Unlabelled rows are ignored."""
    mean, prediction = _fit_glm(examples, features, label, "gaussian")
    return lit(mean) if prediction is None else prediction


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return a column with the probability that the boolean `label` is true."""
    base_rate, log_odds = _fit_glm(examples, features, label, "binomial")
    return lit(base_rate) if log_odds is None else 1 / (1 + exp(-log_odds))
