"""Fit a generalised linear model with MLlib and apply it as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty prevents constant or collinear features from making the problem singular.
RIDGE_PENALTY = 1e-5
TOLERANCE = 1e-5

# Summation order is non-deterministic and affects the lowest bits of a fit. Rounding makes it reproducible.
DECIMALS = 6


def fit_linear_score(
    examples_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    """Fit a GLM and return its linear predictor as a column. Features and label should be roughly unit scale."""
    feature_vector = array_to_vector(F.array(*features))
    training_df = examples_df.select(
        feature_vector.alias("features"), label.cast("double").alias("label")
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=TOLERANCE
    ).fit(training_df)
    weights = model.coefficients.toArray().round(DECIMALS).tolist()
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, start=F.lit(round(model.intercept, DECIMALS)))
