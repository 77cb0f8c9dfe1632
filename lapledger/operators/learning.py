"""Logistic regression over named numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_probability_model(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression model for a boolean label.

    Features should range from about 0 to 1 and correlate positively with the label. Two synthetic
    examples are added: a positive with all features 1 and a negative with all features 0. They
    have negligible weight among real examples, but keep the fit defined when the training data
    is empty or has no variation.
    """
    synthetic = training_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        *(f"double(id) AS {name}" for name in (*feature_cols, "label"))
    )
    labelled = training_df.selectExpr(
        *feature_cols, f"double({label_col}) AS label"
    ).union(synthetic)
    # With so few features, Newton's method needs far fewer data passes than gradient descent.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-4, tol=1e-2, maxIter=12
    )
    return estimator.fit(labelled.select(_feature_vector(feature_cols), "label"))


def with_probability(
    df: DataFrame,
    model: GeneralizedLinearRegressionModel,
    feature_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the model's predicted probability as ``output_col``."""
    scored = model.transform(df.select("*", _feature_vector(feature_cols)))
    return scored.drop("features").withColumnRenamed("prediction", output_col)


def _feature_vector(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
        "features"
    )
