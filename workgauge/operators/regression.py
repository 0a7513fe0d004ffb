"""Pooled linear and logistic regression on a small number of features.

Spark aggregates the cross products into one row, and the resulting system is solved on the driver.
Coefficients are rounded so that they do not depend on floating-point summation order.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.errors import NotConverged

_DECIMALS = 6


def predict_linear(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Return the weighted sum of the features."""
    return sum(
        F.col(name) * float(weight)
        for name, weight in zip(features, coefficients, strict=True)
    )


def predict_probability(
    features: Sequence[str], coefficients: Sequence[float]
) -> Column:
    """Return the probability predicted by a logistic model."""
    return 1 / (1 + F.exp(-predict_linear(features, coefficients)))


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> np.ndarray:
    """Fit ordinary least squares in one pass. A rank-deficient system yields the minimum-norm solution."""
    xtx, xty = _cross_products(df, features, F.lit(1.0), F.col(target))
    return np.linalg.lstsq(xtx, xty, rcond=1e-10)[0].round(_DECIMALS)


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, max_iter: int = 100
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, with one pass over the data per iteration.

    Weak L2 regularisation keeps the coefficients finite. Raises `NotConverged` if the fit does not
    converge within `max_iter` iterations.
    """
    coefficients = np.zeros(len(features))
    l2_penalty = 0.1
    prob = F.col("_chance")
    for _ in range(max_iter):
        scored = df.withColumn("_chance", predict_probability(features, coefficients))
        hessian, gradient = _cross_products(
            scored, features, prob * (1 - prob), F.col(label).cast("int") - prob
        )
        step = np.linalg.solve(
            hessian + l2_penalty * np.eye(len(features)),
            gradient - l2_penalty * coefficients,
        )
        coefficients += step
        if np.abs(step).max() < 0.01:
            return coefficients.round(_DECIMALS)
    raise NotConverged(
        f"the logistic fit of {label} has not settled after {max_iter} passes"
    )


def _cross_products(
    df: DataFrame, features: Sequence[str], weight: Column, response: Column
) -> tuple[np.ndarray, np.ndarray]:
    upper_indices = np.triu_indices(len(features))
    products = [f"_response * {name}" for name in features]
    products += [
        f"_weight * {features[row]} * {features[column]}"
        for row, column in zip(*upper_indices)
    ]
    weighted = df.withColumns({"_weight": weight, "_response": response})
    sums = np.array(
        weighted.selectExpr(
            *[f"zeroifnull(sum({product}))" for product in products]
        ).first()
    )
    gram_matrix = np.zeros((len(features), len(features)))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = sums[len(features) :]
    return gram_matrix, sums[: len(features)]
