"""A logistic regression baseline with interpretable coefficients.

Several features are nearly collinear, so the loss is flat around its minimum and MLlib's solver
stops with only six accurate digits. That is enough for prediction, but these coefficients are
reported. Newton's method converges to full precision in far fewer iterations. Each iteration is
one aggregation over the examples, and only its 78 sums are collected to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, lit, log1p

from shoptide.ml.examples import Examples
from shoptide.sources.schemas import DOUBLE, FEATURES, TEXT, schema_of
from shoptide.sources.tables import small_table

TERMS = [*FEATURES.names, "intercept"]
# L2 penalty: this factor times the sum of squared feature coefficients is added to the mean log loss.
RIDGE_PENALTY = 0.005
MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the error is about the square of the last step.
CONVERGENCE_TOLERANCE = 1e-6
# Relative differences this small are floating-point noise.
EPSILON = 1e-12


def odds_ratios(examples: Examples, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit a ridge logistic regression and return ``term, odds_ratio`` per standard deviation.

    There is one row per feature and one for the intercept. The result is empty unless both classes
    are present.
    """
    ratios = (
        np.exp(_fit_coefficients(examples, penalty)).tolist()
        if examples.has_both_classes
        else []
    )
    rows = zip(TERMS, ratios, strict=False)
    return small_table(examples.spark, rows, schema_of(term=TEXT, odds_ratio=DOUBLE))


def _fit_coefficients(examples: Examples, penalty: float) -> np.ndarray:
    """Fit standardised coefficients using Newton's method with step halving."""
    ridge = np.diag([2 * penalty] * len(FEATURES) + [0])
    weights = step = np.zeros(len(TERMS))
    loss, gradient, hessian = _compute_loss_and_derivatives(examples, weights)
    # With all coefficients 0, the Hessian is a quarter of the features' second-moment matrix.
    scaling = _standardising_matrix(4 * hessian, examples.n_rows)
    best_objective = np.inf
    for _ in range(MAX_ITERATIONS):
        objective = loss + weights @ ridge @ weights / 2
        if objective > best_objective * (1 + EPSILON):
            step = step / 2
            weights = weights + step
        else:
            best_objective = objective
            objective_gradient = scaling @ gradient + ridge @ weights
            step = np.linalg.solve(
                scaling @ hessian @ scaling.T + ridge, objective_gradient
            )
            weights = weights - step
            if np.abs(step).max() < CONVERGENCE_TOLERANCE:
                return weights
        loss, gradient, hessian = _compute_loss_and_derivatives(
            examples, scaling.T @ weights
        )
    raise ArithmeticError(
        f"The logistic regression did not converge in {MAX_ITERATIONS} passes."
    )


def _compute_loss_and_derivatives(
    examples: Examples, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, gradient and Hessian for ``weights`` on the unscaled features."""
    x = [*(f"features[{index}]" for index in range(len(FEATURES))), "1"]
    products = (
        expr(value) * weight for value, weight in zip(x, weights.tolist(), strict=True)
    )
    margin = col("margin")
    row_weight = col("copies") / examples.n_rows
    error_prob = 1 / (1 + exp(margin))
    loss_terms = examples.table.withColumn(
        "margin", col("truth") * sum(products)
    ).withColumns(
        {
            "loss": row_weight
            * (greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))),
            "slope": row_weight * -col("truth") * error_prob,
            "bend": row_weight * error_prob * (1 - error_prob),
        }
    )
    upper_indices = np.triu_indices(len(TERMS))
    loss, *sums = loss_terms.selectExpr(
        "sum(loss)",
        *(f"sum(slope * {value})" for value in x),
        *(f"sum(bend * {x[i]} * {x[j]})" for i, j in zip(*upper_indices, strict=True)),
    ).first()
    hessian = np.empty((len(TERMS), len(TERMS)))
    hessian[upper_indices] = hessian.T[upper_indices] = sums[len(TERMS) :]
    return loss, np.array(sums[: len(TERMS)]), hessian


def _standardising_matrix(moments: np.ndarray, n_rows: int) -> np.ndarray:
    """Build the matrix that scales features to mean 0 and sample standard deviation 1.

    It applies to a feature vector with a trailing 1 for the intercept. Constant features map to 0.
    """
    means = moments[-1, :-1]
    mean_squares = np.diag(moments)[:-1]
    variances = (mean_squares - means**2) * n_rows / (n_rows - 1)
    scales = np.where(variances > EPSILON * mean_squares, variances, np.inf) ** -0.5
    matrix = np.diag([*scales, 1.0])
    matrix[:-1, -1] = -means * scales
    return matrix
