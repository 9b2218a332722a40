"""Elastic net regression solved from a covariance matrix.

Spark has already aggregated the rows into moments, so the remaining problem has only one unknown per
feature. The objective is the one that MLlib's ``LinearRegression`` minimises:

    MSE / 2  +  reg_param * elastic_net * sum(|b|)  +  reg_param * (1 - elastic_net) * sum(b^2) / (2 * s)

where b is a coefficient times its feature's population standard deviation, and s is that of the label.
"""

import math
from typing import NamedTuple

import numpy as np

from centrate.operators.moments import Moments

# Eigenvalues below this fraction of the largest one indicate collinearity.
COLLINEARITY_TOLERANCE = 1e-13
CONVERGENCE_TOLERANCE = 1e-10
DAMPING = 1e-11


class ElasticNetParams(NamedTuple):
    """Hyperparameters of a linear model. The defaults give ordinary least squares."""

    max_iter: int = 1000
    reg_param: float = 0.0
    elastic_net: float = 0.0

    def penalties(self, label_stddev: float) -> tuple[float, float]:
        """Return the L1 and L2 penalty strengths, which multiply sum(|b|) and sum(b^2) / 2 in the objective."""
        return (
            self.reg_param * self.elastic_net,
            self.reg_param * (1 - self.elastic_net) / label_stddev,
        )


def solve(moments: Moments, params: ElasticNetParams) -> tuple[np.ndarray, float]:
    """Return the coefficients on the original feature scale and the intercept. The last column is the label.

    A constant feature gets coefficient 0, and so do all features if the label is constant. If the least
    squares solution is not unique, the minimum-norm solution in standardised coefficients is returned.
    """
    stddevs = moments.stddevs
    coefficients = np.zeros(len(stddevs) - 1)
    nonconstant = np.flatnonzero(stddevs[:-1] > 0)
    if nonconstant.size and stddevs[-1] > 0:
        l1, l2 = params.penalties(stddevs[-1])
        hessian = _correlations(moments, nonconstant) + l2 * np.eye(nonconstant.size)
        rhs = moments.covariance[nonconstant, -1] / stddevs[nonconstant]
        weights = np.linalg.lstsq(hessian, rhs, rcond=COLLINEARITY_TOLERANCE)[0]
        if l1 > 0:
            weights = _solve_with_l1_penalty(hessian, rhs, l1, weights, params.max_iter)
        coefficients[nonconstant] = weights / stddevs[nonconstant]
    return coefficients, float(moments.means[-1] - coefficients @ moments.means[:-1])


def has_unique_solution(moments: Moments) -> bool:
    """Return whether ordinary least squares has a unique solution, i.e. no feature is constant or collinear."""
    feature_indices = np.arange(len(moments.means) - 1)
    if moments.count <= feature_indices.size or not moments.stddevs[:-1].all():
        return False
    eigenvalues = np.linalg.eigvalsh(_correlations(moments, feature_indices))
    return bool(
        (eigenvalues > COLLINEARITY_TOLERANCE * eigenvalues.max(initial=0.0)).all()
    )


def mean_squared_error(
    moments: Moments, coefficients: np.ndarray, intercept: float
) -> float:
    """Compute the MSE of any linear model on the data summarised by ``moments``."""
    weights = np.append(coefficients, -1.0)
    bias = weights @ moments.means + intercept
    return float(max(weights @ moments.covariance @ weights, 0.0) + bias**2)


def rmse_and_r2(
    moments: Moments, coefficients: np.ndarray, intercept: float
) -> tuple[float, float | None]:
    """Return the RMSE and R-squared. R-squared is None if the label has zero variance."""
    mse = mean_squared_error(moments, coefficients, intercept)
    variance = float(moments.covariance[-1, -1])
    return math.sqrt(mse), 1 - mse / variance if variance else None


def objective(
    moments: Moments,
    params: ElasticNetParams,
    coefficients: np.ndarray,
    intercept: float,
) -> float:
    """Evaluate the elastic net objective. The label must not be constant."""
    l1, l2 = params.penalties(moments.stddevs[-1])
    weights = coefficients * moments.stddevs[:-1]
    penalty = l1 * np.abs(weights).sum() + l2 * (weights @ weights) / 2
    return float(mean_squared_error(moments, coefficients, intercept) / 2 + penalty)


def _correlations(moments: Moments, columns: np.ndarray) -> np.ndarray:
    stddevs = moments.stddevs[columns]
    return moments.covariance[np.ix_(columns, columns)] / np.outer(stddevs, stddevs)


def _solve_with_l1_penalty(
    hessian: np.ndarray,
    rhs: np.ndarray,
    l1: float,
    initial_weights: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise ``w @ hessian @ w / 2 - rhs @ w + l1 * sum(|w|)``.

    Each iteration runs a coordinate descent sweep to find the zero weights, then solves exactly for the
    active set. Coordinate descent alone would need hundreds of sweeps for highly correlated sensors.
    """

    def cost(weights: np.ndarray) -> float:
        return (
            weights @ hessian @ weights / 2 - rhs @ weights + l1 * np.abs(weights).sum()
        )

    weights = initial_weights.copy()
    for _ in range(max_iter):
        previous = weights.copy()
        for index, row in enumerate(hessian):
            residual_cov = rhs[index] - row @ weights + row[index] * weights[index]
            weights[index] = (residual_cov - np.clip(residual_cov, -l1, l1)) / row[
                index
            ]
        weights = min(_solve_active_set(hessian, rhs, l1, weights), weights, key=cost)
        if (
            np.abs(weights - previous).max()
            <= CONVERGENCE_TOLERANCE * np.abs(rhs).max()
        ):
            break
    return weights


def _solve_active_set(
    hessian: np.ndarray, rhs: np.ndarray, l1: float, initial_weights: np.ndarray
) -> np.ndarray:
    """Minimise with the weights' signs fixed, removing each weight that reaches zero from the active set.

    With collinear features this minimum may not exist. Damping then keeps the step large but finite.
    """
    weights = initial_weights.copy()
    while (active := np.flatnonzero(weights)).size:
        current = weights[active]
        active_hessian = hessian[np.ix_(active, active)]
        neg_gradient = rhs[active] - l1 * np.sign(current) - active_hessian @ current
        candidate = current + np.linalg.solve(
            active_hessian + DAMPING * np.eye(active.size), neg_gradient
        )
        sign_changes = np.flatnonzero(current * candidate < 0)
        if not sign_changes.size:
            weights[active] = candidate
            break
        step_sizes = current[sign_changes] / (
            current[sign_changes] - candidate[sign_changes]
        )
        weights[active] = current + step_sizes.min() * (candidate - current)
        weights[active[sign_changes[step_sizes.argmin()]]] = 0.0
    return weights
