"""Linear models fitted with Newton's method, which converges in a few aggregation passes.

Each pass groups by ensemble member and computes the gradient and Hessian for every member's next
Newton step. MLlib's solvers are less suitable here. When the penalty applies to unscaled weights,
its logistic regression silently stops far from the optimum if a feature has very small values, such
as the frequency of a rare category. Its SVM needs hundreds of passes. Twenty bagged fits would also
cache twenty copies of the training set, whereas here a bootstrap sample is just a per-row count.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from blotter.cluster import create_small_df
from blotter.columns import LABEL, ROW_ID
from blotter.functions.draws import poisson_count, uniform
from blotter.functions.sql_text import quoted
from blotter.models.base import TrainingSet
from blotter.models.linear import LinearSvmClassifier, LogisticClassifier

log = logging.getLogger(__name__)

_MAX_PASSES = 100
# A member has converged once a step's relative loss reduction is below this threshold.
_TOLERANCE = 1e-9


class _Loss(NamedTuple):
    """SQL for the per-row loss and its first two derivatives in `_lead`, the signed margin."""

    value: str
    slope: str
    curvature: str


_LOG_LOSS = _Loss(
    "greatest(-_lead, 0) + log1p(exp(-abs(_lead)))",
    "-1 / (1 + exp(_lead))",
    "1 / (2 + exp(_lead) + exp(-_lead))",
)
_SQUARED_HINGE = _Loss(
    "pow(greatest(1 - _lead, 0), 2)",
    "-2 * greatest(1 - _lead, 0)",
    "if(_lead < 1, 2D, 0D)",
)


def bootstrap_samples(df: DataFrame, members: int, seed: int) -> DataFrame:
    """Draw a Poisson bootstrap sample per `member`, with each row's multiplicity in `copies`."""
    return (
        df.withColumn("member", F.explode(F.lit(list(range(members)))))
        .withColumn("copies", uniform(seed, "bootstrap", ROW_ID, "member"))
        .withColumn("copies", poisson_count("copies"))
        .filter("copies > 0")
    )


def fit_logistic(train: TrainingSet) -> LogisticClassifier:
    """Minimise total log loss plus an L2 penalty of ||w||^2 / 2, excluding the intercept."""
    fit_result = _fit_members(_as_single_sample(train), train.features, 1, _LOG_LOSS)
    return LogisticClassifier(train.features, *fit_result)


def fit_bagged_logistic(
    train: TrainingSet, members: int = 20, seed: int = 42
) -> LogisticClassifier:
    """Fit logistic regressions on bootstrap samples, each about the size of the training set."""
    samples_df = bootstrap_samples(train.rows, members, seed)
    fit_result = _fit_members(samples_df, train.features, members, _LOG_LOSS)
    return LogisticClassifier(train.features, *fit_result)


def fit_linear_svm(train: TrainingSet) -> LinearSvmClassifier:
    """Minimise total squared hinge loss plus an L2 penalty of ||w||^2 / 2."""
    [coefficients], _ = _fit_members(
        _as_single_sample(train), train.features, 1, _SQUARED_HINGE
    )
    return LinearSvmClassifier(train.features, coefficients)


def _as_single_sample(train: TrainingSet) -> DataFrame:
    # A literal `member` would be constant-folded, turning the join on it into a nested loop join.
    return train.rows.selectExpr("*", "explode(array(0)) AS member", "1 AS copies")


def _fit_members(
    samples_df: DataFrame, features: Sequence[str], members: int, loss: _Loss
) -> tuple[list[list[float]], int]:
    """Return each member's fitted intercept and weights, and the total number of passes."""
    states = [_NewtonState(np.zeros(len(features) + 1)) for _ in range(members)]
    unconverged, num_passes = list(range(members)), 0
    while unconverged and num_passes < _MAX_PASSES:
        coefficients = {member: states[member].coefficients for member in unconverged}
        aggregates = _aggregate_loss_derivatives(
            samples_df, features, coefficients, loss
        )
        unconverged = [
            row.member for row in aggregates if not states[row.member].advance(row)
        ]
        num_passes += 1
    if unconverged:
        log.warning(
            "members %s have not converged after %d passes", unconverged, num_passes
        )
    return [state.coefficients.tolist() for state in states], num_passes


@dataclass
class _NewtonState:
    """Optimiser state for one ensemble member."""

    coefficients: np.ndarray
    step: np.ndarray | float = 0.0
    loss: float = math.inf

    def advance(self, aggregates: Row) -> bool:
        """Take a Newton step, or backtrack if the loss increased. Return True on convergence.

        `aggregates` must have been computed at the current coefficients.
        """
        num_params = len(self.coefficients)
        if aggregates.positives in (0, aggregates.size):
            self.coefficients[0] = math.inf if aggregates.positives else -math.inf
            return True
        penalty = np.diag([0.0] + [1.0] * (num_params - 1))
        loss = aggregates.loss + self.coefficients @ penalty @ self.coefficients / 2
        if loss > self.loss:
            self.step /= 2
            self.coefficients -= self.step
            return False
        hessian = np.zeros((num_params, num_params))
        hessian[np.triu_indices(num_params)] = hessian.T[
            np.triu_indices(num_params)
        ] = aggregates.curvature
        gradient = aggregates.slope + penalty @ self.coefficients
        # Avoid a singular Hessian: the intercept's entry is zero when no row violates the margin.
        hessian[0, 0] = hessian[0, 0] or 1.0
        self.step, self.loss = -np.linalg.solve(hessian + penalty, gradient), loss
        self.coefficients += self.step
        return -gradient @ self.step < _TOLERANCE * loss


def _aggregate_loss_derivatives(
    samples_df: DataFrame,
    features: Sequence[str],
    coefficients: Mapping[int, np.ndarray],
    loss: _Loss,
) -> list[Row]:
    """Collect each member's sample size, positive count, loss, gradient and Hessian."""
    coefficients_df = create_small_df(
        samples_df.sparkSession,
        [(member, values.tolist()) for member, values in coefficients.items()],
        "member int, _coefficients array<double>",
    )
    terms = ["1", *map(quoted, features)]
    margin_expr = " + ".join(
        f"_coefficients[{i}] * {term}" for i, term in enumerate(terms)
    )
    gradient_exprs = [f"sum(_error * {term})" for term in terms]
    hessian_exprs = [
        f"sum(_spread * {a} * {b})" for i, a in enumerate(terms) for b in terms[i:]
    ]
    return (
        samples_df.join(F.broadcast(coefficients_df), "member")
        .selectExpr(
            "*",
            f"if({LABEL}, 1, -1) AS _side",
            f"_side * ({margin_expr}) AS _lead",
            f"copies * ({loss.value}) AS _loss",
            f"copies * _side * ({loss.slope}) AS _error",
            f"copies * ({loss.curvature}) AS _spread",
        )
        .groupBy("member")
        .agg(
            F.expr("sum(copies) AS size"),
            F.expr(f"sum(if({LABEL}, copies, 0)) AS positives"),
            F.expr("sum(_loss) AS loss"),
            F.expr(f"array({', '.join(gradient_exprs)}) AS slope"),
            F.expr(f"array({', '.join(hessian_exprs)}) AS curvature"),
        )
        .collect()
    )
