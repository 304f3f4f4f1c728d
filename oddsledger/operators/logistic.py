"""Ridge logistic regression with a few shared coefficients and one bias per group."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p

from oddsledger.functions.numbers import sigmoid
from oddsledger.session import materialize

# Convergence threshold on the predicted loss decrease, relative to the current loss.
_TOLERANCE = 1e-13


class GroupedLogistic(NamedTuple):
    """A model whose log-odds are the sum of ``offset``, weighted ``features`` and a group bias."""

    features: Sequence[Column]
    coefficients: np.ndarray
    biases: DataFrame

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add ``bias``, which is 0 for an unknown ``group``, and the log-odds as ``score``."""
        linear_term = sum(
            float(c) * feature for c, feature in zip(self.coefficients, self.features)
        )
        with_bias = df.join(self.biases, "group", "left").fillna(0.0, "bias")
        return with_bias.withColumn("score", col("offset") + linear_term + col("bias"))


class _NewtonStep(NamedTuple):
    """A model's loss, its Newton step, and the predicted loss decrease (``promise``)."""

    model: GroupedLogistic
    loss: float
    promise: float
    shared: np.ndarray
    groups: DataFrame

    def taken(self, step_size: float) -> GroupedLogistic:
        biases = self.groups.select(
            "group", (col("bias") + step_size * col("step")).alias("bias")
        )
        coefficients = self.model.coefficients + step_size * self.shared
        return self.model._replace(coefficients=coefficients, biases=biases)


def _compute_newton_step(
    label_counts: DataFrame,
    model: GroupedLogistic,
    penalties: np.ndarray,
    bias_penalty: float,
) -> _NewtonStep:
    """Compute a Newton step, eliminating the group biases in Spark via the Schur complement.

    The driver only has to solve a linear system in the shared coefficients.
    """
    score = col("score")
    count = col("count")
    features = model.features
    residual = count * (col("label") - sigmoid(score))
    weight = count * sigmoid(score) * sigmoid(-score)
    loss = greatest(score, lit(0)) - col("label") * score + log1p(exp(-F.abs(score)))
    bias, num_features = col("bias"), len(features)
    groups = materialize(
        model.with_score(label_counts)
        .groupBy("group", "bias")
        .agg(
            (F.sum(count * loss) + bias_penalty * bias * bias / 2).alias("loss"),
            (F.sum(residual) - bias_penalty * bias).alias("slope"),
            (F.sum(weight) + bias_penalty).alias("curve"),
            array(*[F.sum(residual * x) for x in features]).alias("slopes"),
            array(*[F.sum(weight * x) for x in features]).alias("mixed"),
            array(*[F.sum(weight * x * y) for x in features for y in features]).alias(
                "curves"
            ),
        )
    )
    bias_grad, bias_hess, coef_grad, cross_hess, coef_hess = map(
        col, groups.columns[3:]
    )
    hess_indices = list(enumerate(np.ndindex(num_features, num_features)))
    total_loss, bias_decrease, reduced_grad, reduced_hess = groups.agg(
        F.sum("loss"),
        F.sum(bias_grad * bias_grad / bias_hess),
        array(
            *[
                F.sum(coef_grad[i] - cross_hess[i] * bias_grad / bias_hess)
                for i in range(num_features)
            ]
        ),
        array(
            *[
                F.sum(coef_hess[k] - cross_hess[i] * cross_hess[j] / bias_hess)
                for k, (i, j) in hess_indices
            ]
        ),
    ).first()
    gradient = reduced_grad - penalties * model.coefficients
    hessian = np.reshape(reduced_hess, (num_features, num_features)) + np.diag(
        penalties
    )
    coef_step = np.linalg.solve(hessian, gradient)
    bias_step = (
        bias_grad
        - sum(cross_hess[i] * float(coef_step[i]) for i in range(num_features))
    ) / bias_hess
    total_loss += penalties @ model.coefficients**2 / 2
    predicted_decrease = bias_decrease + gradient @ coef_step
    return _NewtonStep(
        model,
        total_loss,
        predicted_decrease,
        coef_step,
        groups.withColumn("step", bias_step),
    )


def fit_grouped_logistic(
    label_counts: DataFrame,
    features: Sequence[Column],
    penalties: Sequence[float],
    bias_penalty: float,
) -> GroupedLogistic:
    """Fit the regularized model to rows of ``group``, ``offset``, ``label`` and ``count``.

    Each Newton step is one aggregation, so the fit scales to both large groups and many groups.
    A backtracking line search halves any step that fails to reduce the loss.
    """
    label_counts = materialize(label_counts)
    l2_penalties = np.array(penalties, float)
    empty_biases = label_counts.select("group", lit(0.0).alias("bias")).limit(0)
    initial_model = GroupedLogistic(features, np.zeros(len(features)), empty_biases)
    best = _compute_newton_step(label_counts, initial_model, l2_penalties, bias_penalty)
    step_size = 1.0
    while best.promise * step_size > _TOLERANCE * best.loss:
        trial = _compute_newton_step(
            label_counts, best.taken(step_size), l2_penalties, bias_penalty
        )
        best, step_size = (
            (trial, 1.0) if trial.loss < best.loss else (best, step_size / 2)
        )
    return best.taken(step_size)
