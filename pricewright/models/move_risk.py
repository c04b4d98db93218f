"""Estimate the probability of a large daily move from recent absolute changes, across all coins."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.prices import is_large_move
from pricewright.operators.series import date_window

LOOKBACK_ROWS = 14

_FEATURES = ("last_size", "mean_size")
_MAX_NEWTON_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_CONDITION_NUMBER = 1e13
_ROUNDING_TOLERANCE = 1e-9


def build_move_examples(changes: DataFrame, lookback: int = LOOKBACK_ROWS) -> DataFrame:
    """Build an example for each change with a full lookback window, labelled 1 for a large move.

    The features are `log1p` of the last and the mean absolute change in that window.
    """
    lookback_window = date_window().rowsBetween(-lookback, -1)
    abs_change = F.abs("change_pct")
    return (
        changes.select(
            "asset",
            "price_date",
            is_large_move("change_pct").cast("int").alias("label"),
            F.log1p(F.lag(abs_change).over(date_window())).alias("last_size"),
            F.log1p(F.avg(abs_change).over(lookback_window)).alias("mean_size"),
            F.count(abs_change).over(lookback_window).alias("known"),
        )
        .filter(F.isnotnull("label") & (F.col("known") == lookback))
        .drop("known")
    )


def fit_logistic(train_df: DataFrame) -> np.ndarray | None:
    """Return the maximum-likelihood intercept and coefficients, or None without a unique maximum.

    Each Newton step is one aggregation. There is no unique maximum if the features are collinear,
    which makes the Hessian singular, or if the labels are linearly separable, in which case the
    steps tend towards a separating direction. Any other failure to converge raises an error.
    """
    weights = step = np.zeros(len(_FEATURES) + 1)
    best_loss = np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        loss, neg_gradient, hessian, is_separable = _evaluate_loss(
            train_df, weights + step, step
        )
        if is_separable:
            return None
        if loss > best_loss * (1 + _CONVERGENCE_TOLERANCE):
            step = step / 2
            continue
        if np.linalg.cond(hessian) > _MAX_CONDITION_NUMBER:
            return None
        weights = weights + step
        step = np.linalg.solve(hessian, neg_gradient)
        best_loss = loss
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights + step
    raise ArithmeticError(
        f"The logistic fit did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def move_probability(weights: np.ndarray | None) -> Column:
    if weights is None:
        return F.lit(None).cast("double")
    return 1 / (1 + F.exp(-_log_odds(weights)))


def _log_odds(weights: np.ndarray) -> Column:
    intercept, *coefs = weights.tolist()
    return sum((coef * F.col(name) for coef, name in zip(coefs, _FEATURES)), intercept)


def _evaluate_loss(
    train_df: DataFrame, weights: np.ndarray, step: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray, bool]:
    """Return the log loss, its negative gradient, its Hessian and a separability flag.

    The flag is true if `weights` or `step` linearly separates the labels.
    """

    def separates_labels(direction: np.ndarray) -> Column:
        margin = (2 * F.col("label") - 1) * _log_odds(direction)
        return (F.max(margin) > 0) & (
            F.min(margin) >= -_ROUNDING_TOLERANCE * F.max(margin)
        )

    terms = ("1", *_FEATURES)
    neg_gradient = (f"sum((label - p) * {x})" for x in terms)
    hessian = (
        f"sum(p * (1 - p) * {min(x, y)} * {max(x, y)})" for x in terms for y in terms
    )
    loss = "sum(greatest(z, 0) - label * z + log1p(exp(-abs(z))))"
    scored = train_df.withColumns(
        {"z": _log_odds(weights), "p": move_probability(weights)}
    )
    agg_exprs = map(F.expr, (loss, *neg_gradient, *hessian))
    is_separable, *sums = scored.select(
        separates_labels(weights) | separates_labels(step), *agg_exprs
    ).first()
    sums = np.nan_to_num(np.array(sums, float))
    n_terms = len(terms)
    return (
        sums[0],
        sums[1 : n_terms + 1],
        sums[n_terms + 1 :].reshape(n_terms, n_terms),
        bool(is_separable),
    )
