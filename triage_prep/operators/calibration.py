"""Fit a logistic calibration curve per group to scores in [0, 1], for all groups in parallel.

The curve ``1 / (1 + exp(-(intercept + slope * score)))`` minimises the group's log loss plus an L2
penalty of half the squared norm of its two coefficients. The penalty keeps the optimum finite and
unique even for a group with a single class.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triage_prep.operators.joins import join_lookup, materialize_with_size
from triage_prep.workspace import checkpoint, store_with_aggregates

# Caps the input size of each group's initial estimate, regardless of group size.
SCORE_BINS = 8192
MAX_ITERATIONS = 50


def fit_calibration_curves(
    df: DataFrame, group_col: str, tolerance: float = 1e-6
) -> DataFrame:
    """Return ``rows``, ``positives``, ``intercept`` and ``slope`` for each group.

    ``df`` needs a ``score``, a boolean ``positive`` and a non-null string column ``group_col``.
    Coefficients are initialised from a fit to each group's binned scores, then refined by Newton
    steps on the exact scores (one aggregation each) until none changes by more than ``tolerance``.
    This typically takes one or two iterations.
    """
    score_counts = checkpoint(
        df.groupBy(group_col, "score").agg(
            F.count("*").alias("rows"), F.count_if("positive").alias("positives")
        )
    )
    curves, curve_bytes = materialize_with_size(
        _estimate_initial_params(score_counts, group_col)
    )
    exceeds_tolerance = F.bool_or(F.col("moved") > tolerance)
    for _ in range(MAX_ITERATIONS):
        params = curves.select(group_col, "intercept", "slope")
        counts_with_params = join_lookup(
            score_counts, params, [group_col], lookup_bytes=curve_bytes
        )
        curves, (has_unconverged,) = store_with_aggregates(
            _newton_step(counts_with_params, group_col), exceeds_tolerance
        )
        if not has_unconverged:
            return curves.drop("moved")
    raise RuntimeError(f"the calibration didn't converge in {MAX_ITERATIONS} passes")


def _estimate_initial_params(score_counts: DataFrame, group_col: str) -> DataFrame:
    bins = score_counts.groupBy(
        group_col, F.floor(F.col("score") * SCORE_BINS).alias("bin")
    ).agg(
        (F.sum(F.col("score") * F.col("rows")) / F.sum("rows")).alias("mean_score"),
        F.sum("rows").alias("rows"),
        F.sum("positives").alias("positives"),
    )
    schema = f"{group_col} string, intercept double, slope double"
    return bins.groupBy(group_col).applyInPandas(_fit_bins, schema)


def _fit_bins(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
    """Fit one group's binned scores using Newton's method with backtracking line search."""
    design = np.column_stack([np.ones(len(bins)), bins["mean_score"]])
    counts = bins["rows"].to_numpy(float)
    positives = bins["positives"].to_numpy(float)

    def compute_loss(params: np.ndarray) -> float:
        logit = design @ params
        log_loss = positives @ np.logaddexp(0, -logit) + (
            counts - positives
        ) @ np.logaddexp(0, logit)
        return log_loss + params @ params / 2

    params, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        probability = np.exp(-np.logaddexp(0, -design @ params))
        gradient = design.T @ (counts * probability - positives) + params
        hessian = (
            design.T * (counts * probability * (1 - probability))
        ) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-9 and compute_loss(params - step) >= compute_loss(
            params
        ):
            step /= 2
        params = params - step
    return pd.DataFrame([(*key, *params)])


def _newton_step(score_counts: DataFrame, group_col: str) -> DataFrame:
    intercept = F.col("intercept")
    slope = F.col("slope")
    score = F.col("score")
    probability = 1 / (1 + F.exp(-(intercept + slope * score)))
    residual = F.col("rows") * probability - F.col("positives")
    weight = F.col("rows") * probability * (1 - probability)

    intercept_grad = F.sum(residual) + intercept
    slope_grad = F.sum(residual * score) + slope
    h00 = F.sum(weight) + 1
    h01 = F.sum(weight * score)
    h11 = F.sum(weight * score * score) + 1
    determinant = h00 * h11 - h01 * h01
    intercept_step = (h11 * intercept_grad - h01 * slope_grad) / determinant
    slope_step = (h00 * slope_grad - h01 * intercept_grad) / determinant

    steps = score_counts.groupBy(group_col, "intercept", "slope").agg(
        F.sum("rows").alias("rows"),
        F.sum("positives").alias("positives"),
        intercept_step.alias("intercept_step"),
        slope_step.alias("slope_step"),
    )
    return steps.select(
        group_col,
        "rows",
        "positives",
        (intercept - F.col("intercept_step")).alias("intercept"),
        (slope - F.col("slope_step")).alias("slope"),
        F.greatest(F.abs("intercept_step"), F.abs("slope_step")).alias("moved"),
    )
