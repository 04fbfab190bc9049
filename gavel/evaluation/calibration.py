"""Calibration metrics and Platt scaling for model scores.

Class weighting trains a model as if half of all bids were final, so its raw scores greatly
overestimate the true probability.
"""

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gavel.evaluation.scores import (
    GROUP_KEYS,
    clipped_score,
    cross_entropy,
    is_positive,
    filter_valid_scores,
)
from gavel.operators.joins import join_broadcast_if_small
from gavel.sources.scratch import cached
from gavel.sources.tables import create_small_df

NUM_BINS = 10

_MAX_PASSES = 100
_STEP_TOLERANCE = 1e-9


def compute_reliability_bins(scores: DataFrame) -> DataFrame:
    """Compute mean score and positive rate in ten bins, plus the expected calibration error."""
    bin_index = sum(
        (F.col("score") > edge / NUM_BINS).cast("int") for edge in range(1, NUM_BINS)
    )
    group_window = Window.partitionBy(*GROUP_KEYS)
    bin_error = F.abs(F.col("mean_score") - F.col("positive_rate"))
    ece = F.sum(bin_error * F.col("bids")).over(group_window) / F.sum("bids").over(
        group_window
    )
    return (
        filter_valid_scores(scores)
        .groupBy(*GROUP_KEYS, bin_index.alias("bin"))
        .agg(
            F.count("*").alias("bids"),
            F.count_if(is_positive()).alias("positives"),
            F.avg("score").alias("mean_score"),
        )
        .withColumn("positive_rate", F.col("positives") / F.col("bids"))
        .withColumn("calibration_error", ece)
    )


def fit_platt_scaling(scores: DataFrame) -> DataFrame:
    """Fit a Platt scaling `slope` and `intercept` on each model's log-odds.

    Minimizes log loss plus an L2 penalty (half the sum of squared coefficients) using Newton's
    method. Each iteration runs one aggregation for all models and collects six values per model.
    """
    spark = scores.sparkSession
    with cached(
        filter_valid_scores(scores).select("model", "label", _log_odds().alias("x"))
    ) as logits:
        models = logits.select("model").distinct().collect()
        solvers = {model: _NewtonSolver() for (model,) in models}
        for _ in range(_MAX_PASSES):
            coefficients = create_small_df(
                spark,
                [(model, *solver.point.tolist()) for model, solver in solvers.items()],
                "model string, slope double, intercept double",
            )
            if all(solver.settled for solver in solvers.values()):
                return coefficients
            for sums in _compute_loss_derivatives(
                join_broadcast_if_small(logits, coefficients, "model")
            ).collect():
                solvers[sums.model].advance(sums)
    raise RuntimeError(f"Calibration did not settle within {_MAX_PASSES} passes.")


def calibrate(scores: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Apply Platt scaling to valid scores, adding the `calibrated` probability and `log_odds`."""
    log_odds = F.col("slope") * _log_odds() + F.col("intercept")
    return join_broadcast_if_small(
        filter_valid_scores(scores), coefficients, "model"
    ).select(
        *scores.columns,
        log_odds.alias("log_odds"),
        _sigmoid(log_odds).alias("calibrated"),
    )


def evaluate_calibration(calibrated: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Return each model's coefficients, pre- and post-calibration loss, and expected positives."""
    losses = calibrated.groupBy("model").agg(
        F.avg(cross_entropy()).alias("loss_before"),
        F.avg(_logistic_loss(F.col("log_odds"))).alias("loss_after"),
        F.sum("calibrated").alias("expected_positives"),
    )
    return coefficients.join(losses, "model", "left")


@dataclass
class _NewtonSolver:
    """Newton solver for one model. Backtracks by halving any step that increases the objective."""

    point: np.ndarray = field(default_factory=lambda: np.zeros(2))
    step: np.ndarray = field(default_factory=lambda: np.full(2, np.inf))
    objective: float = np.inf

    @property
    def settled(self) -> bool:
        return np.abs(self.step).max() < _STEP_TOLERANCE

    def advance(self, sums: Row) -> None:
        objective = sums.loss + self.point @ self.point / 2
        # Near the minimum, differences are only floating-point noise from the summation order.
        if objective > self.objective * (1 + 1e-10):
            self.step = self.step / 2
            self.point = self.point - self.step
            return
        hessian = np.array([[sums.xx, sums.x], [sums.x, sums.one]]) + np.eye(2)
        self.step = -np.linalg.solve(hessian, np.array(sums.gradient) + self.point)
        self.point = self.point + self.step
        self.objective = objective


def _compute_loss_derivatives(df: DataFrame) -> DataFrame:
    x = F.col("x")
    log_odds = F.col("slope") * x + F.col("intercept")
    probability = F.col("probability")
    residual = probability - is_positive().cast("double")
    variance = probability * (1 - probability)
    return (
        df.withColumn("probability", _sigmoid(log_odds))
        .groupBy("model")
        .agg(
            F.sum(_logistic_loss(log_odds)).alias("loss"),
            F.array(F.sum(residual * x), F.sum(residual)).alias("gradient"),
            F.sum(variance * x * x).alias("xx"),
            F.sum(variance * x).alias("x"),
            F.sum(variance).alias("one"),
        )
    )


def _log_odds() -> Column:
    return F.log(clipped_score() / (1 - clipped_score()))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logistic_loss(log_odds: Column) -> Column:
    """Compute numerically stable cross-entropy from log-odds of any magnitude."""
    negative_margin = F.when(is_positive(), -log_odds).otherwise(log_odds)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
