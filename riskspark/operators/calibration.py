"""Probability calibration for class-weighted scores, which overestimate the probability of fraud.

All models are fitted together from their outcomes (see ``ranking``), without moving all of a model's rows to one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    lead,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    when,
)

from riskspark.batches import map_groups
from riskspark.functions.rates import score_bin, sigmoid
from riskspark.operators import ranking
from riskspark.operators.joins import left_join
from riskspark.operators.ranking import N_FRAUD, N_LEGIT
from riskspark.operators.sliced_order import SLICE, SlicedOrder
from riskspark.schema import MODEL, SCORE
from riskspark.workspace import broadcast_if_small, materialize

MAX_NEWTON_PASSES = 200
# Newton's method converges quadratically, so once a step is this small the next one is negligible.
NEWTON_TOLERANCE = 1e-6
LOSS_ROUNDING = 1e-12
HESSIAN_RIDGE = 1e-12
SLICES_PER_MERGE = 64


def build_reliability_table(outcomes_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return the mean score, observed fraud rate and Brier score per model and score bin."""
    score = col(SCORE)
    n_fraud = col(N_FRAUD)
    n_legit = col(N_LEGIT)
    n_rows = F.sum(n_fraud + n_legit)
    return outcomes_df.groupBy(MODEL, score_bin(n_bins)).agg(
        *ranking.group_size_aggs(),
        (F.sum((n_fraud + n_legit) * score) / n_rows).alias("mean_score"),
        (F.sum(n_fraud) / n_rows).alias("fraud_rate"),
        (F.sum(n_fraud * (1 - score) ** 2 + n_legit * score**2) / n_rows).alias(
            "brier"
        ),
    )


@dataclass(frozen=True)
class SigmoidCalibration:
    """Platt scaling: one ``slope`` and ``intercept`` per model."""

    coefficients: DataFrame

    @classmethod
    def fit(cls, outcomes_df: DataFrame) -> SigmoidCalibration:
        """Minimise the cross-entropy against smoothed labels using Newton's method, with one aggregation per iteration.

        Models with only one class or only one distinct score are skipped.
        """
        points_df = materialize(ranking.aggregate_outcomes(outcomes_df, [MODEL]))
        state_df = broadcast_if_small(_init_newton_state(points_df))
        derivative_aggs = _newton_derivative_aggs()
        step_exprs = _newton_step_exprs()
        not_converged = (
            greatest(F.abs("da"), F.abs("db")) / (1 + F.abs("a") + F.abs("b"))
            > NEWTON_TOLERANCE
        )
        for _ in range(MAX_NEWTON_PASSES):
            joined_df = left_join(points_df, state_df, [MODEL]).filter(
                col("width").isNotNull()
            )
            derivatives_df = joined_df.groupBy(*state_df.columns).agg(*derivative_aggs)
            state_df = broadcast_if_small(
                derivatives_df.withColumns(step_exprs).selectExpr(*state_df.columns)
            )
            if state_df.filter(not_converged).isEmpty():
                slope = (col("a") + col("da")) / col("width")
                intercept = col("b") + col("db") - slope * col("center")
                return cls(
                    state_df.select(
                        MODEL, slope.alias("slope"), intercept.alias("intercept")
                    )
                )
        raise RuntimeError(
            f"the sigmoid fit did not converge in {MAX_NEWTON_PASSES} passes"
        )

    def apply(self, scores_df: DataFrame) -> DataFrame:
        """Add ``calibrated``, ``slope`` and ``intercept`` columns, dropping the rows of unfitted models."""
        calibrated = sigmoid(col("slope") * col(SCORE) + col("intercept"))
        joined_df = left_join(scores_df, self.coefficients, [MODEL]).filter(
            col("slope").isNotNull()
        )
        return joined_df.select(
            *scores_df.columns, calibrated.alias("calibrated"), "slope", "intercept"
        )


def _init_newton_state(points_df: DataFrame) -> DataFrame:
    """Initialize each model's smoothed targets and its line a * x + b, with a = 0 and x = (score - center) / width."""
    n_fraud, n_legit = F.sum(N_FRAUD), F.sum(N_LEGIT)
    stats_df = points_df.groupBy(MODEL).agg(
        ((n_fraud > 0) & (n_legit > 0) & (count("*") > 1)).alias("can_fit"),
        ((n_fraud + 1) / (n_fraud + 2)).alias("fraud_target"),
        (1 / (n_legit + 2)).alias("legit_target"),
        (F.sum((col(N_FRAUD) + col(N_LEGIT)) * col(SCORE)) / (n_fraud + n_legit)).alias(
            "center"
        ),
        (F.max(SCORE) - F.min(SCORE)).alias("width"),
        log((n_fraud + 1) / (n_legit + 1)).alias("b"),
    )
    initial_values = {
        "a": lit(0.0),
        "da": lit(0.0),
        "db": lit(0.0),
        "loss": lit(float("inf")),
    }
    return stats_df.filter("can_fit").drop("can_fit").withColumns(initial_values)


def _newton_derivative_aggs() -> list[Column]:
    """Return aggregate expressions for a model's loss, gradient and Hessian after the proposed step (da, db)."""
    x = (col(SCORE) - col("center")) / col("width")
    z = (col("a") + col("da")) * x + col("b") + col("db")
    p = sigmoid(z)
    n_rows = col(N_FRAUD) + col(N_LEGIT)
    target = col(N_FRAUD) * col("fraud_target") + col(N_LEGIT) * col("legit_target")
    softplus = greatest(z, lit(0.0)) + log1p(exp(-F.abs(z)))
    residual = n_rows * p - target
    curvature = n_rows * p * (1 - p)
    return [
        F.sum(n_rows * softplus - target * z).alias("new_loss"),
        F.sum(residual * x).alias("ga"),
        F.sum(residual).alias("gb"),
        (F.sum(curvature * x * x) * (1 + HESSIAN_RIDGE)).alias("haa"),
        F.sum(curvature * x).alias("hab"),
        (F.sum(curvature) * (1 + HESSIAN_RIDGE)).alias("hbb"),
    ]


def _newton_step_exprs() -> dict[str, Column]:
    """Return the backtracking update: accept (da, db) and propose the next step if the loss fell, else halve it."""
    a = col("a") + col("da")
    b = col("b") + col("db")
    ga, gb, haa, hab, hbb = map(col, ("ga", "gb", "haa", "hab", "hbb"))
    determinant = haa * hbb - hab * hab
    is_accepted = (col("new_loss") <= col("loss") * (1 + LOSS_ROUNDING)) & (
        determinant > 0
    )

    def choose(if_accepted: Column, if_rejected: Column) -> Column:
        return when(is_accepted, if_accepted).otherwise(if_rejected)

    return {
        "a": choose(a, col("a")),
        "b": choose(b, col("b")),
        "da": choose((hab * gb - hbb * ga) / determinant, col("da") / 2),
        "db": choose((hab * ga - haa * gb) / determinant, col("db") / 2),
        "loss": choose(col("new_loss"), col("loss")),
    }


@dataclass(frozen=True)
class IsotonicCalibration:
    """Isotonic regression, stored as blocks: score ranges from ``low`` to ``high`` with a constant fraud rate."""

    blocks: DataFrame

    @classmethod
    def fit(cls, outcomes_df: DataFrame) -> IsotonicCalibration:
        """Run the pool adjacent violators algorithm (PAVA) within each score slice, then merge slices hierarchically.

        The pooling order does not affect the fit. Strictly increasing fractions need growing denominators, so
        n rows pool into at most about n ** (2/3) blocks, and usually far fewer.
        """
        points_df = materialize(ranking.aggregate_outcomes(outcomes_df, [MODEL]))
        sliced_order = SlicedOrder.sampled(points_df, SCORE)
        blocks = sliced_order.with_slice(points_df).selectExpr(
            MODEL,
            SLICE,
            f"{SCORE} AS low",
            f"{SCORE} AS high",
            N_FRAUD,
            f"{N_FRAUD} + {N_LEGIT} AS n_rows",
        )
        n_slices = sliced_order.n_slices
        while True:
            blocks = map_groups(
                blocks, [MODEL, SLICE], _pool_adjacent_violators, blocks.schema
            )
            if n_slices == 1:
                return cls(broadcast_if_small(blocks.drop(SLICE)))
            blocks = blocks.withColumn(
                SLICE, expr(f"int({SLICE} div {SLICES_PER_MERGE})")
            )
            n_slices = -(-n_slices // SLICES_PER_MERGE)

    def apply(self, scores_df: DataFrame) -> DataFrame:
        """Add a ``calibrated`` column, constant within a block and linearly interpolated between blocks.

        Rows of unfitted models are dropped. Scores are sliced at the blocks' lower bounds so that each row's
        block can be found with an equi-join.
        """
        sliced_order = SlicedOrder.finest(self.blocks, "low")
        score = col(SCORE)
        rate = col("rate")
        high = col("high")
        joined_df = left_join(
            scores_df.withColumn(SLICE, sliced_order.slice_of(score)),
            self._segments(sliced_order),
            [MODEL, SLICE],
        )
        rate_delta = (col("next_rate") - rate) * (score - high) / (col("until") - high)
        calibrated = rate + coalesce(when(score > high, rate_delta), lit(0.0))
        matched_df = joined_df.filter((score >= col("since")) & (score < col("until")))
        return matched_df.select(*scores_df.columns, calibrated.alias("calibrated"))

    def _segments(self, sliced_order: SlicedOrder) -> DataFrame:
        """Extend the blocks to cover the full score range, then explode them to one row per overlapping slice."""
        block_window = Window.partitionBy(MODEL).orderBy("low")
        rate = col(N_FRAUD) / col("n_rows")
        segments_df = self.blocks.select(
            MODEL,
            when(row_number().over(block_window) > 1, col("low"))
            .otherwise(float("-inf"))
            .alias("since"),
            "high",
            lead("low", default=float("inf")).over(block_window).alias("until"),
            rate.alias("rate"),
            lead(rate).over(block_window).alias("next_rate"),
        )
        overlapping_slices = sequence(
            sliced_order.slice_of(col("since")), sliced_order.slice_of(col("until"))
        )
        return broadcast_if_small(
            segments_df.withColumn(SLICE, explode(overlapping_slices))
        )


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks until the fraud rate is strictly increasing."""
    blocks = blocks.sort_by("low")
    cum_fraud, cum_rows = (
        np.append(0, np.cumsum(blocks[name].to_numpy())) for name in (N_FRAUD, "n_rows")
    )
    bounds = np.arange(len(blocks) + 1)
    while True:
        rates = np.diff(cum_fraud[bounds]) / np.diff(cum_rows[bounds])
        is_increasing = np.diff(rates) > 0
        if is_increasing.all():
            break
        bounds = bounds[np.concatenate(([True], is_increasing, [True]))]
    first_values = {
        name: blocks[name].take(bounds[:-1]) for name in (MODEL, SLICE, "low")
    }
    totals = {N_FRAUD: np.diff(cum_fraud[bounds]), "n_rows": np.diff(cum_rows[bounds])}
    return pa.table(
        {**first_values, "high": blocks["high"].take(bounds[1:] - 1), **totals}
    )
