"""Fit document sampling rates that meet each source's target, using entropy balancing.

Based on Hainmueller, "Entropy balancing for causal effects" (Political Analysis, 2012). The rates
minimise the token-level relative entropy to the corpus, subject to meeting each source's target
and preserving the corpus's mean and variance of log document length. Without the length
constraint, upweighting a source of short texts would skew the whole mix short. The rates are

    rate = min(cap, exp(source multiplier + dot(tilt, length features)))

where the multipliers and the tilt minimise a convex dual whose value, gradient and Hessian are
sums over the documents. The source block of the Hessian is diagonal, so a Newton step collects
only the tilt's 2 x 2 Schur complement, and each source's multiplier step is computed row-wise.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from creditclose.operators.conform import project
from creditclose.operators.joins import Join, salted_join
from creditclose.sources.staging import materialize

MAX_NEWTON_STEPS = 50
# Newton's method stops when every source is within this relative error of its target.
TOLERANCE = 1e-5
# Rounding error of the dual objective. A tiny source's step changes the dual by less than this.
DUAL_TOLERANCE = 1e-12
# Initial multiplier for a source whose target requires the maximum rate; far above the cap.
SATURATION_LIMIT = 50.0


@dataclass(frozen=True)
class RateParams:
    """Rate parameters shared by all sources. ``centre`` and ``spread`` standardise log length."""

    tilt: np.ndarray
    centre: float
    spread: float
    cap: int

    def features(self) -> list[Column]:
        """Return the two length features, each with a word-weighted mean of zero over the corpus."""
        z_score = (log("size") - self.centre) / self.spread
        return [z_score, (z_score * z_score - 1) / 4]

    def exponent(self, multiplier: Column) -> Column:
        tilt_term = sum(
            x * float(coef) for x, coef in zip(self.features(), self.tilt, strict=True)
        )
        return multiplier + tilt_term

    def column(self, multiplier: Column) -> Column:
        """Return the capped sampling rate for the row's ``size`` and the given source multiplier."""
        return least(exp(self.exponent(multiplier)), lit(float(self.cap)))


def fit_sampling_rates(
    histogram_df: DataFrame, sources_df: DataFrame, max_rate: int, l2_penalty: float
) -> tuple[DataFrame, RateParams]:
    """Minimise the dual with Newton's method, halving any step that increases the objective.

    Args:
        histogram_df: Total ``words`` per ``source`` and positive document ``size``.
        sources_df: One row per ``source``, with its ``source_size`` and a positive ``target``.
        max_rate: The maximum sampling rate.
        l2_penalty: The penalty on the squared tilt, per word of the mix.

    Returns:
        Each ``source`` with its ``target`` and ``multiplier``, and the fitted rate parameters.
    """
    words = col("words")
    moments = (
        zeroifnull(F.sum(words * log("size") ** n) / F.sum(words)) for n in (1, 2)
    )
    mean, second_moment = join_sources(histogram_df, sources_df).agg(*moments).first()
    params = RateParams(
        np.zeros(2), mean, math.sqrt(max(second_moment - mean**2, 1e-6)), max_rate
    )

    uniform_rate = col("target") / col("source_size")
    initial_multiplier = when(
        uniform_rate < max_rate * (1 - 1e-12), log(uniform_rate)
    ).otherwise(SATURATION_LIMIT)
    accepted_df = project(
        sources_df, "source", "target", multiplier=initial_multiplier, step=lit(0.0)
    )
    best_objective = math.inf
    tilt_step = np.zeros(2)
    step_size = 1.0
    for _ in range(MAX_NEWTON_STEPS):
        trial_params = replace(params, tilt=params.tilt + step_size * tilt_step)
        multiplier = col("multiplier") + step_size * col("step")
        trial_df = project(accepted_df, "source", "target", multiplier=multiplier)
        dual_terms_df = materialize(
            _aggregate_dual_terms(join_sources(histogram_df, trial_df), trial_params)
        )
        objective, residual, newton_step = _compute_newton_step(
            dual_terms_df, trial_params.tilt, l2_penalty
        )
        if residual < TOLERANCE:
            return dual_terms_df.select(*trial_df.columns), trial_params
        if objective < best_objective + DUAL_TOLERANCE:
            accepted_df = dual_terms_df.withColumn(
                "step", _multiplier_step(newton_step)
            )
            params = trial_params
            best_objective = objective
            tilt_step = newton_step
            step_size = 1.0
        else:
            step_size /= 2
    return accepted_df.select("source", "target", "multiplier"), params


def join_sources(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``sources_df``, which must have one row per ``source``."""
    return salted_join(df, Join(sources_df, ["source"], "inner", unique=True))


def _sum_terms(terms: Iterable[Column]) -> Column:
    return array(*(zeroifnull(F.sum(term)) for term in terms))


def _aggregate_dual_terms(histogram_df: DataFrame, params: RateParams) -> DataFrame:
    """Aggregate each source's ``dual`` term and its derivatives w.r.t. the multiplier and tilt."""
    multiplier = col("multiplier")
    target = col("target")
    weighted_df = histogram_df.withColumns(
        {
            "excess": params.exponent(multiplier) - math.log(params.cap),
            "taken": col("words") * params.column(multiplier),
            "x": array(*params.features()),
        }
    )
    excess = col("excess")
    sampled_words = col("taken")
    x = [col("x")[0], col("x")[1]]
    # The dual is linear above the cap, so add a small curvature to keep the Hessian invertible.
    curvature = sampled_words * when(excess < 0, 1.0).otherwise(1e-9)
    return weighted_df.groupBy("source", "target", "multiplier").agg(
        (
            F.sum(sampled_words * (1 + greatest(excess, lit(0.0))))
            - multiplier * target
        ).alias("dual"),
        (F.sum(sampled_words) - target).alias("surplus"),
        _sum_terms(sampled_words * x_i for x_i in x).alias("imbalance"),
        F.sum(curvature).alias("curvature"),
        _sum_terms(curvature * x_i for x_i in x).alias("coupling"),
        _sum_terms(curvature * x_i * x_j for x_i in x for x_j in x).alias(
            "tilt_curvature"
        ),
    )


def _compute_newton_step(
    dual_terms_df: DataFrame, tilt: np.ndarray, l2_penalty: float
) -> tuple[float, float, np.ndarray]:
    """Return the dual objective per word of the mix, its max relative gradient and the tilt step."""
    surplus = col("surplus")
    coupling = col("coupling")
    tilt_hessian = col("tilt_curvature")
    means = [coupling[i] / col("curvature") for i in range(2)]
    schur_terms = (
        tilt_hessian[2 * i + j] - means[i] * coupling[j] for i, j in np.ndindex(2, 2)
    )
    totals_df = dual_terms_df.agg(
        _sum_terms([col("target"), col("dual")]),
        zeroifnull(F.max(F.abs(surplus) / col("target"))),
        _sum_terms(col("imbalance")[i] for i in range(2)),
        _sum_terms(surplus * mean for mean in means),
        _sum_terms(schur_terms),
    )
    (
        (total_words, dual),
        max_source_error,
        imbalance,
        gradient_correction,
        schur_complement,
    ) = map(np.array, totals_df.first())

    total_words = total_words or 1.0
    gradient = imbalance / total_words + l2_penalty * tilt
    hessian = schur_complement.reshape(2, 2) / total_words + l2_penalty * np.eye(2)
    step = np.linalg.solve(hessian, gradient_correction / total_words - gradient)
    return (
        dual / total_words + l2_penalty * (tilt @ tilt) / 2,
        max(max_source_error, *np.abs(gradient)),
        step,
    )


def _multiplier_step(tilt_step: np.ndarray) -> Column:
    """Return the multiplier step that removes a source's surplus and compensates for the tilt step.

    The surplus correction is computed in exp(multiplier), where the word count is piecewise linear,
    and is clamped to at most halve it. This prevents large overshoots for sources too small to
    affect the dual objective.
    """
    curvature = col("curvature")
    tilt_term = sum(
        col("coupling")[i] * float(delta) for i, delta in enumerate(tilt_step)
    )
    return (
        log(greatest(1 - col("surplus") / curvature, lit(0.5))) - tilt_term / curvature
    )
