"""Champion ratings that adjust win rates for opponent strength."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics.champions import read_head_to_head
from matchlake.session import register_pickle_by_value

_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 500


def fit_bradley_terry(records: DataFrame) -> DataFrame:
    """Return `games`, `wins` and Bradley-Terry `strength` per lane and champion.

    A champion of strength s beats one of strength t with probability s / (s + t). A prior of one
    win and one loss against strength 1 keeps every rating finite. Spark aggregates games into
    `head_to_head` records, at most one per champion pair regardless of game count, and each
    lane is then fitted in a single task.
    """
    register_pickle_by_value(__name__)
    schema = (
        "lane string, champion_id bigint, games bigint, wins bigint, strength double"
    )
    return records.groupBy("lane").applyInPandas(_fit_lane_strengths, schema)


def champion_lane_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each champion's strength per lane from its lane matchup results."""
    return fit_bradley_terry(read_head_to_head(spark, folder))


def _fit_lane_strengths(records: pd.DataFrame) -> pd.DataFrame:
    totals = records.groupby(["lane", "champion_id"], as_index=False)[
        ["games", "wins"]
    ].sum()
    log_strength = _maximize_likelihood(
        own=np.searchsorted(totals["champion_id"], records["champion_id"]),
        other=np.searchsorted(totals["champion_id"], records["opponent_id"]),
        games=records["games"].to_numpy(),
        wins=totals["wins"].to_numpy(),
    )
    return totals.assign(strength=np.exp(log_strength))


def _maximize_likelihood(
    own: np.ndarray, other: np.ndarray, games: np.ndarray, wins: np.ndarray
) -> np.ndarray:
    """Fit the log strengths with a damped Newton method.

    The standard fixed-point update converges very slowly when observed games dominate the prior.
    """
    log_strength = np.zeros(len(wins))

    def sum_by_champion(values: np.ndarray) -> np.ndarray:
        return np.bincount(own, values, len(wins))

    for _ in range(_MAX_NEWTON_STEPS):
        win_prob = 1 / (1 + np.exp(log_strength[other] - log_strength[own]))
        baseline_win_prob = 1 / (1 + np.exp(-log_strength))
        gradient = wins + 1 - 2 * baseline_win_prob - sum_by_champion(games * win_prob)
        variance = games * win_prob * (1 - win_prob)
        diagonal = sum_by_champion(variance) + 2 * baseline_win_prob * (
            1 - baseline_win_prob
        )
        step = _conjugate_gradient(
            lambda v: diagonal * v - sum_by_champion(variance * v[other]),
            diagonal,
            gradient,
        )
        max_step = np.abs(step).max()
        log_strength += step / max(1.0, 2 * max_step)
        if max_step < _TOLERANCE:
            return log_strength
    raise ArithmeticError("the strengths did not converge")


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system without forming its matrix, preconditioned by `diagonal`."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(2 * len(rhs)):
        if error <= initial_error * 1e-24:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
