"""How far a series' own earlier forecasts missed its level, by distance ahead.

The series is fitted again as it was known 91, 182, 273 and 364 days before its
end, and each fit is held against the days it had not seen.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

from pnlcast.config import ForecastSpec
from pnlcast.operators.model_fit import FitResult, fit_series

#: Earlier forecasts, the days between them, the history each needs and the observed days that make an error.
BACK_STEPS, STEP_DAYS, LEAST_HISTORY, LEAST_OBSERVED = 4, 91, 365, 20


def expected(fit: FitResult, day: np.ndarray, holidays: list[list[str] | None]) -> np.ndarray:
    """Point forecast of a fitted series on whole days."""
    t = (day - fit.first_day) / (fit.last_day - fit.first_day)
    scaled = fit.k * t + fit.m + np.maximum(t[:, None] - np.array(fit.changepoints), 0.0) @ np.array(fit.deltas)
    table = np.array(fit.season_values)
    for length, offset in zip(fit.season_lengths, fit.season_offsets, strict=True):
        scaled = scaled + table[offset + day % length]
    effects = dict(zip(fit.holiday_names, fit.holiday_effects, strict=True))
    return fit.y_scale * (scaled + np.array([sum(effects.get(name, 0.0) for name in names or []) for names in holidays]))


def student_t(width: float, freedom: int) -> float:
    """Half-width of the central ``width`` of a t distribution, by its expansion around the normal one."""
    z = NormalDist().inv_cdf(0.5 + width / 2)
    return z + (z**3 + z) / (4 * freedom) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * freedom**2)


def level_errors(day: np.ndarray, y: np.ndarray, holidays: list[list[str] | None], spec: ForecastSpec, fit: FitResult) -> list[float] | None:
    """Half-widths that level errors add to the band of ``fit``, one per STEP_DAYS ahead, as shares of its scale.

    A level error is the median error of STEP_DAYS days. Errors of equal distance
    are averaged as squares, and what a distance shows holds for longer ones too. So few
    errors are known that the band takes the quantile of a t distribution. None when
    the history is too short for an earlier forecast.
    """
    squares: list[list[float]] = [[] for _ in range(BACK_STEPS)]
    for back in range(1, BACK_STEPS + 1):
        known = day.max() - back * STEP_DAYS
        seen = day <= known
        if known - day.min() < LEAST_HISTORY or seen.sum() < LEAST_OBSERVED:
            break
        earlier = fit_series(day[seen], y[seen], [names for names, s in zip(holidays, seen, strict=True) if s], spec)
        for step in range(back):
            window = np.flatnonzero((day > known + step * STEP_DAYS) & (day <= known + (step + 1) * STEP_DAYS))
            if len(window) >= LEAST_OBSERVED:
                off = np.median(y[window] - expected(earlier, day[window], [holidays[at] for at in window]))
                squares[step].append(float(off) ** 2)
    if not squares[0]:
        return None
    means = [np.mean(found) if found else 0.0 for found in squares]
    return [student_t(spec.interval_width, BACK_STEPS) * math.sqrt(top) / fit.y_scale for top in np.maximum.accumulate(means)]
