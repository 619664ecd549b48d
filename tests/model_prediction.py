"""Point forecasts of a fitted series in NumPy, to compare Spark's scoring with."""

import numpy as np


def predict_scaled(fit, day, holidays):
    """Point forecast in original units for whole days."""
    t = (day - fit.first_day) / (fit.last_day - fit.first_day)
    trend = fit.k * t + fit.m
    for c, d in zip(fit.changepoints, fit.deltas):
        trend = trend + d * np.maximum(t - c, 0.0)
    season = np.zeros(len(day))
    vals = np.array(fit.season_values)
    for length, offset in zip(fit.season_lengths, fit.season_offsets):
        season += vals[offset + np.mod(day.astype(int), length)]
    eff = dict(zip(fit.holiday_names, fit.holiday_effects))
    hol = np.array([sum(eff.get(h, 0.0) for h in (hs or [])) for hs in holidays])
    return (trend + season + hol) * fit.y_scale
