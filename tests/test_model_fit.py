"""The per-series fit on planted series: it must recover what was put in."""

import dataclasses
import datetime as dt
import math

import numpy as np
import pytest

from model_prediction import predict_scaled
from pnlcast.config import DECLARED, STANDARD, Seasonality
from pnlcast.operators import model_fit as mf

START = (dt.date(2021, 1, 1) - dt.date(1970, 1, 1)).days
N = 1096
I = np.arange(N, dtype=float)
DAYS = START + I
NO_HOLIDAYS = [None] * N
LNY = [dt.date(2021, 2, 12), dt.date(2022, 2, 1), dt.date(2023, 1, 22), dt.date(2024, 2, 10)]
LNY_DAYS = {(d - dt.date(1970, 1, 1)).days for d in LNY}


def predict(fit, days, holidays=None):
    return predict_scaled(fit, days, holidays or [None] * len(days))


def seasons():
    return 1000 + 2 * I + 50 * np.sin(2 * np.pi * I / 7) + 200 * np.cos(2 * np.pi * I / 365)


def test_line_is_continued():
    fit = mf.fit_series(DAYS, 1000 + 2 * I, NO_HOLIDAYS, DECLARED)
    assert fit.status == "ok"
    future = START + np.arange(N, N + 365, dtype=float)
    expected = 1000 + 2 * (future - START)
    assert np.max(np.abs(predict(fit, future) - expected) / expected) < 0.01
    assert fit.sigma * fit.y_scale < 0.01 * np.max(expected)


def test_kink_slope():
    y = 1000 + 2 * I + 3 * np.maximum(I - 500, 0)
    fit = mf.fit_series(DAYS, y, NO_HOLIDAYS, STANDARD)
    tail = START + np.arange(N, N + 30, dtype=float)
    p = predict(fit, tail)
    assert abs((p[-1] - p[0]) / 29 - 5) < 0.25


def test_seasons_recovered():
    y = seasons()
    fit = mf.fit_series(DAYS, y, NO_HOLIDAYS, DECLARED)
    resid = predict(fit, DAYS) - y
    assert np.sqrt(np.mean(resid**2)) < 5


def test_holiday_effect_recovered():
    y = seasons()
    hol = [["lunar_new_year"] if d in LNY_DAYS else None for d in DAYS]
    y = y - 400 * np.array([1.0 if h else 0.0 for h in hol])
    fit = mf.fit_series(DAYS, y, hol, STANDARD)
    effect = dict(zip(fit.holiday_names, fit.holiday_effects))["lunar_new_year"] * fit.y_scale
    assert abs(effect + 400) < 60


def test_noise_band_covers_about_eighty_percent():
    rng = np.random.default_rng(5)
    y = seasons() + rng.normal(0, 20, N)
    fit = mf.fit_series(DAYS, y, NO_HOLIDAYS, STANDARD)
    resid = y - predict(fit, DAYS)
    inside = (fit.band_lower * fit.y_scale <= resid) & (resid <= fit.band_upper * fit.y_scale)
    assert 0.78 < inside.mean() < 0.83
    # The normal band of the same fit is close for Gaussian noise.
    assert abs(fit.band_upper - 1.2816 * fit.sigma) < 0.25 * 1.2816 * fit.sigma


def test_gaps_are_fine():
    keep = (I % 10) != 0
    fit = mf.fit_series(DAYS[keep], seasons()[keep], [None] * int(keep.sum()), STANDARD)
    assert fit.status == "ok" and fit.n_obs == int(keep.sum())


@pytest.mark.parametrize("y,status", [(np.full(N, 7.0), "ok"), (np.zeros(N), "ok"), (np.array([3.0]), "failed"), (np.full(50, np.nan), "failed")])
def test_degenerate(y, status):
    # Constants span whole years, where Fourier terms average to zero and the
    # level belongs to the trend; on a few weeks the declared yearly terms
    # (prior scale 50 against 5 for the offset) would take it instead.
    days = START + np.arange(len(y), dtype=float)
    fit = mf.fit_series(days, y, [None] * len(y), DECLARED)
    assert fit.status == status
    if status == "ok":
        p = predict(fit, START + np.arange(len(y), len(y) + 30, dtype=float))
        assert np.allclose(p, y[0], atol=1e-2 * max(1.0, abs(y[0])))


def test_weekly_folding_counts():
    basis = mf.season_basis(Seasonality("weekly", 7.0, 100, 50.0))
    sds = {term: sd for term, sd in zip(basis.terms, basis.prior_sd)}
    assert sds[(1, 0)] == pytest.approx(50 * math.sqrt(29))
    assert sds[(2, 1)] == pytest.approx(50 * math.sqrt(29))
    assert sds[(3, 0)] == pytest.approx(50 * math.sqrt(28))
    assert sds[(0, 1)] == pytest.approx(50 * math.sqrt(14))
    assert len(basis.terms) == 7


def test_folding_gives_the_unfolded_posterior():
    # With a fixed noise level the posterior mean of a Gaussian linear model
    # depends only on the prior covariance of the fitted function, so the
    # folded and the full 200-column weekly bases predict the same.
    rng = np.random.default_rng(1)
    day = np.arange(200, dtype=float)
    y = np.sin(2 * np.pi * day / 7) + rng.normal(0, 0.3, 200)
    full = np.column_stack([f(2 * np.pi * n * day / 7) for n in range(1, 101) for f in (np.sin, np.cos)])
    folded = mf.season_basis(Seasonality("weekly", 7.0, 100, 2.0))
    fb = folded.design(day)

    def post_mean(X, sd, s2=0.09):
        K = X.T @ X / s2 + np.diag(1 / sd**2)
        return X @ np.linalg.solve(K, X.T @ y / s2)

    assert np.allclose(post_mean(full, np.full(200, 2.0)), post_mean(fb, folded.prior_sd), atol=1e-6)


def test_lasso_optimality():
    rng = np.random.default_rng(3)
    A = rng.normal(size=(40, 6))
    G = A.T @ A
    g = rng.normal(size=6) * 5
    lam = 2.0
    x = mf.lasso_cd(G, g, lam, np.zeros(6), tol=1e-12)
    grad = G @ x - g
    for j in range(6):
        if x[j] != 0:
            assert grad[j] == pytest.approx(-lam * np.sign(x[j]), abs=1e-6)
        else:
            assert abs(grad[j]) <= lam + 1e-6


def test_changepoint_positions():
    assert list(mf.changepoint_positions(10, DECLARED)) == list(np.round(np.arange(1, 8) * 7 / 7).astype(int))
    assert len(mf.changepoint_positions(2, DECLARED)) == 0
    assert len(mf.changepoint_positions(1000, DECLARED)) == 25


@pytest.mark.parametrize("seed", range(6))
def test_active_set_lasso_is_optimal(seed):
    rng = np.random.default_rng(seed)
    t = np.sort(rng.uniform(0, 1, 60))
    # Hinge columns like the trend's: strongly correlated.
    B = np.maximum(t[:, None] - np.linspace(0.03, 0.8, 25)[None, :], 0)
    G = B.T @ B + 1e-9 * np.eye(25)
    g = B.T @ (np.sin(6 * t) + rng.normal(0, 0.1, 60))
    lam = 10 ** rng.uniform(-4, -1)
    x = mf.lasso_active_set(G, g, lam, np.zeros(25))
    grad = G @ x - g
    on = x != 0
    assert np.allclose(grad[on], -lam * np.sign(x[on]), atol=1e-7)
    assert np.all(np.abs(grad[~on]) <= lam + 1e-7)
    obj = lambda z: 0.5 * z @ G @ z - g @ z + lam * np.abs(z).sum()
    assert obj(x) <= obj(mf.lasso_cd(G, g, lam, np.zeros(25), tol=1e-12, max_sweeps=200)) + 1e-9


@pytest.mark.parametrize("preset", [DECLARED, STANDARD])
def test_lookup_tables_equal_direct_fourier_sum(preset):
    rng = np.random.default_rng(9)
    y = seasons() + rng.normal(0, 5, N)
    fit = mf.fit_series(DAYS, y, NO_HOLIDAYS, preset)
    bases = [mf.season_basis(s) for s in preset.seasonalities]
    # Rebuild the seasonal coefficients from the tables' own fit by least squares
    # on one full repeat, then compare table lookups with direct evaluation on
    # days far outside the history.
    vals = np.array(fit.season_values)
    probe = np.arange(30000, 31000, 37, dtype=float)
    for b, length, offset in zip(bases, fit.season_lengths, fit.season_offsets):
        assert length == mf.table_length(b.period)
        r = np.arange(length, dtype=float)
        beta = np.linalg.lstsq(b.design(r), vals[offset:offset + length], rcond=None)[0]
        direct = b.design(probe) @ beta
        looked_up = vals[offset + np.mod(probe.astype(int), length)]
        assert np.allclose(direct, looked_up, atol=1e-8 * max(1.0, np.abs(direct).max()))


def test_later_days_get_an_eighty_percent_band():
    rng = np.random.default_rng(21)
    y = seasons() + rng.standard_t(3, N) * 20
    cut = N - 90
    fit = mf.fit_series(DAYS[:cut], y[:cut], NO_HOLIDAYS[:cut], STANDARD)
    spread = 1.2816 * np.sqrt(np.array(fit.ahead_variance[:90]))
    resid = (y[cut:] - predict(fit, DAYS[cut:])) / fit.y_scale
    inside = (-np.hypot(fit.ahead_lower, spread) <= resid) & (resid <= np.hypot(fit.ahead_upper, spread))
    assert 0.7 <= inside.mean() <= 0.9


def test_sparse_history_keeps_forecasts_in_range():
    rng = np.random.default_rng(22)
    day = np.sort(rng.choice(900, 25, replace=False)) + 19400
    y = rng.lognormal(10, 1, 25)
    fit = mf.fit_series(day, y, [None] * 25, STANDARD)
    ahead = predict(fit, day[-1] + np.arange(1, 366))
    assert np.abs(ahead).max() < 10 * y.max()


def test_stopping_at_the_iteration_limit_is_reported():
    y = seasons() + np.random.default_rng(23).normal(0, 20, N)
    assert mf.fit_series(DAYS, y, NO_HOLIDAYS, STANDARD).converged
    assert not mf.fit_series(DAYS, y, NO_HOLIDAYS, dataclasses.replace(STANDARD, max_iter=1)).converged
