"""Maximum a posteriori fit of one additive series model, in NumPy.

The model, in scaled units (``y / y_scale``, time ``t`` in [0, 1] over the
history)::

    y(t) = k*t + m + sum_j delta_j * max(t - c_j, 0)    trend
         + sum over seasonalities of Fourier terms       season
         + sum_i kappa_i * [day is holiday i]            holidays
         + e,   e ~ Normal(0, sigma)

with priors ``k, m ~ Normal(0, 5)``, ``delta ~ Laplace(0, tau)``, Fourier and
holiday coefficients ``~ Normal(0, their prior scale)`` and ``sigma ~ HalfNormal(0.5)``.

The fit alternates two exact steps until the posterior stops improving:

* given ``sigma``, the Gaussian-prior block is eliminated in closed form and
  the remaining lasso over the changepoint deltas (at most a few dozen
  variables) is solved by coordinate descent;
* given the coefficients, ``sigma`` has the closed form
  ``sigma^2 = (sqrt(n^2 + 16 RSS) - n) / 8``.

All work uses Gram matrices, so each iteration costs a small dense solve
independent of the series length.

On whole days, a seasonality with an integer period ``P`` and order ``N``
has at most ``P`` distinct Fourier columns: harmonics ``n`` and ``n'`` with
``n' = +-n (mod P)`` coincide. Such columns are folded into one per distinct
harmonic with the summed prior variance, which gives exactly the same
posterior for the seasonal function with far fewer columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from pnlcast.config import ForecastSpec, Seasonality

MIN_OBS = 2
# Smallest noise level, in units of the largest absolute value. A series the
# model can reproduce exactly would otherwise drive the noise level to zero.
MIN_SIGMA = 1e-3
# Smallest share of a day's residual left after the day itself shaped the fit.
MIN_FREEDOM = 1e-3
# Largest violation of the lasso's optimality conditions that counts as solved.
LASSO_GAP = 1e-6


def _spd_solve(K: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve ``K x = rhs`` for symmetric positive definite ``K``."""
    jitter = 0.0
    scale = float(np.trace(K)) / max(len(K), 1) or 1.0
    for _ in range(6):
        try:
            L = np.linalg.cholesky(K + jitter * np.eye(len(K)))
            return np.linalg.solve(L.T, np.linalg.solve(L, rhs))
        except np.linalg.LinAlgError:
            jitter = scale * (1e-12 if jitter == 0.0 else jitter / scale * 100)
    return np.linalg.lstsq(K, rhs, rcond=None)[0]


def inverse_root(K: np.ndarray) -> np.ndarray:
    """``R`` with ``R @ R.T`` the inverse of the symmetric positive definite ``K``."""
    values, vectors = np.linalg.eigh(K)
    return vectors / np.sqrt(np.maximum(values, 1e-14 * values[-1]))


def table_length(period: float, limit: int = 20_000) -> int:
    """Smallest whole number of days after which the seasonality repeats."""
    for length in range(1, limit + 1):
        cycles = length / period
        if abs(cycles - round(cycles)) < 1e-9:
            return length
    raise ValueError(f"period {period} does not repeat within {limit} days")


@dataclass
class SeasonBasis:
    """Fourier columns of one seasonality on whole days."""

    name: str
    period: float
    # (harmonic, kind) per column: kind 0 = sin, 1 = cos.
    terms: list[tuple[int, int]]
    prior_sd: np.ndarray

    def design(self, day: np.ndarray) -> np.ndarray:
        cols = []
        for h, kind in self.terms:
            arg = 2.0 * math.pi * h * day / self.period
            cols.append(np.sin(arg) if kind == 0 else np.cos(arg))
        if not cols:
            return np.zeros((len(day), 0))
        return np.column_stack(cols)


def season_basis(s: Seasonality) -> SeasonBasis:
    """Fourier basis of a seasonality, folding harmonics that alias on whole days."""
    p = s.period
    integer_period = abs(p - round(p)) < 1e-12
    if not integer_period or 2 * s.order < p:
        terms = [(n, kind) for n in range(1, s.order + 1) for kind in (0, 1)]
        return SeasonBasis(s.name, p, terms, np.array([s.harmonic_scale(n) for n, _ in terms]))
    period = int(round(p))
    sin_var: dict[int, float] = {}
    cos_var: dict[int, float] = {}
    for n in range(1, s.order + 1):
        r = n % period
        h = min(r, period - r)
        cos_var[h] = cos_var.get(h, 0.0) + s.harmonic_scale(n) ** 2
        # sin vanishes at h = 0 and at h = P/2 on whole days.
        if h != 0 and 2 * h != period:
            sin_var[h] = sin_var.get(h, 0.0) + s.harmonic_scale(n) ** 2
    terms, sds = [], []
    for h in sorted(set(sin_var) | set(cos_var)):
        if h in sin_var:
            terms.append((h, 0))
            sds.append(math.sqrt(sin_var[h]))
        if h in cos_var:
            terms.append((h, 1))
            sds.append(math.sqrt(cos_var[h]))
    return SeasonBasis(s.name, float(period), terms, np.array(sds))


def changepoint_positions(n: int, spec: ForecastSpec) -> np.ndarray:
    """Zero-based row positions of the changepoints: evenly over the first part of the history."""
    h = int(math.floor(spec.changepoint_range * n))
    s = max(0, min(spec.n_changepoints, h - 1))
    if s == 0:
        return np.zeros(0, dtype=int)
    return np.round(np.arange(1, s + 1) * (h - 1) / s).astype(int)


def soft(x: float, lam: float) -> float:
    if x > lam:
        return x - lam
    if x < -lam:
        return x + lam
    return 0.0


def lasso_cd(G: np.ndarray, g: np.ndarray, lam: float, x0: np.ndarray, tol: float, max_sweeps: int = 5000) -> np.ndarray:
    """Minimise ``x'Gx/2 - g'x + lam*|x|_1`` by coordinate descent."""
    x = x0.copy()
    p = len(g)
    if p == 0:
        return x
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            gjj = G[j, j]
            if gjj <= 0:
                continue
            r = g[j] - G[j] @ x + gjj * x[j]
            new = soft(r, lam) / gjj
            biggest = max(biggest, abs(new - x[j]))
            x[j] = new
        if biggest < tol:
            break
    return x


def lasso_active_set(
    G: np.ndarray, g: np.ndarray, lam: float, x0: np.ndarray, tol: float = 1e-10, max_steps: int = 1000
) -> np.ndarray:
    """Minimise ``x'Gx/2 - g'x + lam*|x|_1`` exactly by feature-sign search.

    The active set and the signs of its coefficients are updated until the
    optimality conditions hold: each step solves the small linear system of
    the active set and line-searches through the points where a coefficient
    changes sign, so the objective falls strictly and the search ends after
    finitely many steps. Falls back to coordinate descent if it does not.
    """
    p = len(g)
    if p == 0:
        return x0.copy()
    x = x0.copy()

    def objective(z: np.ndarray) -> float:
        return 0.5 * float(z @ G @ z) - float(g @ z) + lam * float(np.sum(np.abs(z)))

    scale = tol * (1.0 + lam + float(np.max(np.abs(g))))
    for _ in range(max_steps):
        grad = G @ x - g
        theta = np.sign(x)
        active = x != 0
        if np.all(np.abs(grad[active] + lam * theta[active]) <= scale):
            violation = np.where(active, -np.inf, np.abs(grad) - lam)
            i = int(np.argmax(violation))
            if violation[i] <= scale:
                return x
            theta[i] = -np.sign(grad[i])
            active[i] = True
        idx = np.flatnonzero(active)
        old = x[idx]
        new = np.linalg.lstsq(G[np.ix_(idx, idx)], g[idx] - lam * theta[idx], rcond=None)[0]
        step = new - old
        candidates = [new]
        with np.errstate(divide="ignore", invalid="ignore"):
            cross = -old / step
        for t in np.unique(cross[(old != 0) & (cross > 0) & (cross < 1)]):
            c = old + t * step
            c[np.abs(c) <= 1e-14 * (1 + np.abs(old))] = 0.0
            c[np.isclose(cross, t) & (old != 0)] = 0.0
            candidates.append(c)
        best, best_val = x[idx], objective(x)
        for c in candidates:
            trial = x.copy()
            trial[idx] = c
            val = objective(trial)
            if val < best_val - 1e-15 * max(1.0, abs(best_val)):
                best, best_val = c, val
        if best is x[idx] or np.array_equal(best, x[idx]):
            break
        x[idx] = best
    return lasso_cd(G, g, lam, x, tol=tol)


def lasso_gap(G: np.ndarray, g: np.ndarray, lam: float, x: np.ndarray) -> float:
    """Largest violation of the optimality conditions of the lasso at ``x``, relative to its scale."""
    if len(g) == 0:
        return 0.0
    grad = G @ x - g
    gap = np.where(x != 0, np.abs(grad + lam * np.sign(x)), np.maximum(np.abs(grad) - lam, 0.0))
    return float(np.max(gap)) / (1.0 + lam + float(np.max(np.abs(g))))


@dataclass
class FitResult:
    status: str
    n_obs: int
    first_day: int | None = None
    last_day: int | None = None
    y_scale: float | None = None
    k: float | None = None
    m: float | None = None
    sigma: float | None = None
    changepoints: list | None = None
    deltas: list | None = None
    delta_scale: float | None = None
    season_lengths: list | None = None
    season_offsets: list | None = None
    season_values: list | None = None
    holiday_names: list | None = None
    holiday_effects: list | None = None
    band_lower: float | None = None
    band_upper: float | None = None
    ahead_lower: float | None = None
    ahead_upper: float | None = None
    ahead_variance: list | None = None
    converged: bool | None = None
    iterations: int = 0


def fit_series(
    day: np.ndarray,
    y: np.ndarray,
    holidays: list[list[str] | None],
    spec: ForecastSpec,
) -> FitResult:
    """Fit one series. ``day`` is days since 1970-01-01 (any order); ``holidays``
    lists the holiday names of each day."""
    keep = ~np.isnan(y)
    day, y = day[keep], y[keep]
    holidays = [h for h, k in zip(holidays, keep) if k]
    order = np.argsort(day, kind="stable")
    day, y = day[order].astype(float), y[order].astype(float)
    holidays = [holidays[i] for i in order]
    n = len(day)
    if n < MIN_OBS or day[-1] == day[0]:
        return FitResult(status="failed", n_obs=n)

    first, last = day[0], day[-1]
    t = (day - first) / (last - first)
    y_scale = float(np.max(np.abs(y)))
    if y_scale == 0:
        y_scale = 1.0
    ys = y / y_scale

    cp_pos = changepoint_positions(n, spec)
    cps = t[cp_pos]
    B = np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((n, 0))

    bases = [season_basis(s) for s in spec.seasonalities]
    names = sorted({h for hs in holidays if hs is not None for h in hs})
    H = np.zeros((n, len(names)))
    index = {h: i for i, h in enumerate(names)}
    for r, hs in enumerate(holidays):
        for h in hs or []:
            H[r, index[h]] = 1.0
    A = np.column_stack([t, np.ones(n)] + [b.design(day) for b in bases] + [H])
    prior_sd = np.concatenate(
        [[spec.trend_prior_scale] * 2]
        + [b.prior_sd for b in bases]
        + [np.full(len(names), spec.holiday_prior_scale)]
    )
    P = np.diag(1.0 / prior_sd**2)

    AtA, AtB, BtB = A.T @ A, A.T @ B, B.T @ B
    Aty, Bty, yty = A.T @ ys, B.T @ ys, float(ys @ ys)
    lam = 1.0 / spec.changepoint_prior_scale

    sigma2 = spec.sigma_prior_scale**2
    floor2 = MIN_SIGMA**2
    delta = np.zeros(B.shape[1])
    u = np.zeros(A.shape[1])
    prev_obj = math.inf
    it = 0
    converged = False
    for it in range(1, spec.max_iter + 1):
        # Everything is multiplied through by sigma^2, which keeps the
        # Gaussian block well conditioned when the noise level is small.
        K = AtA + sigma2 * P
        sol = _spd_solve(K, np.column_stack([AtB, Aty]))
        KAB, KAy = sol[:, :-1], sol[:, -1]
        G = BtB - AtB.T @ KAB
        g = Bty - AtB.T @ KAy
        G = (G + G.T) / 2
        lam_now = lam * sigma2
        delta = lasso_active_set(G, g, lam_now, delta)
        u = KAy - KAB @ delta
        rss = yty - 2 * (u @ Aty + delta @ Bty) + u @ AtA @ u + 2 * u @ AtB @ delta + delta @ BtB @ delta
        rss = max(rss, 0.0)
        sigma2 = max((math.sqrt(n * n + 16.0 * rss) - n) / 8.0, floor2)
        sigma = math.sqrt(sigma2)
        obj = (
            n * math.log(sigma) + rss / (2 * sigma2) + 0.5 * float(u @ P @ u)
            + lam * float(np.sum(np.abs(delta))) + sigma2 / (2 * spec.sigma_prior_scale**2)
        )
        if abs(prev_obj - obj) <= spec.tol * max(1.0, abs(obj)):
            converged = lasso_gap(G, g, lam_now, delta) <= LASSO_GAP
            break
        prev_obj = obj

    k, m = float(u[0]), float(u[1])
    # Seasonal lookup tables: the seasonal function on one full repeat.
    lengths, offsets, values = [], [], []
    col = 2
    for b in bases:
        width = len(b.terms)
        beta = u[col : col + width]
        col += width
        length = table_length(b.period)
        r = np.arange(length, dtype=float)
        values.extend((b.design(r) @ beta).tolist() if width else [0.0] * length)
        offsets.append(sum(lengths))
        lengths.append(length)
    kappa = u[col : col + len(names)]
    delta_scale = float(np.mean(np.abs(delta))) if len(delta) else 0.0
    resid = ys - A @ u - B @ delta
    band_lower, band_upper = noise_band(resid, spec.interval_width)
    # Coefficients in play: the Gaussian block and the changepoints in use.
    used = delta != 0
    X = np.column_stack([A, B[:, used]])
    K = X.T @ X + sigma2 * np.diag(np.concatenate([1.0 / prior_sd**2, np.zeros(int(used.sum()))]))
    root = inverse_root(K)
    leverage = np.sum((X @ root) ** 2, axis=1)
    left_out = resid / np.maximum(1.0 - leverage, MIN_FREEDOM)
    ahead_lower, ahead_upper = noise_band(left_out, spec.interval_width)
    # Variance that uncertain coefficients give each day after the history.
    future = last + np.arange(1, spec.horizon_days + 1)
    tf = (future - first) / (last - first)
    Xf = np.column_stack(
        [tf, np.ones(len(tf))] + [b.design(future) for b in bases]
        + [np.zeros((len(tf), len(names))), np.maximum(tf[:, None] - cps[None, used], 0.0)]
    )
    # The noise level is that of ordinary days: rare huge values would inflate sigma.
    ordinary = (ahead_upper - ahead_lower) / (2 * NormalDist().inv_cdf(0.5 + spec.interval_width / 2))
    ahead_variance = ordinary**2 * np.sum((Xf @ root) ** 2, axis=1)
    return FitResult(
        status="ok",
        n_obs=n,
        first_day=int(first),
        last_day=int(last),
        y_scale=y_scale,
        k=k,
        m=m,
        sigma=math.sqrt(sigma2),
        changepoints=cps.tolist(),
        deltas=delta.tolist(),
        delta_scale=delta_scale,
        season_lengths=lengths,
        season_offsets=offsets,
        season_values=values,
        holiday_names=names,
        holiday_effects=kappa.tolist(),
        band_lower=band_lower,
        band_upper=band_upper,
        ahead_lower=ahead_lower,
        ahead_upper=ahead_upper,
        ahead_variance=ahead_variance.tolist(),
        converged=converged,
        iterations=it,
    )


def noise_band(resid: np.ndarray, width: float) -> tuple[float, float]:
    """Offsets (lower <= 0 <= upper) of the central ``width`` interval of the noise.

    Sales residuals are heavy-tailed: a few refunds or huge orders inflate the
    Gaussian noise level, so a normal band is too wide for ordinary days. The
    band therefore uses the empirical quantiles of the residuals.
    """
    lo, hi = np.quantile(resid, [(1 - width) / 2, (1 + width) / 2])
    return float(min(lo, 0.0)), float(max(hi, 0.0))
