"""Maximum a posteriori solve of one series' model (runs inside a Spark task).

Minimises over the coefficients ``theta`` and the noise scale ``sigma``::

    RSS/(2 sigma^2) + n ln(sigma) + sigma^2/(2 s_sigma^2)
      + (k^2 + m^2)/(2 s_trend^2) + sum(beta^2)/(2 s_season^2) + sum|delta|/s_delta

by alternating two exact steps: for fixed ``sigma`` the coefficients solve an
L1-penalised quadratic problem (feature-sign active-set search, exact up to
round-off), and for fixed coefficients ``sigma^2`` has the closed form
``2 RSS / (n + sqrt(n^2 + 8 RSS / s_sigma^2))``.  Each step lowers the
objective, and the loop stops when it no longer changes.
"""

from __future__ import annotations

import math

import numpy as np

from crashcast.forecast.config import WEEK_DAYS, YEAR_DAYS, ForecastConfig

SIGMA_FLOOR = 1e-9


def half_even_div(num: int, den: int) -> int:
    """``num / den`` rounded to the nearest integer, halves to even."""
    q, rem = divmod(num, den)
    if 2 * rem > den or (2 * rem == den and q % 2 == 1):
        q += 1
    return q


def changepoint_positions(n: int, cfg: ForecastConfig) -> list[int]:
    """Zero-based row positions of the changepoints in a history of ``n`` rows."""
    h = int(math.floor(cfg.changepoint_range * n))
    s = max(0, min(cfg.n_changepoints, h - 1))
    return [half_even_div(j * (h - 1), s) for j in range(1, s + 1)]


def fourier_features(day_number: np.ndarray, period: float, order: int) -> np.ndarray:
    """Columns sin(2*pi*i*d/P), cos(2*pi*i*d/P) for i = 1..order, interleaved."""
    cols = []
    for i in range(1, order + 1):
        angle = 2.0 * math.pi * i * day_number / period
        cols.append(np.sin(angle))
        cols.append(np.cos(angle))
    return np.column_stack(cols) if cols else np.zeros((len(day_number), 0))


def _l1_objective(q: np.ndarray, c: np.ndarray, pen: np.ndarray, lam: float, x: np.ndarray) -> float:
    return 0.5 * x @ q @ x - c @ x + lam * np.abs(x[pen]).sum()


def solve_l1_qp(
    q: np.ndarray,
    c: np.ndarray,
    pen: np.ndarray,
    lam: float,
    x0: np.ndarray | None = None,
    tol: float = 1e-10,
    max_iter: int = 1000,
) -> tuple[np.ndarray, bool]:
    """Minimises ``0.5 x'Qx - c'x + lam * sum(|x_i| for penalised i)``.

    Feature-sign search: keep an active set with fixed signs, solve the
    resulting linear system, and walk back to the first sign change that
    lowers the objective; add the zero coefficient that violates optimality
    most until none does.  ``Q`` must be positive definite on every active set.
    Also tells whether the optimum was reached within ``max_iter`` steps.
    """
    p = len(c)
    x = np.zeros(p) if x0 is None else x0.astype(float).copy()
    x[pen & (np.abs(x) < 1e-300)] = 0.0
    sign = np.sign(x) * pen
    active = (~pen) | (x != 0)
    scale = max(1.0, float(np.abs(c).max(initial=0.0)), float(np.abs(np.diag(q)).max(initial=0.0)))
    eps = tol * scale
    for _ in range(max_iter):
        grad = q @ x - c
        opt_active = np.where(pen, np.abs(grad + lam * sign), np.abs(grad))[active]
        if opt_active.size == 0 or opt_active.max() <= eps:
            candidates = pen & (x == 0) & (np.abs(grad) > lam + eps)
            if not candidates.any():
                return x, True
            i = int(np.argmax(np.where(candidates, np.abs(grad), -np.inf)))
            sign[i] = -np.sign(grad[i])
            active[i] = True
        idx = np.flatnonzero(active)
        rhs = c[idx] - lam * sign[idx]
        try:
            new = np.linalg.solve(q[np.ix_(idx, idx)], rhs)
        except np.linalg.LinAlgError:
            new = np.linalg.lstsq(q[np.ix_(idx, idx)], rhs, rcond=None)[0]
        old = x[idx]
        steps = [1.0]
        pen_idx = pen[idx]
        crossing = pen_idx & (old != 0) & (np.sign(new) != np.sign(old))
        for j in np.flatnonzero(crossing):
            t = old[j] / (old[j] - new[j])
            if 0.0 < t < 1.0:
                steps.append(float(t))
        best_x, best_f = None, math.inf
        for t in steps:
            vals = old + t * (new - old)
            if t < 1.0:
                for j in np.flatnonzero(crossing):
                    if abs(old[j] / (old[j] - new[j]) - t) <= 1e-15:
                        vals[j] = 0.0
            cand = x.copy()
            cand[idx] = vals
            f = _l1_objective(q, c, pen, lam, cand)
            if f < best_f:
                best_f, best_x = f, cand
        x = best_x
        sign = np.where(pen, np.sign(x), 0.0)
        active = (~pen) | (x != 0)
    return x, False


def fit_arrays(day_number: np.ndarray, y: np.ndarray, cfg: ForecastConfig) -> dict:
    """Fits one series given raw rows: day numbers (days since 1970-01-01) and values (NaN = missing)."""
    keep = ~np.isnan(y)
    days, inverse = np.unique(day_number[keep].astype(np.int64), return_inverse=True)
    values = y[keep].astype(float)
    counts = np.bincount(inverse, minlength=len(days)).astype(float)
    sums = np.bincount(inverse, weights=values, minlength=len(days))
    sumsq = np.bincount(inverse, weights=values * values, minlength=len(days))
    absmax = np.zeros(len(days))
    np.maximum.at(absmax, inverse, np.abs(values))
    return fit_daily(days, counts, sums, sumsq, absmax, cfg)


def fit_daily(
    days: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    sumsq: np.ndarray,
    absmax: np.ndarray,
    cfg: ForecastConfig,
) -> dict:
    """Fits one series from per-day sufficient statistics.

    For each distinct day: the number of values, their sum, their sum of
    squares and their largest absolute value.  Repeated rows of a day enter the
    likelihood exactly as separate rows would (the residual sum of squares
    decomposes over days), so the solve needs one row per day however many
    rows the series holds.  Days with no values are ignored.  Returns the
    fields of a model row; a series with fewer than two distinct days gets
    status ``too_short`` and no coefficients, and a fit that has not settled
    when the rounds run out gets ``not_converged`` with its last coefficients.
    """
    keep = counts > 0
    order = np.argsort(days[keep], kind="stable")
    days = days[keep].astype(np.int64)[order]
    counts, sums = counts[keep].astype(float)[order], sums[keep].astype(float)[order]
    sumsq, absmax = sumsq[keep].astype(float)[order], absmax[keep].astype(float)[order]
    n = int(counts.sum())
    row = {"n": n, "start": None, "span_days": None, "y_scale": None, "k": None, "m": None, "sigma": None,
           "changepoints": [], "delta": [], "weekly": [], "yearly": []}
    if len(days) < 2:
        if n:
            row.update(start=int(days[0]), span_days=0)
        row["status"] = "too_short"
        return row
    start = int(days[0])
    span = int(days[-1] - start)
    t = (days - start) / span
    top = float(absmax.max())
    y_scale = top if top > 0 else 1.0

    # Changepoints sit at row positions of the history with repeated days
    # expanded; a position maps to the day whose block of rows contains it.
    ends = np.cumsum(counts)
    positions = changepoint_positions(n, cfg)
    cps = t[np.searchsorted(ends, np.asarray(positions, dtype=float), side="right")] if positions else np.zeros(0)
    gaps = np.diff(days)
    weekly_on = cfg.weekly if cfg.weekly is not None else (
        span >= cfg.weekly_min_span_days and gaps.min() < cfg.weekly_max_gap_days
    )
    yearly_on = cfg.yearly if cfg.yearly is not None else span >= cfg.yearly_min_span_days

    blocks = [t[:, None], np.ones((len(days), 1)), np.maximum(t[:, None] - cps[None, :], 0.0)]
    n_w = 2 * cfg.weekly_order if weekly_on else 0
    n_y = 2 * cfg.yearly_order if yearly_on else 0
    if n_w:
        blocks.append(fourier_features(days.astype(float), WEEK_DAYS, cfg.weekly_order))
    if n_y:
        blocks.append(fourier_features(days.astype(float), YEAR_DAYS, cfg.yearly_order))
    x = np.hstack(blocks)
    p = x.shape[1]
    n_cp = len(cps)

    ridge = np.zeros(p)
    if cfg.trend_prior_scale is not None:
        ridge[:2] = 1.0 / (2.0 * cfg.trend_prior_scale**2)
    if cfg.seasonality_prior_scale is not None:
        ridge[2 + n_cp:] = 1.0 / (2.0 * cfg.seasonality_prior_scale**2)
    pen = np.zeros(p, dtype=bool)
    lam0 = 0.0
    if cfg.changepoint_prior_scale is not None and n_cp:
        pen[2:2 + n_cp] = True
        lam0 = 1.0 / cfg.changepoint_prior_scale

    gram = x.T @ (x * counts[:, None])
    xty = x.T @ (sums / y_scale)
    yty = float(sumsq.sum()) / (y_scale * y_scale)
    jitter = 1e-10 * max(1.0, float(np.trace(gram)) / p)
    sigma_prior = None if cfg.sigma_prior_scale is None else 1.0 / (2.0 * cfg.sigma_prior_scale**2)

    def rss_of(theta: np.ndarray) -> float:
        return max(yty - 2.0 * xty @ theta + theta @ gram @ theta, 0.0)

    def objective(theta: np.ndarray, s2: float) -> float:
        val = rss_of(theta) / (2.0 * s2) + 0.5 * n * math.log(s2) + ridge @ (theta * theta)
        val += lam0 * np.abs(theta[pen]).sum()
        if sigma_prior is not None:
            val += sigma_prior * s2
        return val

    root = np.sqrt(counts)
    theta = np.linalg.lstsq(x * root[:, None], sums / y_scale / root, rcond=None)[0]
    s2 = max(rss_of(theta) / n, SIGMA_FLOOR**2)
    prev, settled = math.inf, False
    for _ in range(500):
        q = gram + np.diag(2.0 * s2 * ridge) + jitter * np.eye(p)
        theta, optimal = solve_l1_qp(q, xty, pen, s2 * lam0, x0=theta)
        rss = rss_of(theta)
        if sigma_prior is not None:
            s2 = rss / (0.5 * n + math.sqrt(0.25 * n * n + 2.0 * sigma_prior * rss)) if rss > 0 else 0.0
        else:
            s2 = rss / n
        s2 = max(s2, SIGMA_FLOOR**2)
        cur = objective(theta, s2)
        if abs(prev - cur) <= 1e-12 * (1.0 + abs(cur)):
            settled = optimal
            break
        prev = cur

    row.update(
        status="ok" if settled else "not_converged",
        start=start,
        span_days=span,
        y_scale=y_scale,
        k=float(theta[0]),
        m=float(theta[1]),
        sigma=float(math.sqrt(s2)),
        changepoints=[float(v) for v in cps],
        delta=[float(v) for v in theta[2:2 + n_cp]],
        weekly=[float(v) for v in theta[2 + n_cp:2 + n_cp + n_w]],
        yearly=[float(v) for v in theta[2 + n_cp + n_w:]],
    )
    return row
