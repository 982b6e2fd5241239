"""Normal, chi-square (1 df), Student t and noncentral t functions in NumPy.

SciPy is not assumed.  The t family is evaluated through one identity: with
S = sqrt(V/ν), V ~ χ²(ν) and Z standard normal, T' = (Z + δ)/S is noncentral t(ν, δ), so

    P(T' ≤ x) = E[Φ(x·S − δ)],

an expectation over the narrow density of S.  It is integrated by Simpson's rule over
S in 1 ± 10/√(2ν) (clipped at 0), on nodes even in S^(1/4), with the density normalised
numerically, which keeps the evaluation accurate for any ν ≥ 1 including fractional
Welch degrees of freedom close to 1.
Quantiles and the minimum detectable effect are found by bisection.  Everything is
vectorised over rows; the callers hand in one row per experiment.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_SQRT2 = math.sqrt(2.0)
SIMPSON_INTERVALS = 800


def erfc(x) -> np.ndarray:
    return np.frompyfunc(math.erfc, 1, 1)(np.asarray(x, dtype=float)).astype(float)


def norm_cdf(x) -> np.ndarray:
    return 0.5 * erfc(-np.asarray(x, dtype=float) / _SQRT2)


def norm_sf(x) -> np.ndarray:
    return 0.5 * erfc(np.asarray(x, dtype=float) / _SQRT2)


def norm_ppf(p) -> np.ndarray:
    """Standard normal quantile; NaN outside (0, 1)."""
    p = np.asarray(p, dtype=float)
    ok = (p > 0) & (p < 1)
    out = np.full(p.shape, np.nan)
    if ok.any():
        out[ok] = np.frompyfunc(NormalDist().inv_cdf, 1, 1)(p[ok]).astype(float)
    return out


def chi2_sf_1df(x) -> np.ndarray:
    """Upper tail of chi-square with one degree of freedom."""
    x = np.asarray(x, dtype=float)
    with np.errstate(invalid="ignore"):
        return erfc(np.sqrt(np.where(x < 0, np.nan, x) / 2.0))


class _ChiGrid:
    """Simpson nodes and normalised weights of S = sqrt(χ²(ν)/ν), one row per ν.

    The nodes are spaced evenly in r = S^(1/4): the density of S behaves like S^(ν-1) at
    0, a cusp for fractional ν just above 1 (Welch degrees of freedom), while the density
    of r behaves like r^(4ν-1), smooth enough for Simpson's rule.
    """

    def __init__(self, nu, n: int = SIMPSON_INTERVALS):
        nu = np.asarray(nu, dtype=float).reshape(-1)
        self.valid = np.isfinite(nu) & (nu >= 1)
        nu_ok = np.where(self.valid, nu, 1.0)[:, None]
        half = 10.0 / np.sqrt(2.0 * nu_ok)
        lo = np.maximum(1.0 - half, 0.0) ** 0.25
        hi = (1.0 + half) ** 0.25
        k = np.arange(n + 1)[None, :]
        r = lo + (hi - lo) * k / n
        with np.errstate(divide="ignore", invalid="ignore"):
            logf = np.where(r > 0, (4.0 * nu_ok - 1.0) * np.log(np.where(r > 0, r, 1.0)), -np.inf)
            logf = logf - nu_ok * r ** 8 / 2.0
        logf = logf - np.max(logf, axis=1, keepdims=True)
        coef = np.ones(n + 1)
        coef[1:-1:2] = 4.0
        coef[2:-1:2] = 2.0
        w = coef[None, :] * np.exp(logf)
        self.s = r ** 4
        self.w = w / w.sum(axis=1, keepdims=True)

    def cdf(self, x, delta=0.0) -> np.ndarray:
        """P(T' ≤ x) for noncentral t(ν, δ), per row."""
        x = np.asarray(x, dtype=float).reshape(-1, 1)
        d = np.broadcast_to(np.asarray(delta, dtype=float).reshape(-1, 1), x.shape)
        val = (self.w * norm_cdf(x * self.s - d)).sum(axis=1)
        return np.where(self.valid, val, np.nan)

    def sf(self, x, delta=0.0) -> np.ndarray:
        """P(T' > x) for noncentral t(ν, δ), per row; accurate in the far tail."""
        x = np.asarray(x, dtype=float).reshape(-1, 1)
        d = np.broadcast_to(np.asarray(delta, dtype=float).reshape(-1, 1), x.shape)
        val = (self.w * norm_sf(x * self.s - d)).sum(axis=1)
        return np.where(self.valid, val, np.nan)

    def ppf(self, p, iterations: int = 100) -> np.ndarray:
        """Central t quantile for p in (0.5, 1) by bisection."""
        p = np.asarray(p, dtype=float).reshape(-1)
        lo = np.zeros_like(p)
        hi = np.ones_like(p)
        for _ in range(60):
            grow = self.cdf(hi) < p
            if not grow.any():
                break
            hi = np.where(grow, hi * 2.0, hi)
        for _ in range(iterations):
            mid = (lo + hi) / 2.0
            below = self.cdf(mid) < p
            lo = np.where(below, mid, lo)
            hi = np.where(below, hi, mid)
        out = (lo + hi) / 2.0
        return np.where(self.valid & (p > 0.5) & (p < 1), out, np.nan)


def t_two_sided_p(t, dof) -> np.ndarray:
    """Two-sided p-value of a Student t statistic at (possibly fractional) dof ≥ 1."""
    t = np.abs(np.asarray(t, dtype=float).reshape(-1))
    grid = _ChiGrid(dof)
    return np.where(np.isfinite(t), np.minimum(2.0 * grid.sf(np.nan_to_num(t)), 1.0), np.nan)


def t_ppf(p, dof) -> np.ndarray:
    """Student t quantile at probability p in (0.5, 1)."""
    return _ChiGrid(dof).ppf(p)


def _power_on_grid(grid: _ChiGrid, effect, n1, n2, crit) -> np.ndarray:
    delta = np.asarray(effect, dtype=float) / np.sqrt(1.0 / n1 + 1.0 / n2)
    return grid.sf(crit, delta) + grid.cdf(-crit, delta)


def ttest_power(effect, n1, n2, alpha) -> np.ndarray:
    """Power of the two-sided two-sample t-test at standardised effect size ``effect``.

    ν = n1 + n2 − 2, δ = effect/√(1/n1 + 1/n2), c = t quantile 1 − α/2 at ν;
    power = P(T' > c) + P(T' < −c).  NaN when ν < 1 or an input is missing.
    """
    n1 = np.asarray(n1, dtype=float).reshape(-1)
    n2 = np.asarray(n2, dtype=float).reshape(-1)
    alpha = np.asarray(alpha, dtype=float).reshape(-1)
    effect = np.abs(np.asarray(effect, dtype=float).reshape(-1))
    nu = n1 + n2 - 2.0
    ok = np.isfinite(effect) & np.isfinite(nu) & (nu >= 1) & (n1 > 0) & (n2 > 0) & (alpha > 0) & (alpha < 1)
    out = np.full(n1.shape, np.nan)
    if ok.any():
        grid = _ChiGrid(nu[ok])
        crit = grid.ppf(1.0 - alpha[ok] / 2.0)
        out[ok] = _power_on_grid(grid, effect[ok], n1[ok], n2[ok], crit)
    return out


def ttest_mde(n1, n2, alpha, power: float = 0.8, iterations: int = 100) -> np.ndarray:
    """Smallest standardised effect whose two-sided t-test power reaches ``power``."""
    n1 = np.asarray(n1, dtype=float).reshape(-1)
    n2 = np.asarray(n2, dtype=float).reshape(-1)
    alpha = np.asarray(alpha, dtype=float).reshape(-1)
    nu = n1 + n2 - 2.0
    ok = np.isfinite(nu) & (nu >= 1) & (n1 > 0) & (n2 > 0) & (alpha > 0) & (alpha < power)
    out = np.full(n1.shape, np.nan)
    if not ok.any():
        return out
    a, b, al = n1[ok], n2[ok], alpha[ok]
    grid = _ChiGrid(nu[ok])
    crit = grid.ppf(1.0 - al / 2.0)
    lo = np.zeros_like(a)
    hi = np.ones_like(a)
    for _ in range(80):
        grow = _power_on_grid(grid, hi, a, b, crit) < power
        if not grow.any():
            break
        hi = np.where(grow, hi * 2.0, hi)
    for _ in range(iterations):
        mid = (lo + hi) / 2.0
        below = _power_on_grid(grid, mid, a, b, crit) < power
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    out[ok] = (lo + hi) / 2.0
    return out
