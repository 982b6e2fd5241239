"""Every experiment statistic recomputed from the collected rows with independent numerics."""

import math
import statistics
from statistics import NormalDist

import pandas as pd
import pytest

from growthlens.plans import jobs
from growthlens.sources import tables


def gamma_p(a: float, x: float) -> float:
    """Regularised lower incomplete gamma by series / continued fraction."""
    if x <= 0:
        return 0.0
    log_front = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        n = a
        while abs(term) > 1e-15 * abs(total):
            n += 1
            term *= x / n
            total += term
        return total * math.exp(log_front)
    b, c, d = x + 1 - a, 1e300, 1 / (x + 1 - a)
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        h *= d * c
        if abs(d * c - 1) < 1e-15:
            break
    return 1.0 - math.exp(log_front) * h


def _simpson(f, a: float, b: float, steps: int) -> float:
    h = (b - a) / steps
    return (f(a) + f(b) + sum((4 if i % 2 else 2) * f(a + i * h) for i in range(1, steps))) * h / 3


def t_sf(t: float, nu: float) -> float:
    """P(T > t) for t ≥ 0.

    Small t: 1/2 minus Simpson's rule on the density over [0, t].  Large t: the incomplete
    beta identity 2·P(T > t) = I_z(ν/2, 1/2), z = ν/(ν + t²), integrated after x = y^(1/a),
    which removes the beta integrand's singularity at 0.
    """
    a, b = nu / 2, 0.5
    if t < 3.0:
        c = math.exp(math.lgamma(a + b) - math.lgamma(a)) / math.sqrt(nu * math.pi)

        def density(x):
            return c * (1 + x * x / nu) ** (-(nu + 1) / 2)

        return 0.5 - _simpson(density, 0.0, t, 4000)
    z = nu / (nu + t * t)

    def f(y):
        return (1 - y ** (1 / a)) ** (b - 1)

    integral = _simpson(f, 0.0, z ** a, 20000) / a
    return integral / math.exp(math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)) / 2


def t_quantile(p: float, nu: float) -> float:
    lo, hi = 0.0, 1.0
    while 1 - t_sf(hi, nu) < p:
        hi *= 2
    for _ in range(45):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if 1 - t_sf(mid, nu) < p else (lo, mid)
    return (lo + hi) / 2


def power(effect: float, n1: float, n2: float, alpha: float) -> float:
    """E_Z[P(χ²_ν < ν (Z + δ)² / c²)]: the two-sided t-test power by a different identity."""
    nu = n1 + n2 - 2
    delta = effect / math.sqrt(1 / n1 + 1 / n2)
    c = t_quantile(1 - alpha / 2, nu)
    steps, lo, hi = 4000, -12.0 - delta, 12.0 - delta
    h = (hi - lo) / steps
    def g(z):
        return math.exp(-z * z / 2) / math.sqrt(2 * math.pi) * gamma_p(nu / 2, nu * (z + delta) ** 2 / (2 * c * c))

    s = g(lo) + g(hi) + sum((4 if i % 2 else 2) * g(lo + i * h) for i in range(1, steps))
    return s * h / 3


def expected(ab: pd.DataFrame, registry: pd.DataFrame) -> dict:
    ab = ab.sort_values(["experiment_id", "user_id", "assigned_at", "group_name", "converted"])
    kept = ab.drop_duplicates(["experiment_id", "user_id"], keep="first")
    kept = kept[kept.group_name.isin(["control", "treatment"])]
    out = {}
    for exp, g in kept.groupby("experiment_id"):
        reg = registry[registry.experiment_id == exp]
        alpha = float(reg.alpha.iloc[0]) if len(reg) else 0.05
        split = float(reg.expected_split.iloc[0]) if len(reg) else 0.5
        c, t = g[g.group_name == "control"], g[g.group_name == "treatment"]
        nc, nt = len(c), len(t)
        cc, ct = int((c.converted > 0).sum()), int((t.converted > 0).sum())
        r = {"alpha": alpha, "n_c": nc, "n_t": nt}
        n = nc + nt
        r["srm_chi2"] = (nc - n * split) ** 2 / (n * split) + (nt - n * (1 - split)) ** 2 / (n * (1 - split))
        r["srm_p"] = math.erfc(math.sqrt(r["srm_chi2"] / 2))
        if nc and nt:
            rc, rt = cc / nc, ct / nt
            pooled = (cc + ct) / n
            if 0 < pooled < 1:
                r["conv_chi2"] = (rt - rc) ** 2 / (pooled * (1 - pooled) * (1 / nc + 1 / nt))
                r["conv_p"] = math.erfc(math.sqrt(r["conv_chi2"] / 2))
            r["cohens_h"] = 2 * math.asin(math.sqrt(rt)) - 2 * math.asin(math.sqrt(rc))
            if n >= 3:
                r["conv_power"] = power(abs(r["cohens_h"]), nc, nt, alpha)
        vc = [float(v) for v in c[(c.converted > 0) & c.order_value.notna()].order_value]
        vt = [float(v) for v in t[(t.converted > 0) & t.order_value.notna()].order_value]
        if len(vc) >= 2 and len(vt) >= 2:
            mc, mt, sc, st = statistics.mean(vc), statistics.mean(vt), statistics.variance(vc), statistics.variance(vt)
            q1, q2 = sc / len(vc), st / len(vt)
            se = math.sqrt(q1 + q2)
            dof = (q1 + q2) ** 2 / (q1 ** 2 / (len(vc) - 1) + q2 ** 2 / (len(vt) - 1))
            r["t_stat"] = (mt - mc) / se
            r["aov_p"] = 2 * t_sf(abs(r["t_stat"]), dof)
            q = t_quantile(1 - alpha / 2, dof)
            r["ci_lo"], r["ci_hi"] = (mt - mc) - q * se, (mt - mc) + q * se
            pooled_sd = math.sqrt((sc * (len(vc) - 1) + st * (len(vt) - 1)) / (len(vc) + len(vt) - 2))
            r["cohens_d"] = (mt - mc) / pooled_sd
            r["aov_power"] = power(abs(r["cohens_d"]), len(vc), len(vt), alpha)
            r["mde_n"] = (len(vc), len(vt))
            z = NormalDist().inv_cdf(1 - alpha / 2)
            r["z"] = z
        out[exp] = r
    return out


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_every_statistic(spark, request, folder):
    d = request.getfixturevalue(folder)
    ab = tables.read_ab_assignment(spark, d).toPandas()
    registry = tables.read_experiment_registry(spark, d).toPandas()
    want = expected(ab, registry)
    got = {r.experiment_id: r.asDict() for r in jobs._results(spark, d).collect()}
    assert set(got) == set(want)
    tolerances = {"srm_chi2": 1e-9, "srm_p": 1e-9, "conv_chi2": 1e-9, "conv_p": 1e-9, "cohens_h": 1e-9,
                  "t_stat": 1e-9, "aov_p": 1e-6, "ci_lo": 1e-5, "ci_hi": 1e-5, "cohens_d": 1e-9,
                  "conv_power": 2e-5, "aov_power": 2e-5, "z": 1e-9}
    for exp, w in want.items():
        g = got[exp]
        assert (g["n_c"], g["n_t"]) == (w["n_c"], w["n_t"])
        for key, tol in tolerances.items():
            if key in w:
                assert g[key] == pytest.approx(w[key], abs=tol, rel=tol), (exp, key)
            elif key != "z":
                assert g[key] is None, (exp, key)
        if "mde_n" in w:
            n1, n2 = w["mde_n"]
            assert power(g["mde_effect"], n1, n2, w["alpha"]) == pytest.approx(0.8, abs=2e-5), exp
