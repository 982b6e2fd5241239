"""Registered experiment reports checked row by row against plain-Python recomputation."""

import math

import pytest

from growthlens.plans import jobs
from growthlens.sources import tables


def _round(x, n):
    """Half away from zero, as the reports round."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    q = 10 ** n
    return math.copysign(math.floor(abs(x) * q + 0.5) / q, x)


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_winners_and_recommendation(spark, request, folder):
    d = request.getfixturevalue(folder)
    res = {r.experiment_id: r for r in jobs._results(spark, d).collect()}
    winners = {r.experiment_id: r for r in jobs.ab_winners(spark, d).collect()}
    recs = {r.experiment_id: r for r in jobs.ab_recommendation(spark, d).collect()}
    for exp, r in res.items():
        def winner(p, t, c):
            if p is None or p >= r.alpha or t is None or c is None:
                return "no_winner"
            return "treatment" if t > c else "control" if c > t else "no_winner"
        cw = winner(r.conv_p, r.rate_t, r.rate_c)
        aw = winner(r.aov_p, r.mean_t, r.mean_c)
        assert (winners[exp].conversion_winner, winners[exp].aov_winner) == (cw, aw)
        cs = r.conv_p is not None and r.conv_p < r.alpha
        a_s = r.aov_p is not None and r.aov_p < r.alpha
        if r.srm_p is not None and r.srm_p < 0.01:
            want = "INVALID"
        elif cs and cw == "treatment" and a_s and aw == "treatment":
            want = "SHIP_BOTH"
        elif cs and cw == "treatment":
            want = "SHIP_CONVERSION"
        elif cs:
            want = "DO_NOT_SHIP"
        elif a_s and aw == "treatment":
            want = "ITERATE"
        else:
            want = "INCONCLUSIVE"
        band = "green" if want.startswith("SHIP") else "red" if want in ("DO_NOT_SHIP", "INVALID") else "yellow"
        assert (recs[exp].recommendation, recs[exp].band) == (want, band)


def test_metrics_long_repeats_the_rounded_reports(spark, odd_dir):
    long = {(r.experiment_id, r.metric): r.value for r in jobs.ab_metrics_long(spark, odd_dir).collect()}
    conv = {r.experiment_id: r for r in jobs.ab_conversion_test(spark, odd_dir).collect()}
    welch = {r.experiment_id: r for r in jobs.ab_welch_order_value(spark, odd_dir).collect()}
    mde = {r.experiment_id: r for r in jobs.ab_mde(spark, odd_dir).collect()}
    assert len(long) == 21 * len(conv)
    for exp in conv:
        assert long[(exp, "ctrl_rate")] == conv[exp].ctrl_rate and long[(exp, "chi2")] == conv[exp].chi2
        assert long[(exp, "conversion_p_value")] == conv[exp].p_value
        assert long[(exp, "t_statistic")] == welch[exp].t_statistic and long[(exp, "dof")] == welch[exp].dof
        assert long[(exp, "mde_dollars")] == mde[exp].mde_dollars


def test_histogram_on_real_values(spark, odd_dir):
    ab = tables.read_ab_assignment(spark, odd_dir).toPandas()
    ab = ab.sort_values(["experiment_id", "user_id", "assigned_at", "group_name", "converted"])
    kept = ab.drop_duplicates(["experiment_id", "user_id"])
    kept = kept[kept.group_name.isin(["control", "treatment"]) & (kept.converted > 0) & kept.order_value.notna()]
    got = {(r.experiment_id, r.arm, r.bin): r for r in jobs.aov_histogram(spark, odd_dir).collect()}
    want = {}
    for exp, g in kept.groupby("experiment_id"):
        vals = g.order_value.astype(float)
        lo, hi = vals.min(), vals.max()
        width = (hi - lo) / 40 if hi > lo else 1.0
        for arm, a in g.groupby("group_name"):
            for v in a.order_value.astype(float):
                k = 40 if v >= hi and hi > lo else min(40, int(math.floor((v - lo) / width)) + 1)
                while k < 40 and v >= lo + k * width:
                    k += 1
                while k > 1 and v < lo + (k - 1) * width:
                    k -= 1
                want[(exp, arm, k)] = want.get((exp, arm, k), 0) + 1
            n = len(a)
            for (e, ar, k), c in want.items():
                if (e, ar) == (exp, arm):
                    assert got[(e, ar, k)].density == pytest.approx(c / (n * width))
    assert {k: r.bin_count for k, r in got.items()} == want


def test_upload_evaluation_counts_and_rates(spark, odd_dir):
    raw = tables.read_ab_upload_raw(spark, odd_dir).toPandas()
    ok = (raw.user_id.fillna("").str.strip() != "") & (raw.group_name.fillna("").str.strip() != "") & \
        raw.converted.isin(["0", "1", "0.0", "1.0"])
    lines = raw[ok].assign(conv=lambda x: x.converted.astype(float).astype(int))
    got = {r.upload_id: r for r in jobs.ab_upload_evaluate(spark, odd_dir).collect()}
    for upload, g in lines.groupby("upload_id"):
        c, t = g[g.group_name == "control"], g[g.group_name == "treatment"]
        if len(c) + len(t) == 0:
            assert (got[upload].n_control, got[upload].n_treatment, got[upload].ctrl_rate) == (0, 0, None)
            continue
        r = got[upload]
        assert (r.n_control, r.n_treatment) == (len(c), len(t))
        if len(c):
            assert r.ctrl_rate == _round(c.conv.sum() / len(c), 4)
        if len(t):
            assert r.trt_rate == _round(t.conv.sum() / len(t), 4)
        n = len(c) + len(t)
        chi2 = (len(c) - n / 2) ** 2 / (n / 2) * 2
        assert r.srm_detected == (math.erfc(math.sqrt(chi2 / 2)) < 0.01)
