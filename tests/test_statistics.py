import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from growthlens.functions import distributions as D
from growthlens.operators import experiments
from growthlens.schemas import AB_ASSIGNMENT_SCHEMA, AB_UPLOAD_RAW_SCHEMA
from growthlens.sources import upload


def brute_t_sf(t: float, nu: float, steps: int = 200_000) -> float:
    """P(T > t) by trapezoid integration of the Student t density out to a far bound."""
    c = math.exp(math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2)) / math.sqrt(nu * math.pi)
    hi = t + 2000.0
    h = (hi - t) / steps
    f = [c * (1 + (t + i * h) ** 2 / nu) ** (-(nu + 1) / 2) for i in range(steps + 1)]
    return h * (sum(f) - (f[0] + f[-1]) / 2)


@pytest.mark.parametrize("t,nu", [(1.3103, 35.2), (2.5, 4.8), (0.2, 175.0), (4.6755, 4.8)])
def test_t_p_value_matches_brute_force(t, nu):
    assert D.t_two_sided_p([t], [nu])[0] == pytest.approx(2 * brute_t_sf(t, nu), abs=2e-4)


def test_known_quantiles_and_power():
    assert D.t_ppf([0.975], [1])[0] == pytest.approx(12.7062, abs=1e-4)
    assert D.t_ppf([0.975], [10])[0] == pytest.approx(2.2281, abs=1e-4)
    assert D.norm_ppf([0.975])[0] == pytest.approx(1.959964, abs=1e-6)
    assert D.chi2_sf_1df([3.841458820694124])[0] == pytest.approx(0.05, abs=1e-9)
    # Textbook: d = 0.5 with 64 per arm at alpha 0.05 gives 80 % power.
    assert D.ttest_power([0.5], [64], [64], [0.05])[0] == pytest.approx(0.80146, abs=1e-5)
    assert D.ttest_power([0.0], [30], [40], [0.05])[0] == pytest.approx(0.05, abs=1e-9)
    mde = D.ttest_mde([16], [22], [0.05])[0]
    assert D.ttest_power([mde], [16], [22], [0.05])[0] == pytest.approx(0.8, abs=1e-6)
    assert math.isnan(D.ttest_power([0.3], [1], [1], [0.05])[0])


def _ts(day: int, sec: int = 0):
    return dt.datetime(2025, 3, day, 12, 0, sec, tzinfo=dt.timezone.utc)


# Made-up assignments for the test, with the odd rows the evaluator must handle.
ROWS = [
    # experiment A: a reassignment to the other arm (the later row must be ignored), a mis-cased arm,
    # converted = 2, a converter without value and a non-converter with a value.
    ("A", "u1", "control", 1, 10.00, None, _ts(1)),
    ("A", "u1", "treatment", 0, None, None, _ts(2)),
    ("A", "u2", "control", 0, None, None, _ts(1)),
    ("A", "u3", "control", 1, 30.00, None, _ts(1)),
    ("A", "u4", "control", 1, 20.00, None, _ts(1)),
    ("A", "u5", "Control", 1, 99.00, None, _ts(1)),
    ("A", "u6", "treatment", 2, 40.00, None, _ts(1)),
    ("A", "u7", "treatment", 1, None, None, _ts(1)),
    ("A", "u8", "treatment", 0, 55.00, None, _ts(1)),
    ("A", "u9", "treatment", 1, 60.00, None, _ts(1)),
    ("A", "u10", "treatment", 1, 45.00, None, _ts(1)),
    ("A", "u11", "treatment", 0, None, None, _ts(1)),
    # experiment B: treatment arm only, nobody converts.
    ("B", "u1", "treatment", 0, None, None, _ts(3)),
    ("B", "u2", "treatment", 0, None, None, _ts(3)),
]


def _frame(spark):
    from decimal import Decimal
    rows = [(e, u, g, c, None if v is None else Decimal(f"{v:.2f}"), d, t) for e, u, g, c, v, d, t in ROWS]
    return spark.createDataFrame(rows, AB_ASSIGNMENT_SCHEMA)


def test_evaluation_matches_plain_python(spark):
    res = {r.experiment_id: r for r in experiments.experiment_results(_frame(spark), None).collect()}
    a = res["A"]
    ctrl_vals, trt_vals = [10.0, 30.0, 20.0], [40.0, 60.0, 45.0]
    assert (a.n_c, a.n_t, a.conv_c, a.conv_t) == (4, 6, 3, 4)
    rc, rt, n = 3 / 4, 4 / 6, 10
    pooled = 7 / 10
    chi2 = (rt - rc) ** 2 / (pooled * (1 - pooled) * (1 / 4 + 1 / 6))
    assert a.conv_chi2 == pytest.approx(chi2, abs=1e-12)
    assert a.srm_chi2 == pytest.approx((4 - n / 2) ** 2 / (n / 2) + (6 - n / 2) ** 2 / (n / 2))
    assert a.srm_p == pytest.approx(math.erfc(math.sqrt(a.srm_chi2 / 2)))
    vc, vt = statistics.variance(ctrl_vals), statistics.variance(trt_vals)
    se = math.sqrt(vc / 3 + vt / 3)
    diff = statistics.mean(trt_vals) - statistics.mean(ctrl_vals)
    assert a.t_stat == pytest.approx(diff / se)
    dof = (vc / 3 + vt / 3) ** 2 / ((vc / 3) ** 2 / 2 + (vt / 3) ** 2 / 2)
    assert a.welch_dof == pytest.approx(dof)
    assert a.aov_p == pytest.approx(2 * brute_t_sf(abs(diff / se), dof), abs=2e-4)
    pooled_sd = math.sqrt((vc * 2 + vt * 2) / 4)
    assert a.cohens_d == pytest.approx(diff / pooled_sd)
    assert a.cohens_h == pytest.approx(2 * math.asin(math.sqrt(rt)) - 2 * math.asin(math.sqrt(rc)))
    b = res["B"]
    assert (b.n_c, b.n_t) == (0, 2)
    assert b.srm_chi2 == pytest.approx(2.0) and b.conv_chi2 is None and b.cohens_h is None
    assert b.recommendation == "INCONCLUSIVE" and b.conversion_winner == "no_winner"


def test_experiments_together_equal_each_alone(spark):
    df = _frame(spark)
    together = {r.experiment_id: r.asDict() for r in experiments.experiment_results(df, None).collect()}
    for exp in ("A", "B"):
        alone = experiments.experiment_results(df.where(F.col("experiment_id") == exp), None).first().asDict()
        for k, v in alone.items():
            w = together[exp][k]
            assert (v is None and w is None) or v == pytest.approx(w), k


def test_histogram_bins_cover_range_and_integrate_to_one(spark):
    hist = experiments.aov_histogram(experiments.arm_rows(_frame(spark)), bins=40).collect()
    by_arm = {}
    for r in hist:
        by_arm.setdefault(r.arm, []).append(r)
        assert 1 <= r.bin <= 40 and r.bin_start <= r.bin_end
    for rows in by_arm.values():
        assert sum(r.density * (r.bin_end - r.bin_start) for r in rows) == pytest.approx(1.0)
    top = [r for r in hist if r.arm == "treatment" and r.bin == 40]
    assert top and top[0].bin_count == 1  # the maximum value (60.00) lands in the last bin


def test_upload_coercions_and_rejections(spark):
    # Made-up upload lines, including the malformed variants such files carry.
    lines = [("f1", 2, "u1", "control", "1", "12.50", "30"), ("f1", 3, "u2", "treatment", "1.0", "$9.99", ""),
             ("f1", 4, "u3", "treatment", "yes", "5.00", "10"), ("f1", 5, " ", "control", "0", "", "7"),
             ("f1", 6, "u4", "control", "0", "NaN", "x"), ("f1", 7, "u4", "control", "0.0", "3", "8")]
    raw = spark.createDataFrame(lines, AB_UPLOAD_RAW_SCHEMA)
    parsed = {r.line_no: r for r in upload.parse_upload(raw).collect()}
    assert sorted(parsed) == [2, 3, 6, 7]
    assert float(parsed[2].order_value) == 12.5 and parsed[3].order_value is None and parsed[6].order_value is None
    assert float(parsed[7].order_value) == 3.0 and parsed[3].converted == 1 and parsed[7].converted == 0
    assert parsed[2].session_duration_sec == 30 and parsed[6].session_duration_sec is None
    reasons = {r.line_no: r.reason for r in upload.rejected_lines(raw).collect()}
    assert reasons == {4: "bad_converted", 5: "missing_user_id"}
    with pytest.raises(ValueError):
        upload.check_required_columns(raw.drop("order_value"))


def test_wilson_interval_by_hand(spark):
    intervals = {r.arm: r for r in experiments.wilson_intervals(experiments.experiment_results(_frame(spark), None))
                 .where("experiment_id = 'A'").collect()}
    z = 1.959963984540054
    for arm, n, k in (("control", 4, 3), ("treatment", 6, 4)):
        p = k / n
        centre = (p + z * z / (2 * n)) / (1 + z * z / n)
        half = z / (1 + z * z / n) * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
        r = intervals[arm]
        assert (r.rate, r.ci_lower, r.ci_upper) == (round(p, 4), round(centre - half, 4), round(centre + half, 4))
