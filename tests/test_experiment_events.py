import pytest

from growthlens.operators import experiment_events
from growthlens.plans import adhoc, jobs
from tests import plain
from tests.compare import assert_rows_match

CASES = [
    (jobs.experiment_funnel_by_arm, experiment_events.EXPERIMENT_FUNNEL_BY_ARM_SQL),
    (jobs.experiment_conversion_by_device, experiment_events.EXPERIMENT_CONVERSION_BY_DEVICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_rows_match(job(spark, data_dir), data_dir, sql)


def test_parameters_are_bound_not_formatted(spark, odd_dir):
    sql = "SELECT count(*) AS n FROM {events} WHERE event_type = :t"
    views = adhoc.standard_views(spark, odd_dir)
    n = adhoc.run_sql(spark, sql, {"t": "purchase"}, views).first().n
    # A value that would break out of a quoted literal if it were pasted into the text.
    assert adhoc.run_sql(spark, sql, {"t": "x' OR '1'='1"}, views).first().n == 0
    assert n == views["events"].where("event_type = 'purchase'").count()


def test_default_ad_hoc_query_runs(spark, small_dir):
    df = adhoc.ad_hoc_parameterised_query(spark, small_dir)
    assert df.columns == ["experiment_id", "group_name", "users", "events", "revenue"]
    assert df.count() > 0


def test_retention_by_country_matches_reference_sql(spark, odd_dir):
    assert_rows_match(jobs.cohort_retention_by_country(spark, odd_dir), odd_dir, plain.retention_by_first("country", "first_country"))


def test_srm_by_device_adds_up_and_matches_plain_python(spark, odd_dir):
    import math

    by_device = jobs.experiment_srm_by_device(spark, odd_dir).collect()
    overall = {r.experiment_id: r for r in jobs.ab_srm_check(spark, odd_dir).collect()}
    totals = {}
    for r in by_device:
        t = totals.setdefault(r.experiment_id, [0, 0])
        t[0] += r.n_control
        t[1] += r.n_treatment
        n, s = r.n_control + r.n_treatment, r.expected_split
        chi2 = (r.n_control - n * s) ** 2 / (n * s) + (r.n_treatment - n * (1 - s)) ** 2 / (n * (1 - s))
        assert r.chi2 == pytest.approx(round(chi2, 4), abs=1e-9)
        p = math.erfc(math.sqrt(chi2 / 2))
        assert r.p_value == pytest.approx(round(p, 4), abs=1e-9) and r.srm_detected == (p < 0.01)
    assert {k: tuple(v) for k, v in totals.items()} == {k: (v.n_control, v.n_treatment) for k, v in overall.items()}
