import pytest

from growthlens.operators import products, sessions, trends
from growthlens.plans import jobs
from tests import plain
from tests.compare import assert_rows_match

CASES = [
    (jobs.product_funnel, products.PRODUCT_FUNNEL_SQL),
    (jobs.user_cohorts, plain.user_cohorts),
    (jobs.cohort_sizes, plain.cohort_sizes),
    (jobs.cohort_retention, plain.cohort_retention),
    (jobs.cohort_revenue, plain.cohort_revenue),
    (jobs.cohort_retention_by_device, plain.retention_by_first("device_type", "first_device")),
    (jobs.retention_matrix, plain.retention_matrix),
    (jobs.retention_matrix_censored, plain.retention_matrix_censored),
    (jobs.retention_curves, plain.retention_curves),
    (jobs.retention_summary, plain.retention_summary),
    (jobs.weekly_kpi_trend, trends.WEEKLY_KPI_TREND_SQL),
    (jobs.daily_funnel_trend, trends.DAILY_FUNNEL_TREND_SQL),
    (jobs.late_event_report, trends.LATE_EVENT_REPORT_SQL),
    (jobs.session_summary, sessions.SESSION_SUMMARY_SQL),
    (jobs.session_ordered_funnel, sessions.SESSION_ORDERED_FUNNEL_SQL),
    (jobs.heavy_user_report, sessions.HEAVY_USER_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_rows_match(job(spark, data_dir), data_dir, sql)
