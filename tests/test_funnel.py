import pytest

from growthlens.plans import jobs
from tests import plain
from tests.compare import assert_rows_match

CASES = [
    (jobs.funnel_metrics, plain.funnel_metrics),
    (jobs.funnel_metrics_all_stages, plain.funnel_metrics_all_stages),
    (jobs.funnel_dropoff_severity, plain.funnel_dropoff_severity),
    (jobs.segmented_funnel_device, plain.segmented_funnel("device_type")),
    (jobs.segmented_funnel_country, plain.segmented_funnel("country")),
    (jobs.segmented_funnel_device_country, plain.segmented_funnel("device_type", "country")),
    (jobs.segmented_funnel_category, plain.segmented_funnel("category", stages_only=True)),
    (jobs.device_breakdown, plain.device_breakdown),
    (jobs.category_revenue, plain.category_revenue),
    (jobs.kpi_overview, plain.kpi_overview),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_rows_match(job(spark, data_dir), data_dir, sql)


def test_ordered_funnel_of_a_small_log(spark):
    from growthlens.operators import sessions
    from tests.logs import event_log

    log = event_log(spark, [
        (1, "u", "a", "page_view", "03-01 10:00:00"), (2, "u", "a", "add_to_cart", "03-01 10:00:00"), (3, "u", "a", "checkout", "03-01 09:00:00"),
        (4, "u", "a", "purchase", "03-01 11:00:00"), (5, "u", "b", "page_view", "03-01 10:00:00"), (6, "u", "b", "Add_to_cart", "03-01 11:00:00"),
        (7, "u", "c", "add_to_cart", "03-01 10:00:00")])

    def rows(events):
        return [tuple(r) for r in sessions.session_ordered_funnel(events).collect()]

    assert rows(log) == [(1, "page_view", 2, 100.0, 100.0), (2, "add_to_cart", 1, 50.0, 50.0), (3, "checkout", 0, 0.0, 0.0), (4, "purchase", 0, None, 0.0)]
    # Without page views nobody is at any stage.
    assert rows(log.where("event_type != 'page_view'")) == [(1, "page_view", 0, 100.0, 100.0), (2, "add_to_cart", 0, None, None),
                                                            (3, "checkout", 0, None, None), (4, "purchase", 0, None, None)]
