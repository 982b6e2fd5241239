"""Hand-built event logs with the edge cases of the analytics, checked against reference SQL and by hand."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from growthlens.operators import trends
from growthlens.plans import jobs
from growthlens.schemas import EVENT_LOG_SCHEMA
from tests import plain
from tests.compare import assert_rows_match

UTC = dt.timezone.utc
MONDAY = dt.datetime(2025, 3, 3, tzinfo=UTC)


def at(days: float, seconds: int = 0):
    return MONDAY + dt.timedelta(days=days, seconds=seconds)


def ev(eid, user, etype, when, product=None, category=None, revenue=None, device=None, country=None,
       received=None, session=None):
    rev = None if revenue is None else Decimal(revenue)
    return (eid, user, session or f"s-{user}", etype, when, product, category, rev, device, country,
            received or when + dt.timedelta(minutes=1))


def _folder(spark, rows):
    folder = tempfile.mkdtemp(prefix="hand-")
    spark.createDataFrame(rows, EVENT_LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/event_log.parquet")
    return folder


# Made-up events: no checkout stage at all, more buyers than cart users, a redelivered copy whose later
# copy differs, NULL device and category, a week boundary at Sunday 23:59:59 / Monday 00:00:00.
FUNNEL_ROWS = [
    ev(1, "a", "page_view", at(0), device="mobile", country="DE"),
    ev(2, "a", "purchase", at(0, 60), "P1", "Audio", "10.00", device="mobile", country="DE"),
    ev(3, "b", "page_view", at(0), device=None, country=None),
    ev(4, "b", "purchase", at(1), "P2", None, "5.005", device=None),
    ev(5, "c", "add_to_cart", at(1), "P1", "Audio", device="tablet", country="DE"),
    ev(6, "c", "purchase", at(6, 86399), "P1", "Audio", "7.50", device="tablet", country="DE"),
    ev(7, "d", "purchase", at(7), "P3", "Toys", None, device="desktop", country="fr"),
    ev(7, "d", "page_view", at(7), device="desktop", country="fr", received=at(9)),
    ev(8, "e", "PAGE_VIEW", at(2), device="mobile"),
    ev(9, "e", "search", at(2), device="mobile"),
]


@pytest.fixture(scope="module")
def funnel_dir(spark):
    return _folder(spark, FUNNEL_ROWS)


def test_funnel_skips_absent_stage_and_allows_negative_dropoff(spark, funnel_dir):
    rows = {r.stage_order: r for r in jobs.funnel_metrics(spark, funnel_dir).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1].unique_users == 2 and rows[4].unique_users == 4  # b, a viewed; a, b, c, d bought
    assert rows[4].step_conv_pct == 400.0 and rows[4].step_dropoff_pct == -300.0  # vs stage 2 (1 user)
    all4 = {r.stage_order: r for r in jobs.funnel_metrics_all_stages(spark, funnel_dir).collect()}
    assert all4[3].unique_users == 0 and all4[4].step_conv_pct is None and all4[4].step_dropoff_pct is None


@pytest.mark.parametrize("job,sql", [
    (jobs.funnel_metrics, plain.funnel_metrics),
    (jobs.funnel_metrics_all_stages, plain.funnel_metrics_all_stages),
    (jobs.segmented_funnel_device, plain.segmented_funnel("device_type")),
    (jobs.segmented_funnel_country, plain.segmented_funnel("country")),
    (jobs.category_revenue, plain.category_revenue),
    (jobs.kpi_overview, plain.kpi_overview),
    (jobs.cohort_retention, plain.cohort_retention),
    (jobs.cohort_revenue, plain.cohort_revenue),
    (jobs.retention_matrix_censored, plain.retention_matrix_censored),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hand_table_matches_reference_sql(spark, funnel_dir, job, sql):
    assert_rows_match(job(spark, funnel_dir), funnel_dir, sql)


def test_null_segments_and_per_buyer_value(spark, funnel_dir):
    by_device = {r.device_type: r for r in jobs.segmented_funnel_device(spark, funnel_dir).collect()}
    assert set(by_device) == {"mobile", None, "tablet", "desktop"}
    assert by_device["desktop"].buyers == 1 and by_device["desktop"].total_revenue is None
    assert by_device["desktop"].avg_order_value is None and by_device["tablet"].overall_conv_pct is None
    assert by_device[None].avg_order_value == 5.01  # 5.005 stored as 5.01 (decimal(10,2))


def test_earliest_copy_wins_and_week_boundary(spark, funnel_dir):
    weeks = {r.user_id: r.cohort_week for r in jobs.user_cohorts(spark, funnel_dir).collect()}
    assert weeks["c"] == dt.date(2025, 3, 3)
    retention = {(r.cohort_week, r.week_number) for r in jobs.cohort_retention(spark, funnel_dir).collect()}
    # c bought on Sunday 23:59:59 of its first week, so week 0; d's first copy is a purchase in week 1.
    assert ("2025-03-03", 0) in retention and ("2025-03-10", 0) in retention
    kpi = jobs.kpi_overview(spark, funnel_dir).first()
    assert kpi.total_orders == 4 and kpi.total_users == 5


# Made-up purchases for ranking: 22 products, an all-NULL-revenue product (ranks first) and a tie at 20.
def _ranking_rows():
    rows = [ev(100 + i, f"u{i}", "purchase", at(1), f"P{i:02d}", "Cat" + str(i % 3), f"{100 - i}.00")
            for i in range(22)]
    rows.append(ev(200, "x", "purchase", at(1), "PNULL", "Cat0", None))
    rows.append(ev(201, "y", "purchase", at(1), "P17b", "Cat1", "83.00"))  # ties P17 at rank 20
    rows.append(ev(202, "z", "purchase", at(1), "PNOCAT", None, "500.00"))  # takes rank 2, has no category
    return rows


def test_top_products_ties_and_null_first(spark):
    folder = _folder(spark, _ranking_rows())
    top = jobs.top_products(spark, folder).collect()
    ranks = {r.product_id: r.revenue_rank for r in top}
    assert ranks["PNULL"] == 1 and "PNOCAT" not in ranks and ranks["P00"] == 3
    assert ranks["P17"] == 20 and ranks["P17b"] == 20 and "P18" not in ranks
    assert len(top) == 20
    first, second = top[0], top[1]
    assert tuple(first) == (1, "PNULL", "Cat0", 1, 1, 1, None, None)
    assert (second.revenue_rank, second.category_rank, second.total_revenue, second.avg_order_value) == (3, 1, 100, 100)
    # Sums worked out by hand: 100 + 97 + ... + 79, then 99 + 96 + ... + 81 + 83, and 98 + 95 + ... + 80.
    assert {(r.category, int(r.category_revenue), r.category_rank) for r in jobs.category_revenue_rank(spark, folder).collect()} == {
        ("Cat0", 716, 1), ("Cat1", 713, 2), ("Cat2", 623, 3), (None, 500, 4)}


def test_week_nine_purchase_is_excluded(spark):
    rows = [ev(1, "a", "page_view", at(0)), ev(2, "a", "purchase", at(63), "P", "C", "1.00"),
            ev(3, "a", "purchase", at(56), "P", "C", "2.00")]
    folder = _folder(spark, rows)
    got = {(r.week_number, float(r.weekly_revenue)) for r in jobs.cohort_revenue(spark, folder).collect()}
    assert got == {(8, 2.0)}
    matrix = jobs.retention_matrix(spark, folder).first()
    assert matrix.wk_8 == 100.0 and matrix.wk_0 == 0.0


@pytest.mark.parametrize("job,sql", [
    (jobs.cohort_retention, plain.cohort_retention),
    (jobs.retention_matrix_censored, plain.retention_matrix_censored),
    (jobs.daily_funnel_trend, trends.DAILY_FUNNEL_TREND_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_calendar_results_do_not_depend_on_session_time_zone(spark, odd_dir, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_rows_match(job(spark, odd_dir), odd_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
