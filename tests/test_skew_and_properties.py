"""Hot keys and invariants: results must not depend on skew or on how the input is partitioned."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from hypothesis import strategies as st

from growthlens.operators import  sessions
from growthlens.plans import jobs
from growthlens.schemas import EVENT_LOG_SCHEMA
from tests import plain
from tests.compare import assert_rows_match

UTC = dt.timezone.utc
START = dt.datetime(2025, 1, 6, tzinfo=UTC)
TYPES = ["page_view", "add_to_cart", "checkout", "purchase", "search"]


def _row(i, user, etype, minutes, revenue=None, received_extra=1, session=None):
    ts = START + dt.timedelta(minutes=minutes)
    return (i, user, session or f"s{user}", etype, ts, f"P{i % 5}", f"C{i % 3}",
            None if revenue is None else Decimal(revenue), ["mobile", "desktop", None][i % 3], "DE",
            ts + dt.timedelta(minutes=received_extra))


@pytest.fixture(scope="module")
def skewed_dir(spark):
    # Made-up log: event 0 is redelivered 1500 times (a third of all rows) with differing content,
    # and the anonymous user holds a third of the remaining events in one session.
    rows = [_row(0, "usr_guest", "page_view", 0, received_extra=k + 1) if k == 0 else
            _row(0, f"u{k % 7}", "purchase", 1, "1.00", received_extra=k + 1) for k in range(1500)]
    for i in range(1, 3001):
        user = "usr_guest" if i % 3 == 0 else f"u{i % 97}"
        etype = TYPES[i % 5]
        rows.append(_row(i, user, etype, i * 37, "12.34" if etype == "purchase" else None,
                         session="hot" if user == "usr_guest" else None))
    folder = tempfile.mkdtemp(prefix="skew-")
    spark.createDataFrame(rows, EVENT_LOG_SCHEMA).repartition(5).write.parquet(f"{folder}/event_log.parquet")
    return folder


@pytest.mark.parametrize("job,sql", [
    (jobs.funnel_metrics, plain.funnel_metrics),
    (jobs.segmented_funnel_device, plain.segmented_funnel("device_type")),
    (jobs.kpi_overview, plain.kpi_overview),
    (jobs.cohort_retention, plain.cohort_retention),
    (jobs.cohort_revenue, plain.cohort_revenue),
    (jobs.session_summary, sessions.SESSION_SUMMARY_SQL),
    (jobs.session_ordered_funnel, sessions.SESSION_ORDERED_FUNNEL_SQL),
    (jobs.heavy_user_report, sessions.HEAVY_USER_REPORT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hot_keys_give_exact_results(spark, skewed_dir, job, sql):
    assert_rows_match(job(spark, skewed_dir), skewed_dir, sql)


def test_hot_copy_group_keeps_only_the_earliest(spark, skewed_dir):
    kpi = jobs.kpi_overview(spark, skewed_dir).first()
    assert kpi.total_users == 1 + 97  # the purchase copies of event 0 (other users) never count


events_strategy = st.lists(
    st.tuples(st.integers(0, 40), st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(TYPES),
              st.integers(0, 60 * 24 * 70), st.sampled_from([None, "5.00", "19.99", "0.00"]),
              st.integers(1, 3)),
    min_size=1, max_size=40)
