import datetime as dt
import math

from growthlens.operators.dedup import first_received
from growthlens.plans import jobs
from growthlens.sources import tables


def _brute_force(rows):
    """Per first-view week: viewers, buyers and the sorted latencies in hours, from plain Python."""
    first_view, purchases = {}, {}
    for r in rows:
        if r.event_type == "page_view":
            first_view[r.user_id] = min(first_view.get(r.user_id, r.event_timestamp), r.event_timestamp)
        elif r.event_type == "purchase":
            purchases.setdefault(r.user_id, []).append(r.event_timestamp)
    weeks = {}
    for user, fv in first_view.items():
        week = (fv - dt.timedelta(days=fv.weekday())).date()
        w = weeks.setdefault(week, [0, []])
        w[0] += 1
        later = [t for t in purchases.get(user, []) if t >= fv]
        if later:
            w[1].append((min(later) - fv).total_seconds() / 3600)
    return weeks


def _ok_quantile(values, q, got):
    """``got`` is a data value whose rank fits percentile_approx's definition."""
    n = len(values)
    below = sum(v < got - 1e-9 for v in values)
    at_most = sum(v <= got + 1e-9 for v in values)
    return any(abs(v - got) < 1e-6 for v in values) and below <= math.ceil(q * n) and at_most >= q * n - 1e-9


def test_purchase_latency_matches_plain_python(spark, odd_dir):
    rows = first_received(tables.read_event_log(spark, odd_dir)).select(
        "user_id", "event_type", "event_timestamp").collect()
    want = _brute_force(rows)
    got = {r.week: r for r in jobs.purchase_latency(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for week, (viewers, latencies) in want.items():
        r = got[week]
        assert (r.viewers, r.buyers) == (viewers, len(latencies))
        if latencies:
            assert _ok_quantile(latencies, 0.5, r.median_hours) and _ok_quantile(latencies, 0.9, r.p90_hours)
        else:
            assert r.median_hours is None and r.conversion_pct == 0.0
