from growthlens.operators import anomalies, customers
from growthlens.plans import jobs
from growthlens.sources import tables
from tests.logs import clean_events, day, event_log


def test_scores_of_a_small_log(spark):
    log = event_log(spark, [(1, "a", "s", "purchase", "03-01", "5.00"), (2, "b", "s", "purchase", "03-01", "5.00"),
                            (3, "c", "s", "purchase", "03-02", None), (4, "c", "s", "purchase", "03-03", "-1.00"),
                            (5, "d", "s", "PURCHASE", "03-09", "9.00"), (6, "d", "s", "page_view", "03-05 23:00:00")])
    found = {r.user_id: tuple(r)[2:] for r in customers.value_scores(log).collect()}
    # The log ends on 03-09.  Of three buyers, two are worse than c in orders and recency: 1 + floor(10 / 3).
    assert {u: (age, n, float(v), *scores) for u, (age, n, v, *scores) in found.items()} == {
        "a": (8, 1, 5.0, 1, 1, 2), "b": (8, 1, 5.0, 1, 1, 2), "c": (6, 2, -1.0, 4, 4, 1)}


def test_stored_scores(spark, odd_dir):
    events = clean_events(spark, odd_dir)
    end, buyers = max(e["event_timestamp"] for e in events), {}
    for e in events:
        if e["event_type"] == "purchase":
            last, n, value = buyers.get(e["user_id"], (e["event_timestamp"], 0, 0))
            buyers[e["user_id"]] = max(last, e["event_timestamp"]), n + 1, value + (e["revenue"] or 0)
    every = list(buyers.values())
    want = {u: (b[0], (end - b[0]).days, b[1], float(b[2]), *[1 + 5 * sum(o[k] < b[k] for o in every) // len(every) for k in range(3)])
            for u, b in buyers.items()}
    got = jobs.customer_value_scores(spark, odd_dir).collect()
    assert {r.user_id: (r.last_purchase_at, r.recency_days, r.orders, float(r.revenue), *tuple(r)[5:]) for r in got} == want


def test_silent_days_and_flat_baselines(spark):
    days = [f"03-{d:02d}" for d in range(1, 32)]
    rows = [(i, f"u{i}", "s", "page_view", d, None, "mobile") for i, d in enumerate(days[:29])]  # one user a day for 29 days
    rows += [(100 + i, f"v{i}", "s", "purchase", "03-31", "2.50", "mobile") for i in range(2)] + [(200, "w", "s", "purchase", "03-01", "1.00")]
    found = {(str(r.event_date)[5:], r.device_type, r.metric): tuple(r)[3:] for r in anomalies.kpi_deviations(event_log(spark, rows)).collect()}
    assert len(found) == 3 * 2 * 3
    assert found["03-29", "mobile", "users"] == (1.0, 1.0, 0.0, None, False)
    assert found["03-30", "mobile", "users"] == (0.0, 1.0, 0.0, None, True)  # silent, after 28 equal days
    # 27 ones and a zero: mean 27/28, standard deviation 1/sqrt(28)
    assert found["03-31", "mobile", "users"] == (2.0, 0.9643, 0.189, 5.4805, True)
    assert found["03-31", "mobile", "revenue"] == (5.0, 0.0, 0.0, None, True)
    assert found["03-29", None, "orders"] == (0.0, 0.0357, 0.189, -0.189, False) and found["03-30", None, "orders"] == (0.0, 0.0, 0.0, None, False)


def test_stored_metrics_cover_every_day(spark, odd_dir):
    events, want = clean_events(spark, odd_dir), {}
    for e in events:
        of = want.setdefault((day(e["event_timestamp"]), e["device_type"]), [set(), 0, 0])
        of[0].add(e["user_id"])
        of[1] += e["event_type"] == "purchase"
        of[2] += (e["revenue"] or 0) * (e["event_type"] == "purchase")
    dates = [d for d, _ in want]
    found = {(r.event_date, r.device_type): (r.users, r.orders, float(r.revenue))
             for r in anomalies.daily_metrics(tables.read_event_log(spark, odd_dir)).collect()}
    assert len(found) == ((max(dates) - min(dates)).days + 1) * len({d for _, d in want})
    assert all(found[key] == ((len(want[key][0]), want[key][1], float(want[key][2])) if key in want else (0, 0, 0.0)) for key in found)
    rows = jobs.kpi_anomaly_alerts(spark, odd_dir)
    assert rows.where("is_alert").count() < rows.count()
