from growthlens.operators import daily_kpis
from growthlens.plans import jobs
from tests.logs import clean_events, day, event_log

ROWS = [
    (1, "u1", "s1", "page_view", "03-01 10:00:00"),
    (2, "u1", "s1", "purchase", "03-01 11:00:00", "5.00"),
    (2, "u9", "s9", "purchase", "03-01 11:00:00", "9.00", None, "03-02"),  # a later copy
    (3, "u2", "s2", "purchase", "03-01 12:00:00", "7.00", None, "03-03"),  # late
    (4, "u1", "s1", "purchase", "03-02 00:00:00", None),
    (5, "u3", "s3", "page_view", "02-27 00:00:00", None, None, "03-03"),  # a day without a batch
]
WANT = [("02-27", 1, 1, 0, 0.0, 0, 0.0, "03-03"), ("03-01", 2, 2, 2, 12.0, 1, 5.0, "03-03"), ("03-02", 1, 1, 1, 0.0, 1, 0.0, "03-02")]


def rows_of(table):
    return sorted((str(r.event_date)[5:], r.users, r.sessions, r.orders, float(r.revenue), r.first_orders, float(r.first_revenue),
                   str(r.last_changed)[5:]) for r in table.collect())


def test_batches_one_by_one_and_together(spark, tmp_path):
    log = event_log(spark, ROWS)
    for last in ("03-01", "03-02", "03-03", "03-03"):
        daily_kpis.apply_batches(spark, log.where(f"received_at < date'2025-{last}' + interval 1 day"), str(tmp_path / "steps"))
    daily_kpis.apply_batches(spark, log, str(tmp_path / "once"))
    assert rows_of(daily_kpis.daily_kpis(spark, str(tmp_path / "steps"))) == WANT == rows_of(daily_kpis.daily_kpis(spark, str(tmp_path / "once")))
    # Each run wrote the days it touched and no others.
    runs = spark.read.parquet(str(tmp_path / "steps" / "kpis")).where("event_date IS NOT NULL").orderBy("run", "event_date").collect()
    assert [str(r.event_date)[5:] for r in runs] == ["03-01", "03-02", "02-27", "03-01"]


def test_a_stopped_run_is_done_again(spark, tmp_path):
    log, state = event_log(spark, ROWS), str(tmp_path)
    daily_kpis.apply_batches(spark, log.where("received_at < date'2025-03-02'"), state)
    # Arrivals of a run that ended before it recorded its batches.
    log.selectExpr("event_id", "user_id", "session_id", "event_type", "revenue", "date'2025-03-02' AS batch", "date'2025-03-01' AS event_date").write.partitionBy(
        "event_date").parquet(f"{state}/arrivals/run=00000001-stopped")
    daily_kpis.apply_batches(spark, log, state)
    assert rows_of(daily_kpis.daily_kpis(spark, state)) == WANT


def test_stored_log(spark, odd_dir):
    want = {}
    for e in clean_events(spark, odd_dir):
        of = want.setdefault(day(e["event_timestamp"]), [set(), set(), 0, 0.0, 0, 0.0, None])
        of[0].add(e["user_id"])
        of[1].add(e["session_id"])
        batch = day(e["received_at"])
        if e["event_type"] == "purchase":
            early = batch <= day(e["event_timestamp"])
            for k, counts in ((2, True), (4, early)):
                of[k] += counts
                of[k + 1] += float(e["revenue"] or 0) * counts
        of[6] = max(of[6] or batch, batch)
    rows = [(str(d)[5:], len(u), len(s), n, round(r, 2), fn, round(fr, 2), str(last)[5:]) for d, (u, s, n, r, fn, fr, last) in want.items()]
    assert rows_of(jobs.daily_kpi_incremental(spark, odd_dir)) == sorted(rows)
