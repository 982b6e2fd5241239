import glob
import os

import pytest

from growthlens.plans import jobs
from growthlens.schemas import EVENT_COLUMNS
from growthlens.sources import events_store, landing, tables
from tests.logs import event_log

LINE = ["file_name", "line_no", *EVENT_COLUMNS]


def lines(spark, rows):
    """Made-up landing lines from (file, line, id, user, time, revenue)."""
    return spark.createDataFrame([(f, n, i, u, "s", "purchase", t, None, None, r, None, None) for f, n, i, u, t, r in rows],
                                 ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in
                                           ["file_name", "line_no", "event_id", "user_id", "session_id", "event_type", "event_timestamp",
                                            "product_id", "category", "revenue", "device_type", "country"]))


def files_of(table_dir):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{table_dir}/events/**/*.parquet", recursive=True)}


def report(spark, table_dir):
    return sorted((r.file_name, str(r.event_date)[5:], r.inserted, r.replaced, r.moved_in, r.moved_out, r.rows_after)
                  for r in events_store.changed_dates(spark, table_dir).collect())


def test_what_files_change(spark, tmp_path):
    table = str(tmp_path / "table")
    log = event_log(spark, [(1, "u1", "s", "purchase", "03-01 10:00:00", "5.00"), (2, "u2", "s", "purchase", "03-01 11:00:00"),
                            (3, "u3", "s", "purchase", "03-02 10:00:00"), (4, "u4", "s", "purchase", "03-03 10:00:00"),
                            (4, "later copy", "s", "purchase", "03-03 10:00:00", None, None, "03-04")])
    new = lines(spark, [
        ("a", 2, "1", "u1", "2025-03-01T10:00:00Z", "5.00"),     # as stored
        ("a", 3, "2", "u2", "2025-03-01T11:00:00Z", "7.50"),     # another revenue
        ("a", 4, "5", "u5", "2025-03-05 09:00:00", None),        # new, then corrected in the same file
        ("a", 5, "5", "u5", "2025-03-02 09:00:00", None),
        ("a", 6, "x", "u5", "2025-03-02 09:00:00", None),        # no event id
        ("b", 2, "3", "u3", "2025-03-01 10:00:00", None),        # moves, leaving only event 5 behind
        ("b", 3, "5", "u5", "2025-03-02 09:00:00", None),
        ("c", 2, "1", "u1", "2025-03-01T10:00:00Z", "5.00"),
    ])
    events_store.create(spark, log, table)
    before = files_of(table)
    events_store.apply_files(spark, new, table, max_files=1)
    assert report(spark, table) == [("a", "03-01", 0, 1, 0, 0, 2), ("a", "03-02", 1, 0, 0, 0, 2)]
    events_store.create(spark, log, table)
    events_store.apply_files(spark, new, table)
    want = [("a", "03-01", 0, 1, 0, 0, 2), ("a", "03-02", 1, 0, 0, 0, 2), ("b", "03-01", 0, 0, 1, 0, 3), ("b", "03-02", 0, 0, 0, 1, 1)]
    assert report(spark, table) == want
    assert [tuple(r) for r in events_store.quarantine(spark, table).collect()] == [("a", 6, "bad_event_id")]
    now = {(r.event_id, r.user_id, str(r.event_date)[5:], r.revenue and float(r.revenue)) for r in events_store.events(spark, table).collect()}
    assert now == {(1, "u1", "03-01", 5.0), (2, "u2", "03-01", 7.5), (3, "u3", "03-01", None), (4, "u4", "03-03", None), (5, "u5", "03-02", None)}
    # What was there stays as it was, and the untouched date is still read from it.
    assert before.items() <= files_of(table).items()
    assert all("event_date=2025-03-03" not in p for p in files_of(table).keys() - before.keys())
    # A run without new files writes nothing.
    after = files_of(table)
    events_store.apply_files(spark, new, table)
    assert files_of(table) == after and report(spark, table) == want


def test_a_file_costs_what_it_changes(spark, tmp_path):
    table = str(tmp_path / "table")
    events_store.create(spark, event_log(spark, [(i, f"u{i}", "s", "purchase", f"03-0{i % 3 + 1}") for i in range(90)]), table)
    before = files_of(table)
    events_store.apply_files(spark, lines(spark, [("a", i, str(i), "changed", "2025-03-01 00:00:00", None) for i in range(3)]), table)
    assert spark.read.parquet(*(files_of(table).keys() - before.keys())).count() == 3
    users = {r.event_id: r.user_id for r in events_store.events(spark, table).collect()}
    assert users == {i: "changed" if i < 3 else f"u{i}" for i in range(90)}


def test_a_table_of_mostly_changes_is_written_whole(spark, tmp_path):
    table = str(tmp_path / "table")
    events_store.create(spark, event_log(spark, [(i, f"u{i}", "s", "purchase", "03-01") for i in range(3)]), table)
    for name in "abc":  # the second file brings the changes to four, over the three events at the start
        new = lines(spark, [(name, i, str(i), name, "2025-03-02 00:00:00", None) for i in (1, 5)])
        events_store.apply_files(spark, new, table)
        rows = events_store.events(spark, table).collect()
        assert sorted((r.event_id, r.user_id) for r in rows) == [(0, "u0"), (1, name), (2, "u2"), (5, name)]
    whole = events_store.changes(spark, table).where("file_name IS NULL").select("version").distinct().count()
    assert whole == 2
    assert [r[:6] for r in report(spark, table)] == [("a", "03-01", 0, 0, 0, 1), ("a", "03-02", 1, 0, 1, 0), ("b", "03-02", 0, 2, 0, 0),
                                                     ("c", "03-02", 0, 2, 0, 0)]


def test_a_stopped_run_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    events_store.create(spark, event_log(spark, [(1, "u1", "s", "purchase", "03-01")]), table)
    new = lines(spark, [("a", 2, "1", "changed", "2025-03-02 00:00:00", None), ("a", 3, "", "u", "2025-03-02 00:00:00", None)])

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(events_store, "_publish", stop)
        events_store.apply_files(spark, new, table)
    assert [r.user_id for r in events_store.events(spark, table).collect()] == ["u1"]
    assert events_store.quarantine(spark, table).count() == 0 == events_store.changed_dates(spark, table).count()
    events_store.apply_files(spark, new, table)
    assert [r.user_id for r in events_store.events(spark, table).collect()] == ["changed"]
    assert events_store.quarantine(spark, table).count() == 1
    assert report(spark, table) == [("a", "03-01", 0, 0, 0, 1, 0), ("a", "03-02", 0, 0, 1, 0, 1)]


def test_stored_files_give_the_one_shot_table(spark, odd_dir, tmp_path):
    table = str(tmp_path / "table")
    changed = jobs.events_table_upsert(spark, odd_dir, table).collect()
    again = jobs.events_table_upsert(spark, odd_dir, table).collect()
    assert changed and sorted(changed) == sorted(again)
    one_shot = landing.ingest_all(tables.read_event_log(spark, odd_dir), tables.read_event_landing(spark, odd_dir)).drop("received_at")
    stored = events_store.events(spark, table).select(*one_shot.columns)
    assert stored.exceptAll(one_shot).count() == 0 == one_shot.exceptAll(stored).count()
    last = {r.event_date: r.rows_after for r in sorted(changed)}
    counts = {r.event_date: r["count"] for r in events_store.events(spark, table).groupBy("event_date").count().collect()}
    assert all(counts.get(d, 0) == n for d, n in last.items())
