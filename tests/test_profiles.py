from pyspark.sql import functions as F

from growthlens.operators import  profiles
from growthlens.plans import jobs
from tests.logs import at, event_log


def test_profiles_of_a_small_log(spark):
    log = event_log(spark, [
        (1, "a", "s1", "page_view", "03-09 23:59:59", None, "mobile"),  # Sunday
        (2, "a", "s1", "purchase", "03-10 00:00:00", "5.00"),           # the same session, a week later
        (3, "a", "s2", "purchase", "03-25 00:00:00"),
        (4, "a", "s2", "purchase", "03-26 00:00:00"),
        (5, "b", "s2", "Purchase", "03-26 00:00:00", "9.00", "tablet"),
        (6, "b", "s3", "checkout", "03-26 00:00:00", "9.00", "mobile"),
    ])
    a, b = profiles.user_profiles(log).orderBy("user_id").collect()
    assert str(a.cohort_week) == "2025-03-03" and (a.first_device, a.sessions) == ("mobile", 2)
    assert (a.page_views, a.cart_adds, a.checkouts, a.orders, float(a.revenue)) == (1, 0, 0, 3, 5.0)
    assert [(w.week_number, w.orders, w.revenue and float(w.revenue)) for w in a.order_weeks] == [(1, 1, 5.0), (3, 2, None)]
    assert a.last_event_at.timestamp() == at("03-26").timestamp()
    assert (b.first_device, b.sessions, b.orders, b.checkouts, b.revenue, b.order_weeks) == ("tablet", 2, 0, 1, None, [])


def test_the_first_of_simultaneous_events_has_the_smallest_id(spark):
    log = event_log(spark, [(event_id, user, "s", "page_view", "03-10", None, device) for event_id, user, device in [
        (12, "a", "mobile"), (3, "a", "tablet"), (7, "a", "desktop"), (-5, "b", "tablet"), (2, "b", "mobile")]])
    untimed = log.where("event_id = 7").selectExpr("* EXCEPT (event_timestamp, user_id)", "CAST(NULL AS timestamp) AS event_timestamp", "'c' AS user_id")
    users = profiles.user_profiles(log.unionByName(untimed.withColumn("event_id", F.lit(20))).unionByName(log.selectExpr(
        "* EXCEPT (event_id, user_id)", "event_id + 100 AS event_id", "'c' AS user_id"))).collect()
    assert {r.user_id: (r.first_device, r.first_event_at is None) for r in users} == {
        "a": ("tablet", False), "b": ("tablet", False), "c": ("desktop", True)}


def test_stored_table(spark, small_dir):
    stored = jobs.user_profile_build(spark, small_dir)
    assert stored.count() == spark.table("user_profiles").count() > 0
