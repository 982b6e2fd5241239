"""Time series of the headline numbers: per week, per day, and event arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import columns as C
from growthlens.functions.sql_rounding import pct_sql
from growthlens.operators.dedup import CLEAN_EVENTS_SQL, first_received
from growthlens.schemas import MONEY_SUM

LATE_AFTER_MICROS = 3_600_000_000  # an event is late when it arrives more than an hour after it happened


def weekly_kpi_trend(events: DataFrame) -> DataFrame:
    """Per ISO week: users, sessions, orders, revenue, visitors, buyers and conversion."""
    ev = first_received(events)
    et = F.col("event_type")
    # Distinct counts multiply the rows they read, so they read one row per session instead of the events.
    sessions = ev.groupBy(C.week_monday("event_timestamp").alias("week"), "user_id", "session_id").agg(
        F.max(C.flag(et == "page_view")).alias("viewed"),
        F.count(F.when(et == "purchase", F.lit(1))).alias("orders"),
        F.sum(F.when(et == "purchase", F.col("revenue"))).alias("revenue"))
    weekly = sessions.groupBy("week").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("orders").alias("orders"),
        F.coalesce(C.money_sum("revenue"), F.lit(0).cast(MONEY_SUM)).alias("revenue"),
        F.count_distinct(F.when(F.col("viewed") == 1, F.col("user_id"))).alias("visitors"),
        F.count_distinct(F.when(F.col("orders") > 0, F.col("user_id"))).alias("buyers"))
    return weekly.withColumn("conv_pct", C.pct("buyers", "visitors")).orderBy("week")


def daily_funnel_trend(events: DataFrame) -> DataFrame:
    """Per UTC day and present stage: distinct users and conversion against that day's page views."""
    staged = first_received(events).where(C.is_stage())
    daily = (staged.groupBy(C.utc_date("event_timestamp").alias("day"), C.stage_order().alias("stage_order"))
             .agg(F.count_distinct("user_id").alias("unique_users")))
    per_day = Window.partitionBy("day")
    viewers = F.max(F.when(F.col("stage_order") == 1, F.col("unique_users"))).over(per_day)
    return daily.select("day", F.col("stage_order").cast("int").alias("stage_order"),
                        C.stage_name("stage_order").alias("stage_name"), "unique_users",
                        C.pct("unique_users", viewers).alias("overall_conv_pct")).orderBy("day", "stage_order")


def daily_active_users(events: DataFrame, approx_rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact event count, approximate distinct users and sessions (HyperLogLog)."""
    ev = first_received(events)
    return (ev.groupBy(C.utc_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", approx_rsd).cast("bigint").alias("active_users"),
        F.approx_count_distinct("session_id", approx_rsd).cast("bigint").alias("sessions")).orderBy("day"))


def late_event_report(event_log: DataFrame) -> DataFrame:
    """Per event day: events, events received over an hour late, their share, and the largest lag."""
    ev = first_received(event_log)
    lag = F.unix_micros("received_at") - F.unix_micros("event_timestamp")
    return (ev.groupBy(C.utc_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(lag > LATE_AFTER_MICROS, F.lit(1))).alias("late_events"),
        F.max(lag).alias("_max_lag"))
        .select("event_date", "events", "late_events", C.pct("late_events", "events").alias("late_pct"),
                F.floor(F.col("_max_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_sec"))
        .orderBy("event_date"))


def purchase_latency(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ISO week of users' first page view: viewers, later buyers, conversion, and hours to buy.

    A user's latency is the time from their first page view to their first purchase at or
    after it.  Median and 90th percentile come from ``percentile_approx`` (a quantile
    sketch per week, bounded in size; rank error at most 1/``accuracy``).  The first
    views are one row per user, and the purchase events join them on the user (an inner
    join, so adaptive execution can split a user with very many purchases).
    """
    ev = first_received(events).select("user_id", "event_type", "event_timestamp")
    firsts = (ev.where(F.col("event_type") == "page_view").groupBy("user_id")
              .agg(F.min("event_timestamp").alias("first_view")))
    buys = ev.where(F.col("event_type") == "purchase").select("user_id", F.col("event_timestamp").alias("ts"))
    latency = (buys.join(firsts, "user_id").where(F.col("ts") >= F.col("first_view"))
               .groupBy("user_id", "first_view").agg(F.min("ts").alias("first_buy"))
               .select(C.week_monday("first_view").alias("week"),
                       ((F.unix_micros("first_buy") - F.unix_micros("first_view")) / F.lit(3_600_000_000.0))
                       .alias("hours")))
    viewers = firsts.groupBy(C.week_monday("first_view").alias("week")).agg(F.count(F.lit(1)).alias("viewers"))
    buyers = latency.groupBy("week").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.percentile_approx("hours", 0.5, accuracy).alias("median_hours"),
        F.percentile_approx("hours", 0.9, accuracy).alias("p90_hours"))
    return (viewers.join(buyers, "week", "left").select(
        "week", "viewers", F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        C.pct(F.coalesce("buyers", F.lit(0)), "viewers").alias("conversion_pct"), "median_hours", "p90_hours")
        .orderBy("week"))


# ---- reference SQL (DuckDB) -------------------------------------------------------------

WEEKLY_KPI_TREND_SQL = CLEAN_EVENTS_SQL + f""",
w AS (
  SELECT CAST(date_trunc('week', event_timestamp) AS DATE) AS week, count(DISTINCT user_id) AS users,
         count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE event_type = 'purchase') AS orders,
         CAST(coalesce(sum(revenue) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(18,2)) AS revenue,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'page_view') AS visitors,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
  FROM events GROUP BY 1)
SELECT *, {pct_sql('buyers', 'visitors')} AS conv_pct FROM w
"""

DAILY_FUNNEL_TREND_SQL = CLEAN_EVENTS_SQL + f""",
d AS (
  SELECT CAST(event_timestamp AS DATE) AS day,
         CAST(CASE event_type WHEN 'page_view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'checkout' THEN 3
              WHEN 'purchase' THEN 4 END AS INTEGER) AS stage_order,
         event_type AS stage_name, count(DISTINCT user_id) AS unique_users
  FROM events WHERE event_type IN ('page_view', 'add_to_cart', 'checkout', 'purchase') GROUP BY 1, 2, 3),
v AS (SELECT *, max(unique_users) FILTER (WHERE stage_order = 1) OVER (PARTITION BY day) AS viewers FROM d)
SELECT day, stage_order, stage_name, unique_users, {pct_sql('unique_users', 'viewers')} AS overall_conv_pct FROM v
"""

LATE_EVENT_REPORT_SQL = CLEAN_EVENTS_SQL + f""",
l AS (
  SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS events,
         count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_timestamp) > 3600000000) AS late_events,
         max(epoch_us(received_at) - epoch_us(event_timestamp)) AS max_lag
  FROM events GROUP BY 1)
SELECT event_date, events, late_events, {pct_sql('late_events', 'events')} AS late_pct,
       CAST(floor(max_lag / 1000000) AS BIGINT) AS max_lag_sec
FROM l
"""
