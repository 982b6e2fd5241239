"""Session-level and user-level views of the event log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import columns as C
from growthlens.functions.sql_rounding import pct_sql
from growthlens.operators.dedup import CLEAN_EVENTS_SQL, first_received
from growthlens.schemas import FUNNEL_STAGES, MONEY_SUM


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: users, events, first/last time, duration, deepest stage, revenue."""
    ev = first_received(events)
    is_purchase = F.col("event_type") == "purchase"
    return ev.groupBy("session_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.coalesce(F.max(C.stage_order()), F.lit(0)).cast("int").alias("deepest_stage"),
        C.money_sum(F.when(is_purchase, F.col("revenue"))).alias("revenue"),
    ).select("session_id", "users", "events", "first_event_at", "last_event_at",
             F.floor((F.unix_micros("last_event_at") - F.unix_micros("first_event_at")) / F.lit(1_000_000))
             .cast("bigint").alias("duration_sec"),
             "deepest_stage", "revenue")


def session_ordered_funnel(events: DataFrame) -> DataFrame:
    """Sessions passing the stages in time order: t1 = first page view, t_k = first stage-k event at or after t_(k-1).

    Each step is an inner join of one stage's events to the sessions that reached the
    previous step (one row each), then a per-session minimum.  Inner joins let adaptive
    execution split a session with a huge number of events across tasks, and partial
    aggregation shrinks it before the shuffle; no session's events ever sit in one window
    partition.  Every step's count reads the same (session_id, t) table the next step
    joins, so Spark computes each step's shuffles once and reuses them.
    """
    staged = (first_received(events).where(C.is_stage())
              .select("session_id", C.stage_order().alias("stage"), "event_timestamp"))
    reached = (staged.where(F.col("stage") == 1).groupBy("session_id")
               .agg(F.min("event_timestamp").alias("t")))
    counts = [reached.agg(F.lit(1).alias("stage_order"), F.count("t").alias("sessions"))]
    for order in range(2, len(FUNNEL_STAGES) + 1):
        step = staged.where(F.col("stage") == order).select("session_id", F.col("event_timestamp").alias("ts"))
        reached = (step.join(reached, "session_id").where(F.col("ts") >= F.col("t"))
                   .groupBy("session_id").agg(F.min("ts").alias("t")))
        counts.append(reached.agg(F.lit(order).alias("stage_order"), F.count("t").alias("sessions")))
    all_counts = reduce(DataFrame.unionByName, counts)
    w = Window.orderBy("stage_order")
    first = F.first("sessions").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev_sessions = F.lag("sessions").over(w)
    is_first = F.col("stage_order") == 1
    return all_counts.select(
        F.col("stage_order").cast("int").alias("stage_order"), C.stage_name("stage_order").alias("stage_name"),
        F.col("sessions").cast("bigint").alias("sessions"),
        F.when(is_first, F.lit(100.0)).otherwise(C.pct("sessions", prev_sessions)).alias("step_conv_pct"),
        F.when(is_first, F.lit(100.0)).otherwise(C.pct("sessions", first)).alias("overall_conv_pct")).orderBy("stage_order")


def heavy_user_report(events: DataFrame, k: int = 20) -> DataFrame:
    """Users ranked by event count (ties share a rank); those with rank ≤ k."""
    ev = first_received(events)
    is_purchase = F.col("event_type") == "purchase"
    per_user = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.when(is_purchase, F.lit(1))).alias("purchases"),
        F.coalesce(C.money_sum(F.when(is_purchase, F.col("revenue"))), F.lit(0).cast(MONEY_SUM)).alias("revenue"))
    w = Window.orderBy(F.col("events").desc())
    return (per_user.withColumn("event_rank", F.rank().over(w).cast("int")).where(F.col("event_rank") <= k)
            .select("user_id", "event_rank", "events", "sessions", "purchases", "revenue")
            .orderBy("event_rank", "user_id"))


# ---- reference SQL (DuckDB) -------------------------------------------------------------

SESSION_SUMMARY_SQL = CLEAN_EVENTS_SQL + """
SELECT session_id, count(DISTINCT user_id) AS users, count(*) AS events,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
       CAST(floor((epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000) AS BIGINT) AS duration_sec,
       CAST(coalesce(max(CASE event_type WHEN 'page_view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'checkout' THEN 3
                                    WHEN 'purchase' THEN 4 END), 0) AS INTEGER) AS deepest_stage,
       CAST(sum(revenue) FILTER (WHERE event_type = 'purchase') AS DECIMAL(18,2)) AS revenue
FROM events GROUP BY session_id
"""

SESSION_ORDERED_FUNNEL_SQL = CLEAN_EVENTS_SQL + f""",
t1 AS (SELECT session_id, min(event_timestamp) AS t FROM events WHERE event_type = 'page_view' GROUP BY 1),
t2 AS (SELECT e.session_id, min(e.event_timestamp) AS t FROM events e JOIN t1 USING (session_id)
       WHERE e.event_type = 'add_to_cart' AND e.event_timestamp >= t1.t GROUP BY 1),
t3 AS (SELECT e.session_id, min(e.event_timestamp) AS t FROM events e JOIN t2 USING (session_id)
       WHERE e.event_type = 'checkout' AND e.event_timestamp >= t2.t GROUP BY 1),
t4 AS (SELECT e.session_id, min(e.event_timestamp) AS t FROM events e JOIN t3 USING (session_id)
       WHERE e.event_type = 'purchase' AND e.event_timestamp >= t3.t GROUP BY 1),
c AS (SELECT 1 AS stage_order, 'page_view' AS stage_name, (SELECT count(*) FROM t1) AS sessions
      UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM t2)
      UNION ALL SELECT 3, 'checkout', (SELECT count(*) FROM t3)
      UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM t4)),
f AS (SELECT *, lag(sessions) OVER (ORDER BY stage_order) AS prev,
             first_value(sessions) OVER (ORDER BY stage_order) AS top FROM c)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage_name, CAST(sessions AS BIGINT) AS sessions,
       CASE WHEN stage_order = 1 THEN 100.0 ELSE {pct_sql('sessions', 'prev')} END AS step_conv_pct,
       CASE WHEN stage_order = 1 THEN 100.0 ELSE {pct_sql('sessions', 'top')} END AS overall_conv_pct
FROM f
"""

HEAVY_USER_REPORT_SQL = CLEAN_EVENTS_SQL + """,
u AS (
  SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         CAST(coalesce(sum(revenue) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(18,2)) AS revenue
  FROM events GROUP BY user_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY events DESC) AS INTEGER) AS event_rank FROM u)
SELECT user_id, event_rank, events, sessions, purchases, revenue FROM r WHERE event_rank <= 20
"""
