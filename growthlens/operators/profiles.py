"""One row per user with what the funnel, cohort and value reports need, so that they need not read the events.

Events are first reduced to one row per visit and week (and device and country: with all texts among
the keys, Spark adds up in hash maps and need not sort the events), then per user and week, then per
user.  Each step adds up what the one before left, so a user with a tenth of all events is spread
over many tasks until only their weeks are left.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import columns as C
from growthlens.operators import cohorts, funnel
from growthlens.operators.dedup import first_received
from growthlens.schemas import FUNNEL_STAGES, MONEY_SUM

_COUNTS = ["page_views", "cart_adds", "checkouts", "orders"]  # in the order of the funnel stages


def _instant(time: Column) -> Column:
    """``time`` as a number, with room for every event_id before the next microsecond."""
    return F.coalesce(F.unix_micros(time), F.lit(0)).cast("decimal(19,0)") * F.lit(Decimal(2 * 10**19))


def user_profiles(events: DataFrame) -> DataFrame:
    """Per user: first and last event, cohort week, sessions, events per funnel stage, revenue, and orders by week.

    ``order_weeks`` has an entry for each week with an order, with its number since the cohort week.
    """
    is_purchase = F.col("event_type") == "purchase"
    week = C.week_monday("event_timestamp").alias("week")  # NULL only for events without a time
    time = F.col("event_timestamp")
    first_id = F.min(_instant(time) + F.col("event_id").cast("decimal(19,0)")) - _instant(F.min(time))
    visits = first_received(events).groupBy("user_id", "session_id", week, "device_type", "country").agg(
        F.min(time).alias("event_timestamp"), first_id.cast("bigint").alias("event_id"), F.max(time).alias("last_event_at"),
        *[F.count(F.when(F.col("event_type") == stage, 1)).alias(c) for (_, stage), c in zip(FUNNEL_STAGES, _COUNTS)],
        C.money_sum(F.when(is_purchase, F.col("revenue"))).alias("revenue"))
    # A session that goes on into another week counts once.
    part = F.row_number().over(Window.partitionBy("user_id", "session_id").orderBy("week"))
    sums = [F.sum(c).alias(c) for c in [*_COUNTS, "revenue"]]
    start = F.struct("event_timestamp", "event_id", "device_type", "country")
    weeks = visits.withColumn("begins", C.flag(part == 1)).groupBy("user_id", "week").agg(
        F.min(start).alias("first"), F.max("last_event_at").alias("last_event_at"), F.sum("begins").alias("sessions"), *sums)
    ordered = F.when(F.col("orders") > 0, F.struct("week", "orders", "revenue"))
    users = weeks.groupBy("user_id").agg(
        F.min("first").alias("first"), F.max("last_event_at").alias("last_event_at"), F.sum("sessions").alias("sessions"), *sums,
        F.array_sort(F.collect_list(ordered)).alias("weeks"))
    cohort_week = C.week_monday("first.event_timestamp")
    return users.withColumn("cohort_week", cohort_week).select(
        "user_id", F.col("first.event_timestamp").alias("first_event_at"), "last_event_at", "cohort_week",
        F.col("first.device_type").alias("first_device"), F.col("first.country").alias("first_country"), "sessions", *_COUNTS,
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        F.transform("weeks", lambda w: F.struct(
            C.weeks_between(w["week"], F.col("cohort_week")).alias("week_number"), w["orders"].alias("orders"),
            w["revenue"].cast(MONEY_SUM).alias("revenue"))).alias("order_weeks"))


def stage_users(profiles: DataFrame) -> DataFrame:
    """(stage_order, unique_users) for every funnel stage that occurs, like ``funnel.stage_users``."""
    reached = profiles.agg(*[F.count(F.when(F.col(c) > 0, 1)).alias(c) for c in _COUNTS])
    stages = F.array(*[F.struct(F.lit(order).alias("stage_order"), F.col(c).alias("unique_users"))
                       for (order, _), c in zip(FUNNEL_STAGES, _COUNTS)])
    return reached.select(F.inline(stages)).where("unique_users > 0")


def cohort_activity(profiles: DataFrame, max_week: int = cohorts.MAX_WEEK) -> DataFrame:
    """One row per cohort week, like ``cohorts.cohort_activity``."""
    def week(n: int) -> Column:
        return F.try_element_at(F.filter("order_weeks", lambda w: w["week_number"] == n), F.lit(1)).alias(f"w_{n}")

    users = profiles.select("cohort_week", C.week_monday("last_event_at").alias("last_week"), *map(week, range(max_week + 1)))
    per_week = [[F.count(f"w_{n}").alias(f"b_{n}"), F.sum(f"w_{n}.revenue").alias(f"r_{n}")] for n in range(max_week + 1)]
    return users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("size"), F.max("last_week").alias("last_week"),
                                            *[c for pair in per_week for c in pair])


def cohort_sizes(profiles: DataFrame) -> DataFrame:
    """Users per cohort week, ranked newest first."""
    return cohorts.ranked_sizes(profiles.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size")))


def profile_reports(profiles: DataFrame, activity: DataFrame) -> dict[str, DataFrame]:
    """The funnel and cohort reports, from stored profiles and their stored ``cohort_activity``."""
    stages = stage_users(profiles)
    return {
        "funnel_metrics": funnel.funnel_from_counts(stages),
        "funnel_dropoff_severity": funnel.dropoff_severity(funnel.funnel_from_counts(stages)),
        "cohort_sizes": cohort_sizes(profiles),
        "cohort_retention": cohorts.retention_of(activity),
        "cohort_revenue": cohorts.revenue_of(activity),
        "retention_matrix": cohorts.matrix_of(activity),
        "retention_summary": cohorts.summary_of(activity),
    }
