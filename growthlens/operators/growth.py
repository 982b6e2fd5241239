"""Each week's active users as new, retained, returning and lost ones, with the revenue they bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import columns as C
from growthlens.operators.dedup import first_received
from growthlens.schemas import MONEY_SUM

GROUPS = ["new", "retained", "returning"]


def growth_accounting(events: DataFrame) -> DataFrame:
    """One row per week from the log's first to its last, also without events.

    Events are reduced to one row per user and week; a user's week before, if any, says which group they are in.
    """
    bought = F.when(F.col("event_type") == "purchase", F.col("revenue"))
    weeks = first_received(events).groupBy("user_id", C.week_monday("event_timestamp").alias("week")).agg(F.sum(bought).alias("revenue"))
    before = F.lag("week").over(Window.partitionBy("user_id").orderBy("week"))
    group = F.when(before.isNull(), "new").when(F.datediff("week", before) == 7, "retained").otherwise("returning")
    rows = weeks.select("week", "revenue", group.alias("group"))
    sums = rows.groupBy("week").agg(
        F.count(F.lit(1)).alias("active_users"), *[F.count(F.when(F.col("group") == g, 1)).alias(f"{g}_users") for g in GROUPS],
        *[F.sum(F.when(F.col("group") == g, F.col("revenue"))).alias(f"{g}_revenue") for g in GROUPS])
    every = sums.agg(F.min("week").alias("start"), F.max("week").alias("end")).where("start IS NOT NULL").select(
        F.explode(F.expr("sequence(start, end, interval 7 days)")).alias("week"))
    counts = ["active_users", *[f"{g}_users" for g in GROUPS]]
    filled = every.join(sums, "week", "left").select(
        "week", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(f"{g}_revenue", F.lit(0)).cast(MONEY_SUM).alias(f"{g}_revenue") for g in GROUPS])
    last = F.coalesce(F.lag("active_users").over(Window.orderBy("week")), F.lit(0))  # one row per week
    return filled.withColumn("lost_users", last - F.col("retained_users")).select(
        "week", *counts, "lost_users", *[f"{g}_revenue" for g in GROUPS],
        C.ratio(F.col("new_users") + F.col("returning_users"), "lost_users", 2).alias("quick_ratio"))
