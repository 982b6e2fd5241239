"""Days on which a device's users, orders or revenue leave their recent range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import columns as C
from growthlens.operators.dedup import first_received

BASELINE_DAYS = 28
LIMIT = 3
METRICS = ["users", "orders", "revenue"]


def daily_metrics(events: DataFrame) -> DataFrame:
    """(event_date, device_type, users, orders, revenue) for every day of the log and every device that occurs, silent or not."""
    order = F.col("event_type") == "purchase"
    # Users first, as a device may have very many on a day.
    users = first_received(events).groupBy(C.utc_date("event_timestamp").alias("event_date"), "device_type", "user_id").agg(
        F.count(F.when(order, 1)).alias("orders"), F.sum(F.when(order, F.col("revenue"))).alias("revenue"))
    days = users.groupBy("event_date", "device_type").agg(
        F.count(F.lit(1)).alias("users"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    # One row per day and device from here on.  A device's row carries its days; missing ones are filled in.
    span = Window.partitionBy()
    spans = days.select("*", F.min("event_date").over(span).alias("start"), F.max("event_date").over(span).alias("end"))
    devices = spans.groupBy("device_type").agg(F.first("start").alias("start"), F.first("end").alias("end"), F.map_from_entries(
        F.collect_list(F.struct("event_date", F.struct(*METRICS)))).alias("days"))
    grid = devices.select("device_type", "days", F.explode(F.sequence("start", "end")).alias("event_date"))
    found = F.try_element_at("days", F.col("event_date"))
    return grid.select("event_date", "device_type", *[F.coalesce(found[m], F.lit(0)).alias(m) for m in METRICS])


def kpi_deviations(events: DataFrame) -> DataFrame:
    """Each day's metrics against the 28 days before: mean, deviation in standard deviations, and whether to alert.

    After 28 equal values there is no deviation, and any other value alerts.
    """
    series = daily_metrics(events).select("event_date", "device_type", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(38,2)").alias("exact")) for m in METRICS])))
    days = Window.partitionBy("device_type", "metric").orderBy("event_date")
    baseline = days.rowsBetween(-BASELINE_DAYS, -1)
    value = F.col("exact").cast("double")
    rows = series.select(
        "event_date", "device_type", "metric", "exact", value.alias("value"), F.row_number().over(days).alias("day"),
        F.avg(value).over(baseline).alias("mean"), F.stddev_samp(value).over(baseline).alias("std"),
        F.min("exact").over(baseline).alias("low"), F.max("exact").over(baseline).alias("high")).where(F.col("day") > BASELINE_DAYS)
    flat = F.col("low") == F.col("high")
    deviation = F.when(~flat, (F.col("value") - F.col("mean")) / F.col("std"))
    return rows.select(
        "event_date", "device_type", "metric", F.round("value", 2).alias("value"), F.round("mean", 4).alias("baseline_mean"),
        F.when(flat, 0.0).otherwise(F.round("std", 4)).alias("baseline_std"), F.round(deviation, 4).alias("deviation"),
        F.when(flat, F.col("exact") != F.col("low")).otherwise(F.abs(deviation) > LIMIT).alias("is_alert"))
