"""Scores of every buyer by recency, orders and revenue, exact without ranking all buyers in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import columns as C
from growthlens.operators.dedup import first_received
from growthlens.schemas import MONEY_SUM
from growthlens.session import kept

SCORES = 5


def below(rows: DataFrame, column: str) -> DataFrame:
    """(column, below) for each distinct value: how many rows have a smaller one.

    Rows are counted per value, the values dealt to ranges, and each range adds up its own counts; the
    ranges before it add one number each.
    """
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = kept(counts.repartitionByRange(parts, column).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("part").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    own = ranges.select(column, "part", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("own"))
    return own.join(starts, "part").select(column, (F.col("start") + F.col("own")).alias("below"))


def value_scores(events: DataFrame) -> DataFrame:
    """One row per buyer, with scores from 1 (worst) to 5 by how many buyers do worse; equal buyers score alike."""
    log = first_received(events)
    latest = log.agg(F.max(F.unix_micros("event_timestamp"))).first()[0]
    buyers = kept(log.where("event_type = 'purchase'").groupBy("user_id").agg(
        F.max("event_timestamp").alias("last_purchase_at"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(C.money_sum("revenue"), F.lit(0).cast(MONEY_SUM)).alias("revenue")))
    total = buyers.count()
    scored = buyers
    for column, score in (("last_purchase_at", "recency_score"), ("orders", "orders_score"), ("revenue", "revenue_score")):
        worse = below(buyers, column).select(column, (1 + F.floor(SCORES * F.col("below") / F.lit(total))).cast("int").alias(score))
        scored = scored.join(worse, column)
    age = F.lit(latest).cast("bigint") - F.unix_micros("last_purchase_at")
    return scored.select("user_id", "last_purchase_at", F.floor(age / 86_400_000_000).cast("bigint").alias("recency_days"),
                         "orders", "revenue", "recency_score", "orders_score", "revenue_score")
