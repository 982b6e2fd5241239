"""A daily KPI table kept up to date from each day's arrivals.

Events arrive in batches, one per UTC date of ``received_at``.  An event counts once, from its
earliest-received row, on the date it happened; so a late event restates a past day.  The state
folder holds two Parquet tables:

* ``arrivals/run=…/event_date=…``: the new events of the batches that a run applied
* ``kpis/run=…``: the figures of the days that the run touched, and the batches it applied.  It is
  written last, in one file, and so records the batches.

A run reads its batches, the ids of earlier arrivals and the arrivals of the days it touches.  Every
figure follows from the arrivals alone, so applying batches one by one, together or again gives the
same table.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import utc_date
from growthlens.operators.dedup import first_received
from growthlens.schemas import MONEY_SUM
from growthlens.session import kept
from growthlens.sources.writers import rebalanced

ARRIVALS = ("event_id bigint, user_id string, session_id string, event_type string, revenue decimal(10,2), batch date, "
            "event_date date, run string")
KPI_COLUMNS = ["event_date", "users", "sessions", "orders", "revenue", "first_orders", "first_revenue", "last_changed"]
KPIS = ("event_date date, users bigint, sessions bigint, orders bigint, revenue decimal(18,2), first_orders bigint, "
        "first_revenue decimal(18,2), last_changed date, batch date, run string")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing has been applied yet


def applied_batches(spark: SparkSession, state_dir: str) -> DataFrame:
    """(batch) for every applied batch."""
    return _read(spark, f"{state_dir}/kpis", KPIS).where("batch IS NOT NULL").select("batch").distinct()


def daily_kpis(spark: SparkSession, state_dir: str) -> DataFrame:
    """The KPI table: one row per event date, from the latest run that touched it."""
    newest = F.row_number().over(Window.partitionBy("event_date").orderBy(F.desc("run")))
    rows = _read(spark, f"{state_dir}/kpis", KPIS).where("event_date IS NOT NULL")
    return rows.withColumn("newest", newest).where("newest = 1").select(*KPI_COLUMNS)


def figures(arrivals: DataFrame) -> DataFrame:
    """The KPI rows of the days of (event_id, user_id, session_id, event_type, revenue, batch, event_date)."""
    order = F.col("event_type") == "purchase"
    early = order & (F.col("batch") <= F.col("event_date"))

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("revenue"))), F.lit(0)).cast(MONEY_SUM)

    # One row per user and per session of a day first, so that no day is counted in one task.
    kinds = F.explode(F.array(F.struct(F.lit(1).alias("user"), F.col("user_id").alias("key")), F.struct(F.lit(0).alias("user"), F.col("session_id").alias("key"))))
    distinct = arrivals.select("event_date", kinds.alias("k")).select("event_date", "k.*").distinct()
    people = distinct.groupBy("event_date").agg(F.sum("user").alias("users"), F.sum(1 - F.col("user")).alias("sessions"))
    sums = arrivals.groupBy("event_date").agg(
        F.count(F.when(order, 1)).alias("orders"), total(order).alias("revenue"), F.count(F.when(early, 1)).alias("first_orders"),
        total(early).alias("first_revenue"), F.max("batch").alias("last_changed"))
    return people.join(sums, "event_date").select(*KPI_COLUMNS)


def apply_batches(spark: SparkSession, event_log: DataFrame, state_dir: str) -> None:
    """Apply the batches of ``event_log`` that have not been applied yet."""
    rows = event_log.withColumn("batch", utc_date("received_at"))
    batches = kept(rows.select("batch").distinct().join(applied_batches(spark, state_dir), "batch", "left_anti"))
    first = batches.agg(F.min(F.unix_date("batch"))).first()[0]
    if first is None:
        return
    rows = rows.where(F.col("received_at") >= F.timestamp_seconds(F.lit(first * 86_400)))
    runs = _read(spark, f"{state_dir}/kpis", KPIS).select("run").distinct()
    earlier = _read(spark, f"{state_dir}/arrivals", ARRIVALS).join(runs, "run", "left_semi")
    run = f"{runs.count():08d}-{uuid.uuid4().hex}"
    new = (first_received(rows.join(batches, "batch", "left_semi")).join(earlier.select("event_id"), "event_id", "left_anti")
           .select("event_id", "user_id", "session_id", "event_type", "revenue", "batch", utc_date("event_timestamp").alias("event_date")))
    rebalanced(new, ["event_date"]).write.partitionBy("event_date").parquet(f"{state_dir}/arrivals/run={run}")
    new = _read(spark, f"{state_dir}/arrivals/run={run}", ARRIVALS).drop("run")
    touched = new.select("event_date").distinct()
    changed = figures(earlier.drop("run").join(touched, "event_date", "left_semi").unionByName(new))
    changed.unionByName(batches, allowMissingColumns=True).coalesce(1).write.parquet(f"{state_dir}/kpis/run={run}")
