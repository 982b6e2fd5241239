"""Loads event CSV files into an existing events table by appending the events it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.schemas import EVENT_COLUMNS
from growthlens.session import kept, new_output_dir
from growthlens.sources import csv_files, landing, writers


def new_events(lines: DataFrame, table: DataFrame) -> DataFrame:
    """Accepted ``lines`` whose event id is not in ``table``, one per id: smallest file name, then lowest line number."""
    typed = lines.where("reason is null").select(
        "file_name", "line_no", landing.event_key().alias("event_id"), "user_id", "session_id", "event_type",
        landing.iso_timestamp("event_timestamp").alias("event_timestamp"), "product_id", "category",
        landing.plain_revenue().alias("revenue"), "device_type", "country")
    first = F.row_number().over(Window.partitionBy("event_id").orderBy("file_name", "line_no"))
    return (typed.withColumn("first", first).where("first = 1").select(*EVENT_COLUMNS)
            .join(table.select("event_id"), "event_id", "left_anti"))


def append_event_csv(spark: SparkSession, folder: str, table_path: str) -> dict:
    """Append the new events of all files under ``folder``; rows already in the table are not rewritten.

    Rejected lines are written with file name, line number and reason to a new folder.
    Returns that folder, and the table's rows and distinct users after the load.  Loading the
    same files again appends nothing.
    """
    lines = csv_files.read_event_csv(spark, folder)
    rejected = new_output_dir(spark, "event_csv_quarantine")
    lines.where("reason is not null").select("file_name", "line_no", "reason").write.parquet(rejected)
    # Kept first, since the table must not change while it is read.
    writers.append_events(kept(new_events(lines, spark.read.parquet(table_path))), table_path)
    after = spark.read.parquet(table_path).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")).first()
    return {"quarantine": rejected, "rows": after["rows"], "users": after["users"]}
