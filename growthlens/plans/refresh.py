"""Scheduled refresh of every dashboard table.

The raw event log is deduplicated once into the clean events table (partitioned by
event_date).  From it come the user profiles and, from those, the cohort table, each built
and stored once; the funnel and cohort reports read only these.  The other reports read the
clean events, so the deduplication shuffle is paid once per refresh instead of once per report.

A refresh is restartable: every table is written into its own attempt folder and then
committed in a small log, so rerunning into the same folder after a failure reuses the
committed tables (including the clean events) and redoes only the rest.  Nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators import experiments, funnel, products, profiles
from growthlens.schemas import EVENTS_TABLE_SCHEMA
from growthlens.sources import commits
from growthlens.sources.writers import clean_events_table, write_snapshot


def dashboard_reports(events: DataFrame, assignments: DataFrame, registry: DataFrame) -> dict[str, DataFrame]:
    """The dashboard tables that need clean events or raw assignments; the others follow from the user profiles."""
    return {
        "segmented_funnel_device": funnel.segmented_funnel(events, ["device_type"]),
        "segmented_funnel_country": funnel.segmented_funnel(events, ["country"]),
        "category_revenue": funnel.category_revenue(events),
        "top_products": products.top_products(events, k=20),
        "kpi_overview": funnel.kpi_overview(events),
        "experiment_results": experiments.results_table(experiments.experiment_results(assignments, registry)),
    }


def _write_once(spark: SparkSession, out_dir: str, name: str, build) -> str:
    """Path of table ``name``'s committed attempt, writing it with ``build(path)`` if there is none."""
    log = f"{out_dir}/_commits"
    done = commits.committed(spark, log)
    if name in done:
        return f"{out_dir}/{name}/{done[name]}"
    attempt = commits.new_attempt()
    path = f"{out_dir}/{name}/{attempt}"
    build(path)
    commits.commit(spark, log, name, attempt)
    return path


def refresh(spark: SparkSession, event_log: DataFrame, assignments: DataFrame, registry: DataFrame,
            out_dir: str) -> DataFrame:
    """Write the clean events, the user profiles and every report under ``out_dir``; return (table, path, rows)."""
    events_path = _write_once(spark, out_dir, "events", lambda p: write_snapshot(
        clean_events_table(event_log), p, EVENTS_TABLE_SCHEMA, ["event_date"]))
    events = spark.read.parquet(events_path)
    manifest = [("events", events_path)]

    def stored(name: str, table: DataFrame) -> DataFrame:
        path = _write_once(spark, out_dir, name, lambda p: table.write.mode("errorifexists").parquet(p))
        manifest.append((name, path))
        return spark.read.parquet(path)

    users = stored("user_profiles", profiles.user_profiles(events))
    activity = stored("cohort_activity", profiles.cohort_activity(users))
    for name, report in {**profiles.profile_reports(users, activity), **dashboard_reports(events, assignments, registry)}.items():
        stored(name, report)
    counts = [(name, path, spark.read.parquet(path).count()) for name, path in manifest]
    return spark.createDataFrame(counts, "table_name string, path string, rows bigint").withColumn(
        "refreshed_at", F.current_timestamp())
