"""Caller-supplied SQL with named parameters over the clean events and the A/B table.

The text runs through ``spark.sql(sql, args=..., **views)``: ``:name`` parameters are
bound as literals by Spark's parser (no string formatting of values, so no injection),
and ``{events}`` / ``{ab_test}`` refer to the DataFrames passed in, which PySpark exposes
under private view names for the duration of the call, so the caller's catalog is never
touched.  The statement is planned by Catalyst like any other query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators.dedup import first_received
from growthlens.sources import tables
from growthlens.sources.writers import split_assignments

# Example: buyers and revenue per experiment arm after a date, for one event type.
ARM_REVENUE_SQL = """
SELECT a.experiment_id, a.group_name, count(DISTINCT e.user_id) AS users, count(*) AS events,
       CAST(sum(e.revenue) AS DECIMAL(18,2)) AS revenue
FROM {events} e JOIN {ab_test} a ON e.user_id = a.user_id
WHERE e.event_type = :event_type AND e.event_timestamp >= :since AND e.event_timestamp >= a.assigned_at
GROUP BY a.experiment_id, a.group_name
"""
ARM_REVENUE_ARGS = {"event_type": "purchase", "since": dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)}


def run_sql(spark: SparkSession, sql: str, args: dict | None = None, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run ``sql`` with named parameters ``args``; ``{name}`` in the text refers to ``views[name]``."""
    return spark.sql(sql, args=args or {}, **(views or {}))


def standard_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """``events`` (one row per event id) and ``ab_test`` (valid first assignments)."""
    kept, _ = split_assignments(tables.read_ab_assignment(spark, data_dir))
    return {"events": first_received(tables.read_event_log(spark, data_dir)).drop("received_at"), "ab_test": kept}


def ad_hoc_parameterised_query(spark: SparkSession, data_dir: str, sql: str = ARM_REVENUE_SQL,
                               args: dict | None = None) -> DataFrame:
    return run_sql(spark, sql, ARM_REVENUE_ARGS if args is None else args, standard_views(spark, data_dir))
