"""Data-quality reports over the raw tables: constraint violations, duplicates, lateness, domains.

Each report is a single aggregation pass (or two, where rows per key must be counted
first); none of them gathers a key's rows in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.schemas import ARMS, DEVICE_TYPES, STAGE_NAMES

MAX_ID_LENGTH = 50      # user_id, session_id and event_type are VARCHAR(50) in the events schema
MAX_DEVICE_LENGTH = 20  # device_type is VARCHAR(20)

EVENT_RULES = ["duplicate_event_id", "null_required", "unknown_event_type", "revenue_on_non_purchase",
               "purchase_without_revenue", "negative_revenue", "over_length"]
AB_RULES = ["duplicate_user", "bad_group", "bad_converted", "converter_without_value",
            "value_without_conversion", "value_out_of_range"]


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _rules_to_rows(one_row: DataFrame, rules: list[str]) -> DataFrame:
    return one_row.unpivot([], rules, "rule", "violations").select(
        "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def event_constraint_check(event_log: DataFrame) -> DataFrame:
    """Rows of the raw event log breaking each rule of the events schema (all seven rules)."""
    et, rev = F.col("event_type"), F.col("revenue")
    row_rules = event_log.agg(
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("duplicate_event_id"),
        _count_if(F.col("user_id").isNull() | F.col("session_id").isNull() | et.isNull()
                  | F.col("event_timestamp").isNull()).alias("null_required"),
        _count_if(~F.coalesce(et.isin(*STAGE_NAMES), F.lit(False))).alias("unknown_event_type"),
        _count_if(rev.isNotNull() & ~F.coalesce(et == "purchase", F.lit(False))).alias("revenue_on_non_purchase"),
        _count_if((et == "purchase") & rev.isNull()).alias("purchase_without_revenue"),
        _count_if(rev < 0).alias("negative_revenue"),
        _count_if((F.length("user_id") > MAX_ID_LENGTH) | (F.length("session_id") > MAX_ID_LENGTH)
                  | (F.length("event_type") > MAX_ID_LENGTH) | (F.length("device_type") > MAX_DEVICE_LENGTH))
        .alias("over_length"))
    return _rules_to_rows(row_rules, EVENT_RULES)


def ab_constraint_check(assignments: DataFrame) -> DataFrame:
    """Rows of the raw assignments breaking each rule of the A/B schema (all six rules)."""
    conv, val = F.col("converted"), F.col("order_value")
    row_rules = assignments.agg(
        (F.count(F.lit(1)) - F.count_distinct("experiment_id", "user_id")).alias("duplicate_user"),
        _count_if(~F.coalesce(F.col("group_name").isin(*ARMS), F.lit(False))).alias("bad_group"),
        _count_if(~F.coalesce(conv.isin(0, 1), F.lit(False))).alias("bad_converted"),
        _count_if((conv == 1) & val.isNull()).alias("converter_without_value"),
        _count_if((conv == 0) & val.isNotNull()).alias("value_without_conversion"),
        _count_if(val < 0).alias("value_out_of_range"))
    return _rules_to_rows(row_rules, AB_RULES)


def load_verification(event_log: DataFrame, assignments: DataFrame) -> DataFrame:
    """One row: distinct event ids, assignment rows, distinct users in the events."""
    ab_rows = assignments.agg(F.count(F.lit(1))).scalar()
    users = event_log.agg(F.count_distinct("user_id")).scalar()  # apart, so no distinct count multiplies the rows
    return event_log.agg(F.count_distinct("event_id").alias("events_rows"), ab_rows.alias("ab_rows"),
                         users.alias("unique_users"))


def duplicate_event_report(event_log: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, first and last delivery, whether content differs.

    Content is every column but the delivery time.  Each row is reduced to two hashes of it
    before the shuffle, and an id's copies differ if any hash does, so neither wide rows nor
    an id with very many copies burden a task.
    """
    content = [c for c in event_log.columns if c not in ("event_id", "received_at")]
    nulls = [F.col(c).isNull() for c in content]  # a null column leaves a hash as it is
    rows = event_log.select("event_id", "received_at", F.xxhash64(*content, *nulls).alias("h1"),
                            F.xxhash64(F.lit(1), *content, *nulls).alias("h2"))
    differs = (F.min("h1") != F.max("h1")) | (F.min("h2") != F.max("h2"))
    return (rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        differs.alias("content_differs"))
        .where(F.col("copies") > 1))


def assignment_conflicts(assignments: DataFrame) -> DataFrame:
    """(experiment, user) pairs assigned more than once: count, first and last arm, switched.

    Rows are ordered by (assigned_at, group_name); first and last are the ends of that order.
    """
    order = F.struct("assigned_at", "group_name")
    return (assignments.groupBy("experiment_id", "user_id").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.min_by("group_name", order).alias("first_group"),
        F.max_by("group_name", order).alias("last_group"),
        F.min("group_name").alias("_g_lo"), F.max("group_name").alias("_g_hi"))
        .where(F.col("assignments") > 1)
        .select("experiment_id", "user_id", "assignments", "first_group", "last_group",
                (F.col("_g_lo") != F.col("_g_hi")).alias("switched")))


def assignment_window_check(assignments: DataFrame, registry: DataFrame) -> DataFrame:
    """Per experiment in either table: rows, registered, rows before start, rows at or after end."""
    reg = registry.select("experiment_id", "started_at", "ended_at", F.lit(True).alias("registered"))
    per_exp = (assignments.join(reg.select("experiment_id", "started_at", "ended_at"), "experiment_id", "left")
               .groupBy("experiment_id").agg(
                   F.count(F.lit(1)).alias("row_count"),
                   _count_if(F.col("assigned_at") < F.col("started_at")).alias("before_start"),
                   _count_if(F.col("ended_at").isNotNull() & (F.col("assigned_at") >= F.col("ended_at")))
                   .alias("after_end")))
    return (per_exp.join(reg.select("experiment_id", "registered"), "experiment_id", "full")
            .select("experiment_id", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce("registered", F.lit(False)).alias("registered"),
                    F.coalesce("before_start", F.lit(0)).cast("bigint").alias("before_start"),
                    F.coalesce("after_end", F.lit(0)).cast("bigint").alias("after_end")))


def unknown_value_report(event_log: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per (table.column, stored value) outside the documented domain: number of rows holding it."""
    def outside(df: DataFrame, column: str, domain: list[str], label: str) -> DataFrame:
        c = F.col(column)
        return (df.where(c.isNotNull() & ~c.isin(*domain)).groupBy(c.alias("value"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(label).alias("column_name"), "value", "row_count"))

    parts = [outside(event_log, "event_type", STAGE_NAMES, "event_log.event_type"),
             outside(event_log, "device_type", DEVICE_TYPES, "event_log.device_type"),
             outside(assignments, "group_name", ARMS, "ab_assignment.group_name")]
    return reduce(DataFrame.unionByName, parts)


# ---- reference SQL (DuckDB) -------------------------------------------------------------

EVENT_CONSTRAINT_CHECK_SQL = """
WITH r AS (
  SELECT
    count(*) FILTER (WHERE user_id IS NULL OR session_id IS NULL OR event_type IS NULL OR event_timestamp IS NULL) AS null_required,
    count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('page_view', 'add_to_cart', 'checkout', 'purchase')) AS unknown_event_type,
    count(*) FILTER (WHERE revenue IS NOT NULL AND (event_type IS NULL OR event_type <> 'purchase')) AS revenue_on_non_purchase,
    count(*) FILTER (WHERE event_type = 'purchase' AND revenue IS NULL) AS purchase_without_revenue,
    count(*) FILTER (WHERE revenue < 0) AS negative_revenue,
    count(*) FILTER (WHERE length(user_id) > 50 OR length(session_id) > 50 OR length(event_type) > 50
                     OR length(device_type) > 20) AS over_length,
    (SELECT count(*) - count(DISTINCT event_id) FROM event_log) AS duplicate_event_id
  FROM event_log)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM r
UNPIVOT (violations FOR rule IN (duplicate_event_id, null_required, unknown_event_type, revenue_on_non_purchase,
                                 purchase_without_revenue, negative_revenue, over_length))
"""

AB_CONSTRAINT_CHECK_SQL = """
WITH r AS (
  SELECT
    (SELECT count(*) - count(DISTINCT (experiment_id, user_id)) FROM ab_assignment) AS duplicate_user,
    count(*) FILTER (WHERE group_name NOT IN ('control', 'treatment')) AS bad_group,
    count(*) FILTER (WHERE converted NOT IN (0, 1)) AS bad_converted,
    count(*) FILTER (WHERE converted = 1 AND order_value IS NULL) AS converter_without_value,
    count(*) FILTER (WHERE converted = 0 AND order_value IS NOT NULL) AS value_without_conversion,
    count(*) FILTER (WHERE order_value < 0) AS value_out_of_range
  FROM ab_assignment)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM r
UNPIVOT (violations FOR rule IN (duplicate_user, bad_group, bad_converted, converter_without_value,
                                 value_without_conversion, value_out_of_range))
"""

LOAD_VERIFICATION_SQL = """
SELECT (SELECT count(DISTINCT event_id) FROM event_log) AS events_rows,
       (SELECT count(*) FROM ab_assignment) AS ab_rows,
       (SELECT count(DISTINCT user_id) FROM event_log) AS unique_users
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, count(*) AS copies, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT (user_id, session_id, event_type, event_timestamp, product_id, category, revenue,
                       device_type, country)) > 1 AS content_differs
FROM event_log GROUP BY event_id HAVING count(*) > 1
"""

ASSIGNMENT_CONFLICTS_SQL = """
SELECT experiment_id, user_id, count(*) AS assignments,
       arg_min(group_name, (assigned_at, group_name)) AS first_group,
       arg_max(group_name, (assigned_at, group_name)) AS last_group,
       count(DISTINCT group_name) > 1 AS switched
FROM ab_assignment GROUP BY experiment_id, user_id HAVING count(*) > 1
"""

ASSIGNMENT_WINDOW_CHECK_SQL = """
WITH a AS (
  SELECT a.experiment_id, count(*) AS row_count,
         count(*) FILTER (WHERE a.assigned_at < r.started_at) AS before_start,
         count(*) FILTER (WHERE r.ended_at IS NOT NULL AND a.assigned_at >= r.ended_at) AS after_end
  FROM ab_assignment a LEFT JOIN experiment_registry r USING (experiment_id) GROUP BY a.experiment_id)
SELECT coalesce(a.experiment_id, r.experiment_id) AS experiment_id, CAST(coalesce(a.row_count, 0) AS BIGINT) AS row_count,
       r.experiment_id IS NOT NULL AS registered, CAST(coalesce(a.before_start, 0) AS BIGINT) AS before_start,
       CAST(coalesce(a.after_end, 0) AS BIGINT) AS after_end
FROM a FULL JOIN experiment_registry r ON a.experiment_id = r.experiment_id
"""

UNKNOWN_VALUE_REPORT_SQL = """
SELECT 'event_log.event_type' AS column_name, event_type AS value, count(*) AS row_count FROM event_log
WHERE event_type IS NOT NULL AND event_type NOT IN ('page_view', 'add_to_cart', 'checkout', 'purchase') GROUP BY 2
UNION ALL
SELECT 'event_log.device_type', device_type, count(*) FROM event_log
WHERE device_type IS NOT NULL AND device_type NOT IN ('desktop', 'mobile', 'tablet') GROUP BY 2
UNION ALL
SELECT 'ab_assignment.group_name', group_name, count(*) FROM ab_assignment
WHERE group_name NOT IN ('control', 'treatment') GROUP BY 2
"""
