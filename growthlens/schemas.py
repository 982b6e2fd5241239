"""Explicit schemas of the inputs and of the tables the jobs write.

Column comments live in ``StructField.metadata["comment"]``; Spark keeps them in the
Parquet footer and in the catalog.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _f(name: str, dtype: T.DataType, nullable: bool = True, comment: str | None = None) -> T.StructField:
    return T.StructField(name, dtype, nullable, {"comment": comment} if comment else {})


MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(18, 2)

# The four funnel stages in order; event_type must match exactly (case and spaces count).
FUNNEL_STAGES = [(1, "page_view"), (2, "add_to_cart"), (3, "checkout"), (4, "purchase")]
STAGE_NAMES = [name for _, name in FUNNEL_STAGES]

# Documented value domains.
DEVICE_TYPES = ["desktop", "mobile", "tablet"]
ARMS = ["control", "treatment"]

# Raw collector log: the ten event columns plus the time the collector stored the row.
EVENT_LOG_SCHEMA = T.StructType([
    _f("event_id", T.LongType(), False),
    _f("user_id", T.StringType(), False),
    _f("session_id", T.StringType(), False),
    _f("event_type", T.StringType(), False),
    _f("event_timestamp", T.TimestampType(), False),
    _f("product_id", T.StringType()),
    _f("category", T.StringType()),
    _f("revenue", MONEY),
    _f("device_type", T.StringType()),
    _f("country", T.StringType()),
    _f("received_at", T.TimestampType(), False),
])

# Clean events table: one row per event_id, partitioned by event_date.
EVENTS_SCHEMA = T.StructType([
    _f("event_id", T.LongType(), False, "Unique event identifier"),
    _f("user_id", T.StringType(), False, "User key"),
    _f("session_id", T.StringType(), False, "Session key"),
    _f("event_type", T.StringType(), False, "page_view, add_to_cart, checkout or purchase"),
    _f("event_timestamp", T.TimestampType(), False, "When the event happened (UTC)"),
    _f("product_id", T.StringType(), True, "Product key"),
    _f("category", T.StringType(), True, "Product category"),
    _f("revenue", MONEY, True, "Order value; only populated for purchase events"),
    _f("device_type", T.StringType(), True, "desktop, mobile or tablet"),
    _f("country", T.StringType(), True, "Country code"),
])
EVENT_COLUMNS = [f.name for f in EVENTS_SCHEMA.fields]
EVENTS_TABLE_SCHEMA = T.StructType(EVENTS_SCHEMA.fields + [
    _f("event_date", T.DateType(), False, "UTC calendar date of event_timestamp (partition column)"),
])

# Landing CSV lines, all text as read.
LANDING_TEXT_COLUMNS = ["event_id", "user_id", "session_id", "event_type", "event_timestamp",
                        "product_id", "category", "revenue", "device_type", "country"]
EVENT_LANDING_SCHEMA = T.StructType(
    [_f("file_name", T.StringType(), False), _f("line_no", T.LongType(), False)]
    + [_f(c, T.StringType()) for c in LANDING_TEXT_COLUMNS])

# Experiment assignments and outcomes, one row per assignment.
AB_ASSIGNMENT_SCHEMA = T.StructType([
    _f("experiment_id", T.StringType(), False, "Experiment key"),
    _f("user_id", T.StringType(), False, "User key"),
    _f("group_name", T.StringType(), False, "control or treatment"),
    _f("converted", T.ShortType(), False, "1 if the user bought during the experiment, else 0"),
    _f("order_value", MONEY, True, "Value of the converting order; NULL if not converted"),
    _f("session_duration_sec", T.IntegerType(), True, "Length of the assigned session"),
    _f("assigned_at", T.TimestampType(), False, "When the user entered the experiment"),
])
AB_COLUMNS = [f.name for f in AB_ASSIGNMENT_SCHEMA.fields]

# Uploaded A/B result files, one row per data line, all text.
AB_UPLOAD_RAW_SCHEMA = T.StructType([
    _f("upload_id", T.StringType(), False),
    _f("line_no", T.LongType(), False),
    _f("user_id", T.StringType()),
    _f("group_name", T.StringType()),
    _f("converted", T.StringType()),
    _f("order_value", T.StringType()),
    _f("session_duration_sec", T.StringType()),
])
UPLOAD_REQUIRED_COLUMNS = ["user_id", "group_name", "converted", "order_value"]

EXPERIMENT_REGISTRY_SCHEMA = T.StructType([
    _f("experiment_id", T.StringType(), False),
    _f("title", T.StringType(), False),
    _f("hypothesis", T.StringType(), False),
    _f("expected_split", T.DoubleType(), False, "Planned share of users in control"),
    _f("alpha", T.DoubleType(), False, "Significance level"),
    _f("duration_days", T.IntegerType(), False),
    _f("started_at", T.TimestampType(), False),
    _f("ended_at", T.TimestampType(), True),
    _f("owner_team", T.StringType(), True),
])
