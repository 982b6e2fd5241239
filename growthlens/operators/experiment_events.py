"""Experiment arms joined to the clickstream.

Both reports first shrink the event side to what the join needs, so a heavy user (such
as the anonymous one) never meets an assignment with all of their raw events:

* arm funnels need, per user and stage, only the latest time the stage occurred (one
  row per user), plus the purchase events themselves for counts and revenue;
* the device at assignment is an as-of lookup: the same-day events are matched exactly,
  earlier days through each user's last event per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions import columns as C
from growthlens.functions.sql_rounding import ratio_sql
from growthlens.operators import experiments
from growthlens.operators.dedup import CLEAN_EVENTS_SQL, first_assignment, first_received
from growthlens.operators.experiments import DEFAULT_SPLIT
from growthlens.schemas import ARMS, FUNNEL_STAGES, MONEY_SUM

_STAGE_COLUMNS = ["visitors", "cart_users", "checkout_users", "buyers"]


def kept_assignments(assignments: DataFrame) -> DataFrame:
    return (first_assignment(assignments).where(F.col("group_name").isin(*ARMS))
            .select("experiment_id", "user_id", F.col("group_name").alias("arm"), "assigned_at", "converted"))


def experiment_funnel_by_arm(assignments: DataFrame, events: DataFrame) -> DataFrame:
    """Per (experiment, arm): assigned users, users reaching each stage after assignment, purchases, revenue."""
    kept = kept_assignments(assignments)
    ev = first_received(events)
    et, ts = F.col("event_type"), F.col("event_timestamp")
    last_stage = ev.where(C.is_stage()).groupBy("user_id").agg(
        *[F.max(F.when(et == name, ts)).alias(f"last_{order}") for order, name in FUNNEL_STAGES])
    flags = kept.join(last_stage, "user_id", "left").select(
        "experiment_id", "arm",
        *[C.flag(F.col(f"last_{order}") >= F.col("assigned_at")).alias(col)
          for (order, _), col in zip(FUNNEL_STAGES, _STAGE_COLUMNS)])
    per_arm = flags.groupBy("experiment_id", "arm").agg(
        F.count(F.lit(1)).alias("assigned_users"), *[F.sum(c).cast("bigint").alias(c) for c in _STAGE_COLUMNS])
    purchases = ev.where(et == "purchase").select("user_id", F.col("event_timestamp").alias("ts"), "revenue")
    buys = (kept.join(purchases, "user_id").where(F.col("ts") >= F.col("assigned_at"))
            .groupBy("experiment_id", "arm").agg(F.count(F.lit(1)).alias("purchases"),
                                                 F.sum("revenue").alias("revenue")))
    return (per_arm.join(buys, ["experiment_id", "arm"], "left").select(
        "experiment_id", "arm", "assigned_users", *_STAGE_COLUMNS,
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"))
        .withColumn("revenue_per_user", F.round(F.col("revenue").cast("double") / F.col("assigned_users"), 4)))


def device_at_assignment(kept: DataFrame, events: DataFrame) -> DataFrame:
    """Each kept assignment with the device of the user's latest event at or before assigned_at.

    Ties on time go to the larger event id.  Earlier days are represented by the user's
    last event of each day (one row per user-day); the assignment day is matched
    against that day's events exactly.
    """
    ev = first_received(events).select("user_id", "event_id", "event_timestamp", "device_type",
                                       C.utc_date("event_timestamp").alias("day"))
    key = F.struct("event_timestamp", "event_id")
    day_last = ev.groupBy("user_id", "day").agg(F.max_by("device_type", key).alias("device"),
                                                F.max(key).alias("k"))
    a = kept.withColumn("a_day", C.utc_date("assigned_at"))
    ids = ["experiment_id", "user_id"]
    earlier = (a.join(day_last, "user_id").where(F.col("day") < F.col("a_day"))
               .groupBy(*ids).agg(F.max_by("device", "k").alias("device"), F.max("k").alias("k")))
    same_day = (a.join(ev, (a.user_id == ev.user_id) & (a.a_day == ev.day))
                .where(ev.event_timestamp <= a.assigned_at)
                .groupBy(a.experiment_id, a.user_id)
                .agg(F.max_by(ev.device_type, F.struct(ev.event_timestamp, ev.event_id)).alias("device"),
                     F.max(F.struct(ev.event_timestamp, ev.event_id)).alias("k")))
    best = (earlier.unionByName(same_day).groupBy(*ids)
            .agg(F.max_by("device", "k").alias("device")))
    return kept.join(best, ids, "left")


def experiment_conversion_by_device(assignments: DataFrame, events: DataFrame) -> DataFrame:
    """Per (experiment, arm, device at assignment): users, conversions, conversion rate."""
    rows = device_at_assignment(kept_assignments(assignments), events)
    return (rows.groupBy("experiment_id", "arm", "device").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("converted") > 0, F.lit(1))).alias("conversions"))
        .withColumn("conv_rate", C.ratio("conversions", "users", 4)))


def srm_by_device(assignments: DataFrame, events: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Sample-ratio check per (experiment, device at assignment), to locate where an imbalance comes from.

    A split that holds overall but fails on one device points at a device-specific
    assignment or logging bug.  Arm sizes are kept first assignments; the planned split
    comes from the registry (0.5 when absent).
    """
    rows = device_at_assignment(kept_assignments(assignments), events)
    counts = rows.groupBy("experiment_id", "device").agg(
        F.count(F.when(F.col("arm") == "control", F.lit(1))).alias("n_control"),
        F.count(F.when(F.col("arm") == "treatment", F.lit(1))).alias("n_treatment"))
    if registry is not None:
        counts = counts.join(registry.select("experiment_id", "expected_split"), "experiment_id", "left")
    else:
        counts = counts.withColumn("expected_split", F.lit(None).cast("double"))
    counts = counts.withColumn("expected_split", F.coalesce("expected_split", F.lit(DEFAULT_SPLIT)))
    return experiments.srm_from_counts(counts).select(
        "experiment_id", "device", "n_control", "n_treatment", "expected_split",
        F.round("chi2", 4).alias("chi2"), "p_value", "srm_detected")


# ---- reference SQL (DuckDB) -------------------------------------------------------------

_KEPT_SQL = """,
kept AS (
  SELECT experiment_id, user_id, group_name AS arm, assigned_at, converted FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, user_id
                                 ORDER BY assigned_at, group_name, converted, order_value) AS pick
    FROM ab_assignment) WHERE pick = 1 AND group_name IN ('control', 'treatment'))"""

EXPERIMENT_FUNNEL_BY_ARM_SQL = CLEAN_EVENTS_SQL + _KEPT_SQL + """,
counted AS (
  SELECT k.experiment_id, k.arm, k.user_id, e.event_type, e.revenue
  FROM kept k JOIN events e ON e.user_id = k.user_id AND e.event_timestamp >= k.assigned_at),
per_arm AS (
  SELECT k.experiment_id, k.arm, count(*) AS assigned_users,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM counted c WHERE c.experiment_id = k.experiment_id AND c.user_id = k.user_id AND c.event_type = 'page_view')) AS visitors,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM counted c WHERE c.experiment_id = k.experiment_id AND c.user_id = k.user_id AND c.event_type = 'add_to_cart')) AS cart_users,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM counted c WHERE c.experiment_id = k.experiment_id AND c.user_id = k.user_id AND c.event_type = 'checkout')) AS checkout_users,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM counted c WHERE c.experiment_id = k.experiment_id AND c.user_id = k.user_id AND c.event_type = 'purchase')) AS buyers
  FROM kept k GROUP BY 1, 2),
buys AS (
  SELECT experiment_id, arm, count(*) AS purchases, sum(revenue) AS revenue
  FROM counted WHERE event_type = 'purchase' GROUP BY 1, 2)
SELECT p.experiment_id, p.arm, p.assigned_users, p.visitors, p.cart_users, p.checkout_users, p.buyers,
       coalesce(b.purchases, 0) AS purchases, CAST(coalesce(b.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       round(CAST(coalesce(b.revenue, 0) AS DOUBLE) / p.assigned_users, 4) AS revenue_per_user
FROM per_arm p LEFT JOIN buys b USING (experiment_id, arm)
"""

EXPERIMENT_CONVERSION_BY_DEVICE_SQL = CLEAN_EVENTS_SQL + _KEPT_SQL + f""",
dev AS (
  SELECT k.experiment_id, k.user_id, k.arm, k.converted,
    (SELECT e.device_type FROM events e WHERE e.user_id = k.user_id AND e.event_timestamp <= k.assigned_at
     ORDER BY e.event_timestamp DESC, e.event_id DESC LIMIT 1) AS device
  FROM kept k),
g AS (SELECT experiment_id, arm, device, count(*) AS users, count(*) FILTER (WHERE converted > 0) AS conversions
      FROM dev GROUP BY 1, 2, 3)
SELECT experiment_id, arm, device, users, conversions, {ratio_sql('conversions', 'users', 4)} AS conv_rate FROM g
"""
