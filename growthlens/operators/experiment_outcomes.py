"""Experiment outcomes taken from the clickstream instead of from stored results.

An assignment's events are those of its user from the assignment until the experiment ends.  They
are joined by user, with inner joins, so adaptive execution can split a user with very many
events over tasks; what follows adds up per visit and per assignment before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions import stats_udfs as S
from growthlens.operators.dedup import first_assignment, first_received
from growthlens.schemas import AB_COLUMNS, ARMS, MONEY_SUM
from growthlens.session import kept

_KEY = ["experiment_id", "user_id"]


def kept_assignments(assignments: DataFrame, registry: DataFrame) -> DataFrame:
    """Each user's first assignment per experiment, if to one of the two arms, with the experiment's ``ended_at``."""
    firsts = first_assignment(assignments).where(F.col("group_name").isin(*ARMS)).select(*_KEY, "group_name", "assigned_at")
    return firsts.join(registry.select("experiment_id", "ended_at"), "experiment_id", "left")


def _during() -> Column:
    ended = F.coalesce(F.col("event_timestamp") < F.col("ended_at"), F.lit(True))
    return (F.col("event_timestamp") >= F.col("assigned_at")) & ended


def outcomes(assignments: DataFrame, registry: DataFrame, events: DataFrame) -> DataFrame:
    """The A/B table from behaviour: one row per kept assignment.

    ``converted`` and ``order_value`` come from the earliest purchase, ``session_duration_sec`` from the
    session of the earliest event, as far as it lies in the experiment.  Ties go to smaller event ids.
    """
    people = kept_assignments(assignments, registry)
    log = first_received(events).select("user_id", "session_id", "event_id", "event_timestamp", "event_type", "revenue")
    at = [F.col("event_timestamp").alias("at"), F.col("event_id").alias("id")]
    purchase = F.when(F.col("event_type") == "purchase", F.struct(*at, "revenue"))
    visits = people.join(log, "user_id").where(_during()).groupBy(*_KEY, "session_id").agg(
        F.min(F.struct(*at)).alias("first"), F.max("event_timestamp").alias("last"), F.min(purchase).alias("purchase"))
    found = visits.groupBy(*_KEY).agg(F.min(F.struct("first", "last")).alias("visit"), F.min("purchase").alias("purchase"))
    seconds = F.floor((F.unix_micros("visit.last") - F.unix_micros("visit.first.at")) / 1_000_000)
    return people.join(found, _KEY, "left").select(
        *_KEY, "group_name", F.col("purchase").isNotNull().cast("smallint").alias("converted"),
        F.col("purchase.revenue").alias("order_value"), seconds.cast("int").alias("session_duration_sec"), "assigned_at").select(*AB_COLUMNS)


def spending(assignments: DataFrame, registry: DataFrame, events: DataFrame) -> DataFrame:
    """(experiment_id, user_id, group_name, x, y): purchase revenue before the assignment, and during the experiment."""
    people = kept_assignments(assignments, registry)
    bought = (first_received(events).where("event_type = 'purchase' AND revenue IS NOT NULL")
              .select("user_id", "event_timestamp", "revenue"))
    sums = people.join(bought, "user_id").groupBy(*_KEY).agg(
        F.sum(F.when(F.col("event_timestamp") < F.col("assigned_at"), F.col("revenue"))).alias("x"),
        F.sum(F.when(_during(), F.col("revenue"))).alias("y"))
    zero = F.lit(0).cast(MONEY_SUM)
    return people.join(sums, _KEY, "left").select(*_KEY, "group_name", F.coalesce("x", zero).cast(MONEY_SUM).alias("x"),
                                                  F.coalesce("y", zero).cast(MONEY_SUM).alias("y"))


def revenue_adjusted(spent: DataFrame) -> DataFrame:
    """Revenue per assigned user, treatment minus control, plain and adjusted for earlier spending.

    The adjustment takes off what a regression of ``y`` on ``x`` over both arms explains, so differences
    between users that were there before do not blur the comparison.  The test is Welch's.
    """
    rows = kept(spent.select("experiment_id", "group_name", "x", F.col("x").cast("double").alias("dx"), F.col("y").cast("double").alias("dy")))
    slope = F.when(F.min("x") != F.max("x"), F.covar_samp("dx", "dy") / F.var_samp("dx")).otherwise(0.0)
    fitted = rows.groupBy("experiment_id").agg(slope.alias("theta"), F.avg("dx").alias("mean_x"))
    z = F.col("dy") - F.col("theta") * (F.col("dx") - F.col("mean_x"))
    arms = []
    for arm in ARMS:
        own = F.col("group_name") == arm
        arms += [F.count(F.when(own, 1)).alias(f"n_{arm}")]
        for name, value in (("y", F.col("dy")), ("z", F.col("z"))):
            arms += [F.avg(F.when(own, value)).alias(f"mean_{name}_{arm}"), F.var_samp(F.when(own, value)).alias(f"var_{name}_{arm}")]
    stats = rows.join(fitted, "experiment_id").withColumn("z", z).groupBy("experiment_id").agg(F.first("theta").alias("theta"), *arms)

    def share(name: str, arm: str) -> Column:
        return F.col(f"var_{name}_{arm}") / F.col(f"n_{arm}")

    control, treatment = ARMS
    enough = (F.col(f"n_{control}") > 1) & (F.col(f"n_{treatment}") > 1)
    figures = {"theta": F.col("theta")}
    for name, kind in (("y", "raw"), ("z", "adjusted")):
        figures[f"{kind}_diff"] = F.col(f"mean_{name}_{treatment}") - F.col(f"mean_{name}_{control}")
        figures[f"{kind}_se"] = F.sqrt(share(name, control) + share(name, treatment))
    t = figures["adjusted_diff"] / figures["adjusted_se"]
    dof = F.pow(share("z", control) + share("z", treatment), 2) / sum(F.pow(share("z", a), 2) / (F.col(f"n_{a}") - 1) for a in ARMS)
    tested = enough & (F.round(figures["adjusted_se"], 6) > 0)
    return stats.withColumns({"t": F.when(tested, t), "dof": F.when(tested, dof)}).select(
        "experiment_id", "n_control", "n_treatment", *[F.when(enough, F.round(c, 6)).alias(name) for name, c in figures.items()],
        F.round(S.t_two_sided_p(F.col("t"), F.col("dof")), 6).alias("p_value"))
