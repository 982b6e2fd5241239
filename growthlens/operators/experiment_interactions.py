"""Experiments that ran on the same users and disturbed each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions import stats_udfs as S
from growthlens.operators.dedup import first_assignment
from growthlens.operators.experiments import DEFAULT_ALPHA
from growthlens.schemas import ARMS


def interactions(assignments: DataFrame, registry: DataFrame) -> DataFrame:
    """Per ordered pair of experiments with common users: how the first one's uplift differs between the other's arms.

    A user has one row per experiment, so the join by user stays small; it is counted before anything else.
    """
    kept = first_assignment(assignments).where(F.col("group_name").isin(*ARMS)).select(
        "experiment_id", "user_id", F.col("group_name").alias("arm"), (F.col("converted") > 0).alias("won"))
    other = kept.select("user_id", F.col("experiment_id").alias("other_experiment_id"), F.col("arm").alias("other_arm"))
    both = kept.join(other, "user_id").where("experiment_id != other_experiment_id")
    cells = {(a, b): (F.col("arm") == a) & (F.col("other_arm") == b) for a in ARMS for b in ARMS}
    sums = both.groupBy("experiment_id", "other_experiment_id").agg(
        F.count(F.lit(1)).alias("users"), *[F.count(F.when(c, 1)).alias(f"n_{a}_{b}") for (a, b), c in cells.items()],
        *[F.count(F.when(c & F.col("won"), 1)).alias(f"won_{a}_{b}") for (a, b), c in cells.items()])

    def rate(a: str, b: str) -> Column:
        return F.when(F.col(f"n_{a}_{b}") > 0, F.col(f"won_{a}_{b}") / F.col(f"n_{a}_{b}"))

    control, treatment = ARMS
    uplift = {b: rate(treatment, b) - rate(control, b) for b in ARMS}
    variance = sum(rate(a, b) * (1 - rate(a, b)) / F.when(F.col(f"n_{a}_{b}") > 0, F.col(f"n_{a}_{b}")) for a, b in cells)
    tested = (sums.withColumns({"in_control": uplift[control], "in_treatment": uplift[treatment], "error": F.sqrt(variance)})
              .withColumn("difference", F.col("in_treatment") - F.col("in_control"))
              .withColumn("z2", F.when(F.col("error") > 0, F.pow(F.col("difference") / F.col("error"), 2)))
              .withColumn("p", S.chi2_sf_1df(F.col("z2")))  # the square of a standard normal value
              .join(registry.select("experiment_id", "alpha"), "experiment_id", "left"))
    rounded = {"uplift_other_control": "in_control", "uplift_other_treatment": "in_treatment", "interaction": "difference", "std_error": "error", "p_value": "p"}
    return tested.select("experiment_id", "other_experiment_id", "users", *[F.round(c, 6).alias(name) for name, c in rounded.items()],
                         (F.col("p") < F.coalesce("alpha", F.lit(DEFAULT_ALPHA))).alias("is_significant"))
