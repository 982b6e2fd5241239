"""How each experiment's conversion result developed from day to day.

Assignments are reduced to one row per experiment and day; running sums over those rows give each
day's test, so a day costs one row, however many users the experiment has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import stats_udfs as S
from growthlens.functions.columns import ratio, utc_date
from growthlens.operators.dedup import first_assignment
from growthlens.operators.experiments import DEFAULT_ALPHA
from growthlens.schemas import ARMS


def daily_readout(assignments: DataFrame, registry: DataFrame) -> DataFrame:
    """Per experiment and day with new users: arm sizes, conversion rates and chi-square test of all users so far."""
    kept = first_assignment(assignments).where(F.col("group_name").isin(*ARMS))
    sizes = {a: F.count(F.when(F.col("group_name") == a, 1)).alias(f"n_{a}") for a in ARMS}
    wins = {a: F.count(F.when((F.col("group_name") == a) & (F.col("converted") > 0), 1)).alias(f"won_{a}") for a in ARMS}
    days = kept.groupBy("experiment_id", utc_date("assigned_at").alias("readout_date")).agg(*sizes.values(), *wins.values())
    so_far = Window.partitionBy("experiment_id").orderBy("readout_date")
    sums = days.select("experiment_id", "readout_date", *[F.sum(c).over(so_far).alias(c) for a in ARMS for c in (f"n_{a}", f"won_{a}")])
    n_c, n_t, won_c, won_t = (F.col(c).cast("double") for c in ("n_control", "n_treatment", "won_control", "won_treatment"))
    won, n = won_c + won_t, n_c + n_t
    both = (n_c > 0) & (n_t > 0) & (won > 0) & (won < n)
    # n (ad - bc)² / (row and column sums) of the table of arm and conversion
    chi2 = F.when(both, n * F.pow(won_t * (n_c - won_c) - won_c * (n_t - won_t), 2) / (n_c * n_t * won * (n - won)))
    tested = (sums.join(registry.select("experiment_id", "alpha"), "experiment_id", "left")
              .withColumn("chi2", chi2).withColumn("p", S.chi2_sf_1df(F.col("chi2"))))
    return tested.select(
        "experiment_id", "readout_date", "n_control", "n_treatment", ratio("won_control", "n_control", 4).alias("ctrl_rate"),
        ratio("won_treatment", "n_treatment", 4).alias("trt_rate"), F.round("p", 6).alias("p_value"),
        (F.col("p") < F.coalesce("alpha", F.lit(DEFAULT_ALPHA))).alias("is_significant"))
