"""Evaluation of many A/B experiments in one distributed pass.

1. Keep each user's first assignment per experiment and the two exact arm names.
2. One ``groupBy(experiment)`` with conditional aggregates gives per-arm sufficient
   statistics: rows, conversions, and count / mean / sample variance of converters'
   order values.  Partial aggregation runs on the map side, so an experiment holding a
   third of all rows costs no more than any other, and nothing per user reaches Python.
3. Every statistic is a column expression over that one-row-per-experiment frame; the
   distribution functions Spark lacks (chi-square and t tails, t quantiles, t-test power
   and its inverse) are Arrow-batched pandas UDFs over those few rows.

An experiment with an empty or degenerate arm gets NULL in the affected columns and
never fails the job; evaluating experiments together equals evaluating each alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import stats_udfs as S
from growthlens.operators.dedup import KEPT_ASSIGNMENTS_SQL, first_assignment
from growthlens.schemas import ARMS

SRM_P_THRESHOLD = 0.01  # sample-ratio mismatch is flagged below this p-value, whatever alpha is
MDE_POWER = 0.80
DEFAULT_ALPHA = 0.05
DEFAULT_SPLIT = 0.5
DEFAULT_DURATION_DAYS = 30

# Headline metrics of the tall metrics table, in display order.
LONG_METRICS = ["ctrl_rate", "trt_rate", "absolute_uplift", "relative_uplift_pct", "chi2",
                "conversion_p_value", "cohens_h", "conversion_power", "ctrl_mean", "trt_mean",
                "ctrl_std", "trt_std", "mean_difference", "ci_lower", "ci_upper", "t_statistic",
                "aov_p_value", "dof", "cohens_d", "mde_dollars", "aov_power"]


def arm_rows(assignments: DataFrame) -> DataFrame:
    """Kept assignments as (experiment_id, arm, converts, value)."""
    kept = first_assignment(assignments).where(F.col("group_name").isin(*ARMS))
    return to_arm_rows(kept, "experiment_id")


def to_arm_rows(rows: DataFrame, key: str) -> DataFrame:
    """(key, arm, converts 0/1, value) from rows with group_name, converted, order_value."""
    converts = F.col("converted") > 0
    return rows.where(F.col("group_name").isin(*ARMS)).select(
        F.col(key), F.col("group_name").alias("arm"),
        F.when(converts, F.lit(1)).otherwise(F.lit(0)).alias("converts"),
        F.when(converts & F.col("order_value").isNotNull(), F.col("order_value").cast("double")).alias("value"))


def arm_stats(arms: DataFrame, key: str = "experiment_id") -> DataFrame:
    """Per (key, arm): n, conversions, aov_n, aov_mean, aov_var (sample variance)."""
    return arms.groupBy(key, "arm").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("converts").cast("bigint").alias("conversions"),
        F.count("value").alias("aov_n"),
        F.avg("value").alias("aov_mean"),
        F.var_samp("value").alias("aov_var"))


def sufficient_stats(arms: DataFrame, key: str = "experiment_id") -> DataFrame:
    """One row per key with both arms' statistics side by side (one aggregation pass)."""
    aggs = []
    for prefix, arm in (("c", "control"), ("t", "treatment")):
        in_arm = F.col("arm") == arm
        aggs += [
            F.count(F.when(in_arm, F.lit(1))).alias(f"n_{prefix}"),
            F.coalesce(F.sum(F.when(in_arm, F.col("converts"))), F.lit(0)).cast("bigint").alias(f"conv_{prefix}"),
            F.count(F.when(in_arm, F.col("value"))).alias(f"vn_{prefix}"),
            F.avg(F.when(in_arm, F.col("value"))).alias(f"mean_{prefix}"),
            F.var_samp(F.when(in_arm, F.col("value"))).alias(f"var_{prefix}"),
        ]
    return arms.groupBy(key).agg(*aggs)


def with_parameters(stats: DataFrame, registry: DataFrame | None, key: str = "experiment_id") -> DataFrame:
    """Attach alpha, expected_split and duration_days from the registry, defaults when absent."""
    if registry is not None:
        params = registry.select(F.col("experiment_id").alias(key), "alpha", "expected_split", "duration_days")
        stats = stats.join(params, key, "left")
    else:
        stats = stats.select("*", F.lit(None).cast("double").alias("alpha"),
                             F.lit(None).cast("double").alias("expected_split"),
                             F.lit(None).cast("int").alias("duration_days"))
    return (stats.withColumn("alpha", F.coalesce("alpha", F.lit(DEFAULT_ALPHA)))
            .withColumn("expected_split", F.coalesce("expected_split", F.lit(DEFAULT_SPLIT)))
            .withColumn("duration_days", F.coalesce("duration_days", F.lit(DEFAULT_DURATION_DAYS)).cast("int")))


def srm_from_counts(counts: DataFrame) -> DataFrame:
    """Add chi2, p_value (4 decimals) and srm_detected to rows with n_control, n_treatment, expected_split.

    Chi-square goodness of fit of the two arm sizes against the planned split; NULL when
    the split is degenerate or there are no rows.
    """
    n_c, n_t = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    s = F.coalesce(F.col("expected_split"), F.lit(DEFAULT_SPLIT))
    n = n_c + n_t
    chi2 = F.when((s > 0) & (s < 1) & (n > 0),
                  F.pow(n_c - n * s, 2) / (n * s) + F.pow(n_t - n * (1 - s), 2) / (n * (1 - s)))
    return (counts.withColumn("chi2", chi2).withColumn("_p", S.chi2_sf_1df(F.col("chi2")))
            .withColumn("p_value", F.round("_p", 4))
            .withColumn("srm_detected", F.col("_p") < SRM_P_THRESHOLD).drop("_p"))


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def _winner(p: Column, alpha: Column, trt: Column, ctrl: Column) -> Column:
    sig = p < alpha
    return (F.when(sig & (trt > ctrl), F.lit("treatment"))
            .when(sig & (ctrl > trt), F.lit("control")).otherwise(F.lit("no_winner")))


def evaluate(stats: DataFrame) -> DataFrame:
    """All statistics, unrounded, as columns of the one-row-per-experiment frame."""
    c = F.col
    n_c, n_t = c("n_c").cast("double"), c("n_t").cast("double")
    both = (c("n_c") > 0) & (c("n_t") > 0)
    s = c("expected_split")
    out = stats.withColumn("n_total", c("n_c") + c("n_t"))
    # Sample-ratio check: chi-square goodness of fit against the registered split.
    e_c, e_t = c("n_total") * s, c("n_total") * (F.lit(1.0) - s)
    out = out.withColumn("srm_chi2", F.when((e_c > 0) & (e_t > 0),
                                            F.pow(n_c - e_c, 2) / e_c + F.pow(n_t - e_t, 2) / e_t))
    out = out.withColumn("srm_p", S.chi2_sf_1df(c("srm_chi2")))
    out = out.withColumn("actual_split", _div(n_c, c("n_total").cast("double")))
    # Conversion: Pearson chi-square on the 2x2 table, no continuity correction.
    out = (out.withColumn("rate_c", _div(c("conv_c").cast("double"), n_c))
           .withColumn("rate_t", _div(c("conv_t").cast("double"), n_t))
           .withColumn("pooled", _div((c("conv_c") + c("conv_t")).cast("double"), c("n_total").cast("double"))))
    degenerate = ~both | (c("pooled") <= 0) | (c("pooled") >= 1)
    out = out.withColumn("conv_chi2", F.when(~degenerate, F.pow(c("rate_t") - c("rate_c"), 2) / (
        c("pooled") * (F.lit(1.0) - c("pooled")) * (F.lit(1.0) / n_c + F.lit(1.0) / n_t))))
    out = out.withColumn("conv_p", S.chi2_sf_1df(c("conv_chi2")))
    out = out.withColumn("z", S.norm_ppf(F.lit(1.0) - c("alpha") / 2))
    out = out.withColumn("cohens_h", F.when(both, F.lit(2.0) * F.asin(F.sqrt("rate_t")) - F.lit(2.0) * F.asin(F.sqrt("rate_c"))))
    out = out.withColumn("abs_uplift", F.when(both, c("rate_t") - c("rate_c")))
    out = out.withColumn("rel_uplift", F.when(both & (c("rate_c") != 0), F.lit(100.0) * (c("rate_t") - c("rate_c")) / c("rate_c")))
    out = out.withColumn("conv_power", F.when(both & (c("n_total") >= 3),
                                              S.ttest_power(F.abs("cohens_h"), n_c, n_t, c("alpha"))))
    # Order value of converters: Welch t-test, interval of the difference, Cohen's d, power, MDE.
    two_each = (c("vn_c") >= 2) & (c("vn_t") >= 2)
    vn_c, vn_t = c("vn_c").cast("double"), c("vn_t").cast("double")
    q_c, q_t = c("var_c") / vn_c, c("var_t") / vn_t
    out = (out.withColumn("std_c", F.sqrt("var_c")).withColumn("std_t", F.sqrt("var_t"))
           .withColumn("se", F.when(two_each, F.sqrt(q_c + q_t)))
           .withColumn("diff", F.when(two_each, c("mean_t") - c("mean_c"))))
    out = out.withColumn("welch_dof", F.when(c("se") > 0, F.pow(q_c + q_t, 2) / (
        F.pow(q_c, 2) / (vn_c - 1) + F.pow(q_t, 2) / (vn_t - 1))))
    out = out.withColumn("t_stat", F.when(c("se") > 0, c("diff") / c("se")))
    out = out.withColumn("aov_p", S.t_two_sided_p(c("t_stat"), c("welch_dof")))
    out = out.withColumn("t_crit", S.t_ppf(F.lit(1.0) - c("alpha") / 2, c("welch_dof")))
    out = (out.withColumn("ci_lo", c("diff") - c("t_crit") * c("se"))
           .withColumn("ci_hi", c("diff") + c("t_crit") * c("se"))
           .withColumn("aov_rel_uplift", F.when(c("mean_c") != 0, F.lit(100.0) * c("diff") / c("mean_c"))))
    out = out.withColumn("pooled_std", F.when(two_each, F.sqrt(
        (c("var_c") * (vn_c - 1) + c("var_t") * (vn_t - 1)) / (vn_c + vn_t - 2))))
    out = out.withColumn("cohens_d", F.when(c("pooled_std") > 0, c("diff") / c("pooled_std")))
    out = out.withColumn("aov_power", S.ttest_power(F.abs("cohens_d"), vn_c, vn_t, c("alpha")))
    out = out.withColumn("mde_effect", F.when(two_each, S.ttest_mde(vn_c, vn_t, c("alpha"))))
    out = out.withColumn("mde_dollars", c("mde_effect") * c("pooled_std"))
    # Verdicts on unrounded numbers; an undefined test is not significant.
    out = (out.withColumn("srm_detected", c("srm_p") < SRM_P_THRESHOLD)
           .withColumn("conversion_winner", _winner(c("conv_p"), c("alpha"), c("rate_t"), c("rate_c")))
           .withColumn("aov_winner", _winner(c("aov_p"), c("alpha"), c("mean_t"), c("mean_c"))))
    cs = F.coalesce(c("conv_p") < c("alpha"), F.lit(False))
    cw = F.coalesce(c("rate_t") > c("rate_c"), F.lit(False))
    a_s = F.coalesce(c("aov_p") < c("alpha"), F.lit(False))
    aw = F.coalesce(c("mean_t") > c("mean_c"), F.lit(False))
    rec = (F.when(F.coalesce(c("srm_detected"), F.lit(False)), "INVALID")
           .when(cs & cw & a_s & aw, "SHIP_BOTH").when(cs & cw, "SHIP_CONVERSION")
           .when(cs, "DO_NOT_SHIP").when(a_s & aw, "ITERATE").otherwise("INCONCLUSIVE"))
    out = out.withColumn("recommendation", rec)
    return out.withColumn("band", F.when(c("recommendation").startswith("SHIP"), "green")
                          .when(c("recommendation").isin("DO_NOT_SHIP", "INVALID"), "red").otherwise("yellow"))


def experiment_results(assignments: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Evaluated statistics for every experiment with kept assignments (unrounded)."""
    return evaluate(with_parameters(sufficient_stats(arm_rows(assignments)), registry))


# ---- per-report projections (rounding half away from zero) ----------------------------------

def _r(name: str, scale: int, alias: str | None = None) -> Column:
    return F.round(F.col(name), scale).alias(alias or name)


def srm_check(results: DataFrame, key: str = "experiment_id") -> DataFrame:
    return results.select(key, F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"), "n_total",
                          "expected_split", _r("actual_split", 4), _r("srm_chi2", 4, "chi2"),
                          _r("srm_p", 4, "p_value"), "srm_detected")


def conversion_test(results: DataFrame) -> DataFrame:
    return results.select("experiment_id", F.col("conv_c").alias("ctrl_conversions"),
                          F.col("conv_t").alias("trt_conversions"), F.col("n_c").alias("ctrl_total"),
                          F.col("n_t").alias("trt_total"), _r("rate_c", 4, "ctrl_rate"), _r("rate_t", 4, "trt_rate"),
                          _r("conv_chi2", 4, "chi2"), _r("conv_p", 6, "p_value"), F.lit(1).alias("dof"),
                          (F.col("conv_p") < F.col("alpha")).alias("is_significant"))


def wilson_intervals(results: DataFrame) -> DataFrame:
    """Per (experiment, arm) with rows: rate and Wilson score interval at z = Φ⁻¹(1 − α/2).

    Built from the evaluated one-row-per-experiment frame (arm sizes, conversions and z),
    so it adds no pass over the assignments.
    """
    arms = F.explode(F.array(
        F.struct(F.lit("control").alias("arm"), F.col("n_c").alias("n"), F.col("conv_c").alias("k")),
        F.struct(F.lit("treatment").alias("arm"), F.col("n_t").alias("n"), F.col("conv_t").alias("k"))))
    df = results.select("experiment_id", "z", arms.alias("a")).select("experiment_id", "z", "a.*").where(F.col("n") > 0)
    n = F.col("n").cast("double")
    p = F.col("k") / n
    z2 = F.col("z") * F.col("z")
    centre = (p + z2 / (2 * n)) / (1 + z2 / n)
    half = F.col("z") / (1 + z2 / n) * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    return df.select("experiment_id", "arm", F.round(p, 4).alias("rate"),
                     F.round(centre - half, 4).alias("ci_lower"), F.round(centre + half, 4).alias("ci_upper"))


def ci_bars(intervals: DataFrame) -> DataFrame:
    """Rate in percent with error-bar lengths from the rounded Wilson bounds."""
    return intervals.select("experiment_id", "arm", (F.col("rate") * 100).alias("rate_pct"),
                            ((F.col("rate") - F.col("ci_lower")) * 100).alias("err_lower"),
                            ((F.col("ci_upper") - F.col("rate")) * 100).alias("err_upper"))


def welch_order_value(results: DataFrame) -> DataFrame:
    return results.select("experiment_id", F.col("vn_c").alias("ctrl_n"), F.col("vn_t").alias("trt_n"),
                          _r("mean_c", 2, "ctrl_mean"), _r("mean_t", 2, "trt_mean"), _r("std_c", 2, "ctrl_std"),
                          _r("std_t", 2, "trt_std"), _r("t_stat", 4, "t_statistic"), _r("welch_dof", 1, "dof"),
                          _r("aov_p", 6, "p_value"), (F.col("aov_p") < F.col("alpha")).alias("is_significant"))


def mean_diff_ci(results: DataFrame) -> DataFrame:
    return results.select("experiment_id", _r("diff", 2, "mean_difference"), _r("ci_lo", 2, "ci_lower"),
                          _r("ci_hi", 2, "ci_upper"), _r("aov_rel_uplift", 2, "relative_uplift_pct"))


def metrics_long(results: DataFrame) -> DataFrame:
    """One row per (experiment, headline metric) with its rounded numeric value."""
    wide = results.select(
        "experiment_id", _r("rate_c", 4, "ctrl_rate"), _r("rate_t", 4, "trt_rate"),
        _r("abs_uplift", 4, "absolute_uplift"), _r("rel_uplift", 2, "relative_uplift_pct"),
        _r("conv_chi2", 4, "chi2"), _r("conv_p", 6, "conversion_p_value"), _r("cohens_h", 4),
        _r("conv_power", 4, "conversion_power"), _r("mean_c", 2, "ctrl_mean"), _r("mean_t", 2, "trt_mean"),
        _r("std_c", 2, "ctrl_std"), _r("std_t", 2, "trt_std"), _r("diff", 2, "mean_difference"),
        _r("ci_lo", 2, "ci_lower"), _r("ci_hi", 2, "ci_upper"), _r("t_stat", 4, "t_statistic"),
        _r("aov_p", 6, "aov_p_value"), _r("welch_dof", 1, "dof"), _r("cohens_d", 4),
        _r("mde_dollars", 2), _r("aov_power", 4))
    return wide.unpivot(["experiment_id"], LONG_METRICS, "metric", "value")


def results_table(results: DataFrame) -> DataFrame:
    """Every statistic block per experiment as nested structs, rounded as reported."""
    return results.select(
        "experiment_id",
        F.struct(F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"), "n_total", "expected_split",
                 _r("actual_split", 4), _r("srm_chi2", 4, "chi2"), _r("srm_p", 4, "p_value"),
                 "srm_detected").alias("srm"),
        F.struct(F.col("conv_c").alias("ctrl_conversions"), F.col("conv_t").alias("trt_conversions"),
                 _r("rate_c", 4, "ctrl_rate"), _r("rate_t", 4, "trt_rate"), _r("abs_uplift", 4, "absolute_uplift"),
                 _r("rel_uplift", 2, "relative_uplift_pct"), _r("conv_chi2", 4, "chi2"),
                 _r("conv_p", 6, "p_value"), _r("cohens_h", 4), _r("conv_power", 4, "power"),
                 "conversion_winner").alias("conversion"),
        F.struct(F.col("vn_c").alias("ctrl_n"), F.col("vn_t").alias("trt_n"), _r("mean_c", 2, "ctrl_mean"),
                 _r("mean_t", 2, "trt_mean"), _r("std_c", 2, "ctrl_std"), _r("std_t", 2, "trt_std"),
                 _r("diff", 2, "mean_difference"), _r("ci_lo", 2, "ci_lower"), _r("ci_hi", 2, "ci_upper"),
                 _r("aov_rel_uplift", 2, "relative_uplift_pct"), _r("t_stat", 4, "t_statistic"),
                 _r("welch_dof", 1, "dof"), _r("aov_p", 6, "p_value"), _r("cohens_d", 4), _r("pooled_std", 2),
                 _r("aov_power", 4, "power"), _r("mde_effect", 4, "mde_effect_size"), _r("mde_dollars", 2),
                 "aov_winner").alias("order_value"),
        F.struct(F.col("n_total").alias("total_users"), "duration_days", "alpha", "conversion_winner",
                 "aov_winner", "recommendation", "band").alias("summary"))


def aov_histogram(arms: DataFrame, bins: int = 40, key: str = "experiment_id") -> DataFrame:
    """Density histogram of converters' values per (experiment, arm): equal-width bins over the experiment range.

    The per-experiment range is an aggregate joined back to the values (one row per
    experiment), so no experiment's values ever gather in one task; an arm's value count
    is the sum of its (at most 40) bin counts.
    """
    values = arms.where(F.col("value").isNotNull())
    bounds = values.groupBy(key).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    bounds = bounds.withColumn("width", F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / bins)
                               .otherwise(F.lit(1.0)))
    raw = F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int") + 1

    def edge(k: Column) -> Column:
        """Start of bin k."""
        return F.col("lo") + (k - 1) * F.col("width")

    b = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    # Floating division can land a value on the wrong side of an edge; compare with the edges themselves.
    b = F.when((b < bins) & (F.col("value") >= edge(b + 1)), b + 1).when((b > 1) & (F.col("value") < edge(b)), b - 1).otherwise(b)
    binned = values.join(bounds, key).select(key, "arm", b.alias("bin"), "lo", "width")
    counts = binned.groupBy(key, "arm", "bin", "lo", "width").agg(F.count(F.lit(1)).alias("bin_count"))
    arm_n = F.sum("bin_count").over(Window.partitionBy(key, "arm"))
    return counts.select(
        key, "arm", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_end"), "bin_count",
        (F.col("bin_count") / (arm_n * F.col("width"))).alias("density"))


# ---- reference SQL (DuckDB) for the closed-form reports ----------------------------------------

_ARM_VALUES_SQL = KEPT_ASSIGNMENTS_SQL + """,
arms AS (
  SELECT experiment_id, group_name AS arm, CASE WHEN converted > 0 THEN 1 ELSE 0 END AS converts,
         CASE WHEN converted > 0 AND order_value IS NOT NULL THEN CAST(order_value AS DOUBLE) END AS value
  FROM kept)"""

AB_ARM_STATS_SQL = _ARM_VALUES_SQL + """
SELECT experiment_id, arm, count(*) AS n, CAST(sum(converts) AS BIGINT) AS conversions, count(value) AS aov_n,
       avg(value) AS aov_mean, var_samp(value) AS aov_var
FROM arms GROUP BY experiment_id, arm
"""

_PER_EXPERIMENT_SQL = _ARM_VALUES_SQL + """,
st AS (
  SELECT experiment_id,
    count(*) FILTER (WHERE arm = 'control') AS n_c, count(*) FILTER (WHERE arm = 'treatment') AS n_t,
    coalesce(sum(converts) FILTER (WHERE arm = 'control'), 0) AS conv_c,
    coalesce(sum(converts) FILTER (WHERE arm = 'treatment'), 0) AS conv_t,
    count(value) FILTER (WHERE arm = 'control') AS vn_c, count(value) FILTER (WHERE arm = 'treatment') AS vn_t,
    avg(value) FILTER (WHERE arm = 'control') AS mean_c, avg(value) FILTER (WHERE arm = 'treatment') AS mean_t,
    var_samp(value) FILTER (WHERE arm = 'control') AS var_c, var_samp(value) FILTER (WHERE arm = 'treatment') AS var_t
  FROM arms GROUP BY experiment_id)"""

AB_COHENS_H_SQL = _PER_EXPERIMENT_SQL + """
SELECT experiment_id,
  CASE WHEN n_c > 0 AND n_t > 0 THEN round(2 * asin(sqrt(conv_t / n_t)) - 2 * asin(sqrt(conv_c / n_c)), 4) END AS cohens_h
FROM st
"""

AB_UPLIFT_SQL = _PER_EXPERIMENT_SQL + """
SELECT experiment_id,
  CASE WHEN n_c > 0 AND n_t > 0 THEN round(conv_t / n_t - conv_c / n_c, 4) END AS absolute_uplift,
  CASE WHEN n_c > 0 AND n_t > 0 AND conv_c > 0
       THEN round(100.0 * (conv_t / n_t - conv_c / n_c) / (conv_c / n_c), 2) END AS relative_uplift_pct
FROM st
"""

AB_COHENS_D_SQL = _PER_EXPERIMENT_SQL + """,
p AS (SELECT *, CASE WHEN vn_c >= 2 AND vn_t >= 2
                     THEN sqrt((var_c * (vn_c - 1) + var_t * (vn_t - 1)) / (vn_c + vn_t - 2)) END AS pooled FROM st)
SELECT experiment_id, round(pooled, 2) AS pooled_std,
       CASE WHEN pooled > 0 THEN round((mean_t - mean_c) / pooled, 4) END AS cohens_d
FROM p
"""
