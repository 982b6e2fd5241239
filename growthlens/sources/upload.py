"""Uploaded A/B result files: required-column check, coercion, rejected-line report.

A file's lines arrive as text.  A line counts when user_id and group_name are non-blank
and converted is one of '0', '1', '0.0', '1.0'.  order_value keeps a plain decimal
(digits with an optional point) as decimal(10,2); anything else ('NaN', '$12', blank)
becomes NULL.  Repeated user ids are kept: each line is a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import blank
from growthlens.operators import experiments
from growthlens.schemas import MONEY, UPLOAD_REQUIRED_COLUMNS

CONVERTED_TEXT = ["0", "1", "0.0", "1.0"]
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def check_required_columns(raw: DataFrame, required=UPLOAD_REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise ValueError(f"upload is missing required columns: {', '.join(missing)}")


def _reject_reason():
    return (F.when(blank("user_id"), F.lit("missing_user_id"))
            .when(blank("group_name"), F.lit("missing_group_name"))
            .when(~F.coalesce(F.col("converted").isin(*CONVERTED_TEXT), F.lit(False)), F.lit("bad_converted")))


def parse_upload(raw: DataFrame) -> DataFrame:
    """Typed rows of the counted lines."""
    check_required_columns(raw)
    if "session_duration_sec" not in raw.columns:
        raw = raw.withColumn("session_duration_sec", F.lit(None).cast("string"))
    value = F.col("order_value")
    duration = F.col("session_duration_sec")
    return raw.where(_reject_reason().isNull()).select(
        "upload_id", "line_no", "user_id", "group_name",
        F.col("converted").cast("double").cast("int").alias("converted"),
        F.when(value.rlike(PLAIN_DECIMAL), F.expr("try_cast(order_value AS decimal(10,2))")).cast(MONEY)
        .alias("order_value"),
        F.when(duration.rlike(PLAIN_INTEGER), F.expr("try_cast(session_duration_sec AS int)"))
        .alias("session_duration_sec"))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """(upload_id, line_no, reason) of every line that does not count."""
    check_required_columns(raw)
    return raw.select("upload_id", "line_no", _reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def evaluate_uploads(raw: DataFrame, alpha: float = experiments.DEFAULT_ALPHA,
                     expected_split: float = experiments.DEFAULT_SPLIT) -> DataFrame:
    """Each uploaded file as one two-arm experiment: sizes, rates, SRM, both tests, verdict.

    A file without a usable line has a row too, with empty arms.
    """
    rows = parse_upload(raw)
    arms = experiments.to_arm_rows(rows, "upload_id")
    stats = raw.select("upload_id").distinct().join(experiments.sufficient_stats(arms, "upload_id"), "upload_id", "left")
    stats = (stats.fillna(0, [f"{count}_{arm}" for count in ("n", "conv", "vn") for arm in ("c", "t")])
             .withColumn("alpha", F.lit(float(alpha))).withColumn("expected_split", F.lit(float(expected_split)))
             .withColumn("duration_days", F.lit(experiments.DEFAULT_DURATION_DAYS)))
    res = experiments.evaluate(stats)
    return res.select("upload_id", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
                      F.round("rate_c", 4).alias("ctrl_rate"), F.round("rate_t", 4).alias("trt_rate"),
                      "srm_detected", F.round("conv_p", 6).alias("conversion_p_value"),
                      F.round("aov_p", 6).alias("aov_p_value"), "conversion_winner", "aov_winner",
                      "recommendation")


def rejected_line_counts(raw: DataFrame) -> DataFrame:
    """Per upload and reason, the number of rejected lines."""
    return rejected_lines(raw).groupBy("upload_id", "reason").agg(F.count(F.lit(1)).alias("lines"))
