"""CSV files read by their own headers, with file name and line number, as text.

Files may order their columns differently, have more of them or lack some.  Each file's
first line says which field is which.  Lines end in LF or CRLF and are numbered as in the
file, empty ones too; double quotes enclose fields that hold commas or doubled quotes, and
no field spans lines.

Spark's CSV reader does not report line numbers, so the files are read as lines.  Each line
carries its file, the byte offset of the split it was read from, and a row id that increases
by one within a partition.  The lines of every split are counted (one small row per split),
and with the counts of the earlier splits each line has its number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import blank
from growthlens.schemas import AB_UPLOAD_RAW_SCHEMA, LANDING_TEXT_COLUMNS, MONEY, UPLOAD_REQUIRED_COLUMNS
from growthlens.sources import landing, upload

#: A field behind its comma: quoted, with doubled quotes inside, or up to the next comma.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def fields(line: Column) -> Column:
    """The fields of a CSV line as an array of text, without their quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
        F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, header, value) of every line under ``folder``; names are relative to it, the header is line 1."""
    source = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    lines = source.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"), F.regexp_replace("value", "\r$", "").alias("value"))
    blocks = lines.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min_by("value", "row_id").alias("first"),
                                                F.min("row_id").alias("first_id"))
    in_order = Window.partitionBy("path").orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "block", "first_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"),
                           F.first("first").over(in_order).alias("header"))
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    # The path is given with the folder's scheme or without, so the name is what follows the folder's own path.
    own = "/" + folder.split("://")[-1].removeprefix("file:").strip("/") + "/"
    return (lines.join(blocks, ["path", "block"])
            .select(F.substring_index(path, own, -1).alias("file_name"),
                    (F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"), "header", "value"))


def read_csv_text(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """(file_name, line_no, *columns, header, surplus) of every record: text as written, NULL when empty or absent.

    ``header`` is the array of the file's column names; ``surplus`` says that the record has more fields.
    """
    lines = numbered_lines(spark, folder).where((F.col("line_no") > 1) & (F.col("value") != ""))
    split = lines.select("file_name", "line_no", fields(F.col("header")).alias("header"), fields(F.col("value")).alias("fields"))

    def field(name: str) -> Column:
        value = F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)
        return F.when(value != "", value).alias(name)

    return split.select("file_name", "line_no", *[field(c) for c in columns], "header",
                        (F.size("fields") > F.size("header")).alias("surplus"))


def missing_columns(spark: SparkSession, folder: str, required: list[str]) -> DataFrame:
    """(file_name, missing) of every file whose header lacks some of the ``required`` columns."""
    headers = numbered_lines(spark, folder).where("line_no = 1").select("file_name", fields(F.col("header")).alias("header"))
    missing = F.array_except(F.array(*[F.lit(c) for c in required]), "header")
    return headers.select("file_name", missing.alias("missing")).where(F.size("missing") > 0)


def read_event_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Event landing files: the ten fields as text and ``reason``, why the ingest would reject the line, or NULL."""
    text = read_csv_text(spark, folder, LANDING_TEXT_COLUMNS)
    return text.select("file_name", "line_no", *LANDING_TEXT_COLUMNS,
                       F.when(F.col("surplus"), F.lit("extra_fields")).otherwise(landing.reject_reason()).alias("reason"))


def _ab_text(spark: SparkSession, folder: str) -> DataFrame:
    """Records of usable A/B result files, with ``parsed`` for lines that can be typed."""
    text = read_csv_text(spark, folder, [*UPLOAD_REQUIRED_COLUMNS, "session_duration_sec", "assigned_at"])
    usable = F.size(F.array_except(F.array(*[F.lit(c) for c in UPLOAD_REQUIRED_COLUMNS]), "header")) == 0
    timed = ~F.array_contains("header", "assigned_at") | landing.iso_timestamp("assigned_at").isNotNull()
    parsed = (~F.col("surplus") & ~blank("user_id") & ~blank("group_name")
              & F.coalesce(F.col("converted").isin(*upload.CONVERTED_TEXT), F.lit(False)) & timed)
    return text.where(usable).withColumn("parsed", parsed)


def read_ab_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of A/B result files; files without a required column give none (see ``missing_columns``)."""
    return _ab_text(spark, folder).where("parsed").select(
        "file_name", "line_no", "user_id", "group_name", F.col("converted").cast("double").cast("int").alias("converted"),
        F.when(F.col("order_value").rlike(upload.PLAIN_DECIMAL), F.col("order_value").try_cast(MONEY)).alias("order_value"),
        F.when(F.col("session_duration_sec").rlike(upload.PLAIN_INTEGER), F.col("session_duration_sec").try_cast("int"))
        .alias("session_duration_sec"), landing.iso_timestamp("assigned_at").alias("assigned_at"))


def unparsed_ab_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per A/B result file, the number of records that cannot be typed."""
    return _ab_text(spark, folder).where("not parsed").groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def read_upload_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded A/B result files in the shape of the upload table; each file is one upload.

    Raises ValueError, naming the files, if any lacks a required column.
    """
    bad = missing_columns(spark, folder, UPLOAD_REQUIRED_COLUMNS).limit(20).collect()
    if bad:
        raise ValueError("missing required columns: " + "; ".join(f"{r.file_name}: {', '.join(r.missing)}" for r in bad))
    columns = [f.name for f in AB_UPLOAD_RAW_SCHEMA.fields][2:]
    raw = read_csv_text(spark, folder, columns)
    return raw.select(F.regexp_extract("file_name", r"([^/]+?)(\.csv)?$", 1).alias("upload_id"), "line_no", *columns)
