"""A lasting events table that landing files are applied to, each of them once.

The table is partitioned by event date.  A run applies all pending files together: it works out
what each file changes and writes only the events that change, so that its cost follows the landing
files and not the table.  Its folder holds ordinary Parquet tables:

* ``events/version=…/event_date=…``: the events that one run wrote; ``received_at`` is NULL for
  those from landing files
* ``quarantine/version=…``: rejected lines with the reason
* ``changes/version=…``: what each file changed on each date.  It is written last, in one file, and
  publishes the run.

An event is as the latest published version that holds it has it.  Once the changes outnumber the
events that the table started with, it is written whole, and older versions are no longer read.
What a run left that ended early is never read, so the next one starts from the same table.  Nothing
is overwritten or deleted.  Runs on one table must not overlap.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.functions.columns import utc_date
from growthlens.operators.dedup import first_received_whole, split_by_key
from growthlens.schemas import EVENT_COLUMNS, EVENTS_TABLE_SCHEMA
from growthlens.session import kept
from growthlens.sources import landing as L
from growthlens.sources.writers import conform, rebalanced

STORED_SCHEMA = T.StructType(EVENTS_TABLE_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())])
_KINDS = ["inserted", "replaced", "moved_in", "moved_out"]
CHANGES = ("version string, file_name string, event_date date, inserted bigint, replaced bigint, moved_in bigint, "
           "moved_out bigint, rows_after bigint")
QUARANTINE = "version string, file_name string, line_no bigint, reason string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; an empty one if nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """What every applied file changed, by version; files without any change have no event_date."""
    return _read(spark, f"{table_dir}/changes", CHANGES)


def changed_dates(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per applied file and event date that it changed."""
    return (changes(spark, table_dir).where("file_name IS NOT NULL AND event_date IS NOT NULL")
            .select("file_name", "event_date", *_KINDS, "rows_after"))


def dates(spark: SparkSession, table_dir: str) -> DataFrame:
    """(event_date, rows) of every date that has had events."""
    last = F.max(F.struct("version", "file_name", "rows_after")).alias("last")
    return (changes(spark, table_dir).where("event_date IS NOT NULL").groupBy("event_date").agg(last)
            .select("event_date", F.col("last.rows_after").alias("rows")))


def events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events table."""
    return stored_events(spark, table_dir).drop("received_at")


def stored_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events with their ``received_at``; only those that may have changed are shuffled."""
    rows, whole = _written(spark, table_dir)
    some, others = split_by_key(rows, rows.where(F.col("version") > whole).select("event_id").distinct())
    return others.drop("version").unionByName(_newest(some))


def _written(spark: SparkSession, table_dir: str) -> tuple[DataFrame, str]:
    """Events with their ``version``, from the last one that was written whole on; and that version."""
    published = changes(spark, table_dir).groupBy("version").agg(F.bool_or(F.col("file_name").isNull()).alias("whole")).collect()  # one per run
    whole = max((r.version for r in published if r.whole), default="")
    schema = T.StructType(STORED_SCHEMA.fields + [T.StructField("version", T.StringType())])
    paths = [f"{table_dir}/events/version={r.version}" for r in published if r.version >= whole]
    if not paths:
        return spark.createDataFrame([], schema), whole
    return spark.read.schema(schema).option("basePath", f"{table_dir}/events").parquet(*paths), whole


def _newest(rows: DataFrame) -> DataFrame:
    """Each event as its latest version has it."""
    latest = F.row_number().over(Window.partitionBy("event_id").orderBy(F.desc("version")))
    return rows.withColumn("copy", latest).where("copy = 1").drop("copy", "version")


def quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every rejected line of the applied files, once."""
    published = changes(spark, table_dir).select("version").distinct()
    return _read(spark, f"{table_dir}/quarantine", QUARANTINE).join(published, "version", "left_semi").drop("version")


def _new_version(spark: SparkSession, table_dir: str) -> str:
    last = changes(spark, table_dir).agg(F.max("version")).first()[0]
    return f"{int(last.split('-')[0]) + 1 if last else 0:08d}-{uuid.uuid4().hex}"


def _write_events(rows: DataFrame, table_dir: str, version: str) -> None:
    rebalanced(conform(rows, STORED_SCHEMA), ["event_date"]).write.partitionBy("event_date").parquet(f"{table_dir}/events/version={version}")


def _publish(rows: DataFrame, table_dir: str, version: str) -> None:
    rows.coalesce(1).write.parquet(f"{table_dir}/changes/version={version}")


def _write_whole(spark: SparkSession, rows: DataFrame, table_dir: str) -> None:
    """Write and publish a version that holds all events."""
    version = _new_version(spark, table_dir)
    _write_events(rows, table_dir, version)
    written = _read(spark, f"{table_dir}/events/version={version}", "event_id bigint, event_date date")
    zero = [F.lit(0).cast("bigint").alias(k) for k in _KINDS]
    _publish(written.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_after"))
             .select(F.lit(None).cast("string").alias("file_name"), "event_date", *zero, "rows_after"), table_dir, version)


def create(spark: SparkSession, event_log: DataFrame, table_dir: str) -> None:
    """Start the table with the clean events of ``event_log``, unless it exists."""
    if changes(spark, table_dir).limit(1).count():
        return
    clean = first_received_whole(event_log).withColumn("event_date", utc_date("event_timestamp"))
    if "received_at" not in clean.columns:
        clean = clean.withColumn("received_at", F.lit(None))
    _write_whole(spark, clean, table_dir)


def _write_anew_if_mostly_changes(spark: SparkSession, table_dir: str) -> None:
    """Write the table whole if more events have been changed since it last was than it had then."""
    log = changes(spark, table_dir)
    whole = log.where("file_name IS NULL").agg(F.coalesce(F.max("version"), F.lit("")).alias("whole"))
    at_start = F.when(F.col("version") == F.col("whole"), F.col("rows_after"))
    since = F.when(F.col("version") > F.col("whole"), F.col("inserted") + F.col("replaced") + F.col("moved_in"))
    size = log.crossJoin(F.broadcast(whole)).agg(F.sum(at_start).alias("rows"), F.sum(since).alias("changes")).first()
    if (size.changes or 0) > (size.rows or 0):
        _write_whole(spark, stored_events(spark, table_dir), table_dir)


def pending_lines(spark: SparkSession, landing: DataFrame, table_dir: str, max_files: int | None = None) -> DataFrame:
    """Lines of the files not applied yet; of the first ``max_files`` of them in text order."""
    done = changes(spark, table_dir).where("file_name IS NOT NULL").select("file_name").distinct()
    lines = landing.join(done, "file_name", "left_anti")
    if max_files is not None:
        first = lines.select("file_name").distinct().orderBy("file_name").limit(max_files)
        lines = lines.join(first, "file_name", "left_semi")
    return lines


def _steps(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Each event that a file has, with what it was before: (file_name, event, before, last).

    ``stored`` holds the table's events with the ids of ``lines``.  ``last`` marks what the files leave.
    """
    event = F.struct(*EVENT_COLUMNS, "event_date").alias("event")
    newest = F.row_number().over(Window.partitionBy("event_id", "file_name").orderBy(F.desc("line_no")))
    new = lines.withColumn("copy", newest).where("copy = 1").withColumn("event_date", utc_date("event_timestamp")).select("event_id", "file_name", event)
    old = stored.select("event_id", F.lit(None).cast("string").alias("file_name"), event)
    by_file = Window.partitionBy("event_id").orderBy(F.asc_nulls_first("file_name"))
    return (old.unionByName(new)
            .withColumns({"before": F.lag("event").over(by_file), "last": F.lead("event").over(by_file).isNull()})
            .where("file_name IS NOT NULL").drop("event_id"))


def apply_files(spark: SparkSession, landing: DataFrame, table_dir: str, max_files: int | None = None) -> None:
    """Apply the landing files not applied yet, in text order of their names; at most ``max_files``.

    A file inserts an event or replaces the stored one if any field differs; of its lines with one
    event id the last counts.
    """
    lines = kept(L.validate(pending_lines(spark, landing, table_dir, max_files)))
    files = lines.select("file_name").distinct()
    if files.limit(1).count() == 0:
        return
    version = _new_version(spark, table_dir)
    (lines.where("reason IS NOT NULL").select("file_name", "line_no", "reason").dropDuplicates(["file_name", "line_no"])
     .write.parquet(f"{table_dir}/quarantine/version={version}"))
    good = lines.where("reason IS NULL")
    ids = good.select("event_id").distinct()
    some, _ = split_by_key(_written(spark, table_dir)[0], ids)
    steps = kept(_steps(good, _newest(some.join(ids, "event_id", "left_semi"))))
    changed = steps.where(~F.col("event").eqNullSafe(F.col("before")))

    day, old_day = F.col("event.event_date"), F.col("before.event_date")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")

    def effect(date, kind: str):
        return F.struct(date.alias("event_date"), *[(one if k == kind else none).alias(k) for k in _KINDS])

    effects = (F.when(F.col("before").isNull(), F.array(effect(day, "inserted")))
               .when(day == old_day, F.array(effect(day, "replaced")))
               .otherwise(F.array(effect(day, "moved_in"), effect(old_day, "moved_out"))))
    per_date = changed.select("file_name", F.inline(effects)).groupBy("file_name", "event_date").agg(*[F.sum(k).alias(k) for k in _KINDS])
    growth = F.sum(F.col("inserted") + F.col("moved_in") - F.col("moved_out")).over(Window.partitionBy("event_date").orderBy("file_name"))
    report = kept(per_date.join(dates(spark, table_dir), "event_date", "left").select(
        "file_name", "event_date", *_KINDS, (F.coalesce("rows", none) + growth).alias("rows_after")))

    # An event may be changed by one file and confirmed by a later one; what the last file has stays.
    final = (steps.where("last").select("event.*", F.lit(None).cast("timestamp").alias("received_at"))
             .join(changed.select("event.event_id").distinct(), "event_id", "left_semi"))
    _write_events(final, table_dir, version)
    unchanged = files.join(report, "file_name", "left_anti").select(
        "file_name", F.lit(None).cast("date").alias("event_date"), *[none.alias(k) for k in [*_KINDS, "rows_after"]])
    _publish(report.unionByName(unchanged), table_dir, version)
    _write_anew_if_mostly_changes(spark, table_dir)
