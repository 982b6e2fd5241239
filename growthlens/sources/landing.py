"""CSV landing lines → validated, typed events, upserted by event id over the clean event log.

A landing line is accepted when its event_id is an integer, user_id, session_id and
event_type are non-blank, and event_timestamp is an ISO date-time ('T' or a space,
optional fraction, then 'Z', a ±hh:mm offset or nothing, meaning UTC).  Rejected lines
go to a quarantine with the first failed rule.  Revenue never rejects a line: it is
kept only when it is a plain decimal with a point that fits decimal(10,2).

Upsert semantics: the final table is the clean event log with every event id that has
accepted landing lines replaced by its winning line (greatest file name, then highest
line number).  ``events_store`` applies files to a lasting table by the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import blank
from growthlens.operators.dedup import first_received
from growthlens.schemas import EVENT_COLUMNS, LANDING_TEXT_COLUMNS, MONEY

ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
INTEGER = r"^-?[0-9]+$"
PLAIN_DECIMAL_WITH_POINT = r"^-?[0-9]+\.[0-9]+$"
OPTIONAL_TEXT = ["product_id", "category", "device_type", "country"]
# Quarantine reasons, in the order the checks run (a line gets the first that fails).
QUARANTINE_REASONS = ["bad_event_id", "missing_field", "bad_timestamp"]


def as_text(landing: DataFrame) -> DataFrame:
    """The landing columns as text, whatever types a source delivered."""
    return landing.select("file_name", "line_no", *[F.col(c).cast("string").alias(c) for c in LANDING_TEXT_COLUMNS])


def iso_timestamp(column: str) -> Column:
    """The timestamp of an ISO date-time text; without an offset it means UTC.  NULL for any other text."""
    text = F.col(column)
    with_zone = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP), with_zone.try_cast("timestamp"))


def event_key(column: str = "event_id") -> Column:
    return F.when(F.col(column).rlike(INTEGER), F.col(column).try_cast("bigint"))


def plain_revenue(column: str = "revenue") -> Column:
    return F.when(F.col(column).rlike(PLAIN_DECIMAL_WITH_POINT), F.col(column).try_cast(MONEY))


def reject_reason() -> Column:
    """The first rule that a landing line's text fields break, or NULL."""
    return (F.when(event_key().isNull(), F.lit("bad_event_id"))
            .when(blank("user_id") | blank("session_id") | blank("event_type"), F.lit("missing_field"))
            .when(iso_timestamp("event_timestamp").isNull(), F.lit("bad_timestamp")))


def validate(landing: DataFrame) -> DataFrame:
    """Every landing line with its typed fields and ``reason`` (NULL when accepted)."""
    return as_text(landing).select(
        "file_name", "line_no", event_key().alias("event_id"), "user_id", "session_id", "event_type",
        iso_timestamp("event_timestamp").alias("event_timestamp"),
        *[F.when(~blank(c), F.col(c)).alias(c) for c in OPTIONAL_TEXT],
        plain_revenue().alias("revenue"), reject_reason().alias("reason"))


def quarantine(landing: DataFrame) -> DataFrame:
    """(file_name, line_no, reason) of every rejected line; repeated copies of a line count once."""
    return (validate(landing).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason").dropDuplicates(["file_name", "line_no"]))


def accepted(landing: DataFrame) -> DataFrame:
    """Accepted lines as typed events with their file_name and line_no."""
    return (validate(landing).where(F.col("reason").isNull())
            .select("file_name", "line_no", *EVENT_COLUMNS))


def upsert(event_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean event log with event ids of accepted ``lines`` replaced by each id's winning line.

    Both sides are keyed by event_id, so the anti-join and the union are one shuffle of
    each side; the winning line per id is a ``row_number`` limit of the landing lines.
    """
    w = Window.partitionBy("event_id").orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    winners = (lines.withColumn("_win", F.row_number().over(w)).where(F.col("_win") == 1)
               .select(*EVENT_COLUMNS, F.lit(None).cast("timestamp").alias("received_at")))
    base = first_received(event_log).select(*EVENT_COLUMNS, "received_at")
    return base.join(winners.select("event_id"), "event_id", "left_anti").select(*EVENT_COLUMNS, "received_at") \
        .unionByName(winners)


def ingest_all(event_log: DataFrame, landing: DataFrame) -> DataFrame:
    """One-shot ingest: the events table after applying every landing line."""
    return upsert(event_log, accepted(landing))


# ---- reference SQL (DuckDB) -------------------------------------------------------------

_BLANK = "({c} IS NULL OR trim({c}) = '')"
_TYPED_LANDING_SQL = f"""
typed AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_matches(event_id, '{INTEGER}') THEN TRY_CAST(event_id AS BIGINT) END AS event_id,
    user_id, session_id, event_type,
    CASE WHEN regexp_matches(event_timestamp, '{ISO_TIMESTAMP}') THEN TRY_CAST(event_timestamp AS TIMESTAMPTZ) END
      AS event_timestamp,
    {", ".join(f"CASE WHEN {_BLANK.format(c=c)} THEN NULL ELSE {c} END AS {c}" for c in OPTIONAL_TEXT)},
    CASE WHEN regexp_matches(revenue, '{PLAIN_DECIMAL_WITH_POINT}') THEN TRY_CAST(revenue AS DECIMAL(10,2)) END AS revenue
  FROM (SELECT DISTINCT * FROM event_landing)),
judged AS (
  SELECT *, CASE WHEN event_id IS NULL THEN 'bad_event_id'
                 WHEN {_BLANK.format(c='user_id')} OR {_BLANK.format(c='session_id')} OR {_BLANK.format(c='event_type')}
                 THEN 'missing_field'
                 WHEN event_timestamp IS NULL THEN 'bad_timestamp' END AS reason
  FROM typed)"""

EVENTS_LANDING_QUARANTINE_SQL = f"""
WITH {_TYPED_LANDING_SQL}
SELECT file_name, line_no, reason FROM judged WHERE reason IS NOT NULL
"""

EVENTS_LANDING_INGEST_SQL = f"""
WITH events AS (
  SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy_rank
    FROM event_log) WHERE copy_rank = 1),
{_TYPED_LANDING_SQL},
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_name DESC, line_no DESC) AS w
                 FROM judged WHERE reason IS NULL) WHERE w = 1)
SELECT event_id, user_id, session_id, event_type, event_timestamp, product_id, category, revenue, device_type,
       country, received_at
FROM events WHERE event_id NOT IN (SELECT event_id FROM winners)
UNION ALL
SELECT event_id, user_id, session_id, event_type, event_timestamp, product_id, category, revenue, device_type,
       country, CAST(NULL AS TIMESTAMPTZ) AS received_at
FROM winners
"""
