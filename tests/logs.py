"""Small tables for tests, and plain readings of stored ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from growthlens.schemas import AB_ASSIGNMENT_SCHEMA, EVENT_LOG_SCHEMA, EXPERIMENT_REGISTRY_SCHEMA
from growthlens.sources import tables

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    """A UTC time given as ``MM-DD`` or ``MM-DD HH:MM:SS`` of 2025."""
    return dt.datetime.fromisoformat(f"2025-{text}").replace(tzinfo=UTC)


def event_log(spark, rows):
    """Events from (id, user, session, type, time, revenue, device, received); the last three may be left out."""
    full = []
    for event_id, user, session, kind, time, *rest in rows:
        revenue, device, received = (list(rest) + [None] * 3)[:3]
        full.append((event_id, user, session, kind, at(time), None, None, revenue and Decimal(revenue), device, None, at(received or time)))
    return spark.createDataFrame(full, EVENT_LOG_SCHEMA)


def assignments(spark, rows):
    """Assignments from (experiment, user, group, time, converted)."""
    return spark.createDataFrame([(e, u, g, rest[0] if rest else 0, None, None, at(t)) for e, u, g, t, *rest in rows], AB_ASSIGNMENT_SCHEMA)


def registry(spark, rows):
    """Experiments from (id, end or None, alpha)."""
    return spark.createDataFrame([(e, "t", "h", 0.5, alpha, 14, at("01-01"), end and at(end), None) for e, end, alpha in rows],
                                 EXPERIMENT_REGISTRY_SCHEMA)


def clean_events(spark, data_dir):
    """The stored events as dicts, one per id, with times in UTC."""
    found = {}
    for r in tables.read_event_log(spark, data_dir).collect():
        row = r.asDict()
        if row["event_id"] not in found or row["received_at"] < found[row["event_id"]]["received_at"]:
            found[row["event_id"]] = row
    return list(found.values())


def first_assignments(spark, data_dir):
    """The stored assignments that count, as dicts."""
    found = {}
    for r in tables.read_ab_assignment(spark, data_dir).collect():
        key = r.experiment_id, r.user_id
        if key not in found or (r.assigned_at, r.group_name) < (found[key].assigned_at, found[key].group_name):
            found[key] = r
    return [r for r in found.values() if r.group_name in ("control", "treatment")]


def day(time: dt.datetime) -> dt.date:
    """The UTC date of a collected timestamp, which PySpark returns in local time."""
    return time.astimezone(UTC).date()
