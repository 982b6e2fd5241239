import tempfile

import pytest

from growthlens.plans import jobs
from growthlens.sources import tables


def test_events_table_keeps_comments_and_partitions(spark, small_dir):
    t = jobs.events_table_build(spark, small_dir)
    assert t.schema["revenue"].metadata.get("comment")
    assert "event_date" in t.columns
    assert t.count() == tables.read_event_log(spark, small_dir).select("event_id").distinct().count()
