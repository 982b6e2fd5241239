"""Deduplication of redelivered events and repeated assignments.

Both use ``row_number() = 1`` over a window keyed by the entity id.  Spark plans this
as a partial ``WindowGroupLimit`` before the shuffle and a final one after it, so a
redelivered copy is usually dropped on the map side, and column pruning passes through
the window: only the columns a query uses are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_received(event_log: DataFrame) -> DataFrame:
    """One row per event_id: its earliest-received copy (copies tied on time are alike).

    A frame without ``received_at`` is taken to be an already clean events table.
    """
    if "received_at" not in event_log.columns:
        return event_log
    w = Window.partitionBy("event_id").orderBy(F.col("received_at").asc())
    return (event_log.withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy"))


#: Bits of the filter for keys; its size, and so that of its broadcast, is fixed.
FILTER_BITS = 1 << 27
PART_BITS = 32_768


def split_by_key(rows: DataFrame, keys: DataFrame, key: str = "event_id") -> tuple[DataFrame, DataFrame]:
    """(some, others): all rows whose ``key`` is among ``keys``, with a few more, and the others.

    It takes no shuffle of ``rows``, so that only ``some`` have to go through an exact join or window.
    """
    place = F.xxhash64(key).bitwiseAND(F.lit(FILTER_BITS - 1))
    part, bit = (place / PART_BITS).cast("int"), (place % PART_BITS).cast("int")
    parts = (keys.select(part.alias("_part"), bit.cast("long").alias("_bit"))
             .groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bitmap")))
    byte = F.conv(F.hex(F.substring("_bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    among = F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))
    marked = rows.withColumn("_part", part).join(F.broadcast(parts), "_part", "left")
    return marked.where(among).select(*rows.columns), marked.where(~among).select(*rows.columns)


def first_received_whole(event_log: DataFrame) -> DataFrame:
    """``first_received`` for whole rows: only events that may have copies are shuffled and sorted."""
    if "received_at" not in event_log.columns:
        return event_log
    repeated = event_log.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    some, single = split_by_key(event_log, repeated)
    return single.unionByName(first_received(some))


def first_assignment(assignments: DataFrame) -> DataFrame:
    """One row per (experiment_id, user_id): the earliest assigned_at, ties to the smaller group_name.

    Remaining ties are broken on the other columns so reruns pick the same row.
    """
    w = Window.partitionBy("experiment_id", "user_id").orderBy(
        F.col("assigned_at").asc(), F.col("group_name").asc(), F.col("converted").asc(),
        F.col("order_value").asc_nulls_last())
    return (assignments.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


# Reference SQL (DuckDB) of the clean events: the earliest-received copy per event_id.
CLEAN_EVENTS_SQL = """
WITH events AS (
  SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy_rank
    FROM event_log) WHERE copy_rank = 1
)"""

# Reference SQL (DuckDB) of the kept assignments: earliest per (experiment, user), arms only.
KEPT_ASSIGNMENTS_SQL = """
WITH kept AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, user_id
                                 ORDER BY assigned_at, group_name, converted, order_value) AS pick
    FROM ab_assignment) WHERE pick = 1 AND group_name IN ('control', 'treatment')
)"""
