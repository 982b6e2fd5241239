"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, the only characters between words.
SPACES = r"[\x20\x09-\x0D]+"


def carried(df: DataFrame, *replaced: str) -> Column:
    """All columns but ``replaced`` as one struct ``row``, so their names cannot clash with an operator's own."""
    names = [c for c in df.columns if c not in replaced]
    return (F.struct(*[F.col(f"`{c}`") for c in names]) if names else F.struct(F.lit(True).alias("_"))).alias("row")


def restored(df: DataFrame, names: Iterable[str], *added: str | Column) -> DataFrame:
    """The columns ``names`` back from the struct ``row``, then the operator's own."""
    return df.select(*[F.col("row").getField(c).alias(c) for c in names], *added)


def text_of(name: str) -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))


def key_filter(items: DataFrame, bits: int) -> np.ndarray:
    """A bitmap with the bit of every ``key`` set, modulo its size, a power of two; Spark builds it in parts of 4 KiB."""
    low = F.col("key").bitwiseAND(F.lit(bits - 1))
    parts = (items.select((low / 32_768).cast("int").alias("part"), (low % 32_768).alias("bit")).distinct()
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bitmap")).collect())
    known = np.zeros(bits // 8, np.uint8)
    for part in parts:
        known[part.part * 4096:(part.part + 1) * 4096] = np.frombuffer(part.bitmap, np.uint8)
    return known


def lists(arrays: list[np.ndarray], kind) -> pa.Array:
    """A list column from one array per row."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays).astype(kind, copy=False) if arrays else np.zeros(0, kind)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that what a task makes of long texts at once stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None
