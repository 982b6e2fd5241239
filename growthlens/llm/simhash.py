"""Near-duplicate documents by SimHash fingerprints, found with a covering code of anchors.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits differ in at most half as
many in one of their halves.  The anchors of a half are the words of a Hamming code on its
32 bits, of which one is free: every half lies within one bit, the covering radius, of an
anchor.  A fingerprint is sent to every anchor within the covering radius plus the half's
share of ``max_bits``, so two that should be linked always meet at the anchor nearest to
one of them.  There the exact distance is taken.  An anchor reports a spanning forest of its
links, never all pairs, and connected components join what the anchors found.

Equal fingerprints are one node, whatever the number of copies.  Null and empty texts have
fingerprint zero.  Rows that repeat a document id each keep a row in the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.llm.components import connected_components
from growthlens.llm.frames import slices, text_of, with_end
from growthlens.session import kept, table_path

SEED = 42
HALF_BITS = 32


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of ``text``: a bit is set if more than half of their hashes have it."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    first = np.concatenate(([0], ends[:len(last) - 1]))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, bits) for every row; ``bits`` is the fingerprint as a signed long."""
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits.view(np.int64))],
                                             ["doc_id", "text_hash", "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text_of("text")).alias("text_hash"),
                       text_of("text").alias("text"))
    return rows.mapInArrow(compute, "doc_id bigint, text_hash bigint, bits bigint")


def flips(radius: int) -> list[list[int]]:
    """By syndrome, the bits to flip to reach every anchor within ``radius``.

    The syndrome of a half is the exclusive or of the positions of its set bits; the anchors are
    the halves with syndrome zero.
    """
    found: list[list[int]] = [[] for _ in range(HALF_BITS)]
    for size in range(radius + 1):
        for positions in combinations(range(HALF_BITS), size):
            syndrome = 0
            for p in positions:
                syndrome ^= p
            found[syndrome].append(sum(1 << p for p in positions))
    return found


def anchors(bits: Column, max_bits: int) -> Column:
    """Keys of all anchors that a fingerprint is sent to, for both halves."""
    reach = F.array(*[F.array(*[F.lit(x).cast("long") for x in row]) for row in flips(1 + max_bits // 2)])

    def of_half(side: int) -> Column:
        half = F.shiftrightunsigned(bits, HALF_BITS * side).bitwiseAND(F.lit((1 << HALF_BITS) - 1))
        syndrome = sum((F.bit_count(half.bitwiseAND(F.lit(sum(1 << p for p in range(HALF_BITS) if p >> k & 1)))) % 2)
                       * (1 << k) for k in range(5))
        return F.transform(F.get(reach, syndrome.cast("int")),
                           lambda flip: half.bitwiseXOR(flip).bitwiseOR(F.lit(side << HALF_BITS)))

    return F.concat(of_half(0), of_half(1))


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all values which chains of at most ``max_bits`` differing bits connect."""
    links, rest = [], values.view(np.uint64)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found = rest[near]
                links += [(at, x) for x in found]
                reached += list(found)
                rest = rest[~near]
    return links


def linked(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``bits``, enough to connect all within ``max_bits`` of each other."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in with_end(batches):
            if batch is not None:
                keys = np.concatenate((keys, batch.column("anchor").to_numpy()))
                values = np.concatenate((values, batch.column("bits").to_numpy()))
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.zeros(0, np.int64)
            ends = np.append(starts[1:], len(keys))
            if batch is not None and len(starts):  # the last anchor may go on in the next batch
                held = starts[-1]
                starts, ends = starts[:-1], ends[:-1]
            else:
                held = len(keys)
            links = []
            for k in np.flatnonzero(ends - starts > 1):
                links += spanning_links(values[starts[k]:ends[k]], max_bits)
            keys, values = keys[held:], values[held:]
            if links:
                a, b = np.array(links, np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (distinct.select("bits", F.explode(anchors(F.col("bits"), max_bits)).alias("anchor"))
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a bigint, b bigint"))


def grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, text_hash, bits, component) for every row; the component is named by one of its fingerprints."""
    prints = kept(fingerprints(docs, shingle_words))
    distinct = prints.select("bits").distinct()
    roots = connected_components(linked(distinct, max_bits)).withColumnRenamed("node", "bits")
    by_print = distinct.join(roots, "bits", "left").select("bits", F.coalesce("component", "bits").alias("component"))
    return prints.join(by_print, "bits").select("doc_id", "text_hash", "bits", "component")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, text_hash, bits, component_id) for every row; the component is named by its smallest document id."""
    rows = kept(grouped(docs, shingle_words, max_bits))
    smallest = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component").select("doc_id", "text_hash", "bits", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest document id, or one without
    an id if no row of the group has one."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("kept")
    stay = grouped(docs, shingle_words, max_bits).groupBy("component").agg(first).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.xxhash64(text_of("text")).alias("hash"))
    found = rows.join(stay, rows["id"].eqNullSafe(stay["kept_id"]) & (rows["hash"] == stay["kept_hash"]), "left_semi")
    copy = F.row_number().over(Window.partitionBy("id", "hash").orderBy(F.lit(1)))
    return found.withColumn("copy", copy).where("copy = 1").select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint (hex) and the smallest document id that links of up to 3 bits lead to."""
    groups = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
