"""Documents whose sets of word shingles are alike, joined exactly by PartEnum signatures.

Two sets of at most r shingles with the wanted Jaccard similarity differ in at most k of them,
with k in proportion to r.  So sets are put in bands of size, and a band divides the domain of all
shingles into more than k / 2 partitions, each of three parts.  Two such sets differ at most once
in some partition, and so agree on two of its three parts.  Those two are their common signature:
each set has one for every partition and every two of its parts.  Sets near the lower end of a
band also get the signatures of the band below, whose largest sets may be like them.

Sets that share a signature are compared with exact counts, on 64-bit hashes of the shingles.  Of a
signature with many sets, all are first compared with one of them.  Most are linked by that, for
such sets are mostly copies with small changes.  Only where several groups remain are the others
compared, in blocks of bounded size, and never two of one group.  Equal sets are one node, whatever the
number of copies, and connected components join what the comparisons found.

Upper-case A-Z counts as lower case.  A text with fewer words than a shingle has itself as its only
one.  Null texts and texts without words have none, and are linked with nothing.  Rows that repeat a
document each keep a row in the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.components import connected_components
from growthlens.llm.frames import key_filter, lists, slices, text_of, with_end
from growthlens.session import kept, table_path

SHINGLE_WORDS = 4
PARTS = 3
#: Ratio between the ends of a band of sizes.
BAND = 1.4
#: Words, and sets already signed, that a task remembers at a time.
REMEMBERED = 400_000
#: Up to so many sets with one signature are compared with each other at once.
FEW = 5
#: And so many of the smaller groups of a signature with more.
MANY = 16
#: Most bits of the filter for texts that have partners.
FILTER_BITS = 1 << 29
#: Shingles in a block of sets that are compared together.
BLOCK = 1_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(text: str, hashes: WordHashes, size: int) -> np.ndarray:
    """The set of hashes of the shingles of ``text``, ascending."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    found = np.full(count, size, np.uint64)
    for k in range(size):
        found = found * ODD + codes[k:k + count]
        found ^= found >> np.uint64(29)
    return np.unique(mixed(found))


def bands(size: int, similarity: int) -> list[tuple[int, int]]:
    """(largest size, most differing shingles) of each band in which a set of ``size`` meets others."""
    found, low = [], 1
    while similarity * low <= 100 * size:
        high = max(low, int(low * BAND))
        if size <= high:
            found.append((high, (100 - similarity) * 2 * high // (100 + similarity)))
        low = high + 1
    return found


def signatures(found: np.ndarray, similarity: int) -> np.ndarray:
    """The signatures of a set of shingle hashes."""
    out = []
    values, upper, lower = mixed(found), found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)
    for high, most in bands(len(found), similarity):
        if not most:
            continue  # only equal sets
        spare = 0 if most < 4 else 1 + most // 32
        count = most // 2 + 1 + spare
        # The upper half of a hash says which partition it is in, the lower half which part.
        place = ((upper * np.uint64(count) >> np.uint64(32)) * np.uint64(PARTS) + (lower * np.uint64(PARTS) >> np.uint64(32))).astype(np.int64)
        sums, sizes = np.zeros(count * PARTS, np.uint64), np.bincount(place, minlength=count * PARTS).reshape(-1, PARTS)
        np.add.at(sums, place, values)
        sums = sums.reshape(-1, PARTS)
        both = sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums  # of the two parts besides each
        name = (np.arange(count * PARTS, dtype=np.uint64) * ODD + np.uint64(high)).reshape(-1, PARTS)
        empty = sizes.sum(axis=1, keepdims=True) == sizes
        # Two sets agree in more partitions than ``spare``; a set needs signatures without shingles only if
        # that many of its partitions have one.
        wanted = ~empty if empty.any(axis=1).sum() <= spare else np.ones_like(empty)
        out.append(mixed(both ^ name)[wanted])
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def sets_of(rows: DataFrame, size: int) -> DataFrame:
    """(id, text_hash, node, n): the set of each text, named by a hash (null for an empty one), and its size."""
    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            found = [shingles(t.as_py(), hashes, size) for t in batch.column("text")]
            nodes = [node_of(f) if len(f) else None for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), pa.array(nodes, pa.int64()),
                                              pa.array([len(f) for f in found], pa.int64())], ["id", "text_hash", "node", "n"])

    return rows.mapInArrow(name, "id bigint, text_hash bigint, node bigint, n bigint")


def node_of(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def signed(rows: DataFrame, size: int, similarity: int) -> DataFrame:
    """(signature, node) of every set; a task signs copies of a set once."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, done = WordHashes(), set()
        for batch in slices(batches):
            keys, nodes = [np.zeros(0, np.uint64)], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), hashes, size)
                node = node_of(found)
                if len(found) and node not in done:
                    if len(done) >= REMEMBERED:
                        done.clear()
                    done.add(node)
                    keys.append(signatures(found, similarity))
                    nodes.append((node, len(keys[-1])))
            owners = np.repeat(np.array([n for n, _ in nodes], np.int64), [c for _, c in nodes])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(owners)], ["signature", "node"])

    return rows.select("text").mapInArrow(sign, "signature bigint, node bigint")


def meetings(signatures_of: DataFrame) -> DataFrame:
    """(a, b, crowd): all pairs of the sets with one signature if they are few, else each with the first and the signature."""
    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        crowded = None  # a signature of many sets that may go on; only its first is held
        for batch in with_end(batches):
            if batch is not None:
                keys = np.concatenate((keys, batch.column("signature").to_numpy()))
                nodes = np.concatenate((nodes, batch.column("node").to_numpy()))
            if not len(keys):
                continue
            fresh = np.concatenate(([True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])))
            keys, nodes = keys[fresh], nodes[fresh]
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            sizes = np.diff(np.append(starts, len(keys)))
            held = 0
            if batch is not None:
                held = sizes[-1]
                if held > FEW or keys[-1] == crowded:
                    held = -1
                else:
                    starts, sizes = starts[:-1], sizes[:-1]
            many = sizes > FEW
            if crowded is not None and len(starts) and keys[0] == crowded:
                many[0] = True
            size_at, many_at = np.repeat(sizes, sizes), np.repeat(many, sizes)
            first_at = np.repeat(starts, sizes)
            out = []
            places = np.flatnonzero(many_at & (np.arange(len(many_at)) > first_at))
            out.append((nodes[first_at[places]], nodes[places], keys[places], np.zeros(len(places), bool)))
            for apart in range(1, FEW):
                places = np.flatnonzero(~many_at & (size_at > apart) & (np.arange(len(many_at)) >= first_at + apart))
                out.append((nodes[places - apart], nodes[places], keys[places], np.ones(len(places), bool)))
            a, b, crowd, few = (np.concatenate(x) for x in zip(*out))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(crowd, mask=few)], ["a", "b", "crowd"])
            if held == -1:
                crowded, keys, nodes = keys[-1], keys[starts[-1]:starts[-1] + 1], nodes[starts[-1]:starts[-1] + 1]
            else:
                crowded, keys, nodes = None, keys[len(keys) - held:], nodes[len(nodes) - held:]

    # Which set comes first differs between signatures, lest one that is like no other always does.
    turn = F.xxhash64("node", F.pmod("signature", F.lit(2)))
    return (signatures_of.repartition("signature").sortWithinPartitions("signature", turn, "node")
            .mapInArrow(meet, "a bigint, b bigint, crowd bigint").distinct())


def alike(similarity: int, shared, a, b):
    """Whether sets of sizes a and b with ``shared`` common members are similar enough; for columns and arrays."""
    return 100 * shared >= similarity * (a + b - shared)


def similar_pairs(pairs: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""
    both = (pairs.join(members.select(F.col("node").alias("a"), F.col("found").alias("left")), "a")
            .join(members.select(F.col("node").alias("b"), F.col("found").alias("right")), "b"))
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(alike(similarity, shared, F.size("left"), F.size("right"))).select("a", "b")


def compared_in_blocks(places: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between similar sets that share a place and have different labels.

    ``places`` are (place, node, listed, asks) and ``members`` (node, label, found).  The sets that a place
    lists are dealt to blocks, and those that ask there are compared with every block.
    """
    sizes = members.select("node", "label", F.size("found").alias("size"))
    rows = places.join(sizes, "node")
    blocks = rows.where("listed").groupBy("place").agg((1 + F.floor(F.sum("size") / BLOCK)).alias("blocks"))
    own, every = F.pmod(F.xxhash64("node"), F.col("blocks")), F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    # Where a set goes, and as what: 0 to be compared with, 1 to ask.
    sides = F.concat(F.when(F.col("listed"), F.array(F.struct(own.alias("block"), F.lit(0).alias("side")))).otherwise(F.array()),
                     F.when(F.col("asks"), F.transform(every, lambda b: F.struct(b.alias("block"), F.lit(1).alias("side")))).otherwise(F.array()))
    dealt = rows.join(blocks, "place").select("place", "node", F.inline(sides)).join(members, "node")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, index = None, [], None
        for batch in slices(batches):
            links = []
            for place, block, side, node, label, found in zip(*(batch.column(c) for c in ("place", "block", "side", "node", "label", "found"))):
                here = place.as_py(), block.as_py()
                if here != at:
                    at, held, index = here, [], None
                found = found.values.to_numpy()
                if side.as_py() == 0:
                    held.append((node.as_py(), label.as_py(), found))
                    continue
                if not held:
                    continue
                if index is None:
                    sizes = np.array([len(f) for _, _, f in held])
                    members, owner = np.concatenate([f for _, _, f in held]), np.repeat(np.arange(len(held)), sizes)
                    order = np.argsort(members, kind="stable")
                    index = members[order], owner[order], sizes, np.array([x[0] for x in held]), np.array([x[1] for x in held])
                members, owner, sizes, nodes, labels = index
                low, high = np.searchsorted(members, found), np.searchsorted(members, found, side="right")
                counts = high - low
                hits = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
                shared = np.bincount(owner[hits], minlength=len(sizes))
                near = np.flatnonzero(alike(similarity, shared, sizes, len(found)) & (labels != label.as_py()))
                near = near[np.unique(labels[near], return_index=True)[1]]  # one link to each group is enough
                links += [(node.as_py(), x) for x in nodes[near].tolist()]
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (dealt.repartition("place", "block").sortWithinPartitions("place", "block", "side")
            .mapInArrow(compare, "a bigint, b bigint"))


def labelled(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label): the component of every node, itself if it has no link."""
    return nodes.join(connected_components(links), "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def similar_sets(docs: DataFrame, similarity: int = 85, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row; a component is named by its smallest document id.

    Two documents are linked if their shingle sets have at least ``similarity`` per cent of their union in common.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text_of("text")).alias("text_hash"), text_of("text").alias("text"))
    sets = kept(sets_of(rows, size))
    met = kept(meetings(signed(rows, size, similarity)))
    nodes = met.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    source = F.struct("text_hash", "id")
    sources = (sets.join(nodes, "node").groupBy("node").agg(F.min(source).alias("s"))
               .select("node", F.col("s.text_hash").alias("of_hash"), F.col("s.id").alias("of")))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            found = [shingles(t.as_py(), hashes, size).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists(found, np.int64)], ["node", "found"])

    wanted = kept(sources.select(F.col("of_hash").alias("key")))
    count = wanted.count()
    if 4 * count < FILTER_BITS:  # few texts have partners: the others need not be shuffled
        some = key_filter(wanted, min(FILTER_BITS, 1 << (16 * count + 32_768).bit_length())).tobytes()

        def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.frombuffer(some, np.uint8)
            for batch in batches:
                place = batch.column("text_hash").to_numpy() & (len(bits) * 8 - 1)
                yield batch.filter(pa.array(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0))

        rows = rows.mapInArrow(chosen, "id bigint, text_hash bigint, text string")
    texts = rows.join(sources, (F.col("text_hash") == F.col("of_hash")) & F.col("id").eqNullSafe(F.col("of")))
    members = kept(texts.select("node", "text").mapInArrow(hashed, "node bigint, found array<bigint>").dropDuplicates(["node"]))

    links = kept(similar_pairs(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), members, similarity))

    labels = kept(labelled(nodes, links))
    crowds = kept(met.where("crowd IS NOT NULL").select("crowd", F.explode(F.array("a", "b")).alias("node")).distinct().join(labels, "node"))
    # The largest group of each crowd, and crowds with others beside it.
    main = (crowds.groupBy("crowd", "label").agg(F.count(F.lit(1)).alias("size")).groupBy("crowd")
            .agg(F.max_by("label", F.struct("size", "label")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1"))
    others = kept(crowds.join(main, "crowd").where("label != main"))
    # They meet all of that group, and each other if they have several groups among them: a few in pairs.
    asking = others.select(F.col("main").alias("place"), "node").distinct()
    listed = asking.select("place").distinct().join(labels, F.col("place") == F.col("label")).select("place", "node")
    several = others.where("groups > 2").select("crowd", "node", "label")
    counted = several.join(several.groupBy("crowd").agg(F.count(F.lit(1)).alias("size")), "crowd")
    among = counted.where(F.col("size") > MANY).select(F.xxhash64("crowd").alias("place"), "node").distinct()
    met_others = (counted.where(F.col("size") <= MANY).groupBy("crowd").agg(F.array_sort(F.collect_list(F.struct("node", "label"))).alias("all"))
                  .select(F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y"))
                  .where("x.node < y.node AND x.label != y.label").select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    places = (asking.withColumns({"listed": F.lit(False), "asks": F.lit(True)})
              .unionByName(listed.withColumns({"listed": F.lit(True), "asks": F.lit(False)}))
              .unionByName(among.withColumns({"listed": F.lit(True), "asks": F.lit(True)})))
    more = compared_in_blocks(places, members.join(labels, "node"), similarity).unionByName(similar_pairs(met_others, members, similarity))
    # Only the groups are left to be connected.
    bridges = (more.join(labels.select(F.col("node").alias("a"), F.col("label").alias("x")), "a")
               .join(labels.select(F.col("node").alias("b"), F.col("label").alias("y")), "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
    joined = connected_components(bridges).withColumnRenamed("node", "label")
    ends = labels.join(joined, "label", "left").select("node", F.coalesce("component", "label").alias("component"))

    named = sets.join(ends, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with the size of its shingle set and the smallest document id that links lead to."""
    return similar_sets(spark.read.parquet(table_path(data_dir, "documents")))
