"""Passages that repeat from document to document, found in windows of words packed by minimiser.

A window is ``size`` consecutive words of one document.  Its minimiser is the smallest hash of
the runs of ``SEED_WORDS`` words in it; runs that very many documents have come after all others, so a
common phrase does not bring windows together that differ around it.  Neighbouring windows mostly share theirs, and such a
group travels as one packed string to the minimiser's bucket.  Equal windows have the same
minimiser, so they meet there, and sorting the bucket's windows by digest (128 bits) and
document finds the smallest document id of each.  Minimisers that only one document has are
left out before, with a filter of fixed size.

Every word goes that lies in a window which a document with a smaller id has too.  Windows are
judged on the input, not on what is left.  Null and empty texts have no words.  A document
without an id comes after all others, and rows that share an id take nothing from each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.frames import carried, key_filter, restored, slices, text_of
from growthlens.session import kept, table_path

WINDOW_WORDS = 50
SEED_WORDS = 6
FILTER_BITS = 1 << 26
#: A run of words is common if more than one in so many documents has it.  Runs are counted by hash, in a table of fixed size.
COMMON_AMONG = 1_000
COUNTED_BITS = 22
#: Entries that a task remembers at a time: hashes of words, and packed strings already sent.
REMEMBERED = 400_000
#: Windows that a task sorts together; a larger bucket is sorted alone.
SORTED_TOGETHER = 200_000
NO_ID = np.iinfo(np.int64).max


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def run_hashes(words: list[bytes], hashes: WordHashes, seed: int) -> np.ndarray:
    """A hash of the ``seed`` words from each place on."""
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = max(0, len(words) - seed + 1)
    found = np.zeros(count, np.uint64)
    for k in range(seed):
        found = found * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + count]
        found ^= found >> np.uint64(31)
    return found


def minimisers(words: list[bytes], hashes: WordHashes, size: int, common: np.ndarray) -> np.ndarray:
    """The minimiser of every window of ``size`` words; ``common`` is a filter for runs of words."""
    if len(words) < size:
        return np.zeros(0, np.int64)
    seed = min(SEED_WORDS, size)
    low = run_hashes(words, hashes, seed)
    place = low & np.uint64(len(common) * 8 - 1)
    last = common[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
    low = low >> np.uint64(1) | last.astype(np.uint64) << np.uint64(63)
    reach, width = 1, size - seed + 1
    while reach < width:  # smallest of `reach` values from each place on, for a growing reach
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    return low.view(np.int64)


def common_runs(rows: DataFrame, size: int) -> np.ndarray:
    """A filter for the runs of words that more than one in ``COMMON_AMONG`` documents has, and few others."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, found, docs = WordHashes(), np.zeros(1 << COUNTED_BITS, np.int32), 0
        for batch in slices(batches):
            for text in batch.column("text"):
                runs = run_hashes(text.as_py().encode("utf-8", "replace").split(), hashes, min(SEED_WORDS, size))
                found[np.unique(runs & np.uint64(len(found) - 1))] += 1
                docs += 1
        # What is rare in a task hardly matters in all.
        often = np.flatnonzero(found > max(4, docs // (2 * COMMON_AMONG)))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(often, -1)), pa.array(np.append(found[often], docs).astype(np.int64))], ["key", "docs"])

    counts = kept(rows.select("text").mapInArrow(count, "key bigint, docs bigint").groupBy("key").agg(F.sum("docs").alias("docs")))
    docs = counts.where("key < 0").agg(F.sum("docs")).first()[0] or 0
    return key_filter(counts.where((F.col("key") >= 0) & (F.col("docs") > docs / COMMON_AMONG)), 1 << COUNTED_BITS)


def packs(text: str, hashes: WordHashes, size: int, common: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """(minimiser, first window, words of the group) of each group of neighbouring windows that share a minimiser."""
    words = text.encode("utf-8", "replace").split()
    low = minimisers(words, hashes, size, common)
    if len(low):
        starts = np.flatnonzero(np.diff(low, prepend=~low[:1]))
        ends = np.append(starts[1:], len(low)) + size - 1
        joined, at = b" ".join(words), np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)))
        for start, key, a, b in zip(starts.tolist(), low[starts].tolist(), at[starts].tolist(), at[ends].tolist()):
            yield key, start, joined[a:b - 1]


def window_digests(pack: bytes, size: int) -> list[bytes]:
    at = np.concatenate(([0], np.flatnonzero(np.frombuffer(pack, np.uint8) == 32) + 1, [len(pack) + 1])).tolist()
    return [xxhash.xxh3_128_digest(pack[a:b - 1]) for a, b in zip(at, at[size:])]


def first_owners(rows: list[tuple[bytes, int]], size: int) -> tuple[np.ndarray, ...]:
    """Runs (pack, from, to, smallest id) of windows over all packs (words, id) of some buckets."""
    digests = [window_digests(pack, size) for pack, _ in rows]
    counts = np.array([len(d) for d in digests])
    keys = np.frombuffer(b"".join(d for part in digests for d in part), np.uint64).reshape(-1, 2)
    ids = np.repeat(np.array([i for _, i in rows], np.int64), counts)
    order = np.lexsort((ids, keys[:, 1], keys[:, 0]))
    ordered = keys[order]
    new = np.concatenate(([True], (ordered[1:] != ordered[:-1]).any(axis=1)))
    first = np.empty(len(ids), np.int64)
    first[order] = ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    pack_of, begins = np.repeat(np.arange(len(rows)), counts), np.concatenate(([0], np.cumsum(counts)))
    starts = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (pack_of[1:] != pack_of[:-1]))))
    ends = np.append(starts[1:], len(ids))
    owner = pack_of[starts]
    return owner, starts - begins[owner], ends - begins[owner], first[starts]


def pack_key(pack: bytes) -> tuple[int, int]:
    high, low = np.frombuffer(xxhash.xxh3_128_digest(pack), np.int64).tolist()
    return high, low


def repeated_spans(rows: DataFrame, size: int) -> DataFrame:
    """(id, text_hash, from, to) of words in windows that a smaller id has too; ``rows`` are (id, text_hash, text)."""
    often = common_runs(rows, size).tobytes()

    def seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, common = WordHashes(), np.frombuffer(often, np.uint8)
        for batch in slices(batches):
            found = [np.unique(minimisers(t.as_py().encode("utf-8", "replace").split(), hashes, size, common))
                     for t in batch.column("text")]
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), batch.column("id").take(pa.array(owner))],
                                             ["seed", "id"])

    some = F.coalesce("id", F.lit(int(NO_ID)))
    shared = (rows.select("id", "text").mapInArrow(seeds, "seed bigint, id bigint").groupBy("seed")
              .agg(F.min(some).alias("least"), F.max(some).alias("most")).where("least != most"))
    packed = key_filter(shared.select(F.col("seed").alias("key")), FILTER_BITS).tobytes()

    def is_shared(seed: int) -> int:
        place = seed & (FILTER_BITS - 1)
        return packed[place >> 3] >> (place & 7) & 1

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sent, common = WordHashes(), {}, np.frombuffer(often, np.uint8)
        for batch in slices(batches):
            out = []
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                i = NO_ID if i is None else i
                for seed, _, pack in packs(text.as_py(), hashes, size, common):
                    if is_shared(seed) and i < sent.get(key := pack_key(pack), NO_ID + 1):
                        if len(sent) >= REMEMBERED:
                            sent.clear()
                        sent[key] = i
                        out.append((seed, i, pack))
            if out:
                a, b, c = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.binary())],
                                                 ["seed", "id", "pack"])

    def sort_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, int]] = []
        last, windows = None, 0
        for batch in slices(batches):
            for seed, i, pack in zip(*(batch.column(c).to_pylist() for c in ("seed", "id", "pack"))):
                if seed != last and windows >= SORTED_TOGETHER:
                    yield owners(held)
                    held, windows = [], 0
                last = seed
                held.append((pack, i))
                windows += pack.count(b" ") + 2 - size
        if held:
            yield owners(held)

    def owners(held: list[tuple[bytes, int]]) -> pa.RecordBatch:
        owner, start, end, first = first_owners(held, size)
        keys = np.array([pack_key(pack) for pack, _ in held], np.int64)[owner]
        return pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(start), pa.array(end), pa.array(first)],
                                          ["k1", "k2", "from", "to", "first"])

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, common = WordHashes(), np.frombuffer(often, np.uint8)
        for batch in slices(batches):
            out = [(*pack_key(pack), n, start) for n, text in enumerate(batch.column("text"))
                   for seed, start, pack in packs(text.as_py(), hashes, size, common) if is_shared(seed)]
            if out:
                k1, k2, owner, start = np.array(out, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(k1), pa.array(k2), *(batch.column(c).take(pa.array(owner)) for c in ("id", "text_hash")),
                     pa.array(start)], ["k1", "k2", "id", "text_hash", "start"])

    buckets = (rows.select("id", "text").mapInArrow(send, "seed bigint, id bigint, pack binary")
               .repartition("seed").sortWithinPartitions("seed")
               .mapInArrow(sort_buckets, "k1 bigint, k2 bigint, from bigint, to bigint, first bigint").distinct())
    places = rows.mapInArrow(locate, "k1 bigint, k2 bigint, id bigint, text_hash bigint, start bigint")
    return (places.join(buckets, ["k1", "k2"]).where(F.col("first") < F.coalesce("id", F.lit(int(NO_ID))))
            .select("id", "text_hash", (F.col("start") + F.col("from")).alias("from"),
                    (F.col("start") + F.col("to") + size - 1).alias("to")))


def without_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the words that stay, one space between, as ``text``, and with n_words and n_removed."""
    names = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    rows = docs.select(carried(docs, "text", "n_words", "n_removed"), F.col("doc_id").cast("long").alias("id"),
                       text_of("text").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    spans = (repeated_spans(rows.select("id", "text_hash", "text"), size).groupBy("id", "text_hash")
             .agg(F.collect_set(F.struct("from", "to")).alias("spans"))
             .select(F.col("id").alias("of"), F.col("text_hash").alias("of_hash"), "spans"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, counts, removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                words = text.as_py().encode("utf-8", "replace").split()
                counts.append(len(words))
                if spans:
                    depth = np.zeros(len(words) + 1, np.int64)
                    for span in spans:
                        depth[span["from"]] += 1
                        depth[span["to"]] -= 1
                    words = list(compress(words, (np.cumsum(depth)[:-1] == 0).tolist()))
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()),
                                              pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                             ["row", "text", "n_words", "n_removed"])

    kind = rows.schema["row"].dataType.simpleString()
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "left")
    return restored(joined.select("row", "text", "spans").mapInArrow(
        remove, f"row {kind}, text string, n_words bigint, n_removed bigint"), names, "text", "n_words", "n_removed")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document: doc_id, n_words, n_removed and the digest of the words that stay."""
    left = without_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
