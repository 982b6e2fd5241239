"""Benchmark items inside documents, also with other numbers, names and units.

Texts become templates: numbers, units and names are typed placeholders, all other words
stay, in lower case and without punctuation.  Neighbouring words of one type share a
placeholder, so values may differ in their number of words.  A capitalised word that begins a
sentence may be a name or not, and an item is looked for both ways.  Windows of template words of the documents are
joined by hash with those of the benchmark.  The longest chain of windows that agree and come in
the same order, displaced by less than the item's length, is an occurrence; words may be added or
missing between them.  It counts if the placeholders are filled consistently, that is, if each
value of the item has one value in the document.

A document has an item if an occurrence covers half of the item's different windows, or as many
as thirteen words in a row have.  A window needs at least three words that are not
placeholders, and an item without such a window (null, empty, very short) is never found.
Documents and items with null ids take part; the result then has the null.  Rows that share an
id are judged each by its own text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.frames import key_filter, lists, slices, text_of
from growthlens.session import table_path

WINDOW_WORDS = 5
LEAST_LITERALS = 3
RUN_WORDS = 13
LEAST_SHARE = 0.5
#: Size of the filter that keeps document windows without a counterpart from being shuffled.
FILTER_BITS = 1 << 26
KEPT_WORDS = 400_000

#: Units of measure, money and time, as they follow a number.
UNITS = frozenset("""mm cm m km in ft yd mi mg g kg t oz lb ml l s sec min h hr hrs ms kb mb gb tb w kw v a hz c f k
    inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres
    gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons second seconds
    minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros
    degree degrees percent""".split())

NUMBER, UNIT, NAME = (xxhash.xxh64_intdigest(f"placeholder {kind}") >> 4 for kind in ("number", "unit", "name"))
_NUMBER, _UNIT, _CAPITAL = 1, 2, 4


class Words(dict):
    """For each word as written: a 60-bit hash of its letters, and in the low bits what it can stand for."""

    def __missing__(self, word: str) -> int:
        core = re.sub(r"^[\W_]+|[\W_]+$", "", word)
        code = 0
        if core:
            flags = 0
            if re.search(r"\d", core):
                flags = _NUMBER
            elif core.lower() in UNITS:
                flags = _UNIT
            elif core[0].isupper() and core[1:].islower():
                flags = _CAPITAL
            code = (xxhash.xxh64_intdigest(core.lower()) >> 4 << 4 | flags) or 16
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = code
        return code


def template(text: str, words: Words, first_words: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first word, template word, is placeholder, what stands there) for each place of ``text``'s template; the last
    and second as arrays of hashes.

    A name is a capitalised word, a unit is one behind a number.  With ``first_words``, what begins a sentence is no name.
    """
    parts = text.split()
    codes = np.fromiter(map(words.__getitem__, parts), np.uint64, len(parts))
    if first_words and len(parts):
        ends = np.fromiter((p[-1] in ".!?:" for p in parts), bool, len(parts))
        codes[np.append(True, ends[:-1]) & (codes & np.uint64(_CAPITAL) > 0)] &= ~np.uint64(_CAPITAL)
    codes = codes[codes != 0]
    flags, values = codes & np.uint64(15), codes >> np.uint64(4)
    before = np.concatenate((np.zeros(1, np.uint64), flags[:-1]))[:len(flags)]
    is_number = (flags & _NUMBER) > 0
    is_unit = ((flags & _UNIT) > 0) & ((before & _NUMBER) > 0)
    is_name = (flags & _CAPITAL) > 0
    made = np.select([is_number, is_unit, is_name],
                     [np.uint64(NUMBER), np.uint64(UNIT), np.uint64(NAME)], values)
    slots = is_number | is_unit | is_name
    starts = np.flatnonzero(~(slots & (made == np.concatenate((~made[:1], made[:-1])))))
    inside = np.arange(len(made)) - np.repeat(starts, np.diff(starts, append=len(made)))
    mixed = values * (2 * inside.astype(np.uint64) + np.uint64(1))  # a value's words count in their order
    return starts, made[starts], slots[starts], np.add.reduceat(mixed, starts) if len(starts) else values


@dataclass
class Fillings:
    """What stands in the placeholders of each window, worked out for those asked for."""
    where: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    size: int

    def of(self, windows: np.ndarray) -> list[np.ndarray]:
        return [self.values[a:a + self.size][self.slots[a:a + self.size]] for a in self.where[windows]]


def windows(text: str, words: Words, size: int, first_words: bool = False) -> tuple[np.ndarray, np.ndarray, Fillings]:
    """(first word, key, values of the placeholders) of the windows with enough literal words."""
    starts, made, slots, values = template(text, words, first_words)
    count = len(made) - size + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), Fillings(np.zeros(0, np.int64), slots, values, size)
    keys = np.zeros(count, np.uint64)
    for k in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + made[k:k + count]
        keys ^= keys >> np.uint64(29)
    filled = np.concatenate(([0], np.cumsum(slots)))
    where = np.flatnonzero(size - (filled[size:] - filled[:count]) >= LEAST_LITERALS)
    return starts[where], keys[where].view(np.int64), Fillings(where, slots, values, size)


def template_windows(texts: DataFrame, id_col: str, size: int, known: np.ndarray | None = None) -> DataFrame:
    """(id, text_hash, version, at, key, slots) of every window; with ``known``, a bit per key modulo its size, only of those set there.

    Without it, a text has a second version in which no name begins a sentence.
    """
    packed = None if known is None else known.tobytes()

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bits = Words(), None if packed is None else np.frombuffer(packed, np.uint8)
        for batch in slices(batches, 1024):
            ids, versions, places, keys, fillings = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                for first_words in (False,) if bits is not None else (False, True):
                    at, key, filled = windows(text.as_py(), words, size, first_words)
                    hit = np.arange(len(key))
                    if bits is not None and len(key):
                        low = key & (len(bits) * 8 - 1)
                        hit = np.flatnonzero(bits[low >> 3] >> (low & 7).astype(np.uint8) & 1)
                    if len(hit):
                        ids.append(np.full(len(hit), i))
                        versions.append(np.full(len(hit), first_words, np.int32))
                        places.append(at[hit])
                        keys.append(key[hit])
                        fillings += filled.of(hit)
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(np.concatenate(ids))) for c in ("id", "text_hash")),
                     *(pa.array(np.concatenate(x)) for x in (versions, places, keys)), lists(fillings, np.int64)],
                    ["id", "text_hash", "version", "at", "key", "slots"])

    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_of("text")).alias("text_hash"),
                        text_of("text").alias("text"))
    return rows.mapInArrow(find, "id bigint, text_hash bigint, version int, at bigint, key bigint, slots array<bigint>")


def longest_chain(places: list[tuple[int, int]]) -> int:
    """The most of the places (at, doc_at) that follow each other in both texts."""
    ends: list[int] = []  # for each length, where the chain that ends first ends in the document
    for _, negative in sorted((at, -doc_at) for at, doc_at in places):
        k = bisect_left(ends, -negative)
        ends[k:k + 1] = [-negative]
    return len(ends)


def largest_occurrence(pairs: list[dict], length: int) -> int:
    """How many windows of an item of ``length`` words the document has in order, where most of its windows meet.

    It is 0 if they do not fill the placeholders consistently: if the longest chain needs windows
    where a value of the item is not what it mostly is in the document.
    """
    shifts = Counter(p["doc_at"] - p["at"] for p in pairs)
    most = max(shifts, key=lambda shift: (shifts[shift], -shift))
    near = [p for p in pairs if 2 * abs(p["doc_at"] - p["at"] - most) <= length]
    filled: dict[int, Counter] = {}
    for p in near:
        for own, other in zip(p["slots"], p["doc_slots"]):
            filled.setdefault(own, Counter())[other] += 1
    usual = {own: max(found, key=lambda other: (found[other], other)) for own, found in filled.items()}
    agreed = [p for p in near if all(usual[own] == other for own, other in zip(p["slots"], p["doc_slots"]))]
    chain = longest_chain([(p["at"], p["doc_at"]) for p in near])
    return chain if chain == longest_chain([(p["at"], p["doc_at"]) for p in agreed]) else 0


def leaked_texts(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text_hash, item_id, matched, windows) for each text of ``docs`` that has an item of ``benchmark``."""
    # A window that an item repeats counts once, so that repetitive texts do not meet in all pairs of places.
    items = (template_windows(benchmark, "item_id", size).withColumnsRenamed({"id": "item_id", "text_hash": "item_hash"})
             .groupBy("item_id", "item_hash", "version", "key").agg(F.min(F.struct("at", "slots")).alias("first"))
             .select("item_id", "item_hash", "version", "key", "first.*"))
    found = template_windows(docs, "doc_id", size, key_filter(items, FILTER_BITS))
    totals = items.groupBy("item_id", "item_hash", "version").agg(
        F.count(F.lit(1)).alias("windows"), (F.max("at") + size).alias("length")).withColumnsRenamed(
        {"item_id": "total_id", "item_hash": "total_hash", "version": "total_version"})
    measured = items.join(totals, F.col("item_id").eqNullSafe(F.col("total_id")) & (F.col("item_hash") == F.col("total_hash"))
                          & (F.col("version") == F.col("total_version")))
    pairs = found.drop("version").withColumnsRenamed({"id": "doc_id", "at": "doc_at", "slots": "doc_slots"}).join(measured, "key")
    # Ranges of displacement of twice the item's length that overlap by half: an occurrence lies whole in one of
    # them, and their lists are small.
    part = F.floor((F.col("doc_at") - F.col("at")) / F.col("length"))
    places = (pairs.withColumn("part", F.explode(F.array(part - 1, part)))
              .groupBy("doc_id", "text_hash", "item_id", "item_hash", "version", "part", "windows", "length")
              .agg(F.collect_set(F.struct("at", "doc_at", "slots", "doc_slots")).alias("pairs")))
    enough = F.least(F.col("windows") * LEAST_SHARE, F.lit(RUN_WORDS - size + 1))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            matched = [largest_occurrence(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("pairs", "length")))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "text_hash", "item_id", "windows")),
                                              pa.array(matched, pa.int64())], ["doc_id", "text_hash", "item_id", "windows", "matched"])

    return (places.where(F.size(F.array_distinct("pairs.at")) >= enough)
            .mapInArrow(measure, "doc_id bigint, text_hash bigint, item_id bigint, windows bigint, matched bigint")
            .where(F.col("matched") >= enough))


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, item_id, matched, windows) for each document (doc_id, text) that has a benchmark item (item_id, text)."""
    best = F.max(F.struct("matched", "windows")).alias("best")
    return leaked_texts(docs, benchmark, size).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that have a benchmark item."""
    leaked = leaked_texts(docs, benchmark).select(F.col("doc_id").alias("leaked_id"), F.col("text_hash").alias("leaked_hash")).distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(leaked["leaked_id"]) & (F.xxhash64(text_of("text")) == leaked["leaked_hash"])
    return docs.join(leaked, same, "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item found in it."""
    return find_leaks(spark.read.parquet(table_path(data_dir, "documents")),
                      spark.read.parquet(table_path(data_dir, "benchmark")))
