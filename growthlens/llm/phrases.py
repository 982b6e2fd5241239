"""Phrases of two and three words that occur together more often than their parts, for each language.

All occurrences are counted in the suffixes of the texts, cut off after three words, the way ERA
builds suffix trees larger than memory.  First the tree is divided: a prefix that more suffixes
have than the memory budget allows is lengthened by a word, until all fit.  Prefixes are then put
in groups of about the budget.  Each group builds its own subtrees, from its suffixes in sorted
order, and a phrase's count is the sum of the leaves below it.  A word too rare to be in a phrase
ends a suffix.

Upper-case A-Z counts as lower case.  Phrases do not cross ``.,;:!?`` or line ends; words are what
spaces and tabs separate.  A null text has no words, a null language is ``und``, and rows that
repeat a document count each time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.llm.frames import key_filter, text_of, with_end
from growthlens.session import kept, table_path

LONGEST = 3
#: Suffixes in a group of subtrees.
BUDGET = 8_000_000
#: Words that a task counts together before it passes the counts on.
COUNTED_TOGETHER = 1 << 20
#: Most bits of the filter for words frequent enough to be in a phrase; the count of such words sets its size.
FILTER_BITS = 1 << 29
#: Bits of a word's place among those counted together, and what marks words that only end sequences.
CODE_BITS = 21
AHEAD = 1 << 40
BREAK = b"\xff"  # never part of UTF-8
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_PLAIN = bytes.maketrans(_UPPER + b"\t" + _BREAKS, _LOWER + b" " + BREAK * len(_BREAKS))
#: Words are known by hashes of language and word; 0 stands for none.
KEYS = [f"k{k + 1}" for k in range(LONGEST)]
COUNTS = "k1 bigint, k2 bigint, k3 bigint, n bigint"


class Codes(dict):
    """Numbers for words as they come; 0 is a break."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        return code


def is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter has the bit of each key."""
    place = keys & (len(bits) * 8 - 1)
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0


def word_keys(lang: str, words: Iterable[bytes]) -> np.ndarray:
    seed, digest = xxhash.xxh3_64_intdigest(lang), xxhash.xxh3_64_intdigest
    return np.array([digest(word, seed) >> 1 for word in words], np.int64)


@dataclass
class Counted:
    """Sequences of words of one language, as a column of keys for each place, with counts.

    A sequence that a break cuts short has zeros at its end.  ``words`` are those of the first column, for single words.
    """
    lang: str
    words: list[bytes]
    columns: list[np.ndarray]
    n: np.ndarray


def counted(lang: str, codes: Codes, parts: list[np.ndarray], length: int, frequent: np.ndarray | None) -> Counted:
    """The sequences of ``length`` words in texts given as codes; words that the filter does not have are breaks."""
    names = list(codes)
    keys = word_keys(lang, names)
    stay = np.arange(len(names)) > 0
    if frequent is not None:
        stay &= is_set(frequent, keys)
    number = np.cumsum(stay) * stay
    keys = np.append(0, keys[stay])
    text = np.concatenate(parts)
    ahead = text >= AHEAD
    first = number[text - AHEAD * ahead]
    padded = np.append(first, np.zeros(length, np.int64))
    out, goes_on = first, first > 0
    for k in range(1, length):
        following = padded[k:k + len(first)]
        goes_on = goes_on & (following > 0)
        out = out << CODE_BITS | following * goes_on
    found, n = np.unique(out[(first > 0) & ~ahead], return_counts=True)
    places = [found >> CODE_BITS * (length - 1 - k) & (1 << CODE_BITS) - 1 for k in range(length)]
    words = [name for name, stays in zip(names, stay.tolist()) if stays] if length == 1 else []
    return Counted(lang, words, [keys[p] for p in places], n)


def all_counted(batches: Iterable[pa.RecordBatch], length: int, frequent: np.ndarray | None = None) -> Iterator[Counted]:
    """Counts of the sequences of ``length`` words in batches of (lang, text), of some texts at a time."""
    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(*batch.columns):
            split = text.as_py().encode("utf-8", "replace").translate(_PLAIN).replace(BREAK, b" \xff ").split()
            for at in range(0, len(split), COUNTED_TOGETHER):
                part = split[at:at + COUNTED_TOGETHER + length - 1]
                if size + len(part) > COUNTED_TOGETHER:
                    for name, (codes, parts) in held.items():
                        yield counted(name, codes, parts, length, frequent)
                    held, size = {}, 0
                size += len(part)
                codes, parts = held.setdefault(lang.as_py(), (Codes({BREAK: 0}), []))
                numbers = np.fromiter(map(codes.__getitem__, part), np.int64, len(part))
                numbers[COUNTED_TOGETHER:] += AHEAD  # the next part begins with these
                parts += [numbers, np.zeros(1, np.int64)]
    for name, (codes, parts) in held.items():
        yield counted(name, codes, parts, length, frequent)


def single_words(docs: DataFrame) -> DataFrame:
    """(lang, word, key, n) of every word of (lang, text)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in all_counted(batches, 1):
            words = pa.array(found.words, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([found.lang] * len(words), pa.string()), words, pa.array(found.columns[0]), pa.array(found.n)],
                                             ["lang", "word", "key", "n"])

    return (docs.mapInArrow(count, "lang string, word string, key bigint, n bigint")
            .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")))


def sequences(docs: DataFrame, length: int, frequent: np.ndarray, within: set[tuple[int, ...]] | None = None) -> DataFrame:
    """Counts of the sequences of ``length`` words in (lang, text), partial ones: a sequence may have several rows.

    Words that the filter ``frequent`` lacks are breaks.  With ``within``, only sequences count whose
    words but the last are one of its tuples.
    """
    packed = frequent.tobytes()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in all_counted(batches, length, np.frombuffer(packed, np.uint8)):
            columns, n = found.columns, found.n
            if within is not None:
                known = np.zeros(len(n), bool)
                for prefix in within:
                    known |= np.logical_and.reduce([c == key for c, key in zip(columns, prefix)])
                columns, n = [c[known] for c in columns], n[known]
            none = [np.zeros(len(n), np.int64)] * (LONGEST - length)
            for at in range(0, len(n), 65_536):
                yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 65_536]) for c in (*columns, *none, n)], [*KEYS, "n"])

    return docs.mapInArrow(count, COUNTS)


def subtree_totals(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Nodes with ``least`` occurrences or more of the trees whose leaves come in order, with the sums of their leaves.

    Nodes above a tree's ``root`` depth are left out.  Only the path to the last leaf is held.
    """
    held, open_totals = np.zeros((0, LONGEST + 2), np.int64), [0] * LONGEST
    for batch in with_end(batches):
        if batch is not None:
            held = np.concatenate((held, np.stack([batch.column(c).to_numpy() for c in (*KEYS, "n", "root")], axis=1)))
        if not len(held):
            continue
        new = np.zeros(len(held), bool)
        for depth in range(LONGEST):
            new[1:] |= held[1:, depth] != held[:-1, depth]
            new[0] = True
            starts = np.flatnonzero(new)
            totals = np.add.reduceat(held[:, LONGEST], starts)
            totals[0] += open_totals[depth]
            if batch is not None:  # the last node may go on in the next batch
                open_totals[depth] = int(totals[-1])
                starts, totals = starts[:-1], totals[:-1]
            nodes = held[starts]
            found = (totals >= least) & (nodes[:, -1] <= depth + 1) & (nodes[:, depth] != 0)
            if found.any():
                keys = [nodes[found, k] if k <= depth else np.zeros(found.sum(), np.int64) for k in range(LONGEST)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*keys, totals[found])], [*KEYS, "n"])
        held = held[-1:].copy()
        held[:, LONGEST] = 0


def phrase_counts(docs: DataFrame, words: DataFrame, least: int, budget: int = BUDGET) -> DataFrame:
    """(k1, k2, k3, n) of all phrases with ``least`` occurrences or more; ``words`` are the ``single_words``."""
    usual = kept(words.where(F.col("n") >= least).select("key"))
    frequent = key_filter(usual, min(FILTER_BITS, 1 << (16 * usual.count() + 32_768).bit_length()))
    total = words.agg(F.sum("n")).first()[0] or 0
    # Prefixes that are lengthened; at each length there are at most total / budget.
    level = {(r.key,): r.n for r in words.where(F.col("n") > budget).collect()}
    crowded: dict[tuple[int, ...], int] = {}
    while level:
        crowded |= level
        length = 1 + len(next(iter(level)))
        if length == LONGEST:
            break
        found = sequences(docs, length, frequent, set(level)).groupBy(*KEYS).agg(F.sum("n").alias("n")).where(F.col("n") > budget)
        level = {tuple(r)[:length]: r.n for r in found.collect() if r[length - 1]}

    def is_crowded(length: int) -> Column:
        return F.xxhash64(*KEYS[:length]).isin(hashes[length]) if hashes[length] else F.lit(False)

    longer = docs.sparkSession.createDataFrame([(*p, *[0] * (LONGEST - len(p)), n) for p, n in crowded.items()], COUNTS)
    hashes = {k: [] for k in range(1, LONGEST)}
    for r in longer.select(F.size(F.filter(F.array(*KEYS), lambda k: k != 0)), F.xxhash64("k1"), F.xxhash64("k1", "k2")).collect():
        hashes[r[0]].append(r[r[0]])
    root = F.when(is_crowded(2), 3).when(is_crowded(1), 2).otherwise(1).cast("bigint")
    prefix = [F.when(F.col("root") > k, F.col(c)) for k, c in enumerate(KEYS)]
    nodes = (sequences(docs, LONGEST, frequent).withColumn("root", root).repartition(1 + total // budget, *prefix).sortWithinPartitions(*KEYS)
             .mapInArrow(lambda batches: subtree_totals(batches, least), COUNTS))
    return nodes.unionByName(longer.where(F.col("n") >= least))


def collocations(docs: DataFrame, least: int = 10, best: int = 2_000, share: int = 50, budget: int = BUDGET) -> DataFrame:
    """Each language's ``best`` phrases of two and three words that occur ``least`` times or more.

    A phrase of a occurrences, cut into parts with l and r, scores a² / (l r), in millionths and
    rounded down; the lowest-scoring cut counts, then the first.  A phrase goes if ``share`` per cent
    of its occurrences or more lie in one longer phrase.  Ties go to more occurrences, then to the
    order of the bytes.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_of("text").alias("text"))
    words = kept(single_words(rows))
    phrase = F.filter(F.array(*KEYS), lambda k: k != 0).alias("phrase")
    known = kept(phrase_counts(rows, words, least, budget).select(phrase, F.col("n").alias("a")).withColumn("size", F.size("phrase")))
    cuts = (known.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumns({"left": F.slice("phrase", 1, F.col("k")), "right": F.slice("phrase", F.col("k") + 1, F.col("size"))}))
    scored = (cuts.join(known.select(F.col("phrase").alias("left"), F.col("a").alias("l")), "left")
              .join(known.select(F.col("phrase").alias("right"), F.col("a").alias("r")), "right"))
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    scored = scored.withColumns({"over": exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "under": exact["l"] * exact["r"]})
    lowest = scored.groupBy("phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))
    parts = F.explode(F.array(F.slice("phrase", 1, F.col("size") - 1), F.slice("phrase", 2, F.col("size"))))
    inside = known.where("size > 2").select("a", parts.alias("phrase")).groupBy("phrase").agg(F.max("a").alias("most"))
    stay = lowest.join(inside, "phrase", "left").where(F.coalesce(F.col("most") * 100 < F.col("a") * share, F.lit(True)))
    # Only what may be among the best needs its words, which decide ties.
    names = words.where(F.col("n") >= least)
    by_score = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    top = (stay.join(names.select("lang", F.col("key").alias("first")), F.get("phrase", F.lit(0)) == F.col("first"))
           .withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= best))
    spelled = (top.select("phrase", F.posexplode("phrase").alias("at", "key")).join(names.select("key", "word"), "key").groupBy("phrase")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text")))
    rank = F.row_number().over(by_score.orderBy(F.desc("cut.score"), F.desc("a"), "text"))
    final = top.join(spelled, "phrase").withColumn("rank", rank).where(F.col("rank") <= best)
    return final.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the stored documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
