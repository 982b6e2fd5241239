"""Stretches of words that repeat with a period, found with suffix trees, and texts without the repeats.

A run is a stretch of consecutive words whose smallest period is at most half its length, and
which no neighbouring word extends keeping that period.  Ukkonen's algorithm builds the suffix
trees of the words and of their reversal.  Euler tours of the trees make the length of what two
places have in common, forwards or backwards, a lookup in constant time.  Every run has a
Lyndon word (one smaller than all its proper suffixes) as its root, in the order of the words or
in the opposite one.  So the longest Lyndon word from each place, in both orders, is a
candidate; it is extended to both sides, and is a run if it then holds two periods.

A run of 12 words or more repeats ``SEED_WORDS`` consecutive words at least.  Trees are built only
for the parts of a text that such repeats cover, as no run crosses their edges.

Words are what ASCII white space separates.  A null text has no words.  A text is handled whole,
in memory in proportion to its longest part with repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.llm.frames import carried, restored, slices, text_of

LEAST_WORDS = 12
#: A run of n words and period q repeats n - q consecutive words, and n >= max(12, 2 q).
SEED_WORDS = LEAST_WORDS // 2


class SuffixTree:
    """Ukkonen's suffix tree of a list of codes, with lookups of common prefixes of its suffixes."""

    def __init__(self, codes: list[int]):
        self.text = text = [*codes, -1]  # an end that sorts before all codes
        self.end = end = len(text)
        self.starts, self.ends, self.links = starts, ends, links = [0], [0], [0]
        self.children = children = [{}]
        node = edge = length = 0
        remaining = 0
        for at, code in enumerate(text):
            remaining += 1
            fresh = 0
            while remaining:
                if not length:
                    edge = at
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = len(starts)
                    starts.append(at)
                    ends.append(end)
                    links.append(0)
                    children.append(None)
                    if fresh:
                        links[fresh] = node
                    fresh = node
                else:
                    span = min(ends[child], at + 1) - starts[child]
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if text[starts[child] + length] == code:
                        length += 1
                        if fresh:
                            links[fresh] = node
                        break
                    middle = len(starts)  # splits the edge; the new leaf follows it
                    starts += [starts[child], at]
                    ends += [starts[child] + length, end]
                    links += [0, 0]
                    children += [{text[starts[child] + length]: child, code: middle + 1}, None]
                    children[node][text[edge]] = middle
                    starts[child] += length
                    if fresh:
                        links[fresh] = middle
                    fresh = middle
                remaining -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = at - remaining + 1

    def tour(self, down: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in ascending (or descending) order of codes, the end first in both; and the depth to which
        the tour returns between each suffix and the one before."""
        order, shallow, low = [], [], 0
        stack = [(0, 0)]
        starts, ends, children, size = self.starts, self.ends, self.children, self.end
        while stack:
            node, above = stack.pop()
            low = min(low, above)
            below = children[node]
            depth = above + ends[node] - starts[node]
            if below is None:
                order.append(size - depth)
                shallow.append(low)
                low = above
                continue
            # The stack gives back the last first.
            for code in sorted(below, key=(lambda c: (c == -1, c)) if down else (lambda c: -c)):
                stack.append((below[code], depth))
        return np.array(order), np.array(shallow)


class CommonPrefixes:
    """Lengths of the common prefixes of suffixes, each in constant time."""

    def __init__(self, order: np.ndarray, shallow: np.ndarray):
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.rows = [shallow.astype(np.int32)]  # minima of 1, 2, 4 ... neighbours
        while 2 << len(self.rows) - 1 <= len(shallow):
            step = 1 << len(self.rows) - 1
            self.rows.append(np.minimum(self.rows[-1][:-step], self.rows[-1][step:]))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        first, last = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            here = np.flatnonzero(level == k)
            out[here] = np.minimum(self.rows[k][first[here]], self.rows[k][last[here] - (1 << k)])
        return out


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each place: it ends before the next smaller suffix."""
    ranks = rank.tolist()
    ends = [0] * (len(ranks) - 1)
    for i in range(len(ends) - 1, -1, -1):
        j = i + 1
        own = ranks[i]
        while ranks[j] > own:
            j = ends[j]
        ends[i] = j
    return np.array(ends, np.int64) - np.arange(len(ends))


def runs_within(codes: np.ndarray, least: int) -> np.ndarray:
    """(start, length, period) of all runs of at least ``least`` codes."""
    n, values = len(codes), codes.tolist()
    tree = SuffixTree(values)
    ascending = tree.tour()
    forward = CommonPrefixes(*ascending)
    opposite = np.empty(n + 1, np.int64)
    opposite[tree.tour(down=True)[0]] = np.arange(n + 1)
    del tree
    backward = CommonPrefixes(*SuffixTree(values[::-1]).tour())
    places = np.tile(np.arange(n), 2)
    period = np.concatenate((lyndon_lengths(forward.rank), lyndon_lengths(opposite)))
    right = forward.of(places, places + period)
    # What ends before a place is a suffix of the reversal from n - place on.
    left = backward.of(n - places, n - places - period)
    length = left + period + right
    found = length >= np.maximum(2 * period, least)
    return np.unique(np.stack(((places - left)[found], length[found], period[found]), axis=1), axis=0)


def repeated_parts(codes: np.ndarray, seed: int) -> list[tuple[int, int]]:
    """The parts (from, to) of a text that are covered by sequences of ``seed`` codes which it has more than once."""
    count = len(codes) - seed + 1
    if count < 2:
        return []
    mixed = np.zeros(count, np.uint64)
    for k in range(seed):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + count].astype(np.uint64) + np.uint64(1)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return []
    begins = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    cut = np.flatnonzero(np.diff(begins) > seed)  # parts that touch stay together
    return list(zip(begins[np.concatenate(([0], cut + 1))].tolist(), (begins[np.append(cut, len(begins) - 1)] + seed).tolist()))


def runs_of(words: list[bytes], least: int = LEAST_WORDS) -> np.ndarray:
    """(start, length, period) of all runs of at least ``least`` words, by start, then period."""
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    found = [np.zeros((0, 3), np.int64)]
    for start, end in repeated_parts(codes, (least + 1) // 2):
        if end - start >= least:
            found.append(runs_within(codes[start:end], least) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words less those that a run has after its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return list(compress(words, (np.cumsum(depth)[:-1] == 0).tolist()))


RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def with_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with their ``runs`` by start, then period, and with the words that stay, one space between, as ``collapsed``."""
    names = [c for c in docs.columns if c not in ("runs", "collapsed")]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, texts = [], []
            for text in batch.column("text"):
                words = text.as_py().encode("utf-8", "replace").split()
                found.append(runs_of(words, least))
                texts.append(b" ".join(collapsed(words, found[-1]) if len(found[-1]) else words))
            ends = np.cumsum([0] + [len(r) for r in found]).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(pa.array(ends), fields),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["row", "runs", "collapsed"])

    rows = docs.select(carried(docs, "runs", "collapsed"), text_of("text").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return restored(rows.mapInArrow(find, f"row {kind}, runs {RUNS}, collapsed string"), names, "runs", "collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the longest (then first, then of the smallest period), and digests of all
    runs and of the words that stay."""
    longest: Column = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    found = with_runs(docs.select("doc_id", "text")).select(
        "doc_id", "runs", "collapsed", F.when(F.size("runs") > 0, longest).alias("longest"))
    listing = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                  F.lit("\n"))), "")
    length, period = -F.col("longest.shortness"), F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor((length * 1000 - F.pmod(length * 1000, period)) / period).cast("bigint").alias("exponent_milli"),
        F.sha2(listing, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
