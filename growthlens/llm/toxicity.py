"""Toxicity of documents from a learned lexicon that is also matched against misspelled words.

The lexicon holds words, and beginnings of words, that are much more frequent in texts
labelled toxic than in others.  Its trie and the Levenshtein automata of all words within
``MAX_EDITS`` of an entry are run as one automaton, whose states are made when they are first
reached.  Each kind of match (entry and number of edits) has a weight from the labelled texts;
kinds that are as frequent in clean texts count for nothing.

A single hit, or one inside quotation marks, is mostly a mention; abuse shows in hits close to
each other.  So the score is a logistic regression on what the hits have around them: how many
lie in a window of ``WINDOW`` words, how many stand alone or quoted, and their weights.

The lexicon and the regression are learned from at most ``sample_rows`` labelled texts, chosen
by a hash of their id.  Null and empty texts have no hits and are scored like other texts
without any.  Every row has one row in the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.frames import carried, restored, slices, text_of
from growthlens.session import kept, table_path

SAMPLE_ROWS = 20_000
LEXICON_SIZE = 1_000
MAX_EDITS = 1
WINDOW = 50
THRESHOLD = 0.7
LEAST_RATIO = 8.0
REMEMBERED = 400_000
WORD = re.compile(r"[^\W_]+")
QUOTES = re.compile(r"[\"“”„«»]")


class Matcher:
    """Finds the lexicon entry that a word, or its beginning, is within ``max_edits`` of.

    ``terms`` are the entries; one that ends in ``*`` matches any word with that beginning.
    """

    def __init__(self, terms: list[str], max_edits: int = MAX_EDITS):
        self.max_edits = max_edits
        self.children: list[dict[str, int]] = [{}]
        self.word_end: dict[int, int] = {}
        self.stem_end: dict[int, int] = {}
        for number, term in enumerate(terms):
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            (self.stem_end if term.endswith("*") else self.word_end)[node] = number
        self.numbers: dict[frozenset, int] = {}
        self.states: list[dict[int, int]] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The state that has reached some trie nodes, each with its number of edits."""
        waiting = list(reached)
        while waiting:  # leaving out letters of the entry
            node = waiting.pop()
            edits = reached[node] + 1
            if edits <= self.max_edits:
                for child in self.children[node].values():
                    if edits < reached.get(child, self.max_edits + 1):
                        reached[child] = edits
                        waiting.append(child)
        key = frozenset(reached.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(reached)
            self.steps.append({})
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[state].items():
            moves = [(child, edits + (own != letter)) for own, child in self.children[node].items()] + [(node, edits + 1)]
            for child, cost in moves:
                if cost <= self.max_edits and cost < reached.get(child, self.max_edits + 1):
                    reached[child] = cost
        following = self.steps[state][letter] = self._state(reached)
        return following

    def find(self, word: str) -> tuple[int, int] | None:
        """(edits, entry) of the nearest entry, if any."""
        state, best = self.start, None
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not self.states[state]:
                return best
            if self.stem_end:
                for node, edits in self.states[state].items():
                    if node in self.stem_end and (best is None or (edits, self.stem_end[node]) < best):
                        best = (edits, self.stem_end[node])
        ends = [(edits, self.word_end[node]) for node, edits in self.states[state].items() if node in self.word_end]
        return min(ends + [best] if best else ends, default=None)


@dataclass
class Model:
    terms: list[str]
    weights: dict[tuple[int, int], float]
    mean: np.ndarray
    scale: np.ndarray
    factors: np.ndarray


class Hits(dict):
    """The weight of each word, 0 for most."""

    def __init__(self, terms: list[str], weights: dict[tuple[int, int], float]):
        self.matcher, self.weights = Matcher(terms), weights

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self.matcher.find(word)
        value = self[word] = self.weights.get(found, 0.0) if found else 0.0
        return value


def features(text: str, hits: Hits) -> list[float]:
    """What the score of a text is made from; all 0 without a hit."""
    lower = text.lower()
    words = WORD.findall(lower)
    weights = np.fromiter(map(hits.__getitem__, words), np.float64, len(words))
    at = np.flatnonzero(weights)
    if not len(at):
        return [0.0] * 8
    around = np.searchsorted(at, at + WINDOW) - np.searchsorted(at, at - WINDOW, side="right")
    quoted = 0
    if QUOTES.search(lower):
        marks = np.array([m.start() for m in QUOTES.finditer(lower)])
        places = np.array([m.start() for m in WORD.finditer(lower)])[at]
        quoted = int((np.searchsorted(marks, places) % 2 == 1).sum())
    own = len({words[k] for k in at})
    return [np.log1p(len(at)), np.log1p(own), float(own == 1), float(around.max() > 1), np.log1p(weights[at].sum()),
            quoted / len(at), min(len(at) / len(words) * 100, 10.0), np.log1p(len(words))]


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model from ``docs`` (doc_id, text) and the ``labels`` (doc_id, toxic) to learn from."""
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = kept(docs.select("doc_id", text_of("text").alias("text")).join(F.broadcast(chosen), "doc_id")
                 .groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
                 .select("text", "toxic"))
    total = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = total.get(True, 0), total.get(False, 0)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2_048):
            counts = (Counter(), Counter())
            for text, is_toxic in zip(batch.column("text"), batch.column("toxic")):
                counts[is_toxic.as_py()].update(set(WORD.findall(text.as_py().lower())))
            words = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[1][w] for w in words], pa.int64()),
                                              pa.array([counts[0][w] for w in words], pa.int64())], ["word", "toxic", "clean"])

    words = kept(texts.mapInArrow(count_words, "word string, toxic bigint, clean bigint").groupBy("word")
                 .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))

    def ratio(t: Column | float, c: Column | float) -> Column | float:
        return (t + 0.5) / (toxic + 1) / ((c + 0.5) / (clean + 1))

    stems = F.when(F.length("word") >= 4, F.transform(
        F.sequence(F.lit(4), F.least(F.length("word"), F.lit(12))), lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*"))))
    terms = (words.where("length(word) <= 40").select(F.explode(F.concat(F.array("word"), F.coalesce(stems, F.array().cast("array<string>"))))
             .alias("term"), "toxic", "clean").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("toxic") >= max(5, toxic // 50)) & (ratio(F.col("toxic"), F.col("clean")) >= LEAST_RATIO) & (F.length("term") >= 4))
             .orderBy(F.desc("toxic"), "term").limit(8 * LEXICON_SIZE).collect())
    lexicon = choose_terms({r.term: (r.toxic, ratio(r.toxic, r.clean)) for r in terms})[:LEXICON_SIZE]

    def match_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, sums = Matcher(lexicon), {}
        for batch in batches:
            for word, t, c in zip(*(batch.column(k).to_pylist() for k in ("word", "toxic", "clean"))):
                found = matcher.find(word)
                if found:
                    before = sums.get(found, (0, 0))
                    sums[found] = (before[0] + t, before[1] + c)
        rows = [(*k, *v) for k, v in sums.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4,
                                         ["edits", "term", "toxic", "clean"])

    kinds = (words.mapInArrow(match_words, "edits bigint, term bigint, toxic bigint, clean bigint")
             .groupBy("edits", "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect())
    seen = {(r.edits, r.term): ratio(r.toxic, r.clean) for r in kinds}
    weights = {k: float(np.log(v)) for k, v in seen.items() if v >= LEAST_RATIO}
    for number, term in enumerate(lexicon):  # misspellings that the labelled texts don't have
        if len(term) > 4 and not term.endswith("*") and (1, number) not in seen and (0, number) in weights:
            weights[1, number] = weights[0, number] / 2

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = Hits(lexicon, weights)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([features(t.as_py(), hits) for t in batch.column("text")], pa.list_(pa.float64())),
                                              batch.column("toxic")], ["x", "toxic"])

    rows = texts.mapInArrow(describe, "x array<double>, toxic boolean").collect()
    return Model(lexicon, weights, *fit(np.array([r.x for r in rows]).reshape(-1, 8), np.array([r.toxic for r in rows], float)))


def choose_terms(found: dict[str, tuple[int, float]]) -> list[str]:
    """Of words and beginnings (frequency, ratio), those that say the same as no other, most frequent first."""
    def longer(term: str) -> bool:
        stem = term[:-1]
        return any(other != term and other.startswith(stem) and len(other) <= len(term) + 1 and found[other][0] >= 0.8 * found[term][0]
                   and len(other.rstrip("*")) + (not other.endswith("*")) > len(stem) for other in by_start.get(stem[:4], ()))

    by_start: dict[str, list[str]] = {}
    for term in found:
        by_start.setdefault(term[:4], []).append(term)
    good: list[str] = []
    for term in sorted(found, key=lambda t: (len(t.rstrip("*")), t)):
        if term.endswith("*") and longer(term):
            continue
        if not any(g.endswith("*") and term.startswith(g[:-1]) and found[g][1] >= 0.3 * found[term][1] for g in good):
            good.append(term)
    return sorted(good, key=lambda t: (-found[t][0], t))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton's method: mean and scale of the features, and factors with the constant last."""
    if not len(x):
        return np.zeros(8), np.ones(8), np.concatenate((np.zeros(8), [-5.0]))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.column_stack(((x - mean) / scale, np.ones(len(x))))
    factors, ridge = np.zeros(z.shape[1]), np.full(z.shape[1], penalty)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ factors, -30, 30)))
        gradient = z.T @ (p - y) + ridge * factors
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge), gradient)
        factors -= step
        if np.abs(step).max() < 1e-8:
            break
    return mean, scale, factors


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1."""
    names = [c for c in docs.columns if c != "toxicity"]
    rows = docs.select(carried(docs, "toxicity"), text_of("text").alias("text"))

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = Hits(model.terms, model.weights)
        for batch in slices(batches):
            x = np.array([features(t.as_py(), hits) for t in batch.column("text")])
            z = (x - model.mean) / model.scale @ model.factors[:-1] + model.factors[-1]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], ["row", "toxicity"])

    kind = rows.schema["row"].dataType.simpleString()
    return restored(rows.mapInArrow(rate, f"row {kind}, toxicity double"), names, "toxicity")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept back for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learned_model(spark: SparkSession, data_dir: str) -> Model:
    """The model of all labels in ``data_dir`` but those held out."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~is_held_out())
    return learn(spark.read.parquet(table_path(data_dir, "documents")), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score and decision: doc_id, held_out, score, predicted."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    # Only the id and the score leave the scoring tasks, not the text.
    scored = score(docs, learned_model(spark, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
