"""Likelihood of texts under a unigram model that sums over all segmentations into subwords.

A word is spelled with the pieces of an existing vocabulary.  Every way to do so has a
probability, the product of its pieces', and a forward recursion over the letters adds them
up.  The vocabulary's own scores are the first weights of the pieces; expected counts over the
distinct words of the training texts then refine them.  A word that the training texts have is
also a unit of its own: its count, less a discount, has the direct way, and the discounts
together are the weight of all spellings.  So known words keep about their frequency and new
ones are judged by their parts.

A text has word frequencies of its own, scattered around those of the corpus as a Dirichlet
distribution with weight ``OWN_WEIGHT``.  They are integrated out, which leaves a product over the
text's distinct words: a word that has been used is likelier to come again.  The probabilities
of all texts sum to at most one.

Words are what ASCII white space separates, with A-Z in lower case.  Each text ends with an end
token, so a null or empty text has one token.  The most frequent words, at most
``COMMON_WORDS``, are sent to the scoring tasks; the counts of all others are joined.
Every row has one row in the result.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.frames import slices, text_of
from growthlens.session import kept, table_path

COMMON_WORDS = 400_000
REMEMBERED = 400_000
DISCOUNT = 0.5
OWN_WEIGHT = 1000.0
PASSES = 2
#: What one more unseen occurrence adds in the plain word model.
ADDED = 0.1
WORD_START = "▁"
TINY = 1e-200
#: Letters of a word up to which plain products are tried before logarithms.
SHORT = 200


def vocabulary(name: str = "piece_bpe_32k.model", folder: str | None = None) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary that can occur in lower-cased words, with weights from their scores.

    The scores of this kind of vocabulary fall by one from piece to piece, so their inverse is Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    pieces = {}
    for i in range(model.get_piece_size()):
        piece, score = model.id_to_piece(i), model.get_score(i)
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or score < -1e6 or re.search("[A-Z]", piece)):
            pieces[piece] = 1 / (10 - score)
    total = sum(pieces.values())
    return {piece: weight / total for piece, weight in pieces.items()}


class Lattice:
    """Sums over all ways to spell a word with weighted pieces.

    A letter without a piece of its own is spelled by its bytes, which share ``byte_weight`` evenly.
    """

    def __init__(self, pieces: dict[str, float], byte_weight: float = 1e-3):
        self.byte = byte_weight / 256
        self.root: dict = {}
        for piece, weight in pieces.items():
            node = self.root
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = (weight * (1 - byte_weight), piece)

    def arcs(self, spelled: str, starts: Iterable[int] | None = None) -> Iterator[tuple[int, int, float, str]]:
        """(from, to, weight, piece) of every piece in the word, or of those at ``starts``; bytes have the piece ''."""
        for start in starts or range(len(spelled)):
            node = self.root
            single = False
            for end in range(start, len(spelled)):
                node = node.get(spelled[end])
                if node is None:
                    break
                if "" in node:
                    weight, piece = node[""]
                    single |= end == start
                    yield start, end + 1, weight, piece
            if not single:
                yield start, start + 1, self.byte ** len(spelled[start].encode("utf-8", "replace")), ""

    def log10(self, word: str) -> float:
        """log10 of the summed probability of all spellings.

        The recursion holds sums relative to a power of ten that is carried as a logarithm, so it is
        exact for words of any length.
        """
        spelled = WORD_START + word
        ahead, size, carried = {0: 1.0}, len(spelled), 0.0
        at = 0
        for start, end, weight, _ in self.arcs(spelled):
            if start != at:
                del ahead[at]
                at = start
                if ahead[at] < TINY:  # what is ahead of `at` was reached from before it and is as small or smaller
                    factor = 1 / max(ahead.values())
                    carried -= math.log10(factor)
                    ahead = {k: v * factor for k, v in ahead.items()}
            ahead[end] = ahead.get(end, 0.0) + ahead[start] * weight
        return math.log10(ahead[size]) + carried if ahead[size] else -math.inf

    def expected(self, word: str, counts: Counter) -> None:
        """Add to ``counts`` how often each piece is expected in a spelling of ``word``."""
        spelled = WORD_START + word
        if len(spelled) > SHORT:
            return self.expected_by_logarithms(spelled, counts)
        arcs = list(self.arcs(spelled))
        before, behind = [0.0] * (len(spelled) + 1), [0.0] * (len(spelled) + 1)
        before[0] = behind[-1] = 1.0
        for start, end, weight, _ in arcs:
            before[end] += before[start] * weight
        total = before[-1]
        if total < 1e-290:
            return self.expected_by_logarithms(spelled, counts)
        for start, end, weight, piece in reversed(arcs):
            share = weight * behind[end]
            behind[start] += share
            counts[piece] += before[start] * share / total

    def expected_by_logarithms(self, spelled: str, counts: Counter) -> None:
        """The same for words of any length, whose probability may be too small for a float."""
        behind = [0.0] * (len(spelled) + 1)  # log10 of the summed probability of what follows
        for start in reversed(range(len(spelled))):
            ways = [math.log10(weight) + behind[end] for _, end, weight, _ in self.arcs(spelled, (start,))]
            most = max(ways)
            behind[start] = most + math.log10(sum(10 ** (way - most) for way in ways))
        reached = [1.0] + [0.0] * len(spelled)
        for start, end, weight, piece in self.arcs(spelled):
            share = reached[start] * weight * 10 ** (behind[end] - behind[start])
            reached[end] += share
            counts[piece] += share


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count) over all of ``texts`` (text)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in slices(batches):
            for text in batch.column("text"):
                counts.update(words_of(text.as_py()))
            if len(counts) >= REMEMBERED:
                yield packed(counts)
                counts = Counter()
        yield packed(counts)

    def packed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                                           pa.array(counts.values(), pa.int64())], ["word", "count"])

    return texts.mapInArrow(count, "word string, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def refine(counts: DataFrame, pieces: dict[str, float], passes: int = PASSES) -> dict[str, float]:
    """Weights of ``pieces`` from their expected counts over the distinct words of ``counts``."""
    for _ in range(passes):
        before = pieces

        def expect(batches: Iterable[pa.RecordBatch], weights: dict[str, float] = before) -> Iterator[pa.RecordBatch]:
            lattice, sums = Lattice(weights), Counter()
            for batch in batches:
                for word in batch.column("word").to_pylist():
                    lattice.expected(word, sums)
            yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.string()), pa.array(sums.values(), pa.float64())],
                                             ["piece", "count"])

        # As many rows as the vocabulary has pieces.
        found = {r.piece: r["count"] for r in counts.select("word").mapInArrow(expect, "piece string, count double")
                 .groupBy("piece").agg(F.sum("count").alias("count")).collect()}
        total = sum(found.get(piece, 0.0) + ADDED for piece in before)
        pieces = {piece: (found.get(piece, 0.0) + ADDED) / total for piece in before}
    return pieces


def common_threshold(counts: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` words reach."""
    of = counts.groupBy(F.least("count", F.lit(100_000)).alias("count")).agg(F.count(F.lit(1)).alias("words")).collect()
    words, threshold = 0, 1 << 60
    for row in sorted(of, key=lambda r: -r["count"]):
        words += row.words
        if words > most:
            break
        threshold = row["count"]
    return threshold


def score_texts(docs: DataFrame, training: Column, pieces: dict[str, float] | None = None,
                common_words: int = COMMON_WORDS, own_weight: float = OWN_WEIGHT) -> DataFrame:
    """Score all ``docs`` (doc_id, text) with a model of those for which ``training`` holds.

    Returns doc_id, in_training, n_tokens, n_known, train_tokens, base_score (of the plain word model) and
    score, both log10 probabilities.
    """
    rows = docs.select("doc_id", F.coalesce(training, F.lit(True)).alias("in_training"), text_of("text").alias("text"))
    counts = kept(count_words(rows.where("in_training").select("text")))
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("types")).first()
    ends = rows.where("in_training").count()
    words, types = totals.tokens, totals.types
    tokens = words + ends
    weights = refine(counts, pieces or vocabulary())

    whole = math.log10(tokens + ADDED * (types + (ends > 0) + 1))
    end_share = (ends + 1) / (tokens + 2)
    spelled = DISCOUNT * types / words if words else 1.0
    log_spelled, log_word = math.log10(spelled), math.log10(1 - end_share)
    end_base, end_score = math.log10(ends + ADDED) - whole, math.log10(end_share)

    def model_log10(count: Column, lattice: Column) -> Column:
        """log10 probability of a word by its training count and the log10 of its spellings."""
        known = F.log10((count - DISCOUNT) / max(words, 1) + spelled * F.pow(F.lit(10.0), lattice))
        return F.when(count > 0, known).otherwise(log_spelled + lattice)

    def repeated_log10(n: Column, log10: Column) -> Column:
        """What ``n`` occurrences of a word add to a text's score, but for the part of its length."""
        again = F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(0.0),
                            lambda total, k: total + F.log10(k + own_weight * F.pow(F.lit(10.0), log10)))
        return math.log10(own_weight) + log10 + F.when(n > 1, again).otherwise(0.0)

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(weights)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([lattice.log10(w) for w in batch.column("word").to_pylist()], pa.float64())],
                ["word", "count", "lattice"])

    threshold = common_threshold(counts, common_words)
    common = (counts.where(F.col("count") >= threshold).mapInArrow(spell, "word string, count bigint, lattice double")
              .select("word", (F.log10(F.col("count") + ADDED) - whole).alias("base"),
                      model_log10(F.col("count"), F.col("lattice")).alias("score")).toArrow())
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, common.schema) as writer:
        writer.write_table(common)
    sent = docs.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.ipc.open_stream(sent.value).read_all()
        number = dict(zip(table.column("word").cast(pa.binary()).to_pylist(), range(1, table.num_rows + 1)))
        base = np.concatenate(([0.0], table.column("base").to_numpy()))
        prior = own_weight * 10 ** np.concatenate(([0.0], table.column("score").to_numpy()))
        lattice, spellings = Lattice(weights), {}
        for batch in slices(batches):
            sums, rare = [], []
            for text in batch.column("text"):
                parts = words_of(text.as_py())
                at = np.fromiter((number.get(w, 0) for w in parts), np.int64, len(parts))
                known = int((at > 0).sum())
                others = Counter(parts[k] for k in np.flatnonzero(at == 0))
                if len(spellings) >= REMEMBERED:
                    spellings.clear()
                for word in others:
                    if word not in spellings:
                        spellings[word] = lattice.log10(word.decode("utf-8", "replace"))
                used, times = np.unique(at[at > 0], return_counts=True)
                model = sum(math.lgamma(p + n) - math.lgamma(p) for p, n in zip(prior[used].tolist(), times.tolist()))
                model -= math.lgamma(own_weight + len(parts)) - math.lgamma(own_weight)
                sums.append((len(parts) + 1, known, float(base[at].sum()), model / math.log(10) + len(parts) * log_word))
                rare.append([{"word": w.decode("utf-8", "replace"), "n": n, "lattice": spellings[w]} for w, n in others.items()])
            n, known, b, s = zip(*sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("doc_id"), batch.column("in_training"), pa.array(n, pa.int64()),
                 pa.array(known, pa.int64()), pa.array(b), pa.array(s), pa.array(rare, RARE)],
                ["key", "doc_id", "in_training", "n_tokens", "n_known", "base_score", "score", "rare"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.withColumn("key", F.monotonically_increasing_id()).select("key", "doc_id", "in_training", "text").mapInArrow(
        score, f"key bigint, doc_id {kind}, in_training boolean, n_tokens bigint, n_known bigint, base_score double, "
               "score double, rare array<struct<word:string,n:bigint,lattice:double>>")
    # One row for each rare word of a text, and one for the text itself; no word has a space.
    own = F.struct("doc_id", "in_training", "n_tokens", "n_known", "base_score", "score")
    text_row = F.struct(F.concat(F.lit(" "), F.col("key").cast("string")).alias("word"), F.lit(0).cast("long").alias("n"),
                        F.lit(0.0).alias("lattice"))
    each = scored.select("key", own.alias("own"), F.explode(F.concat(F.array(text_row), "rare")).alias("r")).select(
        "key", F.when(F.startswith("r.word", F.lit(" ")), F.col("own")).alias("own"), "r.*")
    joined = each.join(counts.where(F.col("count") < threshold), "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    sums = joined.groupBy("key").agg(
        F.max("own").alias("own"), F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.col("n") * (F.log10(F.col("count") + ADDED) - whole)).alias("base"),
        F.sum(F.when(F.col("n") > 0, repeated_log10(F.col("n"), model_log10(F.col("count"), F.col("lattice")))).otherwise(0.0)).alias("model"))
    return sums.select("own.doc_id", "own.in_training", "own.n_tokens",
                       (F.col("own.n_known") + F.col("known") + int(ends > 0)).alias("n_known"),
                       F.lit(tokens).cast("long").alias("train_tokens"),
                       (F.col("own.base_score") + F.col("base") + end_base).alias("base_score"),
                       (F.col("own.score") + F.col("model") + end_score).alias("score"))


RARE = pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64()), ("lattice", pa.float64())]))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them; the others are held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
