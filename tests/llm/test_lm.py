import collections
import itertools
import math
import zlib

import pytest
from pyspark.sql import functions as F

from growthlens.llm import lm


def tokens(text):
    return (text or "").encode().lower().split() + ["end"]


def test_lattice_sums_all_spellings():
    pieces = {"▁": 0.1, "▁a": 0.2, "a": 0.1, "b": 0.15, "ab": 0.25, "ba": 0.05, "▁ab": 0.15}
    lattice = lm.Lattice(pieces, 0.01)

    def spell(rest):
        if not rest:
            return 1.0
        total = sum(p * 0.99 * spell(rest[len(piece):]) for piece, p in pieces.items() if rest.startswith(piece))
        return total if rest[0] in pieces else total + (0.01 / 256) ** len(rest[0].encode()) * spell(rest[1:])

    for word in ("a", "ab", "abba", "babaab", "xab", "aéb"):
        assert lattice.log10(word) == pytest.approx(math.log10(spell("▁" + word)))
        counts = collections.Counter()
        lattice.expected(word, counts)
        assert sum(len(piece or "x") * n for piece, n in counts.items()) == pytest.approx(len(word) + 1)
    long = lattice.log10("xy" * 5000)
    assert long == pytest.approx(lattice.log10("xy") + 4999 * 2 * math.log10(0.01 / 256), rel=1e-9)


def test_expected_counts_of_long_and_unlikely_words():
    lattice = lm.Lattice({"▁": 0.1, "a": 0.1, "b": 0.15, "ab": 0.25}, 0.01)
    for word in ("語" * 60, "語" * 300 + "ab", "ab" * 5000):
        counts = collections.Counter()
        lattice.expected(word, counts)
        assert sum(len(piece or "x") * n for piece, n in counts.items()) == pytest.approx(len(word) + 1)
        assert ("ab" in word) == (counts["ab"] > 0)
    short, long = collections.Counter(), collections.Counter()
    lattice.expected("abbaab", short)
    lattice.expected_by_logarithms("▁abbaab", long)
    assert long == pytest.approx(short)


@pytest.mark.parametrize("common", [0, 50, 400_000])
def test_plain_word_model(spark, odd_dir, common):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(150)
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(None, "a b"), (5, None), (5, ""), (5, "x" * 3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    learned = [r for r in rows if r[0] is None or zlib.crc32(str(r[0]).encode()) % 10]
    counts = collections.Counter(t for _, text in learned for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
                   round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(t)), 4)) for i, t in rows)
    out = lm.score_texts(table, training, {"▁": 0.1, "a": 0.1, "e": 0.1, "th": 0.1}, common).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in out) == want
    assert all(r.train_tokens == n and r.score < 0 for r in out)


def test_probabilities_of_all_texts_sum_to_at_most_one(spark):
    pieces = {"▁": 0.3, "▁a": 0.2, "a": 0.3, "b": 0.2}
    texts = [" ".join(t) for n in range(4) for t in itertools.product(("a", "b", "aa", "ab", "ba", "bb", "aaa"), repeat=n)]
    rows = [(-1, "a b a"), (-2, "ab")] + list(enumerate(texts))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scored = lm.score_texts(table, F.col("doc_id") < 0, pieces).where("doc_id >= 0").collect()
    total = sum(10 ** r.score for r in scored)
    assert 0.3 < total <= 1
    assert max(scored, key=lambda r: r.score).n_tokens == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(none, F.lit(True)).count() == 0
    only = lm.score_texts(spark.createDataFrame([(1, "a")], none.schema), F.lit(False)).first()
    assert only.n_tokens == 2 and only.n_known == 0 and only.train_tokens == 0 and math.isfinite(only.score)
