import random

import pytest
from pyspark.sql import functions as F

from growthlens.llm import toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_matcher_against_edit_distance(edits):
    rng = random.Random(edits)
    terms = ["abcab", "bca", "cabb*", "aaaa", "bb*", "abcc"]
    matcher = toxicity.Matcher(terms, edits)
    for _ in range(3000):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(0, 7)))
        near = [(min(distance(word[:n], t[:-1]) for n in range(len(word) + 1)) if t.endswith("*") else distance(word, t), k)
                for k, t in enumerate(terms)]
        best = min((n for n in near if n[0] <= edits), default=None)
        assert matcher.find(word) == best or word == "" and edits, (word, best)


def test_held_out_accuracy(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    scored = toxicity.document_toxicity(spark, mid_dir)
    assert scored.count() == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    rows = scored.where("held_out").join(labels, "doc_id").select("toxic", "predicted", "score").collect()
    found = sum(r.toxic and r.predicted for r in rows)
    assert found >= 0.7 * sum(r.toxic for r in rows) and found >= 0.8 * sum(r.predicted for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_misspelled_quoted_and_odd_texts(spark):
    # Insults made up for the test, and texts that only mention one.
    bad = ["you grumbolt, you filthy grumbolt and snarfle", "snarfle! what a grumbolt", "grumbolt snarfle grumbolt"]
    good = ['they called it "grumbolt" once in a play', "a calm day by the sea", "he said nothing about the weather"]
    rng = random.Random(2)
    fill = ["".join(rng.choice("aeioubdkl") for _ in range(6)) for _ in range(300)]

    def text(ending):
        return " ".join(rng.choices(fill, k=rng.randint(3, 30))) + " " + ending

    rows = [(i, text(rng.choice(bad) if i % 3 == 0 else rng.choices(good, (1, 9, 9))[0]), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs, docs.select("doc_id", "toxic"))
    more = spark.createDataFrame([(1, "you grumbollt, filthy grumbolt, snarfel and snarfle", 1), (2, text('they called it "grumbolt" once in a play'), 0), (3, None, 0),
                                  (None, "", 0), (3, None, 0), (4, "word " * 50_000, 0)], "doc_id long, text string, row int")
    out = toxicity.score(more, model)
    assert out.columns == ["doc_id", "text", "row", "toxicity"]
    for r in out.collect():
        assert (r.toxicity >= 0.7) == bool(r.row), r
    assert toxicity.score(more.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = toxicity.learn(docs, docs.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert [r.toxicity < 0.7 for r in toxicity.score(docs, model).collect()] == [True, True]
