import random
from collections import defaultdict

import numpy as np
import pytest

from growthlens.llm import jaccard


def shingle_set(text, size=4):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(docs, similarity=85):
    """By comparing every two sets that have a shingle in common."""
    sets = [shingle_set(text) for _, text in docs]
    holders, parent = defaultdict(list), list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, found in enumerate(sets):
        met = defaultdict(int)
        for s in found:
            for j in holders[s]:
                met[j] += 1
            holders[s].append(i)
        for j, shared in met.items():
            if 100 * shared >= similarity * (len(found) + len(sets[j]) - shared):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            smallest[root(i)] = min(doc_id, smallest.get(root(i), doc_id))
    return sorted(((doc_id, len(sets[i]), smallest.get(root(i)) if sets[i] else doc_id) for i, (doc_id, _) in enumerate(docs)), key=str)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for _ in range(3_000):
        size = int(rng.integers(1, 40)) if rng.random() < 0.7 else int(rng.integers(40, 1_500))
        base = rng.integers(0, 2**64, size, np.uint64)
        shared = int(np.ceil(0.85 * size)) + int(rng.integers(0, 3))
        more = int((100 * min(shared, size) - 85 * size) // 85)  # as many others as the similarity allows
        other = np.unique(np.concatenate((base[:shared], rng.integers(0, 2**64, max(0, more), np.uint64))))
        base = np.unique(base)
        both = len(np.intersect1d(base, other))
        if 100 * both >= 85 * (len(base) + len(other) - both) and not np.array_equal(base, other):
            assert np.intersect1d(jaccard.signatures(base, 85), jaccard.signatures(other, 85)).size


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [2_000, 10**6])
def test_against_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rng = random.Random(block)
    docs = [(None, None), (None, ""), (1, " \n"), (2, "one two"), (3, "One\ttwo"), (None, "a b c d e"), (None, "a b c d e"), (None, "other text without an id"),
            (4, "a b c d e f"), (4, "a b c d e f"), (5, "z " * 5_000)]
    common = [f"common{i}" for i in range(60)]
    for family in range(6):
        base = [f"w{rng.randrange(3_000)}" for _ in range(rng.choice([12, 90, 300]))]
        docs += [(rng.randrange(10**6), edited(base, rng.randint(0, 1 + len(base) // 45), rng)) for _ in range(70)]
    # One passage that many texts have, with little of their own.
    docs += [(rng.randrange(10**6), " ".join(common + [f"own{rng.random()}" for _ in range(rng.randint(1, 12))])) for _ in range(90)]
    table = spark.createDataFrame([(i, t, "x", 2) for i, t in docs], "doc_id long, text string, node string, n int")
    got = jaccard.similar_sets(table.repartition(6))
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs)


def test_documents(spark, mid_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()]
    assert sorted(map(tuple, jaccard.document_classes(spark, mid_dir).collect()), key=str) == expected(docs)


def test_empty_table(spark):
    assert jaccard.similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
