import hashlib
import random

import pytest

from growthlens.llm import passages


def expected(docs, size):
    """By brute force: (id, words, removed, words left)."""
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in docs]
    for i, words in split:
        for k in range(len(words) - size + 1):
            key = tuple(words[k:k + size])
            first[key] = min(first.get(key, float("inf")), float("inf") if i is None else i)
    out = []
    for i, words in split:
        gone = {j for k in range(len(words) - size + 1)
                if first[tuple(words[k:k + size])] < (float("inf") if i is None else i) for j in range(k, k + size)}
        left = b" ".join(w for j, w in enumerate(words) if j not in gone)
        out.append((i, len(words), len(gone), left.decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", [3, 12])
def test_against_all_windows(spark, size):
    rng = random.Random(size)
    shared = [" ".join(rng.choice("abcdefghij") * 2 for _ in range(40)) for _ in range(4)]
    docs = [(None, shared[0]), (None, shared[0]), (500, None), (501, ""), (502, "a " * 300), (503, "a " * 299 + "b"), (7, shared[1]), (7, shared[1])]
    for i in range(60):
        parts = [" \t".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(0, 30))), rng.choice(shared)[rng.randrange(40):]]
        docs.append((i * 3 % 61 + 8, "\n".join(parts * rng.randint(1, 2))))
    table = spark.createDataFrame([(i, t, 0, 1) for i, t in docs], "doc_id long, text string, n_words int, id int")
    out = passages.without_repeated_passages(table, size)
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in out.collect()), key=str) == expected(docs, size)
    assert out.columns == ["doc_id", "id", "text", "n_words", "n_removed"]


def test_windows_around_a_common_phrase_are_spread(spark):
    rng = random.Random(4)
    phrase = [f"p{i}" for i in range(20)]  # made up for the test
    texts = [" ".join([f"w{rng.random()}" for _ in range(40)] + phrase + [f"w{rng.random()}" for _ in range(40)]) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    common = passages.common_runs(rows, 30)
    hashes = passages.WordHashes()
    owners = {}
    for i, text in enumerate(texts):
        for seed in set(passages.minimisers(text.encode().split(), hashes, 30, common).tolist()):
            owners.setdefault(seed, set()).add(i)
    assert max(map(len, owners.values())) == 1  # each window has some words of its own
    nothing = common * 0
    assert any(len(set(passages.minimisers(t.encode().split(), hashes, 30, nothing).tolist()) & set(
        passages.minimisers(texts[0].encode().split(), hashes, 30, nothing).tolist())) for t in texts[1:])


def test_documents(spark, mid_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()]
    want = [(i, n, gone, hashlib.sha256(left.encode()).hexdigest()) for i, n, gone, left in expected(docs, 50)]
    assert any(row[2] for row in want)
    assert sorted(map(tuple, passages.document_passages(spark, mid_dir).collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
