import random

import xxhash
from pyspark.sql import functions as F

from growthlens.llm import simhash
from growthlens.llm.components import connected_components


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_groups_against_all_pairs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    prints = {i: slow_fingerprint(t) for i, t in texts}
    ids = sorted(prints)
    want = groups([(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3], ids)
    got = simhash.document_groups(spark, odd_dir).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == [
        (i, f"{prints[i]:016x}", want[i]) for i in ids]
    stay = simhash.keep_one_of_each(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(set(want.values()))


def test_links_lose_no_pair(spark):
    rng = random.Random(3)
    values = [0, (1 << 64) - 1]
    for _ in range(150):
        values.append(rng.getrandbits(64))
        for _ in range(rng.randrange(5)):  # chains of small steps
            values.append(values[-1] ^ sum(1 << p for p in rng.sample(range(64), rng.randint(1, 5))))
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    table = spark.createDataFrame([(s,) for s in signed], "bits long")
    for most in (0, 1, 3, 4):
        links = [(r.a, r.b) for r in simhash.linked(table, most).collect()]
        assert all((signed[a] ^ signed[b]).bit_count() <= most for a, b in links)
        near = [(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= most]
        assert groups(links, signed) == groups(near, signed)


def test_repeated_null_and_empty_rows(spark):
    rows = [(1, "a b c d", 0), (1, "a b c d", 0), (1, "other words", 0), (None, "a B c\td", 0), (None, None, 0), (7, "", 0), (8, " ", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.component_id, r.doc_id or 0) for r in got) == [(1, 0), (1, 1), (1, 1), (1, 1), (7, 0), (7, 7), (7, 8)]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(1000, 999), (1000, 1000)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 999, 999: 999}


def test_different_texts_without_ids_both_stay(spark):
    docs = [(None, "one text that is about something"), (None, "quite another one, with other words"), (None, "one text that is about something"), (None, None), (3, "")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([docs[0], docs[1], docs[4]], key=str)
