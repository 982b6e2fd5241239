import random
import re
from collections import Counter

import pytest

from growthlens.llm import phrases


def expected(docs, least, best, share=50):
    """By counting every phrase of every piece."""
    found, total = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in (1, 2, 3):
                    if i + k <= len(words):
                        found[lang, tuple(words[i:i + k])] += 1
    inside = Counter()
    for (lang, p), a in found.items():
        if len(p) == 3 and a >= least:
            for part in (p[:2], p[1:]):
                inside[lang, part] = max(inside[lang, part], a)
    rows = {}
    for (lang, p), a in found.items():
        if len(p) > 1 and a >= least and not (inside[lang, p] and 100 * inside[lang, p] >= share * a):
            cuts = [(10**6 * a * a // (found[lang, p[:k]] * found[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), found[lang, p[:k]], found[lang, p[k:]]))
    return sorted((lang, i, p.decode(), -a, l, r, total[lang], -s)
                  for lang, of in rows.items() for i, (s, a, p, l, r) in enumerate(sorted(of)[:best], 1))


@pytest.mark.parametrize("budget", [40, 10**6])
def test_against_all_phrases(spark, budget, monkeypatch):
    monkeypatch.setattr(phrases, "COUNTED_TOGETHER", 100)
    rng = random.Random(5)
    words = ["the", "The", "of", "été", "ß", "a\x01b", "a", "a b", "x" * 50, "\x00", "7"]
    docs = [(None, "a b a b"), ("de", None), ("de", ""), ("", "of the of the"), ("fr", "... ,\n!")]
    docs += [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "? "])
                                                      for _ in range(rng.choice([3, 40, 400])))) for _ in range(40)]
    table = spark.createDataFrame([(i, lang, text, 1) for i, (lang, text) in enumerate(docs)], "doc_id long, lang string, text string, n int")
    got = phrases.collocations(table.repartition(5), least=3, best=50, budget=budget).collect()
    assert sorted(map(tuple, got)) == expected(docs, 3, 50)


def test_documents(spark, mid_dir):
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()]
    assert sorted(map(tuple, phrases.document_phrases(spark, mid_dir).collect())) == expected(docs, 10, 2_000)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0
