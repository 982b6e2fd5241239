import hashlib

import pytest
from pyspark.sql import functions as F

from growthlens.llm import bpe

RANKS = bpe.read_ranks("byte_bpe_multi_50k.tiktoken")

# Texts made up to meet the chunk borders in awkward places.
TEXTS = [None, "", " ", "a", "it's 'll  \n\n x\t\ty  ", "don't " * 40, "x" * 500, " " * 300, "日本語。" * 90, "a\n  \n b  " * 50,
         "''station's'll" * 30, "1234567890" * 30, "word, " * 3 + "z" * 130 + " end's  \n", "   a" * 60, "🙂é" * 100]


@pytest.mark.parametrize("chunk,overlap", [(40, 16), (64, 20), (65536, 1024)])
def test_ids_are_those_of_the_whole_text(spark, chunk, overlap):
    coder = bpe.encoding(RANKS)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)] + [(1, "", "kept")],
                                 "doc_id long, text string, start string")
    out = bpe.decode(bpe.encode(docs, RANKS, chunk_chars=chunk, overlap_chars=overlap), RANKS).collect()
    assert len(out) == len(TEXTS) + 1
    for row in out:
        text = TEXTS[row.doc_id] or ""
        assert row.tokens == coder.encode_ordinary(text), (row.doc_id, text)
        assert bytes(row.decoded) == text.encode() and row.start == "kept"


def test_digests(spark, small_dir):
    coder = bpe.encoding(RANKS)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    want = {r.doc_id: r.text for r in docs.collect()}
    got = bpe.document_tokens(spark, small_dir).collect()
    assert len(got) == len(want)
    for row in got:
        ids = coder.encode_ordinary(want[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(want[row.doc_id].encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs, RANKS).where(F.lit(True)).count() == 0
