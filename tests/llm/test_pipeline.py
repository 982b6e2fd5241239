import corpus_pipeline
from growthlens.llm import bpe


def test_all_stages(spark, mid_dir, tmp_path):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, mid_dir, str(tmp_path / "run"))
    assert out.columns == [c for c in docs.columns if c != "text"] + ["tokens"]
    counts = [docs.count()]
    for number, (name, _) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        kept = spark.read.parquet(str(tmp_path / "run" / f"{number}_{name}"))
        assert kept.schema == docs.schema
        counts.append(kept.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] >= counts[4] == out.count() > counts[0] / 2
    last = {r.doc_id: r.text for r in kept.collect()}
    coder = bpe.encoding(bpe.read_ranks("byte_bpe_multi_50k.tiktoken"))
    assert all(coder.decode(r.tokens) == last[r.doc_id] for r in out.collect())
