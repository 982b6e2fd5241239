"""Cleans a document corpus and turns what is left into tokens.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

The stages run in order.  Each works on all that its predecessor kept, and its result is
written as Parquet and read again before the next one starts.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from growthlens.llm import bpe, leaks, lines, simhash, toxicity
from growthlens.session import build_session, new_output_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold, by a model of the stored labels."""
    scored = toxicity.score(docs, toxicity.learned_model(spark, data_dir))
    return scored.where(scored["toxicity"] < toxicity.THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    return lines.without_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints links of up to 3 bits connect."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without an item of the stored benchmark."""
    return leaks.without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with token ids in place of their text."""
    return bpe.encode(docs, bpe.read_ranks("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is kept under ``output_dir``."""
    folder = output_dir or new_output_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1], sys.argv[2])
