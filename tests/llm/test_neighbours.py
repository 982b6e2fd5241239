import re

import numpy as np
from pyspark.sql import functions as F

from growthlens.llm import neighbours


def exact(rows, queries, wanted=20):
    rows = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
    return {i: sorted(((-float(v @ w), j) for j, w in rows if j != i))[:wanted] for i, v in rows if i in queries}


def recall(got, want):
    hits = total = 0
    for query, best in want.items():
        rows = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r[0] for r in rows] == list(range(1, len(best) + 1))
        assert [(-s, i) for _, i, s in rows] == sorted((-s, i) for _, i, s in rows)
        hits += sum(s >= -best[-1][0] - 1e-9 for _, _, s in rows)
        total += len(best)
    return hits / total


def test_recall_against_brute_force(spark, mid_dir):
    table = spark.read.parquet(f"{mid_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    want = exact([tuple(r) for r in table], {r.vec_id for r in table if r.vec_id % 20 == 0})
    got = neighbours.embedding_neighbours(spark, mid_dir).collect()
    assert {r.query_id for r in got} == set(want) and recall(got, want) >= 0.95


def test_many_small_blocks_and_unequal_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 200)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.standard_normal(12) * rng.uniform(0.5, 1.5)).tolist()) for i in range(3000)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = neighbours.largest_products(table, F.col("vec_id") % 50 == 0).collect()
    assert recall(got, exact(rows, set(range(0, 3000, 50)))) >= 0.9


def test_blocks_that_cover_a_small_part_of_the_table(spark, monkeypatch):
    # Each vector starts from those beside it in 14 orders, 4.9 % of all; the graph has to find the rest.
    monkeypatch.setattr(neighbours, "BLOCK", 14)
    rows = np.random.default_rng(2).standard_normal((4_000, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(rows / np.linalg.norm(rows, axis=1, keepdims=True))]
    got = neighbours.largest_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 40 == 0).collect()
    assert recall(got, exact(rows, set(range(0, 4_000, 40)))) >= 0.9


def test_a_few_far_longer_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.standard_normal(16) * (1_000 if i < 3 else 1)).tolist()) for i in range(2_000)]
    got = neighbours.largest_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 40 == 0).collect()
    assert recall(got, exact(rows, set(range(0, 2_000, 40)))) >= 0.95


def test_odd_vectors_and_copies(spark):
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [(100, None), (101, [0.0, 0.0]), (102, [float("nan"), 1.0]), (103, [None, 1.0]),
                                                  (None, [1.0, 1.0]), (104, [0.0, 2.0]), (105, [3.0, 1.0]), (106, [float("inf"), 0.0]), (107, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id int, vector array<double>, id int")
    queries = {0, 30, 100, 101, 104}
    got = neighbours.largest_products(table, F.col("vec_id").isin(*queries)).collect()
    want = exact(rows, queries)
    assert {q: [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in want} == want
    assert {r.query_id for r in got} == {0, 30, 104}
    assert neighbours.largest_products(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.largest_products(table.where("vec_id = 104"), F.lit(True)).count() == 0


def test_the_ranges_of_the_random_orders_do_not_grow_with_the_table(spark):
    codes = spark.createDataFrame([(1, b"\0\0\0\0")], "id long, code binary")
    plan = neighbours.first_lists(codes, 100_000_000)._jdf.queryExecution().optimizedPlan().toString()
    assert int(re.search(r"RepartitionByExpression .*, (\d+)", plan).group(1)) <= 1_000


def test_size_estimates_do_not_multiply_over_the_rounds(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 14)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(4).standard_normal((400, 16)))]
    codes = neighbours.coded(spark.createDataFrame(rows, "id long, vector array<double>"), 10.0)
    graph = neighbours.build_graph(codes, 400)
    found = neighbours.search(graph, codes, codes.where("id < 20"), 400, 5)
    for df in (graph, found):
        assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**9
