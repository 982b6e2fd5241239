"""Approximate nearest neighbours by largest inner product, from a neighbour graph built by NN-descent.

Every vector starts with the nearest of those that ``ORDERS`` random orders put beside it.  An
order sorts the vectors by the signs of random projections, and all pairs within a block of it
are compared.  NN-descent then improves the lists: Spark joins bring together, at each vector,
its neighbours and those that have it as a neighbour, each learns which of the others are
nearer than what it has, and the lists are merged.  That is repeated until the lists hardly get
nearer.  A search is greedy: it starts from what the random orders put beside the query, looks up
the lists of the nearest vectors found so far, and goes on until it has looked up those of the
``HELD`` nearest.  What it finds is scored in double precision on the original vectors.

So that the largest inner products are the nearest neighbours, the graph is built on vectors with
one more component, which gives all the length of the longest; queries have 0 there.  Up to
``OUTLIERS`` vectors that are far longer than all others would leave these no room, so they stay out
of the graph and each query is compared with them.  Equal vectors are one node, so a vector with many
copies costs no more than another; a result has the smallest ids of the copies.

Rows whose id or vector is null, whose vector is zero, or has null or non-finite components take no
part.  Rows that repeat an id are candidates once each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.llm.frames import lists, slices
from growthlens.session import kept, kept_in_loop, table_path

#: Length of a neighbour list, and of the part of it that takes part in joins.
LIST = 32
JOINED = 20
ORDERS = 14
BLOCK = 4_096
#: Tasks that the random orders are dealt to at most: Spark's driver holds some hundred sampled places for each.
ORDER_TASKS = 1_000
#: The graph is done when a round of NN-descent brings the lists nearer by less than this share.
LEAST_GAIN = 0.002
#: Nearest vectors whose lists a search looks up in the end, and lists that it looks up at a time.
HELD = 160
LOOKED_UP = 32
#: Vectors more than ``FAR_LONGER`` times as long as the next are outliers, if they are so few.
OUTLIERS = 100
FAR_LONGER = 2


def usable(vector: str = "vector") -> Column:
    """Whether a vector has components, all finite and not all zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Codes (half-precision components as bytes) as rows of single precision."""
    return np.array([np.frombuffer(code.as_buffer(), np.float16) for code in column]).astype(np.float32)


def coded(nodes: DataFrame, longest: float) -> DataFrame:
    """(id, code) of (id, vector): components in half precision, the one that evens out the lengths at the end."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1_024):
            codes = []
            for vector in batch.column("vector"):
                x = np.array(vector.as_py()) / longest
                codes.append(np.append(x, np.sqrt(max(0.0, 1 - x @ x))).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, pa.binary())], ["id", "code"])

    return nodes.mapInArrow(encode, "id bigint, code binary")


def nearest(codes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row the places of its ``count`` nearest other rows, and their nearness."""
    near = codes @ codes.T
    np.fill_diagonal(near, -np.inf)
    return largest(near, min(count, len(codes) - 1))


def largest(near: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    places = np.argpartition(-near, max(count - 1, 0), axis=1)[:, :count]
    return places, np.take_along_axis(near, places, 1)


LISTED = "id bigint, ids array<bigint>, near array<float>"


def listed(ids: np.ndarray, others: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), lists(list(others), np.int64), lists(list(near), np.float32)],
                                      ["id", "ids", "near"])


def first_lists(codes: DataFrame, count: int, queries: DataFrame | None = None) -> DataFrame:
    """Neighbours found in blocks of random orders, one row for each vector and order.

    With ``queries`` (id, code), only their lists are made; a query does not find the vector with its id.
    """
    only_queries = queries is not None

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1_024):
            x = matrix(batch.column("code"))
            for order in range(ORDERS):
                signs = x @ np.random.default_rng(order).standard_normal((x.shape[1], 62)).astype(np.float32) > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), order, np.int32)), pa.array(signs @ (1 << np.arange(62))), *batch.columns],
                    ["order", "place", "id", "code", "asks"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            while table.num_rows > BLOCK or table.num_rows and table["order"][0] != table["order"][table.num_rows - 1]:
                same = int(np.searchsorted(table["order"].to_numpy(), table["order"][0].as_py(), side="right"))
                yield from block(table.slice(0, min(same, BLOCK)))
                table = table.slice(min(same, BLOCK))
            rest = table
        if rest is not None:
            yield from block(rest)

    def block(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, codes, asks = table["id"].to_numpy(), matrix(table["code"]), table["asks"].to_numpy()
        if not only_queries:
            if len(ids) > 1:
                places, near = nearest(codes, LIST)
                yield listed(ids, ids[places], near)
        elif asks.any() and not asks.all():
            near = codes[asks] @ codes[~asks].T
            near[ids[asks][:, None] == ids[~asks]] = -np.inf
            places, near = largest(near, min(LIST, near.shape[1]))
            real = np.isfinite(near)
            yield listed(ids[asks], [ids[~asks][p[r]] for p, r in zip(places, real)], [n[r] for n, r in zip(near, real)])

    rows = codes.withColumn("asks", F.lit(False))
    if only_queries:
        rows = rows.unionByName(queries.withColumn("asks", F.lit(True)))
    parts = min(max(1, count * ORDERS // (4 * BLOCK)), ORDER_TASKS)
    return (rows.mapInArrow(place, "order int, place bigint, id bigint, code binary, asks boolean")
            .repartitionByRange(parts, "order", "place").sortWithinPartitions("order", "place").mapInArrow(compare, LISTED))


def merged(found: DataFrame, length: int = LIST) -> DataFrame:
    """One list for each id, of the ``length`` nearest that any of its lists has."""
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            ids = table["id"].to_numpy()
            whole = int(np.searchsorted(ids, ids[-1])) if len(ids) else 0  # the last id may go on in the next batch
            if whole:
                yield best(table.slice(0, whole))
            rest = table.slice(whole)
        if rest is not None and rest.num_rows:
            yield best(rest)

    def best(table: pa.Table) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in table["ids"]])
        ids = np.repeat(table["id"].to_numpy(), sizes)
        others = np.concatenate([x.values.to_numpy() for x in table["ids"]])
        near = np.concatenate([x.values.to_numpy() for x in table["near"]])
        order = np.lexsort((-near, others, ids))
        ids, others, near = ids[order], others[order], near[order]
        new = np.concatenate(([True], (ids[1:] != ids[:-1]) | (others[1:] != others[:-1])))[:len(ids)]
        ids, others, near = ids[new], others[new], near[new]
        order = np.lexsort((-near, ids))
        ids, others, near = ids[order], others[order], near[order]
        starts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))[:len(ids)])
        ends = np.minimum(np.append(starts[1:], len(ids)), starts + length)
        return listed(ids[starts], [others[a:b] for a, b in zip(starts, ends)], [near[a:b] for a, b in zip(starts, ends)])

    return found.repartition("id").sortWithinPartitions("id").mapInArrow(merge, LISTED)


def descend(graph: DataFrame, codes: DataFrame) -> DataFrame:
    """One round of NN-descent: lists of what the neighbours of its neighbours add to each vector's own."""
    pairs = graph.select("id", F.explode(F.arrays_zip(F.slice("ids", 1, JOINED).alias("other"),
                                                      F.slice("near", 1, JOINED).alias("near"))).alias("p")).select("id", "p.*")
    # A popular vector is met by the nearest of those that list it.
    rank = F.row_number().over(Window.partitionBy("other").orderBy(F.desc("near"), "id"))
    back = pairs.withColumn("rank", rank).where(F.col("rank") <= JOINED).select(F.col("other").alias("at"), "id")
    meeting = pairs.select(F.col("id").alias("at"), F.col("other").alias("id")).unionByName(back).distinct()
    farthest = graph.select("id", F.element_at("near", -1).alias("farthest"))
    guests = meeting.join(codes.join(farthest, "id"), "id")

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            at = table["at"].to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1]))) if len(at) else np.zeros(0, int)
            yield from introduce(table, starts)
            rest = table.slice(int(starts[-1])) if len(starts) else table
        if rest is not None:
            yield from introduce(rest, np.array([0, rest.num_rows]))

    def introduce(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(starts) < 2 or not table.num_rows:
            return
        codes, ids, farthest = matrix(table["code"]), table["id"].to_numpy(), table["farthest"].to_numpy()
        for a, b in zip(starts, starts[1:]):
            if b - a < 2:
                continue
            places, near = nearest(codes[a:b], 8)
            better = near > farthest[a:b, None]
            rows = np.flatnonzero(better.any(axis=1))
            if len(rows):
                own = ids[a:b]
                yield listed(own[rows], [own[places[r][better[r]]] for r in rows], [near[r][better[r]] for r in rows])

    return guests.repartition("at").sortWithinPartitions("at").mapInArrow(meet, LISTED)


def build_graph(codes: DataFrame, count: int) -> DataFrame:
    """(id, ids, near): for each of ``count`` vectors its nearest others, nearest first."""
    def nearness(lists_: DataFrame) -> float:
        return lists_.agg(F.avg(F.aggregate("near", F.lit(0.0), lambda total, x: total + x))).first()[0] or 0.0

    graph = kept_in_loop(merged(first_lists(codes, count)))
    before = nearness(graph)
    while True:
        graph = kept_in_loop(merged(graph.unionByName(descend(graph, codes))))
        after = nearness(graph)
        if after - before <= LEAST_GAIN * abs(after):
            return graph
        before = after


def search(graph: DataFrame, codes: DataFrame, queries: DataFrame, count: int, wanted: int) -> DataFrame:
    """(id, ids): for each of ``queries`` (id, code) at least ``wanted`` near vectors, if the graph of ``count`` has as many."""
    held = max(4 * wanted, HELD)
    state = queries.join(merged(first_lists(codes, count, queries)), "id").withColumn("done", F.array().cast("array<bigint>"))
    finished = []
    while True:
        state = kept_in_loop(state)
        goes_on = F.size(F.array_except("ids", "done")) > 0
        finished.append(state.where(~goes_on).select("id", "ids"))
        state = state.where(goes_on)
        if not state.limit(1).count():
            return reduce(DataFrame.unionByName, finished)
        state = looked_up(state, graph, codes, held)


def looked_up(state: DataFrame, graph: DataFrame, codes: DataFrame, held: int) -> DataFrame:
    """The searches (id, code, ids, near, done) after a look at the lists of their nearest vectors not done yet."""
    following = state.select("id", F.explode(F.slice(F.array_except("ids", "done"), 1, LOOKED_UP)).alias("node"))
    known = state.select("id", F.array_union("ids", "done").alias("known"))
    found = (following.join(graph.select(F.col("id").alias("node"), F.col("ids").alias("more")), "node")
             .select("id", F.explode("more").alias("other")).distinct()
             .join(known, "id").where(~F.array_contains("known", F.col("other")) & (F.col("other") != F.col("id"))).select("id", "other"))
    codes_found = (found.join(codes.select(F.col("id").alias("other"), F.col("code").alias("other_code")), "other")
                   .groupBy("id").agg(F.collect_list(F.struct("other", "other_code")).alias("found")))  # at most LOOKED_UP lists

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            rows = []
            for row in batch.to_pylist():
                ids, near = np.array(row["ids"]), np.array(row["near"], np.float32)
                own = np.frombuffer(row["code"], np.float16).astype(np.float32)
                done = set(row["done"])
                fresh = [i for i in row["ids"] if i not in done][:LOOKED_UP]
                if row["found"]:
                    more = np.array([np.frombuffer(f["other_code"], np.float16) for f in row["found"]]).astype(np.float32)
                    ids = np.concatenate((ids, [f["other"] for f in row["found"]]))
                    near = np.concatenate((near, more @ own))
                order = np.argsort(-near, kind="stable")[:held]
                rows.append({"id": row["id"], "code": row["code"], "ids": ids[order].tolist(), "near": near[order].tolist(),
                             "done": row["done"] + fresh})
            yield pa.RecordBatch.from_pylist(rows, STATE)

    return state.join(codes_found, "id", "left").mapInArrow(
        rank, "id bigint, code binary, ids array<bigint>, near array<float>, done array<bigint>")


STATE = pa.schema([("id", pa.int64()), ("code", pa.binary()), ("ids", pa.list_(pa.int64())), ("near", pa.list_(pa.float32())),
                   ("done", pa.list_(pa.int64()))])


def largest_products(vectors: DataFrame, is_query: Column, wanted: int = 20) -> DataFrame:
    """For each row of ``vectors`` (vec_id, vector) that is a query, its ``wanted`` largest inner products with others.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    """
    rows = kept(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"),
                               is_query.alias("asks")).where(F.col("vec_id").isNotNull() & usable()))
    # Of equal vectors, the few smallest ids can be in a result.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = rows.withColumn("copy", copy).where(F.col("copy") <= wanted + 1)
    nodes = kept(rows.groupBy("vector").agg(F.min("vec_id").alias("id")).select("id", "vector"))
    members = copies.join(nodes, "vector").select("id", "vec_id")
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest = nodes.select("id", F.sqrt(squared).alias("length")).orderBy(F.desc("length")).limit(OUTLIERS + 1).collect()
    cut = next((k for k in range(len(longest) - 1, 0, -1) if longest[k - 1].length > FAR_LONGER * longest[k].length), 0)
    outliers = [r.id for r in longest[:cut]]
    usual = nodes.where(~F.col("id").isin(outliers)) if outliers else nodes
    length = longest[cut].length if longest else 1.0
    codes = kept(coded(usual, length))
    asking = rows.where("asks").join(nodes, "vector").select(F.col("vec_id").alias("query_id"), "id")
    count = codes.count()
    # What a query's length is does not matter for its order of nearness.  Its last component is 0.
    queries = coded(nodes.join(asking.select("id").distinct(), "id").withColumn("length", F.sqrt(squared)).select(
        "id", F.transform("vector", lambda x: x / F.col("length")).alias("vector")), 1.0)
    queries = kept(queries.select("id", F.concat(F.substring("code", F.lit(1), F.octet_length("code") - 2), F.lit(b"\0\0")).alias("code")))
    found = search(build_graph(codes, count), codes, queries, count, wanted)
    if outliers:
        found = found.unionByName(asking.select("id", F.lit(outliers).cast("array<bigint>").alias("ids")))
    # A vector without others still meets its own copies.
    near = found.select("id", F.explode(F.concat(F.array("id"), "ids")).alias("other")).unionByName(
        asking.select("id", F.col("id").alias("other"))).distinct()
    scored = (near.join(nodes.withColumnRenamed("vector", "own"), "id")
              .join(nodes.select(F.col("id").alias("other"), "vector"), "other")
              .select("id", "other", F.aggregate(F.zip_with("own", "vector", lambda a, b: a * b), F.lit(0.0), lambda t, x: t + x).alias("score")))
    best = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "other"))
    top = scored.withColumn("best", best).where(F.col("best") <= wanted + 1).drop("best")
    each = asking.join(top, "id").join(members.withColumnRenamed("id", "other"), "other").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth stored embedding."""
    table = spark.read.parquet(table_path(data_dir, "embeddings"))
    return largest_products(table.select("vec_id", F.col("embedding").alias("vector")), F.col("vec_id") % 20 == 0)
