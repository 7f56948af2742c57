"""Approximate nearest neighbours: a neighbour graph by NN-descent, and greedy search over it.

The graph starts from vectors that fall on the same side of random planes.  It is
then improved by the rule that a neighbour of a neighbour is probably a
neighbour: in every round, joins bring the vectors around each node
together, and pairs that are closer than what they have replace it.  A query walks the graph from its entry
nodes towards ever closer ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardbook.llm.embedding_dedup import usable
from wardbook.session import work_root

DEGREE = 48  # neighbours kept for each node; with fewer, the graph settles far from the true neighbours in large tables
SETTLED = 0.01  # share of new neighbours at which the graph is done
PLANTED = 6  # sets of random planes for the first graph
CELL = 200  # vectors that are compared with each other there


@dataclass
class Graph:
    """nodes: id, vector (distinct vectors); links: node, to, distance; copies: id, member (rows with the node's vector)."""

    nodes: DataFrame
    links: DataFrame
    copies: DataFrame


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as it has ended.

    Every round is checkpointed, so none needs the shuffles of the rounds before.  Otherwise they
    stay on the executors' disks until the driver happens to collect its garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def _smallest(rows: DataFrame, by: list[str], order: list[str], most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= most).drop("_place")


def _offers(batches):
    """For each group of vectors: for each member the closest others, if they are closer than its farthest neighbour.

    Pairs of which both links are old have been compared before.
    """
    for batch in batches:
        members = batch.column("members")
        parts = members.flatten()
        ids, reach, fresh = (parts.field(n).to_numpy(zero_copy_only=False) for n in ("id", "reach", "fresh"))
        lengths = parts.field("vector").value_lengths().to_numpy(zero_copy_only=False)
        begins = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        numbers = parts.field("vector").flatten().to_numpy(zero_copy_only=False)
        found, a = [], 0
        for n in members.value_lengths().to_numpy(zero_copy_only=False):
            b = a + int(n)
            rows = numbers[begins[a] : begins[b]].reshape(n, -1).astype(np.float64)
            rows -= rows.mean(axis=0)  # far from the origin, squares would hide the distances
            square = (rows * rows).sum(axis=1)
            gap = np.maximum(square[:, None] + square - 2 * (rows @ rows.T), 0)
            new = fresh[a:b]
            gap[~(new[:, None] | new) | (gap >= reach[a:b, None]) | (ids[a:b, None] == ids[a:b])] = np.inf
            k = min(DEGREE, n - 1)  # a node keeps no more than that from all groups together
            near = np.argpartition(gap, k - 1, axis=1)[:, :k] if k else np.zeros((n, 0), np.int64)
            at, rank = np.nonzero(np.take_along_axis(gap, near, axis=1) < np.inf)
            other = near[at, rank]
            found.append((ids[a:b][at], ids[a:b][other], gap[at, other]))
            a = b
        node, to, gap = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        _, first = np.unique(np.stack([node, to]), axis=1, return_index=True)
        yield pa.RecordBatch.from_arrays([pa.array(x[first], t) for x, t in ((node, pa.int64()), (to, pa.int64()), (gap, pa.float64()))], ["node", "to", "gap"])


def _compare(groups: DataFrame, key: list[str]) -> DataFrame:
    """Offers from all groups; ``groups`` has id, vector, reach, fresh and the group's key."""
    members = groups.groupBy(*key).agg(F.collect_list(F.struct("id", "vector", "reach", "fresh")).alias("members")).where(F.size("members") > 1)
    return members.select("members").mapInArrow(_offers, "node bigint, to bigint, gap double").withColumn("fresh", F.lit(True))


def _closest(links: DataFrame) -> DataFrame:
    """The links each node keeps; one that was there before is not fresh."""
    once = links.repartition("node").groupBy("node", "to").agg(F.min("gap").alias("gap"), F.min("fresh").alias("fresh"))
    return _smallest(once, ["node"], ["gap", "to"], DEGREE).checkpoint()


def _first_links(nodes: DataFrame, count: int) -> DataFrame:
    """Compare vectors on the same side of random planes, in cells of limited size."""
    planes = max(0, int(np.log2(max(1, count / CELL))) + 1)
    # The planes go through the middle of a thousand vectors, by length.
    some = [np.array(r[0], np.float64) for r in nodes.select("vector").orderBy(F.xxhash64("id"), "id").limit(1000).collect()]
    middles = {n: np.mean([v for v in some if len(v) == n], axis=0) for n in {len(v) for v in some}}

    def sides(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        out: list = [None] * len(vectors)
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            rows = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), n)
            normals = np.random.default_rng(5).normal(size=(n, PLANTED * planes))
            side = ((rows - middles.get(n, 0.0)) @ normals > 0).reshape(len(at), PLANTED, planes)
            for i, code in zip(at, (side * (1 << np.arange(planes, dtype=np.int64))).sum(axis=2, dtype=np.int64)):
                out[i] = code
        return pa.array(out, pa.list_(pa.int64()))

    dealt = nodes.select("id", "vector", F.posexplode(F.arrow_udf(sides, "array<bigint>")("vector")).alias("set", "side")).withColumn("size", F.size("vector"))
    key = ["size", "set", "side"]
    cells = dealt.groupBy(*key).agg(F.count("*").alias("_n"))
    cut = dealt.join(cells, key).withColumn("cell", F.pmod(F.xxhash64("id", "set"), F.ceil(F.col("_n") / (2 * CELL))))
    return _compare(cut.withColumns({"reach": F.lit(float("inf")), "fresh": F.lit(True)}), [*key, "cell"])


def build_graph(rows: DataFrame, vector: str = "embedding", key: str = "vec_id") -> Graph:
    """The neighbour graph of all distinct usable vectors, by Euclidean distance.

    Rows with equal vectors are one node.  Vectors that are null, zero or not
    finite, and rows with a null key, take no part.  Vectors of different lengths are never neighbours.  Each round is
    checkpointed in the shared folder.  Rounds go on until hardly any link is new.
    """
    work_root(rows.sparkSession)
    with shuffles_dropped(rows.sparkSession):
        valid = rows.select(F.col(key).alias("member"), F.col(vector).alias("vector")).where(usable(F.col("vector")) & F.col("member").isNotNull())
        nodes = valid.groupBy("vector").agg(F.min("member").alias("id")).select("id", "vector").checkpoint()
        copies = valid.join(nodes, "vector").select("id", "member")
        count = nodes.count()
        links = _closest(_first_links(nodes, count))
        for turn in itertools.count():
            # Of the links that lead to a node, as many as it has itself are drawn: a popular node stays small.
            draw = F.xxhash64("node", "to", F.lit(turn))
            drawn = _smallest(links.withColumn("_draw", draw), ["to"], ["_draw"], DEGREE)
            reach = links.groupBy("node").agg(F.when(F.count("*") >= DEGREE, F.max("gap")).otherwise(float("inf")).alias("reach"))
            near = drawn.select(F.col("to").alias("centre"), "node", "fresh").unionByName(links.select(F.col("node").alias("centre"), F.col("to").alias("node"), "fresh"))
            near = near.groupBy("centre", "node").agg(F.max("fresh").alias("fresh"))
            known = nodes.join(reach, F.col("id") == F.col("node"), "left").select("id", "vector", F.coalesce("reach", F.lit(float("inf"))).alias("reach"))
            offers = _compare(near.join(known, F.col("node") == F.col("id")), ["centre"])
            links = _closest(links.withColumn("fresh", F.lit(False)).unionByName(offers))
            new, total = links.agg(F.count_if("fresh"), F.count("*")).first()
            if new <= SETTLED * total:
                break
    return Graph(nodes, links.select("node", "to"), copies)


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two vectors, in double precision."""
    squares = F.zip_with(a, b, lambda x, y: (x.cast("double") - y) * (x.cast("double") - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def search(graph: Graph, queries: DataFrame, k: int = 10, width: int = 320) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank, member, score.

    ``queries`` has query_id, vector and ``entries``, an array of nodes to start from.  In
    every hop the nearest ``width`` nodes of a query that it has not visited
    yet are visited, and their neighbours looked at.  It ends when the nearest ``width`` have all been visited.  Ties go to the
    smaller key.  Every row with a found node's vector is a result of its own.
    """
    drawn = _smallest(graph.links.withColumn("_draw", F.xxhash64("node", "to")), ["to"], ["_draw"], DEGREE)
    asked = queries.select("query_id", F.col("vector").alias("asked"))

    def measured(seen: DataFrame) -> DataFrame:
        near = seen.join(graph.nodes, seen.node == graph.nodes.id).join(asked, "query_id").where(F.size("asked") == F.size("vector"))
        return near.select("query_id", "node", distance(F.col("asked"), F.col("vector")).alias("score"), F.lit(False).alias("visited"))

    with shuffles_dropped(queries.sparkSession):
        roads = graph.links.unionByName(drawn.select(F.col("to").alias("node"), F.col("node").alias("to"))).distinct().checkpoint()
        pool = measured(queries.select("query_id", F.explode("entries").alias("node")).distinct())
        pool = _smallest(pool, ["query_id"], ["score", "node"], width).checkpoint()
        while True:
            ahead = pool.where("NOT visited").join(roads, "node").select("query_id", F.col("to").alias("node")).distinct()
            ahead = ahead.join(pool, ["query_id", "node"], "left_anti")
            pool = _smallest(pool.withColumn("visited", F.lit(True)).unionByName(measured(ahead)), ["query_id"], ["score", "node"], width).checkpoint()
            if pool.where("NOT visited").isEmpty():
                break
    # Of rows with equal vectors, only the smallest keys can be among the nearest.
    copies = _smallest(graph.copies, ["id"], ["member"], k + 1)
    found = _smallest(pool, ["query_id"], ["score", "node"], k + 1).join(copies, F.col("node") == F.col("id")).where("member <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "member"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "member", "score")


def nearest_rows(graph: Graph, chosen: Column, k: int = 10) -> DataFrame:
    """Nearest other rows of the indexed rows whose key fulfils ``chosen`` (a condition on ``member``); each starts from its own node."""
    own = graph.copies.where(chosen).join(graph.nodes, "id")
    return search(graph, own.select(F.col("member").alias("query_id"), "vector", F.array("id").alias("entries")), k)
