"""Approximate nearest neighbours by inner product: an NN-descent graph and greedy search on it.

Each vector starts with the best partners of a few random cells. Then, round by round, the
neighbours of each vector (and some that name it as theirs) are compared with each other,
since neighbours of neighbours tend to be neighbours, until hardly any neighbour changes. A
search walks from a vector's own node to the best nodes found so far and scores their
neighbours on the original vectors, until it has walked to all of the best.

Defined results: vectors that are null, zero, of another length than most, or hold null or
non-finite numbers take no part; equal vectors tie and the smaller id comes first; rows with
equal ids count once; with few vectors all are returned; an empty table gives an empty
result; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.tables import read_table, stored

#: Graph neighbours of each node, and how many that name it join the comparison.
NEIGHBOURS, REVERSE = 32, 24

#: Random cells at the start: about so many vectors in each, and so many different divisions.
CELL, DIVISIONS = 2048, 20

#: The graph is done when a round changes no more than this share of its neighbours.
CHANGED = 0.001

#: A member of a comparison hears of its best partners there, at most so many.
OFFERS = 12

#: Nodes whose neighbours a query scores in each step of its search.
BEAM = 16

#: Best neighbours of a node that a search walks to, besides those that name it.
WALKED = 16


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the vectors that take part."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0)).dropDuplicates(["id"])


def _best(pairs: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` best partners of each ``key``, ties to the smaller id."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "other")
    return pairs.dropDuplicates([key, "other"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def compare(groups: DataFrame, offers: int) -> DataFrame:
    """(node, other, score): for each member of each group its best partners there.

    ``groups`` has one array of (id, least, vector) per row; partners below a member's
    ``least`` score are not worth an offer.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            members = lists.flatten()
            ids, least = members.field("id").to_numpy(), members.field("least").to_numpy()
            vectors = members.field("vector").flatten().to_numpy(zero_copy_only=False)
            vectors = vectors.reshape(len(ids), -1) if len(ids) else vectors
            ends = np.cumsum(lists.value_lengths().to_numpy())
            out = []
            for start, end in zip(np.concatenate([[0], ends[:-1]]), ends):
                block = vectors[start:end]
                scores = block @ block.T
                np.fill_diagonal(scores, -np.inf)
                if offers < len(scores) - 1:
                    columns = np.argpartition(-scores, offers, axis=1)[:, :offers]
                else:
                    columns = np.broadcast_to(np.arange(len(scores)), scores.shape)
                found = np.take_along_axis(scores, columns, axis=1)
                row, place = np.nonzero(found > least[start:end, None])
                out.append((ids[start:end][row], ids[start:end][columns[row, place]], found[row, place]))
            node, other, score = (np.concatenate(c) for c in zip(*out)) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(node, pa.int64()), pa.array(other, pa.int64()), pa.array(score, pa.float32())], ["node", "other", "score"]
            )

    return groups.select("members").mapInArrow(best, "node long, other long, score float")


def _member(least: Column) -> Column:
    return F.struct("id", least.cast("float").alias("least"), F.col("vector").cast("array<float>").alias("vector"))


def _side(seed: int, plane: int) -> Column:
    """Whether a vector lies on the far side of a random plane through the origin."""
    part = lambda x, i: x * (F.pmod(F.xxhash64(i, F.lit(seed), F.lit(plane)), F.lit(2001)) - 1000)
    return F.aggregate(F.transform("vector", part), F.lit(0.0), lambda total, x: total + x) > 0


def random_cells(vectors: DataFrame, n: int, seed: int) -> DataFrame:
    """Groups of about ``CELL`` vectors that lie on the same sides of some random planes."""
    bits = max(0, (n // CELL).bit_length())
    sides = [_side(seed, plane) for plane in range(bits)]
    cell = F.concat(F.lit(""), *[F.when(side, "1").otherwise("0") for side in sides])
    placed = vectors.withColumn("cell", cell)
    # a cell that holds far more than others is dealt out at random
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL)).alias("parts"))
    placed = placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("parts")))
    return placed.groupBy("cell", "part").agg(F.collect_list(_member(F.lit(float("-inf")))).alias("members"))


def build_graph(vectors: DataFrame) -> DataFrame:
    """(node, other, score, rank): the neighbour graph of (id, vector)."""
    n = vectors.count()
    graph = None
    small = n <= CELL
    for seed in range(1 if small else DIVISIONS):
        pairs = compare(random_cells(vectors, n, seed), NEIGHBOURS if small else OFFERS)
        graph = pairs if graph is None else graph.unionByName(pairs)
    graph = stored(_best(graph, "node", NEIGHBOURS), "neighbour-graph")
    changed, turn = not small, 0
    while changed:
        sampled = Window.partitionBy("group").orderBy(F.xxhash64("id", F.lit(turn)))
        named = graph.select(F.col("other").alias("group"), F.col("node").alias("id"))
        named = named.withColumn("place", F.row_number().over(sampled)).where(F.col("place") <= REVERSE).drop("place")
        members = graph.select(F.col("node").alias("group"), F.col("other").alias("id")).unionByName(named).distinct()
        least = graph.groupBy(F.col("node").alias("id")).agg(F.min("score").alias("worst"), F.count("*").alias("found"))
        known = vectors.join(least, "id", "left").select(
            "id", _member(F.when(F.col("found") >= NEIGHBOURS, F.col("worst")).otherwise(float("-inf"))).alias("member")
        )
        groups = members.join(known, "id").groupBy("group").agg(F.collect_list("member").alias("members"))
        pairs = graph.select("node", "other", "score", F.lit(False).alias("new"))
        pairs = pairs.unionByName(compare(groups, OFFERS).withColumn("new", F.lit(True)))
        pairs = pairs.groupBy("node", "other").agg(F.max("score").alias("score"), F.min("new").alias("new"))
        graph = stored(_best(pairs, "node", NEIGHBOURS), "neighbour-graph")
        changed = graph.where("new").count() > CHANGED * graph.count()
        turn += 1
    return graph


def inner_product(a: str, b: str) -> Column:
    product = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(product, F.lit(0.0), lambda total, x: total + x)


def search(vectors: DataFrame, graph: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """(query, other, score, rank): the ``top`` best nodes for each node in ``queries`` (query)."""
    asked = queries.join(vectors, F.col("query") == F.col("id")).select("query", F.col("vector").alias("_query"))
    asked = stored(asked, "neighbour-queries")

    def scored(pairs: DataFrame) -> DataFrame:
        found = pairs.join(vectors, F.col("other") == F.col("id")).join(asked, "query")
        return found.select("query", "other", inner_product("_query", "vector").alias("score"))

    # links are walked both ways, so nodes that nobody names among the best are found too
    named = graph.select(F.col("other").alias("node"), F.col("node").alias("next"), F.xxhash64("node").alias("place"))
    few = Window.partitionBy("node").orderBy("place")
    named = named.withColumn("rank", F.row_number().over(few)).where(F.col("rank") <= REVERSE).select("node", "next")
    links = graph.where(F.col("rank") <= WALKED).select("node", F.col("other").alias("next")).unionByName(named).distinct()
    links = stored(links, "neighbour-links")
    start = asked.join(graph, F.col("query") == F.col("node")).select("query", "other")
    found = stored(scored(start).withColumn("seen", F.lit(False)), "neighbour-search")
    order = Window.partitionBy("query").orderBy("seen", F.desc("score"), "other")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "other")
    while True:
        # a query goes on while one of its best has not been walked to, as new ones never have
        ranked = found.withColumn("open", ~F.col("seen") & (F.row_number().over(best) <= top))
        ranked = ranked.withColumn("open", F.max("open").over(Window.partitionBy("query")))
        ranked = ranked.withColumn("fresh", F.col("open") & ~F.col("seen") & (F.row_number().over(order) <= BEAM))
        fresh = ranked.where("fresh")
        if fresh.isEmpty():
            break
        ranked = ranked.select("query", "other", "score", (F.col("seen") | F.col("fresh")).alias("seen"))
        more = fresh.join(links, F.col("other") == F.col("node")).select("query", F.col("next").alias("other"))
        more = more.where("query != other").distinct().join(found.select("query", "other"), ["query", "other"], "left_anti")
        found = stored(ranked.unionByName(scored(more).withColumn("seen", F.lit(False))), "neighbour-search")
    return _best(found.select("query", "other", "score"), "query", top)


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` nearest vectors of (id, vector) for each id in ``queries`` (query)."""
    vectors = stored(vectors, "neighbour-vectors")
    return search(vectors, build_graph(vectors), queries, top)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth one."""
    vectors = usable(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    queries = vectors.where(F.col("id") % 20 == 0).select(F.col("id").alias("query"))
    return nearest(vectors, queries).select(F.col("query").alias("query_id"), "rank", F.col("other").alias("vec_id"), "score")
