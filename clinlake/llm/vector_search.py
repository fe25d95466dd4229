"""Approximate nearest neighbours with robust-pruned directed graphs.

The vectors are dealt into shards of bounded size and each shard gets a graph. A greedy
search from the shard's centre proposes neighbours for a vector. Pruning keeps a near
one only if no kept neighbour is much nearer to it, so edges point in all directions
and some are long. A query runs a beam search in every shard; the best finds are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.sources.sinks import saved

SHARD, BLOCK, EDGES, BEAM, RELAX = 4_000, 2_000, 24, 64, 1.4


def beam_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, centre: int, beam: int) -> tuple[np.ndarray, ...]:
    """The ``beam`` most similar vectors that a walk over the graph finds for each query,
    best first, and all vectors it went through (-1: none). ``x`` and ``queries`` have
    unit length."""
    ids = np.full((len(queries), beam), -1)
    near = np.full(ids.shape, -np.inf, np.float32)
    ids[:, 0], near[:, 0] = centre, queries @ x[centre]
    done, path = ids < 0, []
    while len(rows := np.flatnonzero(~done.all(1))):
        at = np.argmin(done[rows], axis=1)
        done[rows, at] = True
        path.append(np.full(len(queries), -1))
        path[-1][rows] = ids[rows, at]
        found = graph[ids[rows, at]]
        new = (found >= 0) & ~(found[:, :, None] == ids[rows, None, :]).any(2)
        score = np.where(new, np.einsum("qd,qnd->qn", queries[rows], x[found]), -np.inf)
        near_all, ids_all = np.hstack([near[rows], score]), np.hstack([ids[rows], np.where(new, found, -1)])
        done_all = np.hstack([done[rows], ~new])
        best = np.argsort(-near_all, axis=1, kind="stable")[:, :beam]
        near[rows], ids[rows], done[rows] = (np.take_along_axis(a, best, 1) for a in (near_all, ids_all, done_all))
    return ids, np.array(path).T


def distinct(rows: np.ndarray) -> np.ndarray:
    """Each row's ids once, largest first, then -1."""
    rows = -np.sort(-rows, axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = -1
    return -np.sort(-rows, axis=1)


def robust_prune(x: np.ndarray, nodes: np.ndarray, pool: np.ndarray, edges: int) -> np.ndarray:
    """Up to ``edges`` diverse neighbours of each node from its ``pool`` (-1: none): nearest
    first, each ruling out those that are ``RELAX`` times nearer to it than to the node."""
    pool = distinct(np.where(pool == nodes[:, None], -1, pool))
    far = np.where(pool >= 0, 1 - np.einsum("bd,bpd->bp", x[nodes], x[pool]), np.inf)
    order = np.argsort(far, axis=1)
    pool, far = np.take_along_axis(pool, order, 1), np.take_along_axis(far, order, 1)
    open_, kept, row = pool >= 0, np.full((len(nodes), edges), -1), np.arange(len(nodes))
    for k in range(edges):
        if not open_.any():
            break
        first = np.argmax(open_, axis=1)
        chosen = np.where(open_[row, first], pool[row, first], -1)
        kept[:, k] = chosen
        apart = 1 - np.einsum("bd,bpd->bp", x[chosen], x[pool])
        open_ &= (RELAX * apart > far) | (chosen < 0)[:, None]
        open_[row, first] = False
    return kept


def build_graph(x: np.ndarray, edges: int = EDGES, beam: int = BEAM, batch: int = 200) -> tuple[np.ndarray, int]:
    """The graph of unit vectors ``x`` (a row of neighbours each, -1: none) and its centre."""
    n, rng = len(x), np.random.default_rng(0)
    graph = np.full((n, 2 * edges), -1)
    graph[:, :edges // 2] = distinct(rng.integers(0, n, (n, edges // 2)))
    centre = int(np.argmax(x @ x.mean(0)))
    for nodes in np.array_split(rng.permutation(n), -(-n // batch)):
        _, path = beam_search(x, graph, x[nodes], centre, beam)
        kept = robust_prune(x, nodes, np.hstack([path, graph[nodes]]), edges)
        graph[nodes] = -1
        graph[nodes, :edges] = kept
        # Add the edges back; a node without room for one is pruned.
        to, back = kept[kept >= 0], np.repeat(nodes, (kept >= 0).sum(1))
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        ends, start, count = np.unique(to, return_index=True, return_counts=True)
        wide = np.full((len(ends), count.max(initial=0)), -1)
        wide[np.repeat(np.arange(len(ends)), count), np.arange(len(to)) - np.repeat(start, count)] = back
        pool = distinct(np.hstack([graph[ends], wide]))
        full = (pool >= 0).sum(1) > graph.shape[1]
        graph[ends[~full]] = pool[~full, :graph.shape[1]]
        if full.any():
            graph[ends[full]] = -1
            graph[ends[full], :edges] = robust_prune(x, ends[full], pool[full], edges)
    return graph, centre


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard's vectors and graph as one row."""
    vectors = np.array(rows["embedding"].tolist(), np.float64)
    graph, centre = build_graph(unit(vectors))
    return pd.DataFrame([{
        "dim": rows["dim"].iloc[0], "shard": rows["shard"].iloc[0], "ids": rows["id"].to_numpy(np.int64).tobytes(),
        "vectors": vectors.tobytes(), "graph": graph.astype(np.int32).tobytes(), "centre": centre}])


def search_shards(k: int):
    """From rows of a shard and a block of queries to each query's ``k`` best vectors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                ids = np.frombuffer(r.ids, np.int64)
                vectors = np.frombuffer(r.vectors).reshape(len(ids), -1)
                graph = np.frombuffer(r.graph, np.int32).reshape(len(ids), -1)
                queries = np.array([q["embedding"] for q in r.queries], np.float64)
                found = beam_search(unit(vectors), graph, unit(queries), r.centre, BEAM)[0][:, :k]
                row, at = np.nonzero(found >= 0)
                a, b = queries[row], vectors[found[row, at]]
                score = (a * b).sum(1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
                yield pd.DataFrame({"query_id": np.array([q["vec_id"] for q in r.queries])[row],
                                    "id": ids[found[row, at]], "score": np.clip(score, -1, 1)})
    return run


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    return F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query, itself left out.

    Reads vec_id and embedding. Returns query_id, rank (from 1), vec_id and score (the
    cosine in double precision), nearest first, ties to the smaller vec_id; fewer rows if
    there are fewer candidates. Vectors without a direction (null, zero or with a null or
    non-finite component) take no part; vectors meet only others of their length.

    Equal vectors are one point of the graph that knows its ``k + 1`` smallest ids. A
    shard holds some ``SHARD`` points and is searched by ``BLOCK`` queries at a time."""
    vectors = vectors.where(usable(F.col("embedding"))).select("vec_id", F.size("embedding").alias("dim"), "embedding")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    points = saved(vectors.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
                   .groupBy("dim", "embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
                   .withColumn("id", F.get("members", F.lit(0))))
    shards = max(1, -(-points.count() // SHARD))
    index = saved(points.select("dim", "id", "embedding", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
                  .groupBy("dim", "shard").applyInPandas(
        index_shard, "dim int, shard long, ids binary, vectors binary, graph binary, centre int"))
    queries = vectors.where(is_query)
    blocks = max(1, -(-queries.count() // BLOCK))
    queries = queries.groupBy("dim", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")) \
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    # Spark sizes the queries before they are copied for each shard, so left alone it would
    # gather all copies on the driver to broadcast them.
    found = queries.hint("merge").join(index, ["dim", "shard"]).select("queries", "ids", "vectors", "graph", "centre") \
        .mapInPandas(search_shards(k + 1), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    return found.join(points.select("id", "members"), "id") \
        .select("query_id", F.explode("members").alias("vec_id"), "score").where("vec_id <> query_id") \
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, location: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one, to judge an embedding."""
    return nearest_vectors(spark.read.parquet(f"{location}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
