"""Approximate nearest neighbours by inner product, over neighbour graphs.

Distinct vectors are dealt out to shards of bounded size.  NN-descent builds each
shard's graph: a Spark join finds the neighbours of every vector's neighbours, the
nearest of them replace its own, and so on for some rounds.  A query walks the graph of
every shard greedily, always on from the best vectors found so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import new_scratch_path, shared_scratch

#: Distinct vectors of a shard (on average), and queries that walk a shard's graph in one task.
SHARD_VECTORS = 4096
QUERY_BLOCK = 4096
#: Neighbours kept for each vector, rounds of NN-descent, and vectors that a walk goes on from.
NEIGHBOURS, ROUNDS, BEAM = 16, 7, 96

_EXPANDED = 8  # vectors of each walk whose neighbours are looked at in one step


def _level(vectors: np.ndarray) -> np.ndarray:
    """Append a component that gives all vectors the same length; inner products with queries stay the same."""
    squares = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    rest = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def _rows(column: pd.Series, dtype: type) -> np.ndarray:
    return np.array(column.to_list(), dtype)


def nearest_candidates(vectors: np.ndarray, candidates: list[np.ndarray], count: int) -> list[np.ndarray]:
    """For each vector its nearest candidates, followed by vectors that have it among theirs."""
    own = []
    for i, near in enumerate(candidates):
        near = near[near != i]
        best = np.argsort(-(vectors[near] @ vectors[i]), kind="stable")[:count]
        own.append(near[best])
    source = np.repeat(np.arange(len(own)), [len(near) for near in own])
    target = np.concatenate([*own, np.zeros(0, np.int64)]).astype(np.int64)
    order = np.argsort(target, kind="stable")
    back = np.split(source[order], np.searchsorted(target[order], np.arange(1, len(own))))
    both = []
    for near, reverse in zip(own, back, strict=True):
        step = max(1, -(-len(reverse) // count))
        both.append(np.concatenate([near, np.setdiff1d(reverse[::step], near)]).astype(np.int64))
    return both


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """Greedy search for many queries at once: the ``beam`` best vectors found, -1 where there are fewer.

    ``links`` holds each vector's neighbours, filled up with the vector itself.
    """
    count, size = len(queries), len(vectors)
    start = np.unique(np.linspace(0, size - 1, min(size, beam)).astype(np.int64))
    found = np.tile(start, (count, 1))
    scores = queries @ vectors[start].T
    done = np.zeros(found.shape, bool)
    seen = np.zeros((count, size), bool)
    seen[:, start] = True
    row = np.arange(count)[:, None]
    while True:
        open_scores = np.where(done, -np.inf, scores)
        picked = np.argsort(-open_scores, axis=1)[:, :_EXPANDED]
        if not np.isfinite(np.take_along_axis(open_scores, picked, 1)).any():
            return np.where(np.isfinite(scores), found, -1)
        np.put_along_axis(done, picked, True, 1)
        near = np.sort(links[np.take_along_axis(found, picked, 1)].reshape(count, -1), axis=1)
        fresh = ~seen[row, near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[row, near] = True
        at = np.nonzero(fresh)
        new = np.full(near.shape, -np.inf, np.float32)
        new[at] = np.einsum("nd,nd->n", queries[at[0]], vectors[near[at]])
        found, scores = np.hstack([found, near]), np.hstack([scores, new])
        done = np.hstack([done, ~fresh])
        best = np.argpartition(-scores, min(beam, scores.shape[1]) - 1, axis=1)[:, :beam]
        found, scores, done = (np.take_along_axis(part, best, 1) for part in (found, scores, done))


def _usable(vector: str) -> Column:
    """Whether a vector exists, is finite throughout and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """One row for each distinct vector: ``node`` (its smallest id), ``vector`` and its ``keep`` smallest ids.

    Equal vectors are first thinned out in 64 parts, so that a very common one is never
    gathered whole.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(64))
    order = Window.partitionBy(F.xxhash64("vector"), "vector", part).orderBy("id")
    few = rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= keep)
    members = F.slice(F.array_sort(F.collect_list("id")), 1, keep)
    return few.groupBy("vector").agg(F.min("id").alias("node"), members.alias("members"))


def build_graph(nodes: DataFrame, *, neighbours: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """Neighbour graphs of all shards: ``shard``, ``place`` and ``near``, the places of its neighbours.

    ``nodes`` has ``shard``, ``place`` (0, 1, ... within the shard), ``size`` (of the shard) and
    ``vector``.  Each round is one join with the neighbours' neighbours.
    """
    shared_scratch(nodes.sparkSession)

    def improve(candidates: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        vectors = vectors.sort_values("place")
        held = [np.zeros(0, np.int64)] * len(vectors)
        for place, near in zip(candidates["place"], candidates["near"], strict=True):
            held[place] = np.asarray(near, np.int64)
        near = nearest_candidates(_level(_rows(vectors["vector"], np.float32)), held, neighbours)
        return pd.DataFrame({"shard": vectors["shard"].to_numpy(), "place": np.arange(len(near)), "near": near})

    at_random = F.transform(
        F.sequence(F.lit(1), F.lit(2 * neighbours)), lambda i: F.pmod(F.xxhash64("place", i), F.col("size")).cast("int")
    )
    candidates = nodes.select("shard", "place", F.array_distinct(at_random).alias("near"))
    points = nodes.select("shard", "place", "vector")
    for left in range(rounds, -1, -1):
        joined = candidates.groupBy("shard").cogroup(points.groupBy("shard"))
        graph = joined.applyInPandas(improve, "shard int, place int, near array<int>").checkpoint()
        if left:
            steps = graph.select("shard", "place", F.explode("near").alias("middle"))
            further = graph.select("shard", F.col("place").alias("middle"), "near")
            both = steps.join(further, ["shard", "middle"]).select("shard", "place", "near").unionByName(graph)
            near = F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")
            candidates = both.groupBy("shard", "place").agg(near)
    return graph


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, *, count: int = 20, key: str = "vec_id", vector: str = "embedding", beam: int = BEAM
) -> DataFrame:
    """The ``count`` nearest found for each row that ``is_query`` marks, among all other rows.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, the inner product in double
    precision; ties go to the smaller id.  Rows whose vector is NULL, all zero or holds a NULL
    or non-finite component take no part.  Only vectors of the same length are compared.
    Ids are integers and should be unique; a query never finds its own id.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where(_usable("vector"))
    folder = new_scratch_path(spark, "vectors")
    distinct_vectors(rows.select("id", "vector"), count + 1).write.parquet(folder)
    classes = spark.read.parquet(folder)

    shards = 1 + (classes.count() - 1) // SHARD_VECTORS
    length = F.size("vector")
    shard = F.hash(length, F.pmod(F.xxhash64("vector"), F.lit(max(shards, 1)))).alias("shard")
    in_shard = Window.partitionBy("shard")
    place = (F.row_number().over(in_shard.orderBy("node")) - 1).alias("place")
    nodes = classes.select("node", "vector", shard).select("*", place, F.count("*").over(in_shard).alias("size"))
    nodes = nodes.checkpoint()
    graph = build_graph(nodes).join(nodes, ["shard", "place"])

    asked = rows.where("asks").select("id", "vector")
    queries = asked.groupBy("vector").agg(F.min("id").alias("query"))
    blocks = 1 + queries.count() // QUERY_BLOCK
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block")
    targets = nodes.select("shard", length.alias("length")).distinct()
    sent = queries.withColumn("length", length).join(targets, "length").select("shard", block, "query", "vector")
    spread = graph.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query": [], "node": [], "score": []})
        held = held.sort_values("place")
        exact, wanted = _rows(held["vector"], np.float64), _rows(asking["vector"], np.float64)
        degree = held["near"].map(len).max()
        links = np.repeat(np.arange(len(held))[:, None], max(degree, 1), axis=1)
        for i, near in enumerate(held["near"]):
            links[i, : len(near)] = near
        level, parts = _level(exact), []
        node = held["node"].to_numpy()
        for at in range(0, len(wanted), 128):
            own = wanted[at : at + 128]
            flat = np.column_stack([own, np.zeros(len(own))]).astype(np.float32)
            found = walk(level, links, flat, beam)
            scores = np.einsum("md,mkd->mk", own, exact[found])
            scores[found < 0] = -np.inf
            best = np.lexsort([node[found], -scores], axis=1)[:, : count + 1]
            query = np.repeat(asking["query"].to_numpy()[at : at + 128], best.shape[1])
            picked, reached = (np.take_along_axis(part, best, 1).ravel() for part in (found, scores))
            held_back = picked >= 0
            parts.append((query[held_back], node[picked[held_back]], reached[held_back]))
        return pd.DataFrame(dict(zip(("query", "node", "score"), map(np.concatenate, zip(*parts, strict=True)), strict=True)))

    hits = sent.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block"))
    hits = hits.applyInPandas(search, "query bigint, node bigint, score double")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    listed = hits.join(classes.select("node", "members"), "node").select("query", "score", F.explode("members").alias("id"))
    listed = listed.withColumn("_rank", F.row_number().over(best_first)).where(F.col("_rank") <= count + 1)
    lists = listed.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("_rank", "id", "score"))).alias("found"))
    answers = asked.join(queries, "vector").select(F.col("id").alias("query_id"), "query").join(lists, "query")
    others = F.slice(F.filter("found", lambda hit: hit["id"] != F.col("query_id")), 1, count)
    ranked = answers.select("query_id", F.posexplode(others).alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias(key), "hit.score")
