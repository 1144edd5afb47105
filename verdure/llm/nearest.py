"""Approximate nearest neighbours by multiprobe hashing of random projections."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdure.llm.tables import saved
from verdure.llm.vectors import matrix, usable
from verdure.sources.scratch import materialize

BLOCK = 16_384
FUNCTIONS = 4
_STEPS = np.array(list(product((-1, 0, 1), repeat=FUNCTIONS)))
_below = np.vectorize(lambda x: 0.5 * math.erfc(-x / math.sqrt(2)), otypes=[float])


class Tables:
    """Hash tables over vectors: a bucket is a cell of ``FUNCTIONS`` random projections.

    Components of the projections are normal, so the projections of two vectors at
    distance r differ by r times a normal number. That gives the chance that a neighbour
    at distance ``near`` falls into each cell around a query's own.
    """

    def __init__(self, size: int, tables: int, near: float, success: float, seed: int) -> None:
        random = np.random.default_rng(seed)
        self.near, self.success, self.width = near, success, 1.5 * near
        self.lines = random.standard_normal((tables, size, FUNCTIONS))
        self.shifts = random.uniform(0, self.width, (tables, FUNCTIONS))

    def places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return (vectors @ self.lines[table] + self.shifts[table]) / self.width

    def index(self, vectors: np.ndarray) -> list[dict[tuple[int, ...], np.ndarray]]:
        """The rows of each bucket of each table."""
        found = []
        for table in range(len(self.lines)):
            cells, member = np.unique(np.floor(self.places(vectors, table)).astype(np.int64), axis=0, return_inverse=True)
            order = np.argsort(member.ravel(), kind="stable")
            ends = np.cumsum(np.bincount(member.ravel()))
            found.append(dict(zip(map(tuple, cells.tolist()), np.split(order, ends[:-1]))))
        return found

    def probes(self, queries: np.ndarray, table: int) -> list[list[tuple[int, ...]]]:
        """For each query, the buckets to visit, likeliest first, until they suffice."""
        places = self.places(queries, table)
        cells = np.floor(places).astype(np.int64)
        inside = (places - cells) * self.width
        edges = _below(np.stack([(step * self.width - inside) / self.near for step in (-1, 0, 1, 2)]))
        chance = np.prod([np.diff(edges, axis=0)[_STEPS[:, i] + 1, :, i] for i in range(FUNCTIONS)], axis=0).T
        order = np.argsort(-chance, axis=1, kind="stable")
        enough = (np.cumsum(np.take_along_axis(chance, order, 1), axis=1) < self.success).sum(1) + 1
        return [list(map(tuple, (cell + _STEPS[o[:n]]).tolist())) for cell, o, n in zip(cells, order, enough)]


def _search(k: int, tables: int, near: float, success: float, seed: int, every: bool = False) -> Callable:
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(queries):
            vectors, wanted = matrix(rows["embedding"]), matrix(queries["embedding"])
            ids, asked = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            hashed = Tables(vectors.shape[1], tables, near, success, seed)
            buckets = [] if every else hashed.index(vectors)
            probes = [] if every else [hashed.probes(wanted, t) for t in range(tables)]
            for q, query in enumerate(wanted):
                seen = np.full(len(ids), every)
                for table, visits in zip(buckets, probes):
                    for cell in visits[q]:
                        if cell in table:
                            seen[table[cell]] = True
                seen &= ids != asked[q]
                at = np.flatnonzero(seen)
                distance = np.sqrt(((vectors[at] - query) ** 2).sum(1))
                if len(at) > k:
                    # Keep ties with the k-th distance: the smaller id wins among them.
                    close = distance <= np.partition(distance, k - 1)[k - 1]
                    at, distance = at[close], distance[close]
                best = np.lexsort((ids[at], distance))[:k]
                found.append((np.full(len(best), asked[q]), ids[at[best]], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return run


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 3, near: float = 0.85, success: float = 0.7, seed: int = 11
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding``. Every vector is in all hash tables. A query
    visits the buckets where a neighbour is likeliest to be, until that chance reaches
    ``success`` in each table; what the tables find together is ranked by exact distance.
    ``near`` is the distance to expect, as a share of the root mean square distance
    between unrelated vectors; more tables, a larger ``near`` or ``success`` find more and
    cost more. With the defaults about nine in ten or more are found even among vectors
    without any clusters, where most rows have to be ranked.

    Queries that end with fewer than ``k`` results, such as very long vectors, are compared
    with all rows, block by block.

    Vectors lie in blocks of bounded size, each with its own tables, and queries visit all
    blocks, so no bucket is gathered anywhere. Returns ``query_id, rank, vec_id, score``,
    ties to the smaller id. A query doesn't find its own id. Vectors that are null, zero
    or broken, and rows without an id, take no part; of rows that share an id, the
    smallest vector counts; only vectors of equal length are compared. Other columns are
    ignored, and empty tables give an empty result.
    """
    clean = [t.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()) for t in (vectors, queries)]
    rows, asked = (materialize(t.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))) for t in clean)
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, mean = rows.agg(F.count("*"), F.avg(square)).first()
    blocks, chunks = max(1, math.ceil(n / BLOCK)), max(1, math.ceil(asked.count() / BLOCK))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    size = F.size("embedding").alias("size")
    rows = rows.select(size, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every(chunks).alias("chunk"), "vec_id", "embedding")
    asked = asked.select(size, every(blocks).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"), "vec_id", "embedding")
    key = ["size", "block", "chunk"]
    search = _search(k, tables, near * math.sqrt(2 * (mean or 1.0)), success, seed)
    result = "query_id long, vec_id long, score double"
    found = saved(rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, result))
    enough = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k)
    short = saved(asked.join(enough, "vec_id", "left_anti").select(*asked.columns))
    if not short.isEmpty():
        exact = _search(k, tables, near, success, seed, every=True)
        again = rows.groupBy(*key).cogroup(short.groupBy(*key)).applyInArrow(exact, result)
        found = found.join(short.select(F.col("vec_id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(again)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
