"""The vectors with the largest inner products, found exactly through distances to pivots."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdure.llm.tables import saved
from verdure.llm.vectors import matrix

BLOCK = 16_384
ANNULUS = 512
# Beyond this, sums of products aren't exact in doubles; beyond the second, not in longs.
_EXACT, _MOST = 2.0**53, 2.0**63


def _finite(vector: Column) -> Column:
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(sound, F.lit(False))


def _points(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _whole_numbers(vectors: DataFrame, scale: float, size: int) -> DataFrame:
    """Each id's vector as whole numbers, ``size`` of them, with its squared length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = np.floor(matrix(batch["embedding"]) * scale)
                with np.errstate(over="ignore"):
                    square = (values**2).sum(1)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([v.tobytes() for v in values], pa.binary()), pa.array(square)], ["vec_id", "point", "square"])

    missing = F.array_repeat(F.lit(0.0), size - F.size("embedding"))
    padded = vectors.withColumn("embedding", F.concat(F.col("embedding").cast("array<double>"), missing))
    return padded.mapInArrow(run, "vec_id long, point binary, square double").where(F.col("square") < _MOST)


class Pivots:
    """Reference points, and each vector's distance to them.

    Vectors get one more component that makes them all as long as the longest; queries get
    a zero there. Then the nearest vector is the one with the largest inner product, and
    the triangle inequality turns distances to a pivot into bounds on products.
    """

    def __init__(self, points: np.ndarray, square: np.ndarray, longest: float) -> None:
        self.points, self.longest = points, longest
        self.extra = np.sqrt(longest - square)

    def distances(self, points: np.ndarray, square: np.ndarray, query: bool = False) -> np.ndarray:
        extra = 0.0 if query else np.sqrt(np.maximum(self.longest - square, 0))[:, None] * self.extra
        length = square if query else np.full(len(points), self.longest)
        return np.sqrt(np.maximum(length[:, None] + self.longest - 2 * (points @ self.points.T + extra), 0))

    def bounds(self, square: np.ndarray, away: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """The largest product that a query, ``away`` from a pivot, can have with vectors ``near`` to ``far`` from it."""
        gap = np.maximum(np.maximum(near - away, away - far), 0)
        # Rounding may lift a distance by a tiny share of the lengths.
        return (square[:, None] + self.longest - gap**2) / 2 + 1 + 1e-6 * self.longest


def _search(pivots: Pivots, k: int) -> Callable:
    kind = np.float64 if pivots.longest < _EXACT else np.int64

    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(rows) or not len(asked):
            return pa.table([np.empty(0, np.int64)] * 3, ["query_id", "vec_id", "score"])
        pivot, distance = rows["pivot"].to_numpy(), rows["distance"].to_numpy()
        order = np.lexsort((distance, pivot))
        pivot, distance, ids, points = pivot[order], distance[order], rows["vec_id"].to_numpy()[order], _points(rows["point"])[order]
        own, queries, square = asked["vec_id"].to_numpy(), _points(asked["point"]), asked["square"].to_numpy()
        # Annuli: neighbours in distance from one pivot.
        first = np.flatnonzero(np.diff(pivot, prepend=-1))
        start = np.concatenate([np.arange(a, b, ANNULUS) for a, b in zip(first, [*first[1:], len(pivot)])])
        end = np.append(start[1:], len(pivot))
        reach = pivots.bounds(square, pivots.distances(queries, square, query=True)[:, pivot[start]], distance[start], distance[end - 1])
        turns = np.argsort(-reach, axis=1, kind="stable")
        best = np.full((len(queries), k), -np.inf)
        floor, found = asked["floor"].to_numpy().copy(), []
        for turn in turns.T:
            # A query is done when its next annulus can't reach its k-th best product.
            going = np.flatnonzero(reach[np.arange(len(queries)), turn] >= floor)
            if not len(going):
                break
            for ring in np.unique(turn[going]):
                who, part = going[turn[going] == ring], slice(start[ring], end[ring])
                score = (queries[who].astype(kind) @ points[part].astype(kind).T).astype(np.float64 if kind is np.float64 else np.int64)
                other = own[who][:, None] != ids[part]
                both = np.concatenate([best[who], np.where(other, score, -np.inf)], axis=1)
                best[who] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
                floor[who] = np.maximum(floor[who], best[who].min(1))
                q, v = np.nonzero(other & (score >= floor[who][:, None]))
                found.append((who[q], start[ring] + v, score[q, v].astype(np.int64)))
        who, at, score = (np.concatenate(c) for c in zip(*found)) if found else [np.empty(0, np.int64)] * 3
        order = np.lexsort((ids[at], -score, who))
        who, at, score = who[order], at[order], score[order]
        kept = np.arange(len(who)) - np.searchsorted(who, who) < k
        return pa.table([own[who[kept]], ids[at[kept]], score[kept]], ["query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0, pivots: int = 64, rings: int = 16) -> DataFrame:
    """The ``k`` of ``vectors`` with the largest inner product for each of ``queries``, exactly.

    Both have ``vec_id`` and ``embedding``. Components count as ``floor(scale * x)``, so
    products are whole numbers. Returns ``query_id, rank, vec_id, score``, ties to the
    smaller id. A query doesn't find its own id.

    Vectors are keyed by their nearest pivot and the distance to it. Each pivot's vectors
    fall into ``rings`` by distance; neighbouring rings share a block of bounded size and
    full rings take several. A query first searches the block with its most promising
    ring, which gives a product to beat, then only blocks with a ring that can reach it. In a
    block, sorted annuli are visited by falling bound until none can (see :class:`Pivots`).
    Pivots are a sample of ``pivots`` vectors; they change the work, not the result.

    Vectors that are null or hold null or non-finite components, vectors whose products
    exceed 64 bits, and rows without an id take no part. Of rows that share an id the
    smallest vector counts. Short vectors are filled up with zeros. Other columns are
    ignored, and empty tables give an empty result.
    """
    clean = [t.where(_finite(F.col("embedding")) & F.col("vec_id").isNotNull()) for t in (vectors, queries)]
    sizes = [t.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0] for t in clean]
    rows, asked = (
        saved(_whole_numbers(t.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding")), scale, max(1, *sizes))) for t in clean
    )
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    if not chosen:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    points, longest = np.stack([np.frombuffer(r.point) for r in chosen]), float(rows.agg(F.max("square")).first()[0])
    index = Pivots(points, np.array([r.square for r in chosen]), longest)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = index.distances(_points(batch["point"]), batch["square"].to_numpy())
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["point"], pa.array(away.argmin(1)), pa.array(away.min(1))], ["vec_id", "point", "pivot", "distance"])

    keyed = saved(rows.mapInArrow(key, "vec_id long, point binary, pivot long, distance double"))
    steps = F.array(*[F.lit(i / rings) for i in range(1, rings)])
    edges = keyed.groupBy("pivot").agg(F.percentile_approx("distance", steps).alias("edges"))
    in_ring = keyed.join(F.broadcast(edges), "pivot")  # one row per pivot
    in_ring = in_ring.withColumn("ring", F.size(F.filter("edges", lambda e: e < F.col("distance")))).drop("edges")
    # At most pivots * rings rows.
    found = in_ring.groupBy("pivot", "ring").agg(F.count("*").alias("n"), F.min("distance").alias("near"), F.max("distance").alias("far")).orderBy("pivot", "ring").collect()
    layout, block, room = [], -1, 0
    for r in found:
        parts = math.ceil(r.n / BLOCK)
        if parts > 1 or r.n > room:
            first, block, room = block + 1, block + parts, BLOCK if parts == 1 else 0
        layout.append((r.pivot, r.ring, first, parts))
        room = max(0, room - r.n)
    blocks = block + 1
    places = rows.sparkSession.createDataFrame(layout, "pivot long, ring int, first int, parts int")
    spread = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    placed = in_ring.join(F.broadcast(places), ["pivot", "ring"]).withColumn("block", F.col("first") + spread(F.col("parts"))).drop("first", "parts", "ring")

    of, near, far = (np.array([r[c] for r in found]) for c in ("pivot", "near", "far"))
    begins, parts = np.array([x[2] for x in layout]), np.array([x[3] for x in layout])

    def visits(start: bool) -> Callable:
        """Each query with the most promising block, or with all others that can reach its ``floor``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                square = batch["square"].to_numpy()
                reach = index.bounds(square, index.distances(_points(batch["point"]), square, query=True)[:, of], near, far)
                home = begins[reach.argmax(1)]
                if start:
                    who, where = np.arange(len(batch)), home
                else:
                    wanted = np.zeros((len(batch), blocks), bool)
                    open_ring = reach >= batch["floor"].to_numpy()[:, None]
                    for ring in range(len(of)):
                        wanted[:, begins[ring] : begins[ring] + parts[ring]] |= open_ring[:, ring, None]
                    wanted[np.arange(len(batch)), home] = False
                    who, where = np.nonzero(wanted)
                rows = batch.take(pa.array(who))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(where.astype(np.int32))], [*rows.schema.names, "block"])

        return run

    chunks = max(1, math.ceil(asked.count() / BLOCK))
    by_chunk = placed.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).groupBy("block", "chunk")

    def search(queries: DataFrame, start: bool) -> DataFrame:
        sent = queries.mapInArrow(visits(start), "vec_id long, point binary, square double, floor double, block int").withColumn("chunk", spread(F.lit(chunks)))
        return by_chunk.cogroup(sent.groupBy("block", "chunk")).applyInArrow(_search(index, k), "query_id long, vec_id long, score long")

    first = saved(search(asked.withColumn("floor", F.lit(float("-inf"))), True))
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    rest = search(asked.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf")))), False)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(rest).withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
