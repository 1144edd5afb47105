"""Near-duplicate vectors through a refined neighbour graph (NN-descent)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdure.llm.graphs import components
from verdure.llm.vectors import matrix, usable
from verdure.sources.scratch import materialize

RUN = 512
CELL = 1024
AUDITED = 200

_EDGES = "node long, other long, cosine double"


def _edges(node: list, other: list, cosine: list) -> pa.RecordBatch:
    join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else np.empty(0, kind))
    return pa.RecordBatch.from_arrays([join(node, np.int64), join(other, np.int64), join(cosine, np.float64)], ["node", "other", "cosine"])


def _best(ids: np.ndarray, roots: np.ndarray, units: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's ``k`` most similar rows outside its own group."""
    cosine = units @ units.T
    cosine[roots[:, None] == roots] = -2
    k = min(k, len(ids) - 1)
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    best = np.take_along_axis(cosine, near, 1).ravel()
    return np.repeat(ids, k)[best > -2], ids[near].ravel()[best > -2], best[best > -2]


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows sorted by ``keys``, one table for each run of equal keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.column_stack([batch[k].to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(values[a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _in_runs(nodes: DataFrame, k: int, orders: int, seed: int) -> DataFrame:
    """Neighbours outside each vector's group, in runs of rows with like signs of random projections."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, random = matrix(batch["embedding"]), np.random.default_rng(seed)
            for order in range(orders):
                signs = vectors @ random.standard_normal((vectors.shape[1], 31)) > 0
                code = signs @ (1 << np.arange(30, -1, -1))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), order)), pa.array(code), *batch.columns], ["order", "code", "node", "root", "embedding"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["order"]):
            for start in range(0, len(group), RUN):
                rows = group.slice(start, RUN)
                if len(rows) > 1:
                    node, other, cosine = _best(rows["node"].to_numpy(), rows["root"].to_numpy(), _units(matrix(rows["embedding"])), k)
                    yield _edges([node], [other], [cosine])

    coded = nodes.select("node", "root", "embedding").mapInArrow(sign, "order long, code long, node long, root long, embedding array<float>")
    return coded.repartitionByRange("order", "code", "node").sortWithinPartitions("order", "code", "node").mapInArrow(link, _EDGES)


def _keep(edges: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar neighbours of each node in its group, and the ``k`` outside it.

    Members of a large group would otherwise fill their lists with each other.
    """
    one, two = nodes.select("node", F.col("root").alias("one")), nodes.select(F.col("node").alias("other"), F.col("root").alias("two"))
    best = edges.groupBy("node", "other").agg(F.max("cosine").alias("cosine")).join(one, "node").join(two, "other")
    rank = F.row_number().over(Window.partitionBy("node", "apart").orderBy(F.desc("cosine"), "other"))
    best = best.withColumn("apart", F.col("one") != F.col("two")).withColumn("rank", rank)
    return materialize(best.where(F.col("rank") <= k).select("node", "other", "cosine", "apart"))


def _through_neighbours(graph: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """Links between the neighbours of each node, in both directions of the graph.

    A node that very many others point to shows its ``4 * k`` most similar ones, in its
    group and outside it, to each other; this only narrows where the next round looks, not which links count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for group in _groups(batches, ["node"]):
            if len(group) > 1:
                out.append(_best(group["other"].to_numpy(), group["root"].to_numpy(), _units(matrix(group["embedding"])), k // 2))
            if len(out) >= 1000:
                yield _edges(*map(list, zip(*out)))
                out = []
        if out:
            yield _edges(*map(list, zip(*out)))

    both = graph.unionByName(graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "cosine", "apart"))
    both = both.groupBy("node", "other").agg(F.max("cosine").alias("cosine"), F.max("apart").alias("apart"))
    rank = F.row_number().over(Window.partitionBy("node", "apart").orderBy(F.desc("cosine"), "other"))
    both = both.withColumn("rank", rank).where(F.col("rank") <= 4 * k).select("node", "other")
    vectors = nodes.select(F.col("node").alias("other"), "root", "embedding")
    return both.join(vectors, "other").select("node", "other", "root", "embedding").repartition("node").sortWithinPartitions("node").mapInArrow(run, _EDGES)


def _audit(nodes: DataFrame, least: float, turn: int) -> tuple[float, DataFrame]:
    """The share of a sample's true links that lead out of their group, and some of those links."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit(turn))).limit(AUDITED).select("node", "root", "embedding").toArrow()
    ids, roots, units = sample["node"].to_numpy(), sample["root"].to_numpy(), _units(matrix(sample["embedding"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch["node"].to_numpy()
            cosine = units @ _units(matrix(batch["embedding"])).T
            linked = (cosine >= least) & (ids[:, None] != others)
            apart = linked & (roots[:, None] != batch["root"].to_numpy())
            at = np.where(apart, cosine, -2).argmax(1)  # all links count; one for each vector and batch is passed on
            columns = [ids, others[at], cosine[np.arange(len(ids)), at], linked.sum(1), apart.sum(1)]
            yield pa.RecordBatch.from_arrays([pa.array(c[linked.any(1)]) for c in columns], ["node", "other", "cosine", "links", "missed"])

    found = materialize(nodes.select("node", "root", "embedding").mapInArrow(run, f"{_EDGES}, links long, missed long"))
    missed = found.agg(F.try_divide(F.sum("missed"), F.sum("links"))).first()[0] or 0.0
    return missed, found.where("missed > 0").select("node", "other", "cosine")


def _count_links(least: float) -> Callable:
    """Partners of each vector in its cell: all of a group, or two of its blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for group in _groups(batches, ["root", "one", "two"]):
            units, ids, copies = _units(matrix(group["embedding"])), group["node"].to_numpy(), group["copies"].to_numpy()
            block, one, two = group["own"].to_numpy(), group["one"][0].as_py(), group["two"][0].as_py()
            left, right = block == one, block == two
            linked = units[left] @ units[right].T >= least
            linked &= ids[left][:, None] != ids[right]
            out.append((ids[left], linked @ copies[right]))
            if one != two:
                out.append((ids[right], copies[left] @ linked))
            if len(out) >= 1000:
                yield _counts(out)
                out = []
        if out:
            yield _counts(out)

    return run


def _counts(out: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], ["node", "links"])


def near_vectors(vectors: DataFrame, least: float = 0.9, k: int = 8, orders: int = 8, recall: float = 0.99, seed: int = 3) -> DataFrame:
    """Link vectors whose cosine is at least ``least``, and keep one of each linked group.

    Equal vectors are one node. A first graph links each node to its ``k`` nearest in a
    few sorted orders of random signs. Links at or above ``least`` form groups. Each round
    then looks for neighbours outside a node's group, among neighbours of neighbours and in
    new orders, and keeps the best ``k`` inside and outside the group. An audit compares a
    new sample of nodes with all others after each round, and rounds go on until ``recall``
    of the sample's links stay inside their groups. Missed links that the audit finds join
    their groups in the next round, so the rounds come to an end.

    A node with many near copies has more links than its list can hold. All lists are
    therefore enlarged to their whole group at the end: every pair inside a group is
    compared, in blocks of bounded size, and only counted.

    Returns ``vec_id, n_links, component_id, kept`` for every row. Vectors that are null,
    zero or broken, and rows without an id, link with nothing. Repeated rows count as one
    vector; only vectors of equal length are compared; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", (usable(F.col("embedding")) & F.col("vec_id").isNotNull()).alias("usable"))
    rows = rows.withColumns({"key": F.xxhash64("embedding"), "check": F.hash("embedding")})
    distinct = rows.where("usable").groupBy("key", "check", "vec_id").agg(F.first("embedding").alias("embedding"))
    nodes = distinct.groupBy("key", "check").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    nodes = materialize(nodes)
    sizes = [r[0] for r in nodes.groupBy(F.size("embedding")).count().collect()]
    named = [_grouped(nodes.where(F.size("embedding") == size), least, k, orders, recall, seed) for size in sizes]
    linked = rows.where("usable").select("vec_id", "key", "check").join(nodes.select("key", "check", "node", "copies"), ["key", "check"])
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for groups in named[:1]:
        for more in named[1:]:
            groups = groups.unionByName(more)
        links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        linked = linked.join(groups, "node", "left").select("vec_id", links.cast("long").alias("n_links"), F.coalesce("root", "node").alias("component_id"))
        alone = alone.unionByName(linked)
    return alone.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """``nodes`` with the group of each; a node without links is its own group."""
    return materialize(nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))


def _grouped(nodes: DataFrame, least: float, k: int, orders: int, recall: float, seed: int) -> DataFrame:
    """``node, root, links`` of the nodes that have a link, all of one vector length."""
    alone = nodes.withColumn("root", F.col("node"))
    graph = _keep(_in_runs(alone, k, orders, seed), alone, k)
    roots = materialize(components(graph.where(F.col("cosine") >= least), "node", "other"))
    missed, turn, links = 1.0, 0, None
    while missed > 1 - recall:
        turn += 1
        grouped = _with_roots(nodes, roots)
        edges = graph.drop("apart").unionByName(_through_neighbours(graph, grouped, k)).unionByName(_in_runs(grouped, k, orders, seed + turn))
        graph = _keep(edges if links is None else edges.unionByName(links), grouped, k)
        # Groups stay together when the links that joined them leave the lists.
        joined = graph.where(F.col("cosine") >= least).select("node", "other").unionByName(roots.select("node", F.col("root").alias("other")))
        roots = materialize(components(joined, "node", "other"))
        missed, links = _audit(_with_roots(nodes, roots), least, turn)
    blocks = roots.groupBy("root").agg(F.ceil(F.count("*") / CELL).cast("int").alias("blocks"))
    members = roots.join(blocks, "root").join(nodes.select("node", "copies", "embedding"), "node")
    own = F.pmod(F.hash("node"), F.col("blocks"))
    cells = members.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("root", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("two"), "own", "node", "copies", "embedding")
    key = ["root", "one", "two"]
    counted = cells.repartition(*key).sortWithinPartitions(*key).mapInArrow(_count_links(least), "node long, links long")
    return roots.join(counted.groupBy("node").agg(F.sum("links").alias("links")), "node")
