"""Ranked search for the documents that share the most telling terms with a query."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdure.llm.tables import saved

SHARD_ROWS, SHARD_BYTES = 8192, 1 << 26
# Documents of a shard whose numbers share all but the last eight bits form a block.
BLOCK_BITS = 8
QUERIES = 256
_LONG = 1 << 22
# Terms are runs of digits, ASCII letters and everything outside ASCII; A-Z become a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_LISTS = "shard long, term binary, n_docs long, heads binary, places binary, times binary, large binary, ids binary, lengths binary, n_terms long"
# The term of the row that holds a shard's documents; real terms are never empty.
_DOCUMENTS = b""


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a text."""
    folded, counts, start = (text or b"").translate(_FOLD), Counter(), 0
    while start < len(folded):
        end = folded.find(b" ", start + _LONG)
        end = end if end >= 0 else len(folded)
        counts.update(folded[start:end].split())
        start = end
    return counts


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` as one binary value for each part that ends at ``ends``."""
    offsets = np.concatenate([[0], ends]) * values.itemsize
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(ends), buffers)


def _shard(number: int, ids: np.ndarray, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
    """The posting lists of some documents, and one row with the documents themselves.

    A list has one byte for a document's place in its block and one for the number of
    occurrences; numbers from 255 on stand in ``large``. ``heads`` has, for each block,
    its number, where it ends in the list, the most occurrences and the shortest
    document, from which a bound on its scores follows without reading the list.
    """
    names = pa.schema([(f.split()[0], {"long": pa.int64(), "binary": pa.binary()}[f.split()[1]]) for f in _LISTS.split(", ")])
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    which, times, sizes, lengths = [], [], [], []
    for text in texts:
        counts = term_counts(text)
        which.extend(map(numbers.__getitem__, counts))
        times.extend(counts.values())
        sizes.append(len(counts))
        lengths.append(sum(counts.values()))
    length = np.array(lengths, np.int64)
    whole = {"shard": [number], "term": [_DOCUMENTS], "n_docs": [int((length > 0).sum())], "ids": [ids.tobytes()], "lengths": [length.tobytes()], "n_terms": [int(length.sum())]}
    yield pa.RecordBatch.from_pydict({f.name: pa.array(whole.get(f.name, [None]), f.type) for f in names}, names)
    if not numbers:
        return
    term = np.array(which, np.int64)
    order = np.argsort(term, kind="stable")
    term, count, doc = term[order], np.array(times, np.int64)[order], np.repeat(np.arange(len(texts)), sizes)[order]
    ends = np.cumsum(np.bincount(term))
    block = doc >> BLOCK_BITS
    first = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
    last = np.append(first[1:], len(term))
    heads = np.stack([block[first], last - (ends - np.bincount(term))[term[first]], np.maximum.reduceat(count, first), np.minimum.reduceat(length[doc], first)], axis=1)
    big = count >= 255
    lists = {
        "shard": pa.array(np.full(len(ends), number)),
        "term": pa.array(list(numbers), pa.binary()),
        "n_docs": pa.array(np.bincount(term)),
        "heads": _cut(heads.ravel(), 4 * np.cumsum(np.bincount(term[first]))),
        "places": _cut((doc & 255).astype(np.uint8), ends),
        "times": _cut(np.minimum(count, 255).astype(np.uint8), ends),
        "large": _cut(count[big], np.cumsum(np.bincount(term[big], minlength=len(ends)))),
    }
    yield pa.RecordBatch.from_arrays([lists[f.name] if f.name in lists else pa.nulls(len(ends), f.type) for f in names], schema=names)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(size) // SHARD_BYTES + np.arange(len(batch)) // SHARD_ROWS
        edges = [*np.flatnonzero(np.diff(part, prepend=-1)), len(batch)]
        for start, end in zip(edges, edges[1:]):
            rows = batch.slice(start, end - start)
            yield from _shard(number, rows["doc_id"].to_numpy(), rows["text"].to_pylist())
            number += 1


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
            counts = term_counts(text)
            yield pa.RecordBatch.from_pydict({"item_id": pa.array([item] * len(counts), pa.int64()), "term": pa.array(list(counts), pa.binary()), "times": pa.array(counts.values(), pa.int64())})


class PostingList:
    """A term's documents in one shard, read block by block."""

    def __init__(self, row: dict, weight: int, penalty: Callable[[np.ndarray], np.ndarray], blocks: int) -> None:
        self.places, self.times, self.large = (np.frombuffer(row[c], t) for c, t in (("places", np.uint8), ("times", np.uint8), ("large", np.int64)))
        self.block, ends, most, shortest = np.frombuffer(row["heads"], np.int64).reshape(-1, 4).T
        self.sizes, self.weight = np.diff(ends, prepend=0), weight
        self.bounds = np.zeros(blocks, np.int64)
        self.bounds[self.block] = weight * _impact(most, penalty(shortest))
        self.bound = int(self.bounds.max())

    def scores(self, penalties: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores, of all blocks or of those marked in ``wanted``."""
        times = self.times.astype(np.int64)
        times[self.times == 255] = self.large
        docs = np.repeat(self.block << BLOCK_BITS, self.sizes) + self.places
        if wanted is not None:
            read = np.repeat(wanted[self.block], self.sizes)
            docs, times = docs[read], times[read]
        return docs, self.weight * _impact(times, penalties[docs])


def _impact(times: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 12 * penalty)


def best_documents(lists: list[tuple[PostingList, int]], penalties: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that can be among the ``k`` best, with their scores.

    ``lists`` holds each term's list and its occurrences in the query. Lists are taken by
    falling bound. As long as a document without any of the earlier terms could still
    reach the k-th best score, a list is essential and is read whole. Of the others only
    blocks are read that hold a document whose score so far, plus the maxima of its block
    in all lists left, reaches that score.
    """
    lists = sorted(lists, key=lambda x: -x[0].bound * x[1])
    left = np.cumsum([0] + [x.bound * n for x, n in reversed(lists)])[::-1]
    score, floor, at = np.zeros(len(penalties), np.int64), 1, 0
    while at < len(lists) and left[at] >= floor:
        docs, gained = lists[at][0].scores(penalties)
        score[docs] += lists[at][1] * gained
        if len(score) >= k:
            floor = max(floor, int(np.partition(score, -k)[-k]))
        at += 1
    found, rest = np.flatnonzero(score), lists[at:]
    if rest:
        maxima = np.cumsum([x.bounds * n for x, n in reversed(rest)], axis=0)[::-1]
        for (postings, n), above in zip(rest, maxima):
            found = found[score[found] + above[found >> BLOCK_BITS] >= floor]
            wanted = np.zeros(len(above), bool)
            wanted[found >> BLOCK_BITS] = True
            docs, gained = postings.scores(penalties, wanted)
            score[docs] += n * gained
    found = found[score[found] >= floor]
    return found, score[found]


def _search(k: int, n_docs: int, n_terms: int) -> Callable:
    def penalty(length: np.ndarray) -> np.ndarray:
        return 75 + 25 * length * n_docs // n_terms

    def run(table: pa.Table) -> pa.Table:
        asked, out = defaultdict(list), []
        rows = table.to_pylist()
        whole = next(r for r in rows if r["term"] == _DOCUMENTS)
        ids, penalties = np.frombuffer(whole["ids"], np.int64), penalty(np.frombuffer(whole["lengths"], np.int64))
        for row in rows:
            if row["term"] != _DOCUMENTS:
                postings = PostingList(row, row["weight"], penalty, (len(ids) >> BLOCK_BITS) + 1)
                for item in row["items"]:
                    asked[item["item_id"]].append((postings, item["times"]))
        for item, lists in asked.items():
            docs, score = best_documents(lists, penalties, k)
            best = np.lexsort((ids[docs], -score))[:k]
            out.append((np.full(len(best), item), ids[docs[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(columns, ["item_id", "doc_id", "score"])

    return run


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``. A rare term
    counts for more than a common one, and for more in a short document than in a long one
    (the formula is BM25 in whole numbers). Equal scores go by the smaller ``doc_id``;
    documents without a term of the query aren't returned.

    Each task indexes its own documents as shards, so texts are never shuffled. Only the
    lists of terms that some query asks for are kept; each shard finds its best documents
    (see :func:`best_documents`), and these are ranked together.

    Null and empty texts have no terms. Rows without an id are left out, each other row of
    ``docs`` is a document of its own, and of queries that share an id the smallest text
    counts. Other columns are ignored. Empty tables give an empty result.
    """
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    texts = queries.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").cast("binary").alias("text"))
    asked = saved(texts.mapInArrow(_asked, "item_id long, term binary, times long"))
    marker = F.lit(_DOCUMENTS).alias("term")
    terms = saved(asked.select("term").distinct().unionByName(asked.sparkSession.range(1).select(marker)))
    lists = saved(rows.mapInArrow(_index, _LISTS).join(terms, "term", "left_semi"))

    is_whole = F.col("term") == F.lit(_DOCUMENTS)
    n_docs, n_terms = lists.where(is_whole).agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.sum("n_docs") + 1))).alias("weight")
    weights = lists.where(~is_whole).groupBy("term").agg(weight)
    groups = max(1, math.ceil(texts.count() / QUERIES))
    asked = asked.withColumn("group", F.pmod(F.xxhash64("item_id"), F.lit(groups)))
    wanted = asked.join(weights, "term").groupBy("group", "term").agg(F.first("weight").alias("weight"), F.collect_list(F.struct("item_id", "times")).alias("items"))
    wanted = wanted.unionByName(asked.select("group", marker).distinct(), allowMissingColumns=True)
    found = lists.join(wanted, "term").groupBy("shard", "group").applyInArrow(_search(k, n_docs, max(1, n_terms)), "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
