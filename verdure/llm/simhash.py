"""Near-duplicate documents by SimHash fingerprints within a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.graphs import components
from verdure.llm.text import words
from verdure.sources.scratch import materialize

BLOCK = 1024


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """64 majority votes over the hashes of a text's shingles, as a signed long.

    Shingles are ``shingle`` consecutive words after A-Z are lower-cased; a shorter text
    is one shingle, and a text without words has fingerprint 0. A bit is set if more than
    half of the hashes have it.
    """
    joined, starts, ends = words(text, lower=True)
    if not len(starts):
        return 0
    size = min(shingle, len(starts))
    data = joined.tobytes()
    spans = zip(starts[: len(starts) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(data[a:b], 42) for a, b in spans], np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], prints], ["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def covering_masks(distance: int) -> list[int]:
    """Bit masks of which at least one hides all differences of any pair within ``distance``.

    Every bit has a nonzero label of ``distance + 1`` bits, and every nonzero vector of
    that length gives the mask of bits whose label has an odd product with it. The labels
    of up to ``distance`` differing bits can't span the space, so some vector has even
    products with all of them, and its mask leaves those bits out.
    """
    span = (1 << (distance + 1)) - 1
    masks = []
    for vector in range(1, span + 1):
        mask = sum(1 << bit for bit in range(64) if bin((bit % span + 1) & vector).count("1") % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever prints within ``distance`` connect: a tree for each group."""
    left, links = np.unique(prints), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= distance
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(at), int(x)) for x in found]
                queue += list(found)
    return links


def _link_cells(distance: int):
    """Links inside each run of rows with equal ``(mask, bucket, one, other)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            pairs = []
            cuts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
            for cell in np.split(rows[:, 4], cuts):
                if len(cell) > 1:
                    pairs += _spanning_links(cell, distance)
            found = np.array(pairs, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["first", "second"])

        held = np.empty((0, 5), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])])
            if len(rows):
                last = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(axis=1))
                cut = last[-1] + 1 if len(last) else 0
                held = rows[cut:]
                yield links(rows[:cut])
        yield links(held)

    return run


def near_prints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``(first, second)`` that connect the distinct 64-bit ``fingerprint`` values.

    Fingerprints that agree under a covering mask share a bucket, and every pair within
    ``distance`` differing bits shares at least one. Two fingerprints in a bucket are
    compared at once. Larger buckets are cut into blocks, and each pair of blocks is
    searched by itself for links that span its groups, so no task holds a whole bucket
    and no bucket is expanded into all of its pairs.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.lit(m).cast("long").alias("bits")) for i, m in enumerate(covering_masks(distance))])
    keyed = prints.select("fingerprint", F.explode(masks).alias("m")).select("m.mask", F.col("fingerprint").bitwiseAND(F.col("m.bits")).alias("bucket"), "fingerprint")
    sizes = materialize(
        keyed.groupBy("mask", "bucket").agg(F.count("*").alias("n"), F.min("fingerprint").alias("first"), F.max("fingerprint").alias("second")).where("n > 1")
    )
    pairs = sizes.where("n = 2").select("first", "second").where(F.bit_count(F.col("first").bitwiseXOR(F.col("second"))) <= distance)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    crowded = keyed.join(sizes.where("n > 2").select("mask", "bucket", blocks.alias("blocks")), ["mask", "bucket"])
    own = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    cells = (
        crowded.withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("mask", "bucket", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"), "fingerprint")
    )
    key = ["mask", "bucket", "one", "other"]
    linked = cells.repartition(*key).sortWithinPartitions(*key).mapInArrow(_link_cells(distance), "first long, second long")
    return pairs.unionByName(linked).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id, text_key, fingerprint, group, component_id``: ``group`` is the
    group's smallest fingerprint and ``component_id`` its smallest ``doc_id``. Rows that
    share an id are all returned, null ids come back as null and never name a group with
    other ids, null or empty texts share fingerprint 0, and other columns are ignored.
    """
    marked = materialize(fingerprints(docs, shingle))
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = components(near_prints(prints, distance), "first", "second")
    grouped = materialize(
        prints.join(roots, prints["fingerprint"] == roots["node"], "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("group"))
    )
    firsts = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    named = grouped.join(firsts, "group").select("fingerprint", "group", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "group", "component_id")
