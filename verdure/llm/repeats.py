"""Remove word passages that already occurred earlier in the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdure.llm.text import words

# Any difference modulo 13 is the difference of two of these four.
PERIOD = 13
COVER = (0, 1, 3, 9)

_ODD = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


class _Powers:
    """Powers of an odd number modulo 2^64 and of its inverse, as far as texts need them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))


def _anchors(text: bytes, span: int, powers: _Powers) -> tuple[np.ndarray, np.ndarray]:
    """Word positions on the difference cover, and a hash of ``span`` words from each."""
    joined, starts, ends = words(text)
    last = len(starts) - span
    at = np.arange(max(last + 1, 0))
    at = at[np.isin(at % PERIOD, COVER)]
    if not len(at):
        return at, np.empty(0, np.int64)
    powers.reach(len(joined) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[joined] * powers.up[: len(joined)], dtype=np.uint64)])
    first = starts[at]
    # 48 bits are enough: two different anchors with one hash only cost a closer look.
    return at, (((sums[ends[at + span - 1]] - sums[first]) * powers.down[first]) >> np.uint64(16)).view(np.int64)


def _emit_anchors(window: int) -> Callable:
    span = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows = batch.slice(part, 256)
                found = [_anchors(t.as_py(), span, powers) for t in rows["text"]]
                counts = [len(at) for at, _ in found]
                keys = [np.repeat(rows[c].to_numpy(), counts) for c in ("key", "check")]
                at = np.concatenate([a for a, _ in found]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (np.concatenate([h for _, h in found]), *keys, at))], ["hash", "key", "check", "at"])

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``hash``, those whose hash another row has too."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not len(batch):
            continue
        value = batch["hash"].to_numpy()
        same = value[1:] == value[:-1]
        keep = np.append(same, False) | np.insert(same, 0, False)
        # The last row waits for the next batch; if it already has a twin, it stays marked by leaving that twin with it.
        cut = len(batch) - (2 if len(batch) > 1 and same[-1] else 1)
        held = batch.slice(cut)
        yield batch.slice(0, cut).filter(pa.array(keep[:cut])).select(["key", "check", "at"])
    if held is not None and len(held) > 1:
        yield held.select(["key", "check", "at"])


def _emit_windows(window: int) -> Callable:
    """A 96-bit hash of each window that holds a repeated anchor."""
    reach = PERIOD - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows, digests, places, counts = batch.slice(part, 256), [], [], []
                for text, anchors in zip(rows["text"], rows["ats"]):
                    joined, starts, ends = words(text.as_py())
                    at = anchors.values.to_numpy()
                    edge = np.zeros(len(starts) + 1, np.int32)
                    np.add.at(edge, np.maximum(at - reach, 0), 1)
                    np.add.at(edge, at + 1, -1)
                    place = np.flatnonzero(np.cumsum(edge)[: max(len(starts) - window + 1, 0)])
                    data = joined.tobytes()
                    spans = zip(starts[place].tolist(), ends[place + window - 1].tolist())
                    digests += [xxhash.xxh3_128_digest(data[a:b]) for a, b in spans]
                    places.append(place)
                    counts.append(len(place))
                pair = np.frombuffer(b"".join(digests), np.dtype([("hash", "<i8"), ("more", "<i4"), ("rest", "<i4")]))
                which = pa.array(np.repeat(np.arange(len(rows)), counts))
                at = pa.array(np.concatenate(places).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair["hash"].copy()), pa.array(pair["more"].copy()), *(rows[c].take(which) for c in ("doc_id", "key", "check")), at],
                    ["hash", "more", "doc_id", "key", "check", "at"],
                )

    return run


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by window hash, id and position, those after the first place of their hash."""
    first = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[c].to_numpy(zero_copy_only=False) for c in ("hash", "more")]
        ids = batch["doc_id"].fill_null(0).to_numpy()
        known = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        rows = np.column_stack([*columns, known.astype(np.int64), ids, batch["at"].to_numpy()])
        fresh = np.append(first is None or (rows[0, :2] != first[:2]).any(), (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
        heads = np.maximum.accumulate(np.where(fresh, np.arange(len(rows)), -1))
        head = np.where(heads[:, None] >= 0, rows[heads], rows[:1] if first is None else first)
        first = head[-1]
        yield batch.filter(pa.array((head != rows).any(axis=1))).select(["key", "check", "at"])


def _cut(window: int) -> Callable:
    """Texts without the words of their marked windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows, out = batch.slice(part, 256), []
                for text, marked in zip(rows["text"], rows["ats"]):
                    joined, starts, ends = words(text.as_py())
                    edge = np.zeros(len(starts) + 1, np.int32)
                    if marked.is_valid:
                        at = marked.values.to_numpy()
                        edge[: len(starts)] += np.bincount(at, minlength=len(starts)).astype(np.int32)
                        edge -= np.bincount(at + window, minlength=len(starts) + 1).astype(np.int32)
                    gone = np.cumsum(edge)[:-1] > 0
                    if gone.any():
                        data = joined.tobytes()
                        kept = b" ".join(data[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist()))
                    else:
                        kept = joined.tobytes()
                    out.append((len(starts), int(gone.sum()), kept))
                n_words, n_removed, kept = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [rows["key"], rows["check"], rows["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
                    ["key", "check", "first_id", "n_words", "n_removed", "kept"],
                )

    return run


def text_keys(docs: DataFrame) -> DataFrame:
    """``docs`` plus 96 bits that identify each text: ``key`` long and ``check`` int."""
    return docs.withColumns({"key": F.xxhash64("text"), "check": F.hash("text")})


def cut_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Each distinct text of ``docs`` without the words that repeat an earlier passage.

    A window is ``window`` consecutive words of one document. A word goes if a window
    over it has a word sequence that also starts earlier: in a document with a smaller
    ``doc_id``, or earlier in the same one. Windows are judged on the input.

    Equal windows in two places share an aligned anchor, a shorter run of words that
    starts at a cover position in both. Only anchors are hashed for all texts. Where an
    anchor repeats, the whole windows around it are hashed in 96 bits and sorted by
    place, and all but the first place are cut. Rows stream through sorted partitions, so
    a passage that a third of all documents share needs no memory of its own.

    Returns one row per distinct text: ``key, check`` (see :func:`text_keys`),
    ``first_id`` (the smallest id with that text), ``n_words, n_removed, kept`` (the words
    left, joined by single spaces). Null ids count as the smallest, rows that share an id
    count as one document, and null texts have no words.
    """
    texts = _distinct_texts(docs, window)
    return texts.join(_repeats(texts, window), ["key", "check"], "left").mapInArrow(
        _cut(window), "key long, check int, first_id long, n_words long, n_removed long, kept binary"
    )


def _distinct_texts(docs: DataFrame, window: int) -> DataFrame:
    """``key, check, doc_id, text`` for each distinct text, with its smallest id."""
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    ranked = Window.partitionBy("key", "check").orderBy("doc_id")
    texts = text_keys(docs.select(F.col("doc_id").cast("long"), "text")).withColumn("text", F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    return texts.withColumn("rank", F.row_number().over(ranked)).where("rank = 1").select("key", "check", "doc_id", "text")


def _repeats(texts: DataFrame, window: int) -> DataFrame:
    """``key, check, ats``: where the windows of each text start that also start earlier."""
    place = "key long, check int, at int"
    anchors = texts.mapInArrow(_emit_anchors(window), f"hash long, {place}")
    shared = anchors.repartition("hash").sortWithinPartitions("hash").mapInArrow(_repeated, place)
    around = shared.groupBy("key", "check").agg(F.collect_list("at").alias("ats"))
    windows = texts.join(around, ["key", "check"]).mapInArrow(_emit_windows(window), f"hash long, more int, doc_id long, {place}")
    later = windows.repartition("hash", "more").sortWithinPartitions("hash", "more", "doc_id", "at").mapInArrow(_later, place)
    return later.groupBy("key", "check").agg(F.collect_list("at").alias("ats"))


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with the words of repeated passages taken out of ``text``; see :func:`cut_repeats`.

    Texts that lose nothing keep their layout, and later copies of a text with a window
    become empty. Null texts stay null, every row and column is kept, whatever its name,
    and an empty table stays empty. Rows travel to the texts without their own, so each
    text is shuffled once.
    """
    texts = _distinct_texts(docs, window)
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = text_keys(docs.select(F.struct(*others).alias("row"), F.col("doc_id").cast("long").alias("own_id"), "text"))
    rows = rows.withColumn("missing", F.col("text").isNull()).drop("text")
    found = rows.join(texts, ["key", "check"]).join(_repeats(texts, window), ["key", "check"], "left")
    cut = _cut(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 256):
                given = batch.slice(part, 256)
                done = next(cut(iter([given])))
                out = []
                for missing, own, first, n_words, n_removed, kept, text in zip(
                    *(given[c].to_pylist() for c in ("missing", "own_id", "doc_id")), *(done[c].to_pylist() for c in ("n_words", "n_removed", "kept")), given["text"].to_pylist()
                ):
                    copy = own != first and n_words >= window
                    out.append(None if missing else b"" if copy else kept if n_removed else text)
                yield pa.RecordBatch.from_arrays([given["row"], pa.array(out, pa.binary()).cast(pa.string())], ["row", "text"])

    schema = found.select("row", F.lit("").alias("text")).schema
    schema["text"].nullable = True
    texts_cut = found.select("key", "check", "row", "own_id", "missing", "doc_id", "text", "ats").mapInArrow(run, schema)
    return texts_cut.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def without_repeats(docs: DataFrame, window: int = 20, digest: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``; see :func:`cut_repeats`.

    Later copies of a whole text lose every word if they hold a window at all. With
    ``digest``, ``kept`` is the SHA-256 of the words left, so no text is joined.
    """
    cut, nothing = cut_repeats(docs, window), F.lit(b"")
    if digest:
        cut, nothing = cut.withColumn("kept", F.sha2("kept", 256)), F.sha2(nothing, 256)
    rows = text_keys(docs.select(F.col("doc_id").cast("long"), "text")).select("doc_id", "key", "check")
    copy = ~F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("n_words") >= window)
    return rows.join(cut, ["key", "check"]).select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(copy, nothing).otherwise(F.col("kept")).alias("kept"),
    )
