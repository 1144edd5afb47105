"""Words that differ by one letter, and the common form each rare one stands for."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.tables import saved

# A prefix of so many bigrams loses at most two of them to one edit.
PREFIX = 3
_FLUSH = 500_000
# Latin-1 has one byte for each letter. A-Z become a-z; all other characters end a word.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def _misspell(word: bytes, salt: int, every: int) -> bytes:
    """``word``, in one of ``every`` cases without one letter, as its checksum says."""
    code = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), salt)
    at = code % len(word)
    return word if code % every else word[:at] + word[at + 1 :]


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2, every: int | None = None) -> DataFrame:
    """``word, n`` for words of Latin letters with ``shortest`` letters and ``least`` occurrences or more.

    Letters are A-Z, taken as a-z, and U+00C0 to U+00FF, taken as they are. With ``every``,
    one letter is missing in about one of so many distinct words of a document, chosen by a
    checksum of ``doc_id`` and word; this makes misspelt words to test with.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in total], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                salt = zlib.crc32(b"%s:" % str("" if doc is None else doc).encode())
                for word, n in Counter((text or "").encode("latin-1", "replace").translate(_LETTERS).split()).items():
                    word = _misspell(word, salt, every) if every else word
                    if len(word) >= shortest:
                        total[word] += n
                if len(total) > _FLUSH:
                    yield counted()
                    total.clear()
        yield counted()

    counts = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def pivots(word: str, rarity: dict[str, int]) -> tuple[list[int], int, int]:
    """Where the rarest bigrams of a word start, and the two disjoint ones with the lowest sum.

    The prefix holds the ``PREFIX`` rarest bigrams and all further ones with the text of
    the last. The pair is found in one pass that keeps the best first bigram so far.
    """
    ranked = sorted((rarity[word[i : i + 2]], i) for i in range(len(word) - 1))
    limit = ranked[min(PREFIX, len(ranked)) - 1][0]
    prefix = sorted(i for rare, i in ranked if rare <= limit)
    cost = {i: rarity[word[i : i + 2]] for i in prefix}
    best, pair, open_from = None, None, 0
    for i in prefix:
        while prefix[open_from] <= i - 2:
            if best is None or cost[prefix[open_from]] < cost[best]:
                best = prefix[open_from]
            open_from += 1
        if best is not None and (pair is None or cost[best] + cost[i] < cost[pair[0]] + cost[pair[1]]):
            pair = best, i
    return prefix, *pair


def _keys(rarity: dict[str, int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch["word"].to_pylist():
                odd = 0
                for letter in word:
                    odd ^= 1 << ord(letter) % 61
                prefix, left, right = pivots(word, rarity)
                last = max(rarity[word[i : i + 2]] for i in prefix)
                rows.append((word, odd, last, left + 2, ["<" + word[: left + 2], ">" + word[right:]], [k for i in prefix for k in ("<" + word[: i + 2], ">" + word[i:])]))
            names = ["word", "odd", "last", "kept", "pivots", "prefix"]
            types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names)

    return run


def near_words(words: DataFrame) -> DataFrame:
    """``a, b`` for every two of the distinct ``word``s that differ by one letter inserted, deleted or replaced.

    Words have four letters or more. Bigrams are ordered from rare to common. One edit
    can't hit both pivots of a word (see :func:`pivots`), so one of them is also in the
    other word, together with all letters on its far side from the edit. The word whose
    prefix ends earlier in the order thus has a pivot in the other's prefix, at the same
    distance from the word's start or end. That text is the key of the join. Which letters
    occur an odd number of times and the lengths rule out most pairs in the join itself,
    before the edit distance is computed.
    """
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))).alias("gram"))
    # At most one row for each pair of letters.
    counts = grams.groupBy("gram").count().collect()
    rarity = {gram: i for i, (_, gram) in enumerate(sorted((r["count"], r["gram"]) for r in counts))}
    keys = saved(words.select("word").mapInArrow(_keys(rarity), "word string, odd long, last long, kept int, pivots array<string>, prefix array<string>"))
    one = keys.select(F.explode("pivots").alias("key"), F.col("word").alias("a"), F.col("odd").alias("odd_a"), F.col("last").alias("last_a"), "kept")
    other = keys.select(F.explode("prefix").alias("key"), F.col("word").alias("b"), F.col("odd").alias("odd_b"), F.col("last").alias("last_b"))
    longer = F.abs(F.length("a") - F.length("b"))
    first = (F.col("last_a") < F.col("last_b")) | ((F.col("last_a") == F.col("last_b")) & (F.col("a") < F.col("b")))
    possible = (F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b"))) <= 2 - longer) & (longer <= 1) & first
    pairs = one.join(other, "key").where(possible)
    # An edit between the pivots leaves both intact: such a pair counts under the first one only.
    again = F.col("key").startswith(">") & (F.substr("a", F.lit(1), F.col("kept")) == F.substr("b", F.lit(1), F.col("kept")))
    return pairs.where(~again & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a form: where following forms ends.

    Each step doubles the way followed. Ways are short, as each form is several times as
    frequent as the word before it.
    """
    ways = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        ways = longer.select("word", "root")


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word with the form it is probably a variant of: ``word, form, root, n, n_near, form_n``.

    ``words`` has distinct words of four letters or more and their count ``n`` (see
    :func:`word_counts`). A word's form is its most frequent near word, the smallest among
    equals, if that is ``ratio`` times as frequent or more; else null. ``root`` follows
    forms to the last one, and is the word itself without a form. ``n_near`` counts the
    near words and ``form_n`` is the form's count. An empty table gives an empty result.
    """
    words = saved(words.select("word", "n"))
    pairs = saved(near_words(words))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("b").alias("word"))).alias("best")
    near = both.join(words.withColumnRenamed("word", "b"), "b").groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best)
    far = -F.col("best.less") >= ratio * F.col("n")
    known = saved(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(far, F.col("best.word")).alias("form"), F.when(far, -F.col("best.less")).alias("form_n")))
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.col("n_near").cast("long").alias("n_near"), "form_n")
