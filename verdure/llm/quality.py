"""Tell clean text from junk by its perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over the characters of the
texts as they are, one for each language. It grows with the trusted text and stays
sharded: its counts are built, and texts are rated, by joins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdure.llm.tables import saved

ORDER = 4
FOLDS = 4
#: Languages with fewer trusted texts share a model.
FEW = 250
#: Tasks hold models of up to this many grams whole. Of larger ones they hold the most frequent grams, and all others are joined.
COMMON = 2_000_000
_MERGE = 500_000
_SLOTS = 1 << 25
_BITS = 16  # a character is a UTF-16 unit, so a gram of the full order is a 64-bit number


def _lang() -> Column:
    return F.coalesce("lang", F.lit(""))


def _of_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` whose ``doc_id`` is among ``ids``.

    A broadcast table of bits, whose size is bounded, tells most other texts before the
    exact join, which may have to shuffle what it reads.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_SLOTS))
    word, bit = F.shiftright(slot, 6), (slot % 64).cast("int")
    bits = ids.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    bits = bits.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    # Spark would move the exact join below an inner one, but not below another semi-join.
    likely = texts.join(F.broadcast(bits), (word == F.col("word")) & (F.getbit("bits", bit) == 1), "left_semi")
    return likely.join(ids, "doc_id", "left_semi")


def _fold() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")


def _last(gram: Column, size: int) -> Column:
    """The last ``size`` characters of a gram."""
    return gram if size == ORDER else gram.bitwiseAND(F.lit((1 << _BITS * size) - 1))


def _context(gram: Column) -> Column:
    """A gram without its last character."""
    return F.shiftrightunsigned(gram, _BITS)


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The grams of the full order in a text, which starts after line ends, and their counts."""
    codes = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-16-le", "surrogatepass"), np.uint16)
    last = len(codes) - ORDER + 1
    grams = np.zeros(last, np.uint64)
    for place in range(ORDER):
        grams = grams << np.uint64(_BITS) | codes[place : last + place]
    return np.unique(grams.view(np.int64), return_counts=True)


class _Sums:
    """Counts of grams, merged whenever many have come together."""

    def __init__(self) -> None:
        self.texts, self.waiting = 0, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, grams: np.ndarray, n: np.ndarray) -> None:
        self.texts += 1
        self.parts.append((grams, n))
        self.waiting += len(grams)
        if self.waiting > _MERGE:
            self.merged()

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        grams, which = np.unique(np.concatenate([g for g, _ in self.parts]), return_inverse=True)
        n = np.bincount(which, np.concatenate([n for _, n in self.parts])).astype(np.int64)
        self.parts, self.waiting = [(grams, n)], 0
        return grams, n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each gram occurs in a task's texts, by language and fold.

    A null gram counts the texts themselves.
    """
    totals = defaultdict(_Sums)
    for batch in batches:
        for text, lang, fold in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), batch["fold"].to_pylist()):
            totals[lang, fold].add(*_grams(text))
    for (lang, fold), sums in totals.items():
        found, counts = sums.merged()
        n = pa.array([sums.texts, *counts.tolist()], pa.int64())
        columns = [pa.repeat(lang, len(n)), pa.repeat(pa.scalar(fold, pa.int32()), len(n)), pa.array([None, *found.tolist()], pa.int64()), n]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "fold", "gram", "n"])


def count_grams(trusted: DataFrame) -> DataFrame:
    """``lang, fold, gram, n`` of all trusted ``lang, text``; tasks count their own texts first.

    Null and empty texts are ignored, and a null language is a language of its own.
    """
    texts = trusted.where("text != ''").select(_lang().alias("lang"), _fold().alias("fold"), "text")
    counted = texts.mapInArrow(_count, "lang string, fold int, gram long, n long")
    return counted.groupBy("lang", "fold", "gram").agg(F.sum("n").alias("n"))


def train(counts: DataFrame) -> DataFrame:
    """Model rows from ``model, gram, n``, the grams of the full order: ``model, size, gram, seen, backoff, n``.

    ``seen`` is the probability of a gram's last character after the others, with the
    shorter contexts mixed in. ``backoff`` is the weight that a gram, as a context, leaves
    to its shorter context. A gram has a row for each of these roles in which it occurs, and
    the other role's column is null. The empty gram's ``seen`` is the equal share of each
    character, one of which stands for all new ones.

    Counts stay sharded: each order's are saved, so that the next one's plan stays short, and
    are joined with the probabilities of the order below.
    """
    counts = {ORDER: saved(counts)}
    for order in range(ORDER - 1, 0, -1):
        # A shorter gram counts the different characters seen before it.
        counts[order] = saved(counts[order + 1].groupBy("model", _last(F.col("gram"), order).alias("gram")).agg(F.count("*").alias("n")))
    none, zero = F.lit(None).cast("double"), F.lit(0).cast("long")
    lower = saved(counts[1].groupBy("model").agg((1 / (F.count("*") + 1)).alias("seen")).select("model", zero.alias("gram"), "seen"))
    model = lower.select("model", F.lit(0).alias("size"), "gram", "seen", none.alias("backoff"), zero.alias("n"))
    for order in range(1, ORDER + 1):
        probable = saved(_order(counts[order], lower, order))
        lower = probable.select("model", "gram", "seen")
        weights = probable.where("gram = first").select("model", F.lit(order - 1).alias("size"), F.col("context").alias("gram"), none.alias("seen"), F.col("left").alias("backoff"), zero.alias("n"))
        model = model.unionByName(probable.select("model", F.lit(order).alias("size"), "gram", "seen", none.alias("backoff"), "n")).unionByName(weights)
    return model


def _order(counts: DataFrame, lower: DataFrame, order: int) -> DataFrame:
    """Probabilities of the grams of one order: ``model, gram, n, context, first, seen, left``.

    ``first`` is the smallest gram of the same context.
    """
    often = [F.count_if(F.col("n") == k).cast("double").alias(f"n{k}") for k in (1, 2, 3, 4)]
    rates = counts.groupBy("model").agg(*often)
    base = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    cuts = [F.coalesce(k - (k + 1) * base * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}")), F.lit(0.5)) for k in (1, 2, 3)]
    rates = rates.select("model", *[F.least(F.greatest(c, F.lit(0.1)), F.lit(k * 0.9)).alias(f"cut{k}") for k, c in enumerate(cuts, 1)])
    cut = F.when(F.col("n") == 1, F.col("cut1")).when(F.col("n") == 2, F.col("cut2")).otherwise(F.col("cut3"))
    grams = counts.join(F.broadcast(rates), "model")  # one row per model
    grams = grams.select("model", "gram", "n", _context(F.col("gram")).alias("context"), _last(F.col("gram"), order - 1).alias("shorter"), cut.alias("cut"))
    after = Window.partitionBy("model", "context")  # at most one row for each character
    grams = grams.withColumns({"total": F.sum("n").over(after), "cuts": F.sum("cut").over(after), "first": F.min("gram").over(after)})
    grams = grams.join(lower.select("model", F.col("gram").alias("shorter"), F.col("seen").alias("below")), ["model", "shorter"])
    left = F.col("cuts") / F.col("total")
    return grams.select("model", "gram", "n", "context", "first", ((F.col("n") - F.col("cut")) / F.col("total") + left * F.col("below")).alias("seen"), left.alias("left"))


def _costs(wanted: DataFrame, models: DataFrame) -> DataFrame:
    """Minus the logarithm of the probability of each wanted ``model, gram``, as ``each``."""
    gram, context = F.col("gram"), _context(F.col("gram"))
    part = lambda role, size, of: F.struct(F.lit(role).alias("role"), F.lit(size).alias("size"), _last(of, size).alias("gram"))
    parts = F.array(*[part("seen", k, gram) for k in range(ORDER + 1)], *[part("backoff", k, context) for k in range(ORDER)])
    keys = wanted.distinct().select("model", F.col("gram").alias("whole"), F.explode(parts).alias("p")).select("model", "whole", "p.*")
    value = lambda role, k: F.max(F.when((F.col("role") == role) & (F.col("size") == k), F.col(role)))
    chance = value("seen", 0)
    for k in range(1, ORDER + 1):
        chance = F.coalesce(value("seen", k), F.coalesce(value("backoff", k - 1), F.lit(1.0)) * chance)
    found = keys.join(models, ["model", "size", "gram"]).groupBy("model", "whole").agg((-F.log(chance)).alias("each"))
    return found.withColumnRenamed("whole", "gram")


def _lower_chances(grams: np.ndarray, orders: list[dict[str, tuple[np.ndarray, np.ndarray]]]) -> np.ndarray:
    """Probabilities of grams that a whole model doesn't have, from its shorter ones.

    ``orders`` holds, for each size, the sorted grams with their ``seen`` and those with their ``backoff``.
    """

    def find(size: int, role: str, wanted: np.ndarray) -> np.ndarray:
        wanted, (known, values) = (wanted & np.uint64((1 << _BITS * size) - 1)).view(np.int64), orders[size][role]
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return np.where(known[at] == wanted, values[at], np.nan)

    grams = grams.view(np.uint64)
    chance = find(0, "seen", grams)
    for size in range(1, ORDER + 1):
        weight = find(size - 1, "backoff", grams >> np.uint64(_BITS))
        chance = chance * np.where(np.isnan(weight), 1.0, weight)
        if size < ORDER:
            seen = find(size, "seen", grams)
            chance = np.where(np.isnan(seen), chance, seen)
    return chance


def _by_model(rows: DataFrame, value: Column, names: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The sorted grams of each model, and their values."""
    place = F.array_position(F.array(*map(F.lit, names)), F.col("model")).cast("short")
    table = rows.select(place.alias("place"), "gram", value.alias("value")).toArrow()
    places, grams, values = (table[c].to_numpy() for c in ("place", "gram", "value"))
    del table
    found = {}
    for number, name in enumerate(names, 1):
        own = np.flatnonzero(places == number)
        own = own[np.argsort(grams[own])]
        found[name] = grams[own], values[own]
    return found


def perplexity(texts: DataFrame, models: DataFrame, which: Column, name: str = "perplexity") -> DataFrame:
    """``text_key, model`` and the perplexity per character of each text under every model in ``which``.

    ``text_key`` is the text's xxhash64. The most frequent grams are looked up where the text
    is read, so no text is shuffled; only its other grams are joined with the models, unless
    these are small enough for every task.
    Texts that are null or empty, and models that don't exist, have no row.
    """
    full = models.where(F.col("size") == ORDER)
    sizes = {r["model"]: r["n"] for r in models.groupBy("model").agg(F.count_if(F.col("size") == ORDER).alias("n")).collect()}
    names, whole = sorted(sizes), sum(sizes.values()) <= COMMON
    common = _by_model(full if whole else full.orderBy(F.desc("n"), "model", "gram").limit(COMMON), (-F.log("seen")).cast("float"), names)
    orders = [{role: _by_model(models.where((F.col("size") == size) & F.col(role).isNotNull()), F.col(role), names) for role in ("seen", "backoff")} for size in range(ORDER if whole else 0)]
    shared = texts.sparkSession.sparkContext.broadcast({m: (*common[m], [{role: found[m] for role, found in order.items()} for order in orders]) for m in names})
    del common, orders
    fields = ["text_key", "model", "gram", "n", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, models, rest, counts, sums = [], [], [], [], []
            for key, text, names in zip(*(batch[c] for c in ("text_key", "text", "which"))):
                grams, n = _grams(text.as_py())
                for model in names.as_py():
                    if model not in shared.value:
                        continue
                    known, cost, lower = shared.value[model]
                    at = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
                    held = known[at] == grams if len(known) else np.zeros(len(grams), bool)
                    other, total = grams[~held], float(n[held] @ cost[at[held]].astype(float))
                    if lower:
                        total -= float(n[~held] @ np.log(_lower_chances(other, lower)))
                        held[:], other = True, other[:0]
                    keys += [key.as_py()] * (len(other) + 1)
                    models += [model] * (len(other) + 1)
                    rest += [None, *other.tolist()]
                    counts += [int(n.sum()), *n[~held].tolist()]
                    sums += [total, *[None] * len(other)]
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((keys, models, rest, counts, sums), types)], fields)

    read = texts.where("text != ''").select(F.xxhash64("text").alias("text_key"), "text", which.alias("which"))
    rows = read.mapInArrow(run, "text_key long, model string, gram long, n long, cost double")
    # Equal texts add up to the same mean.
    mean = F.exp(F.sum("cost") / F.sum("n")).alias(name)
    if whole:
        return rows.groupBy("text_key", "model").agg(mean)
    rows = saved(rows)
    rest = rows.where("gram IS NOT NULL").select("text_key", "model", "gram", "n")
    joined = rest.join(_costs(rest.select("model", "gram"), models), ["model", "gram"])
    sums = rows.where("gram IS NULL").select("text_key", "model", "n", "cost")
    sums = sums.unionByName(joined.select("text_key", "model", F.lit(0).cast("long").alias("n"), (F.col("n") * F.col("each")).alias("cost")))
    return sums.groupBy("text_key", "model").agg(mean)


def rate_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.999, name: str = "perplexity", verdict: str = "accepted") -> DataFrame:
    """``docs`` plus ``perplexity`` and ``accepted``.

    Texts labelled ``quality = 1`` and not ``toxic`` in any of their labels are trusted:
    all of them train the model. A document is accepted unless its perplexity is above
    the ``quantile`` that trusted texts of its language have under a model that hasn't
    seen them: a model knows its own texts too well to tell how it will rate new ones.
    For that, the trusted texts are split into folds, and each fold is rated by a model of
    the others. Equal texts are in the same fold.

    Languages with fewer than ``FEW`` trusted texts share one model of all trusted texts.
    Its limit is the highest that any language needs there.

    Texts without a perplexity (null, empty, or in a language without trusted text) are
    accepted, as nothing speaks against them. Every row and column of ``docs`` is kept.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("_good"), F.max("toxic").alias("_toxic")).where("_good = 1 and _toxic = 0").select("doc_id")
    good = saved(good)
    texts = docs.select("doc_id", "lang", "text")
    counts = saved(count_grams(_of_ids(texts, good)))
    sizes = counts.where("gram IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    few = [r["lang"] for r in sizes.where(F.col("n") < FEW).collect()]
    # A model is named by the fold it leaves out, if any, and by its language after a slash, if it has one.
    own, shared = F.concat(F.lit("/"), _lang()), F.lit("")
    mine = F.when(_lang().isin(few), shared).otherwise(own)
    uses = F.array_distinct(F.array(mine, shared)) if few else F.array(mine)
    without = F.filter(F.array(F.lit(None).cast("int"), *map(F.lit, range(FOLDS))), lambda fold: ~fold.eqNullSafe(F.col("fold")))
    parts = counts.where("gram IS NOT NULL").withColumn("use", F.explode(uses)).withColumn("without", F.explode(without))
    parts = parts.groupBy(F.concat(F.coalesce(F.col("without").cast("string"), F.lit("")), "use").alias("model"), "gram").agg(F.sum("n").alias("n"))
    models = saved(train(parts))
    whole = F.col("model").rlike("^(/|$)")

    # Only keys and scores meet the labels and documents here, no texts.
    folds = [F.concat(_fold().cast("string"), use) for use in ([own, shared] if few else [own])]
    scores = saved(perplexity(texts, models, F.array(mine, *folds), name))
    known = texts.where("text != ''").select("doc_id", _lang().alias("_lang"), F.xxhash64("text").alias("text_key"), F.explode(F.array(*folds)).alias("model"))
    known = known.join(good, "doc_id", "left_semi").join(scores, ["text_key", "model"])
    known = known.groupBy(F.expr("substr(model, 2)").alias("_model"), "_lang").agg(F.percentile_approx(name, quantile, F.lit(10000)).alias("_bound"))
    bounds = saved(known.groupBy(F.col("_model").alias("model")).agg(F.max("_bound").alias("_bound")))
    rated = scores.join(F.broadcast(bounds), "model", "left")  # one row per model
    rated = rated.select(F.col("text_key").alias("_key"), F.col("model").alias("_model"), name, (~F.coalesce(F.col(name) > F.col("_bound"), F.lit(False))).alias(verdict))
    # The keys are columns of their own, so texts that the caller drops aren't shuffled.
    found = docs.drop(name, verdict).withColumns({"_key": F.xxhash64("text"), "_model": mine}).join(rated, ["_key", "_model"], "left")
    return found.withColumn(verdict, F.coalesce(verdict, F.lit(True))).drop("_key", "_model")
