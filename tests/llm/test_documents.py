"""Document operators against brute force, on invented rows that include odd ones."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import xxhash

from verdure.llm import quality
from verdure.llm.mixing import mix_sources
from verdure.llm.quality import rate_quality
from verdure.llm.repeats import without_repeats
from verdure.llm.sharding import shard_by_bytes
from verdure.llm.simhash import covering_masks, near_duplicates

DOCS = "doc_id long, text string, source string, lang string, size int, shard int"


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def invented(n=120, seed=1):
    """Made-up texts that share passages, with nulls, empty texts, repeated rows and ids."""
    rng = random.Random(seed)
    passages = [[rng.choice("xyzéä") + str(rng.randint(1, 99)) for _ in range(60)] for _ in range(6)]
    texts = []
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randint(0, 30)
            words += rng.choice(passages)[start : start + rng.randint(5, 45)] if rng.random() < 0.5 else [str(rng.random()) for _ in range(rng.randint(0, 30))]
        texts.append(rng.choice([" ", "\n\t", "  "]).join(words))
    rows = list(enumerate(texts)) + [(500, "q " * 100), (501, "q " * 30), (3, texts[3]), (7, texts[9]), (None, texts[5]), (600, None), (601, ""), (602, texts[5])]
    return [(i, t, None if k % 11 == 0 else f"s{k % 4}", "en", 9, 9) for k, (i, t) in enumerate(rows)]


def test_shards_are_contiguous_and_even(spark):
    rows = invented()
    got = shard_by_bytes(spark.createDataFrame(rows, DOCS), 4).collect()
    assert sorted((r.text_crc32, r.size) for r in got) == sorted((zlib.crc32((t or "").encode()), len((t or "").encode()) + 1) for _, t, *_ in rows)
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r)
    largest, whole = max(r.size for r in got), sum(r.size for r in got)
    for rows in by_shard.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert abs(sum(r.size for r in rows) - whole / 4) <= largest
    ids = [[-1 if r.doc_id is None else r.doc_id for r in by_shard[s]] for s in range(4)]
    assert all(max(a) <= min(b) for a, b in zip(ids, ids[1:]))
    assert shard_by_bytes(spark.createDataFrame([], DOCS)).count() == 0


def targets_by_rounds(sizes):
    """Share by weight, stop sources at three times their size, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        whole, excess = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += left * weight[s] / whole
            if target[s] >= 3 * sizes[s]:
                excess += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                open_.discard(s)
        left = excess
    return target


def test_mix_meets_targets(spark):
    rows = invented()
    docs = spark.createDataFrame(rows, DOCS)
    got = mix_sources(docs).collect()
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len(split(text))
    want = targets_by_rounds(sizes)
    taken, largest = defaultdict(int), max(r.size for r in got)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * max(1, r.target)
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= largest / 2 + 1 for s in sizes)
    assert sorted(map(repr, got)) == sorted(map(repr, mix_sources(docs.repartition(5)).collect()))
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def brute_print(text):
    words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rng = random.Random(4)
    rows = invented()
    base = [str(rng.randint(0, 999)) for _ in range(400)]
    for k in range(60):  # made-up near copies: one word differs
        words = list(base)
        words[rng.randrange(400)] = "Changed"
        rows.append((1000 + k, " ".join(words), "s1", "en", 1, 1))
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = [(i, brute_print(t)) for i, t, *_ in rows]
    assert sorted((repr(r.doc_id), r.fingerprint % (1 << 64)) for r in got) == sorted((repr(i), p) for i, p in prints)
    root = {p: p for _, p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in list(root):
        for b in list(root):
            if (a ^ b).bit_count() <= 4:
                root[find(a)] = find(b)
    least = defaultdict(list)
    for i, p in prints:
        if i is not None:
            least[find(p)].append(i)
    assert all(r.component_id == min(least[find(r.fingerprint % (1 << 64))], default=None) for r in got)
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_masks_cover_every_difference():
    masks, rng = covering_masks(4), random.Random(5)
    assert len(masks) == 31
    for _ in range(5000):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(m & bits == 0 for m in masks)


def brute_cut(rows, window=20):
    key = lambda i: (0, 0) if i is None else (1, i)
    texts, first = [(i, split(t)) for i, t, *_ in rows], {}
    for i, words in texts:
        for at in range(len(words) - window + 1):
            span = tuple(words[at : at + window])
            first[span] = min(first.get(span, ((2, 0), 0)), (key(i), at))
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < (key(i), at):
                gone |= set(range(at, at + window))
        yield i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


def test_repeated_passages(spark):
    rows = invented(200, 8)
    got = without_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in got), key=repr) == sorted(brute_cut(rows), key=repr)
    assert without_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_quality_keeps_text_like_the_trusted(spark):
    """Made-up clean and junk texts; half of the clean ones are labelled."""
    rng = random.Random(6)
    clean = lambda: " ".join("".join(rng.choices(["the", "ing", "an", "er"], k=rng.randint(1, 3))) for _ in range(80)) + "."
    junk = lambda: "".join(rng.choices("%$#|&*!QXZ ", k=300))
    rows = [(i, clean() if i < 300 else junk(), None, "en", 1, 1) for i in range(340)] + [(900, None, None, "en", 1, 1), (901, "x y", None, None, 1, 1), (902, "", None, "de", 1, 1)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)] + [(310, 0, 0), (None, 1, 0), (3, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in rate_quality(spark.createDataFrame(rows, DOCS), labels).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].accepted for i in range(150, 300)) >= 145
    assert not any(got[i].accepted for i in range(300, 340))
    assert got[900].accepted and got[901].accepted and got[902].accepted and got[900].perplexity is None


def test_quality_limits_suit_unseen_text(spark):
    """Made-up texts: languages with few trusted texts keep new clean ones and still lose junk."""
    rng = random.Random(7)
    parts = {"en": ["the", "ing", "an", "er", "wh", "ou"], "es": ["que", "ci", "ado", "la", "os", "en"], None: ["the", "la", "ing", "os", "an", "er"]}
    clean = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(80)) + "."
    trusted = [("en", clean("en")) for _ in range(60)] + [("es", clean("es")) for _ in range(20)] + [(None, clean(None)) for _ in range(5)]
    new = [(lang, clean(lang)) for lang in ("es", None) for _ in range(60)]
    junk = [(lang, "".join(rng.choices("%$#|&*!QXZ ", k=300))) for lang in ("es", None) for _ in range(10)]
    rows = [(i, text, None, lang, 1, 1) for i, (lang, text) in enumerate(trusted + new + junk)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(len(trusted))], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.accepted for r in rate_quality(spark.createDataFrame(rows, DOCS), labels).collect()}
    kept = [got[i] for i in range(len(trusted), len(rows))]
    assert sum(kept[:60]) >= 58 and sum(kept[60:120]) >= 58
    assert not any(kept[120:])


def test_quality_reads_real_characters(spark, monkeypatch):
    """Made-up Russian texts; the junk has other letters in the same places, eight further in the alphabet."""
    rng = random.Random(8)
    clean = lambda: " ".join("".join(rng.choices(["про", "на", "ла", "сто", "но"], k=rng.randint(1, 3))) for _ in range(60)) + "."
    junk = lambda: "".join(chr(0x430 + (ord(c) - 0x430 + 8) % 32) if c >= "а" else c for c in clean())
    rows = [(i, clean() if i < 90 else junk(), None, "ru", 1, 1) for i in range(100)] + [(100, "😀 " + clean(), None, "ru", 1, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: (r.perplexity, r.accepted) for r in rate_quality(docs, labels).collect()}
    assert sum(got[i][1] for i in range(60, 90)) >= 28 and not any(got[i][1] for i in range(90, 100))
    # Grams that tasks don't hold are joined, to the same end.
    monkeypatch.setattr(quality, "COMMON", 20)
    joined = {r.doc_id: (r.perplexity, r.accepted) for r in rate_quality(docs, labels).collect()}
    assert all(abs(joined[i][0] / got[i][0] - 1) < 1e-5 and joined[i][1] == got[i][1] for i in got)


def test_quality_shuffles_few_texts(spark, monkeypatch, capsys):
    """Made-up texts. Tables count as too large to broadcast, and each plan is read as Spark prints it."""
    rows = [(i, f"made up text {i % 7} {i}", None, "en", 1, 1) for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], "doc_id long, quality int, toxic int")
    plans, save = [], quality.saved

    def steps(df):
        df.explain("formatted")
        return re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]

    monkeypatch.setattr(quality, "saved", lambda df: (plans.append(steps(df)), save(df))[1])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rated = rate_quality(docs, labels).drop("text")
        moved = lambda plan: [k for k, step in enumerate(plan) if step.startswith("Exchange") and re.search(r"\btext#", step)]
        assert not moved(steps(rated)) and rated.count() == 40
        trusted = [plan for plan in plans if moved(plan)]
        assert len(trusted) == 1
        # Most other texts are gone before the shuffle.
        assert any(step.startswith("BroadcastHashJoin") and "LeftSemi" in step for step in trusted[0][: moved(trusted[0])[0]])
        # No order of the model computes those around it again.
        assert max(sum(step.startswith("Exchange") for step in plan) for plan in plans) <= 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
