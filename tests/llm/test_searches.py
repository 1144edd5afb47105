"""Exact product search, ranked text search and spelling variants against brute force."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from verdure.llm.lexical import PostingList, best_documents, ranked_search
from verdure.llm.spelling import spelling_forms, word_counts
from verdure.llm.top_products import top_products

VECTORS = "vec_id long, embedding array<float>, score string, pivot string"


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((900, 12)) * rng.choice([0.1, 1, 30], (900, 1))
    base[:300] = base[0]  # one vector fills a third of the table
    rows = [(i, [float(np.float32(x)) for x in v], "x", None) for i, v in enumerate(base)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [1.0, None]), (904, [3.0, -2.0]), (905, [1e30] * 12), (906, []), (None, [1.0] * 12)]
    rows += [(i, v, "x", None) for i, v in odd] + rows[400:410]
    table = spark.createDataFrame(rows, VECTORS)
    got = {}
    for r in top_products(table, table.where("vec_id % 20 = 0"), k=7, pivots=9, rings=3).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: [math.floor(64 * x) for x in v] + [0] * (12 - len(v)) for i, v, *_ in rows if i is not None and i not in (900, 902, 903, 905)}
    assert got.keys() == {i for i in whole if i % 20 == 0}
    for query, found in got.items():
        best = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:7]
        assert sorted(found) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert top_products(table.limit(0), table).count() == top_products(table, table.limit(0)).count() == 0
    assert top_products(table.where("vec_id < 3"), table.where("vec_id < 3")).count() == 6


def _near(a: str, b: str) -> bool:
    cut = lambda w: {(i, w[:i] + w[i + 1 :]) for i in range(len(w))}
    return a != b and (bool(cut(a) & cut(b)) if len(a) == len(b) else any(min(a, b, key=len) == w for _, w in cut(max(a, b, key=len))) and abs(len(a) - len(b)) == 1)


def test_spelling_forms_equal_brute_force(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(500)]
    counts = {w: rng.choice([2, 3, 25, 40, 700]) for w in words}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    got = spelling_forms(table).collect()
    assert len(got) == len(counts)
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[r.word], root, counts[r.word], len(near[r.word]), counts.get(form[r.word]))
    assert spelling_forms(table.limit(0)).count() == 0


def test_words_lose_letters_by_checksum(spark):
    texts = ["Überraschung überraschung naïveté ŒUVRES× unbelievable x 中文unbelievable", None, "", "UNBELIEVABLE unbelievable " * 40, "a" * 50_000]
    texts += [f"internationalization w{'abcdefgh'[i % 8] * 7}" for i in range(90)]
    want = Counter()
    for doc, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            code = zlib.crc32(f"{doc}:{word}".encode())
            word = word if code % 31 else word[: code % len(word)] + word[code % len(word) + 1 :]
            want[word] += len(word) >= 7
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.word: r.n for r in word_counts(docs, every=31).collect()}
    assert got == {w: n for w, n in want.items() if n >= 2} and len(got) > 8


def test_ranked_search_equals_brute_force(spark):
    rng = random.Random(3)
    letters = ["the", "OF", "and", "é", "x1", *[f"w{i}" for i in range(60)]]
    texts = [" - ".join(rng.choices(letters, [30, 20, 10, 5, 5, *[1] * 60], k=rng.choice([1, 5, 40, 300]))) for _ in range(700)]
    texts += ["the " * 900 + "w7", None, "", " ,. ", texts[5], texts[5], "w" * 100_000]
    items = [(i, " ".join(rng.choices(letters, k=9)) + " W3 w3") for i in range(25)] + [(90, None), (91, "unseen"), (92, ""), (None, "the")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    bags = [Counter(words(t)) for t in texts]
    n_docs, total = sum(map(bool, bags)), sum(b.total() for b in bags)
    frequent = Counter(t for b in bags for t in b)
    docs = spark.createDataFrame([(i, t, i, 0) for i, t in enumerate(texts)] + [(None, "the", 0, 0)], "doc_id long, text string, shard long, score int")
    got = {}
    for r in ranked_search(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    assert len(got) == 25
    for item, text in items[:25]:
        scores = []
        for doc, bag in enumerate(bags):
            m = 75 + 25 * bag.total() * n_docs // total
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequent[t] + 1)))
            scores.append((-sum(weight(t) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m)) for t in words(text) if bag[t]), doc))
        best = [x for x in sorted(scores)[:20] if x[0] < 0]
        assert sorted(got[item]) == [(n, doc, -s) for n, (s, doc) in enumerate(best, 1)]
    empty = docs.limit(0)
    assert ranked_search(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_block_maxima_spare_blocks():
    """A rare term fills the first places, so a common one is only read where they lie."""
    read = []

    class Watched(PostingList):
        def scores(self, penalties, wanted=None):
            docs, gained = super().scores(penalties, wanted)
            read.append(len(docs))
            return docs, gained

    def postings(docs: np.ndarray, weight: int) -> Watched:
        block, sizes = np.unique(docs >> 8, return_counts=True)
        heads = np.stack([block, np.cumsum(sizes), np.ones_like(block), np.full_like(block, 10)], axis=1)
        row = {"places": (docs & 255).astype(np.uint8).tobytes(), "times": b"\1" * len(docs), "large": b"", "heads": heads.astype(np.int64).tobytes()}
        return Watched(row, weight, lambda n: n + 90, 8)

    rare, common = postings(np.arange(300, 330), 5000), postings(np.arange(2048), 10)
    found, _ = best_documents([(common, 1), (rare, 2)], np.full(2048, 100), 20)
    assert set(found) == set(range(300, 330)) and read == [30, 256]
