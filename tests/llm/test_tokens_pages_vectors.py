"""Tokens, pages and vectors against public libraries and brute force."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from verdure.llm.html_text import extract_text, shared_lines
from verdure.llm.near_vectors import near_vectors
from verdure.llm.nearest import nearest
from verdure.llm.pieces import PieceTable, decode_pieces, encode_pieces
from verdure.llm.queries import tokenizer_file
from verdure.llm.token_counts import SPLIT, _encoding, apply_edits, count_tokens

TEXTS = [
    None, "", " ", "Hello  world", "  a\n b \t x", "é€𝄞 中文 ﬁ ① ", "a" * 3000, "=" * 99, "<0x0A> <s> <unk>", "internationalization, unbelievable!", "1234567890 " * 200,
]


def test_pieces_equal_the_library_and_come_back(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library, rng = SentencePieceProcessor(model_proto=model), random.Random(1)
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 20000)]
    texts = TEXTS + ["".join(rng.choices(names, k=rng.randint(1, 40))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, piece_ids string")
    got = decode_pieces(encode_pieces(docs, model), model).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.decoded == texts[r.doc_id]
        assert r.piece_ids == (None if r.text is None else library.encode(r.text))


def test_counts_follow_edits(spark):
    ranks, rng = tokenizer_file("byte_bpe_50k.tiktoken"), random.Random(2)
    library, letters, rows, want = _encoding(ranks, SPLIT), " \n\t  ab'sé1.,中ßx", [], {}
    for i in range(300):
        text = "".join(rng.choices(letters, k=rng.choice([0, 5, 700, 3000])))
        edits, at, parts, done = [], 0, [], 0
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(at, len(text))
            drop, put = min(rng.randint(0, 6), len(text) - at), "".join(rng.choices(letters, k=rng.randint(0, 5)))
            edits.append((at, drop, put))
            parts += [text[done:at], put]
            at = done = at + drop
        rows.append((i, text, edits))
        want[i] = "".join(parts) + text[done:]
    rows += [(900, None, [(5, 2, "new")]), (901, None, None)]
    want |= {900: "new", 901: None}
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at:int,drop:int,put:string>>")
    for r in apply_edits(count_tokens(docs, ranks), ranks).collect():
        assert r.text == want[r.doc_id]
        assert r.n_tokens == r.sums[1] == len(library.encode_ordinary(r.text or ""))
        assert sum(r.leaves) == len(r.text or "")


def test_shared_lines_are_a_longest_subsequence():
    rng = random.Random(3)
    for _ in range(500):
        a, b = rng.choices("abcd", k=rng.randint(0, 9)), rng.choices("abce", k=rng.randint(0, 9))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        found = shared_lines(a, b)
        rest = iter(b)
        assert len(found) == best[-1, -1] and all(a[i] in rest for i in sorted(found))


def test_page_text(spark):
    """Made-up pages: one site without a marked article, and pages with one."""
    plain = "<body><div>Our site</div><p>Text {0}</p><p>More &amp; {0}</p><div>Since 1999</div></body>"
    marked = (
        "<title>t</title><nav>Menu</nav><div class='cookie-notice'>Cookies</div><article><h1>Head</h1><p>One\n  <b>two</b>&nbsp;x<p>Three"
        "<div class='ad'>Buy</div><script>var a='<p>';</script></article><section id=comments><p>Nice</p></section><footer>End</footer>"
    )
    pages = [(1, "http://a.org/x/1", plain.format("A")), (2, "http://a.org/x/2", plain.format("B")), (3, "http://b.org/1", marked), (4, "http://b.org/2", marked)]
    pages += [(5, None, None), (6, "not a url", ""), (7, "http://a.org/x/3", None)]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert [got[i].text for i in range(1, 8)] == ["Text A\nMore & A", "Text B\nMore & B", *["Head\nOne two x\nThree"] * 2, "", "", ""]
    assert got[3].n_chars == len(got[3].text)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: noise, groups of near copies, equal ones, and unusable rows."""
    rng = np.random.default_rng(4)
    rows = list(rng.standard_normal((900, 16)))
    for size in (2, 3, 40):
        centre = rng.standard_normal(16)
        rows += [centre + rng.standard_normal(16) * 0.05 for _ in range(size)]
    rows += [rows[0]] * 5
    good = np.array(rows, np.float32)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    return good, [(i, [float(x) for x in v]) for i, v in enumerate(good)] + [(5000 + i, v) for i, v in enumerate(odd)]


def test_vector_groups(spark, vectors):
    good, rows = vectors
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = good.astype(float) / np.linalg.norm(good.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert len(got) == len(rows)
    assert [got[i].n_links for i in range(len(good))] == (linked.sum(1) - 1).tolist()
    for i in range(len(good)):
        group, size = linked[i], 0
        while group.sum() != size:
            size, group = group.sum(), linked[group].any(0)
        assert got[i].component_id == np.flatnonzero(group)[0] and got[i].kept == (got[i].component_id == i)
    assert all(got[5000 + i].n_links == 0 and got[5000 + i].kept for i in range(5))


def test_large_groups_that_are_linked_are_one(spark):
    """Made-up vectors: pairs of groups of 40 near copies, with a cosine of about 0.92 across."""
    rng, rows = np.random.default_rng(5), []
    for _ in range(4):
        one, side = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        for centre in (one, 0.92 * one + np.sqrt(1 - 0.92**2) * side):
            rows += [centre + rng.standard_normal(64) * 0.002 for _ in range(40)]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    for r in near_vectors(table).collect():
        assert (r.component_id, r.n_links) == (r.vec_id // 80 * 80, 79)


def test_nearest_recall_and_scores(spark, vectors):
    good, rows = vectors
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(table, table.where("vec_id % 20 = 0")).collect()
    exact, hits, asked = good.astype(float), 0, range(0, len(good), 20)
    for q in asked:
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11)) and all(r.score == pytest.approx(distance[r.vec_id], rel=1e-12) for r in mine)
        distance[q] = np.inf
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(len(good)), distance))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(asked)
    assert {r.query_id for r in got} == set(asked)


def test_long_texts_without_spaces_are_encoded_in_little_memory(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    rng = random.Random(8)
    text = "".join(rng.choices("中文字符测试没有空格的长句子thequickbrown", k=100_000))
    table, library = PieceTable(model), SentencePieceProcessor(model_proto=model)
    tracemalloc.start()
    ids = table.encode([text])[0]
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()
    assert ids[:2000].tolist() == library.encode(text[:10_000])[:2000]
    long = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert decode_pieces(encode_pieces(long, model), model).first().decoded == text
    empty = long.limit(0)
    assert decode_pieces(encode_pieces(empty, model), model).count() == 0


def test_the_article_is_found_whatever_surrounds_it(spark):
    """Made-up pages whose article lies in, or is, something that looks like furniture."""
    article = "<h1>Head</h1><p>One</p><p>Two</p>"
    pages = [
        f"<nav>Menu</nav><div class='content-sidebar-wrap'><article>{article}</article><div class=sidebar>Links</div></div>",
        f"<nav>Menu</nav><article class='post tag-social'>{article}</article>",
        f"<form><nav>Menu</nav><input name=q><article>{article}</article></form>",
        "<article><p class=share>Share this<h1>Head</h1><p>One<p>Two</article>",
        f"<article>{article}</article><div class=comments><article>Nice</article></div><div class=widget><article>Other story</article></div>",
        f"<div><h1>Head</h1><ul><li class=ad>Buy<li>One</ul><p>Two</p></div><section class=comments><article>Nice</article></section>",
    ]
    rows = [(i, f"http://h{i}.org/", p, "x") for i, p in enumerate(pages)] + [(6, "http://h6.org", "<article>" + "<p>a b</p>" * 50_000 + "</article>", "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(table).collect()}
    assert [got[i] for i in range(6)] == ["Head\nOne\nTwo"] * 6 and got[6].count("\n") == 49_999
    assert extract_text(table.limit(0)).count() == 0


def test_equal_pages_get_equal_texts(spark):
    page = "<body><div>Our site</div><p>Text {0}</p><div>Since 1999</div></body>"
    rows = [(i, f"http://a.org/{i}", page.format("A" if i < 5 else "B")) for i in range(7)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert {r.page_id: r.text for r in got} == {i: "Text A" if i < 5 else "Text B" for i in range(7)}


def test_long_vectors_find_all_their_neighbours(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((800, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:10] *= 10
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score int")
    got = {}
    for r in nearest(table, table.where("vec_id < 20")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert all(len(got[i]) == 10 for i in range(20))
    for i in range(10):
        away = np.linalg.norm(vectors - vectors[i], axis=1)
        away[i] = np.inf
        assert [v for _, v in sorted(got[i])] == np.argsort(away)[:10].tolist()
    assert nearest(table.limit(0), table).count() == 0


def test_long_white_space_is_counted(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    library = _encoding(ranks, SPLIT)
    texts = ["a" + " " * 6000 + "b", "\n \t" * 3000, " " * 7000 + "\n" + "x", "x" + "\n" * 5001 + "'s"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, " " * 1_000_000])], "doc_id long, text string, sums string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, ranks).collect()}
    assert [got[i] for i in range(4)] == [len(library.encode_ordinary(t)) for t in texts] and got[4] == 1_000_000
    assert count_tokens(docs.limit(0), ranks).count() == 0
