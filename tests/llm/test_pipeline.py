"""The corpus pipeline's stages on small invented tables."""

from __future__ import annotations

import os
import random

import corpus_pipeline as cp
import pytest

from verdure.llm.repeats import without_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, n_words string, text_key string, row string, copies int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents with columns named like the stages' own, and labels for most of them."""
    rng = random.Random(6)
    common = [f"{a}{b}" for a in ("ther", "on", "sta", "ble") for b in ("ing", "ed", "ly", "s", "er")]
    text = lambda n: " ".join(rng.choices(common, k=n)).capitalize() + "."
    passage = text(30)
    texts = [text(60) for _ in range(80)] + [text(40) + "\n" + passage + " " + text(10) for _ in range(3)]
    texts += ["zq#%x 9!k2 @@@ qqzz %% xkcd7 ~~ " * 12, None, "", texts[0], "  spaced   out\ttext "]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", len(t or ""), "k", "n", "t", "r", i) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows + rows[5:6], SCHEMA)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(70)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, docs, {r[0]: r for r in rows}


@pytest.mark.parametrize("stage", [s for _, s in cp.STAGES[:-1]])
def test_stages_keep_columns_and_take_empty_tables(spark, corpus, stage):
    folder, docs, rows = corpus
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    for r in kept.collect():
        assert tuple(r)[5:] == rows[r.doc_id][5:] and r.source == rows[r.doc_id][3]
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_junk_and_copies_go(spark, corpus):
    folder, docs, rows = corpus
    kept = {r.doc_id for r in cp.drop_junk(spark, docs, folder).collect()}
    assert 83 not in kept and {84, 85} <= kept and len(kept) > 80
    firsts = [r.doc_id for r in cp.drop_near_copies(spark, docs, folder).collect()]
    assert len(firsts) == len(set(firsts)) and 0 in firsts and 86 not in firsts


def test_repeats_go_and_the_rest_keeps_its_layout(spark, corpus):
    folder, docs, rows = corpus
    want = {r.doc_id: (r.n_removed, r.kept.decode()) for r in without_repeats(docs).collect()}
    got = cp.drop_repeats(spark, docs, folder).collect()
    assert len(got) == docs.count()
    for r in got:
        removed, kept = want[r.doc_id]
        assert r.text == (kept if removed else rows[r.doc_id][1]) and r.n_chars == (None if r.text is None else len(r.text))
    assert want[81][0] >= 30 <= want[82][0] and want[86][1] == ""


def test_whole_pipeline_gives_token_ids(spark, corpus):
    out = cp.run(spark, corpus[0]).collect()
    assert out and all(r.piece_ids and r.text for r in out)
