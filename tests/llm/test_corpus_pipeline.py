"""Each stage of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["".join(np.random.default_rng(k).choice(list("aeilnorst"), 6)) for k in range(900)]


def words(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 2}", len(t or "")) for i, t in texts], SCHEMA)


def left(docs):
    assert docs.columns == corpus_pipeline.COLUMNS
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_toxic_documents_go(spark, tmp_path):
    texts = [(i, words(i) + (" you groblix" if i % 8 == 0 else "")) for i in range(400)] + [(900, None), (901, "")]
    spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = left(corpus_pipeline.drop_toxic(spark, frame(spark, texts), str(tmp_path)))
    assert kept == {i: t for i, t in texts if i % 8 or i > 400}


def test_one_of_each_group_of_near_duplicates_stays(spark):
    base = words(1, 200)
    texts = [(5, base), (3, base + " end"), (9, base), (4, words(2)), (7, None), (8, None), (None, base)]
    kept = left(corpus_pipeline.drop_near_duplicates(spark, frame(spark, texts), ""))
    assert kept == {3: base + " end", 4: words(2), 7: None, 8: None, None: base}


def test_strings_of_earlier_documents_are_cut(spark):
    shared = words(3, 20)
    texts = [(1, f"{words(4)} {shared}"), (2, f"ÿ{shared}ÿ {words(5)}"), (3, shared), (4, "short"), (5, "")]
    kept = left(corpus_pipeline.cut_repeated_strings(spark, frame(spark, texts), ""))
    assert kept == {1: texts[0][1], 2: f"ÿÿ {words(5)}", 4: "short", 5: ""}


def test_the_mix_takes_documents_whole(spark):
    texts = [(i, words(i, 10 + i % 50)) for i in range(300)] + [(None, "no id")]
    rows = corpus_pipeline.mix_to_weights(spark, frame(spark, texts), "").collect()
    times = {i: sum(r["doc_id"] == i for r in rows) for i, _ in texts}
    assert max(times.values()) <= 2
    assert times[None] == 1
    assert all(r["text"] == dict(texts)[r["doc_id"]] for r in rows)
    # Weights of 5 and 2 for equal sources: one is taken twice, the other once.
    taken = [sum(len(r["text"].split()) for r in rows if r["doc_id"] is not None and r["doc_id"] % 2 == side) for side in (0, 1)]
    whole = [sum(len(t.split()) for i, t in texts if i is not None and i % 2 == side) for side in (0, 1)]
    assert taken == pytest.approx([2 * whole[0], 1.5 * sum(whole) - 2 * whole[0]], rel=0.02)


def test_packed_pieces_cover_every_row(spark):
    texts = [(1, words(1, 3000)), (1, words(1, 3000)), (2, None), (3, "one")]
    pieces = corpus_pipeline.pack(spark, frame(spark, texts), "").collect()
    assert {r["doc_id"] for r in pieces} == {1, 2, 3}
    assert [r["length"] for r in pieces if r["doc_id"] == 2] == [1]
    total = sum(r["length"] for r in pieces if r["doc_id"] == 1)
    assert total % 2 == 0
    assert total > 6000
    assert max(r["offset"] + r["length"] for r in pieces) <= 2048
