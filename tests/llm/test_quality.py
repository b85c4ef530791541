"""Quality scores on documents made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tributa.llm import common, quality


def made_up_documents(rows, seed):
    """``(doc_id, text, quality)``: sentences, and poor texts that shout, repeat a word or hold signs."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("aeilnorst"), rng.integers(2, 9))) for _ in range(500)]
    out = []
    for i in range(rows):
        some = rng.choice(words, rng.integers(20, 200))
        text = " ".join(w.capitalize() if k % 9 == 0 else w + "." * (k % 9 == 8) for k, w in enumerate(some))
        if i % 7 == 0:
            text = [text.upper() + "!!!", " ".join([some[0]] * 60), " ".join(f"{w}%%" for w in some)][i // 7 % 3]
        out.append((i, text, int(i % 7 > 0)))
    return out


def test_held_out_documents_are_ranked(spark):
    taught, held_out = made_up_documents(700, 1), made_up_documents(300, 2)
    labelled = spark.createDataFrame([(t, q) for _, t, q in taught], "text string, label int")
    # Columns named like those the operator makes are none of its business.
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t, _ in held_out], "doc_id long, text string, measures string, score string").repartition(3)
    found = {r["doc_id"]: r["score"] for r in quality.score_quality(frame, labelled, ["doc_id"]).collect()}
    good, poor = ([found[i] for i, _, q in held_out if q == wanted] for wanted in (1, 0))
    assert len(found) == 300
    assert np.mean(np.array(good) >= 0.3) > 0.97
    assert np.mean(np.array(poor) < 0.3) > 0.97


def test_odd_rows_are_scored(spark):
    labelled = spark.createDataFrame([(t, q) for _, t, q in made_up_documents(200, 3)], "text string, label int")
    frame = spark.createDataFrame([(1, None), (1, ""), (None, "  \n"), (4, "One good sentence, and another. " * 20_000), (4, None)], "doc_id long, text string")
    rows = quality.score_quality(frame, labelled, ["doc_id"]).collect()
    assert sorted(r["doc_id"] or 0 for r in rows) == [0, 1, 1, 4, 4]
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert quality.score_quality(frame.limit(0), labelled, ["doc_id"]).count() == 0
    for nothing_to_compare in (labelled.limit(0), labelled.filter("label = 1")):
        assert {r["score"] for r in quality.score_quality(frame, nothing_to_compare, ["doc_id"]).collect()} == {0.5}


def test_weights_follow_preferences():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(2000, 3))
    # The third measure says nothing, and the second counts half as much against a document as the first for it.
    good = x @ [2, -1, 0] + rng.logistic(size=2000) > 1
    weights, threshold = quality.learned_ranking(x, good)
    assert weights[0] > 0 > weights[1]
    assert weights[1] / weights[0] == pytest.approx(-0.5, abs=0.15)
    assert abs(weights[2]) < 0.1 * weights[0]
    assert np.mean((x @ weights > threshold) == good) > 0.75


def test_pairs_always_join_both_labels():
    for better, worse in ((3, 50), (50, 3), (7, 7), (1, 1)):
        good = np.arange(better + worse) < better
        a, b = quality.preference_pairs(good)
        assert good[a].all()
        assert not good[b].any()
        assert set(a) | set(b) == set(range(better + worse))


def test_a_bounded_number_of_labels_is_used(spark):
    documents = spark.createDataFrame([(i, str(i)) for i in range(100)], "doc_id long, text string")
    known = spark.createDataFrame([(i, [0, 1, None][i % 3]) for i in range(150)], "doc_id long, label int")
    assert common.labelled_texts(documents, known, 1000).count() == 67
    assert 0 < common.labelled_texts(documents, known, 20).count() <= 20


def test_every_labelled_document_teaches(spark, monkeypatch):
    # Groups of about 100 documents are learned apart; the threshold is still that of all of them.
    monkeypatch.setattr(quality, "TOGETHER", 100)
    labelled = spark.createDataFrame([(t, q) for _, t, q in made_up_documents(700, 5)], "text string, label int")
    measured = quality.with_measures(labelled, ["label"]).cache()
    rows = quality.score_measured(measured, measured, ["label"]).collect()
    assert np.mean([(r["score"] >= 0.3) == r["label"] for r in rows]) > 0.97
    # Seen alone, the first half of these scores would be parted at 1.5.
    low, good = np.arange(8.0), np.array([0, 0, 1, 0, 0, 0, 1, 1])
    assert quality.parting_score(low, low, good, 1 - good) == 5.5
