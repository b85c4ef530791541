"""Runs of repeated words against a search over every period and place, on texts made up for the tests."""

from __future__ import annotations

import re
from fractions import Fraction
from hashlib import sha256

import numpy as np

from tributa.llm import periodic_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts():
    rng = np.random.default_rng(11)
    texts = []
    for n in [*rng.integers(0, 300, 150), 900, 2500]:
        # Few different words give many runs by chance; longer ones are put in.
        words = rng.choice(["a", "b", "c", "dd", "é"][: rng.integers(1, 6)], n).tolist() if n % 2 else [f"w{x}" for x in rng.integers(0, 1000, n)]
        for _ in range(rng.integers(0, 3)):
            p = int(rng.integers(1, max(2, n // 5)))
            at = int(rng.integers(0, max(1, n)))
            words[at:at] = (words[at : at + p] * 9)[: int(p * rng.uniform(3, 8))]
        texts.append("\t".join(words) if n % 3 else "  ".join(words) + "\n")
    return [*texts, texts[-1], None, "", " \n", "one", "x " * 5, "x " * 6, "long " * 30_000, "a b c d e f g h i j " * 3 + "a b c d e f g h i j"]


def test_runs_equal_a_search_over_all_periods(spark):
    texts = made_up_texts()
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs.find_runs(frame)
    summary = {r["doc_id"]: r for r in periodic_runs.summarize_runs(found).collect()}
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(texts)
    long_periods = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        long_periods += sum(q > 16 for _, _, q in expected)
        gone = {j for s, n, q in expected for j in range(s + q, s + n)}
        left = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert [tuple(r) for r in rows[i]["runs"]] == expected
        assert (rows[i]["n_words"], rows[i]["collapsed"]) == (len(words), left)
        most = min(expected, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        digests = sha256("".join(f"{s},{n},{q}\n" for s, n, q in expected).encode()).hexdigest(), sha256(left.encode()).hexdigest()
        assert tuple(summary[i]) == (i, len(expected), *(most or [None] * 3), most and 1000 * most[1] // most[2], *digests)
    assert long_periods > 20


def test_equal_rows_side_by_side_make_no_run(spark):
    frame = spark.createDataFrame([(None, "same words here")] * 40, "doc_id long, text string").coalesce(1)
    assert {(len(r["runs"]), r["collapsed"]) for r in periodic_runs.find_runs(frame).collect()} == {(0, "same words here")}
    assert periodic_runs.summarize_runs(periodic_runs.find_runs(frame.limit(0))).count() == 0
