"""Collocations against plain counting, on texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from tributa.llm import collocations


def plain_collocations(rows, longest, support, contained, most):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        small = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        best = []
        for p, a in frequent.items():
            holders = [b for q, b in frequent.items() if len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q)))]
            if not any(100 * b >= contained * a for b in holders):
                score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, x, y, totals[lang], -score) for i, (score, a, p, x, y) in enumerate(sorted(best)[:most])]
    return sorted(out)


def test_collocations_equal_plain_counting(spark, monkeypatch):
    rng = np.random.default_rng(8)
    words = np.array(["of", "The", "the", "naïve", "São", "paulo", "é", "x-1", *(f"w{i}" for i in range(60))])
    fixed = ["New York city", "per se", "a b c d", "São  Paulo", "one\ttwo"]
    rows = []
    for i in range(1500):
        parts = [str(rng.choice(fixed)) if rng.random() < 0.1 else str(words[min(int(rng.exponential(12)), len(words) - 1)]) for _ in range(rng.integers(0, 60))]
        rows.append((i, "".join(p + str(rng.choice([" ", " ", " ", " ", "\t", ", ", ".", "\n", "!\r\n"])) for p in parts), [None, "en", "en", "a rather long language name"][i % 4]))
    rows += [(None, None, "en"), (1, "", None), (1, "per se " * 5000, "en"), (2, "word " * 3, "rare")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, phrase string").repartition(13)
    monkeypatch.setattr(collocations, "HELD", 3000)
    for longest, support, contained, most in ((4, 30, 80, 2000), (3, 7, 50, 20)):
        found = [tuple(r) for r in collocations.collocations(frame, longest, support, contained, most).collect()]
        expected = plain_collocations(rows, longest, support, contained, most)
        assert len(expected) > 25
        assert sorted(found) == expected
    assert collocations.collocations(frame.limit(0)).count() == 0
