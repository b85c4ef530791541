"""Quality scores of documents, ranked by comparing pairs of them.

Of a good and a poor document the good one is preferred. Each such pair says that the
good one's score should be higher; how likely the preference is depends, by the logistic
function, on the difference of their scores alone. A score is a weighted sum of measures
of the whole text, so the weights are learned from differences of measures (a
Bradley-Terry model). What all pairs have in common, such as the share of good documents,
drops out of the differences and cannot mislead the ranking. A threshold is set last: the
quantile of the labelled documents' scores at which good and poor ones part best.

The measures know no language: shares of letters, capitals, digits, marks and blanks, how
often a mark or a capital stands where words have none, how long words and lines are, and
how much of the text says again what it said before.

Every labelled document teaches. Many of them are dealt into groups of about ``TOGETHER``;
tasks learn weights from the pairs of each group, and the groups' weights are averaged. The
threshold is set by the scores of all labelled documents. Every document is scored.

Defined cases: NULL, empty and blank texts have no measures but their length of zero and
are scored like any other; rows that repeat an id are scored each; a document with several labels counts as
poor if one says so; rows without a label, or whose document is missing, teach nothing. If
labels are missing or all equal, nothing can be compared and every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.llm.common import staged, table, text_slices, window_hashes, word_bounds, word_hashes

#: Labelled documents that are compared in one task, about.
TOGETHER = 20_000
#: Places in the order of scores between which all labelled documents are counted.
STEPS = 2_000
#: Documents of the other label that each labelled document is compared with.
COMPARED = 8
#: The score of a document right at the threshold.
THRESHOLD_SCORE = 0.3

_SPACE, _LOWER, _UPPER, _DIGIT, _MARK, _OTHER = range(6)
_MARKS = ",.;:!?'\"()-"


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, dtype=np.uint8)
    for kind, letters in ((_SPACE, " \t\n\v\f\r"), (_LOWER, "abcdefghijklmnopqrstuvwxyz"), (_DIGIT, "0123456789"), (_MARK, _MARKS)):
        kinds[[ord(c) for c in letters]] = kind
    kinds[65:91] = _UPPER
    kinds[128:] = _LOWER  # letters outside ASCII
    return kinds


def measures(column: pa.Array) -> Iterator[np.ndarray]:
    """A row of measures for each text, by slices of texts."""
    kinds_of = _byte_kinds()
    for _, data, offsets in text_slices(column):
        rows = len(offsets) - 1
        starts, ends, by_row = word_bounds(data, offsets)
        row_of_byte = np.repeat(np.arange(rows), np.diff(offsets))
        row_of_word = np.repeat(np.arange(rows), np.diff(by_row))
        size, words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(by_row), 1)
        kinds = kinds_of[data]
        shares = np.bincount(row_of_byte * 6 + kinds, minlength=6 * rows).reshape(rows, 6) / size[:, None]

        def per_word(flags: np.ndarray, of: np.ndarray = row_of_word, rows: int = rows, words: np.ndarray = words) -> np.ndarray:
            return np.bincount(of, weights=flags, minlength=rows) / words

        lengths = ends - starts
        hashes = word_hashes(data, starts, ends, fold_case=True)
        pairs = window_hashes(hashes, np.arange(max(0, len(hashes) - 1)), 2)
        pairs = pairs[row_of_word[1:] == row_of_word[:-1]]
        pair_rows = row_of_word[1:][row_of_word[1:] == row_of_word[:-1]]
        first = kinds[starts] if len(starts) else kinds[:0]
        last, before = (kinds[ends - 1], kinds[np.maximum(ends - 2, starts)]) if len(starts) else (kinds[:0], kinds[:0])
        yield np.column_stack([
            shares,
            np.log1p(np.diff(by_row)),
            per_word(lengths) / 10,
            per_word(np.abs(lengths - 5) > 10),
            per_word(lengths == 1),
            per_word(first == _UPPER),
            per_word((first == _UPPER) & (before == _UPPER)),
            per_word(first >= _DIGIT),
            per_word(last == _OTHER),
            per_word((last >= _MARK) & (before >= _MARK)),
            np.bincount(row_of_byte, weights=data == 10, minlength=rows) / words,
            _again(hashes, row_of_word, rows) * np.minimum(1, 50 / words),
            _again(hashes, row_of_word, rows),
            _again(pairs, pair_rows, rows),
        ])


def _again(values: np.ndarray, row_of: np.ndarray, rows: int) -> np.ndarray:
    """The share of each row's values that occurred in it before."""
    order = np.lexsort((values, row_of))
    same = (values[order[1:]] == values[order[:-1]]) & (row_of[order[1:]] == row_of[order[:-1]])
    return np.bincount(row_of[order[1:]], weights=same, minlength=rows) / np.maximum(np.bincount(row_of, minlength=rows), 1)


def with_measures(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of each row and ``measures`` of its whole ``text``."""
    rows = documents.select(*keep, F.col("text").alias("measured"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(list(part), pa.list_(pa.float64())) for part in measures(batch.column(len(keep)))]
            column = pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.float64()))
            yield pa.record_batch([*batch.columns[: len(keep)], column], [*keep, "measures"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(measure, ", ".join([*(f"`{name}` {kinds[name]}" for name in keep), "measures array<double>"]))


def preference_pairs(good: np.ndarray, compared: int = COMPARED) -> tuple[np.ndarray, np.ndarray]:
    """Places of good and poor documents to compare: each meets ``compared`` of the other label, in turn."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    turns = np.arange(compared * max(len(better), len(worse)))
    # Turns that start a new round of the smaller side are shifted, so that pairs differ.
    small = min(len(better), len(worse))
    shifted = turns + turns // max(len(better), len(worse)) + turns // small
    return (better[turns % len(better)], worse[shifted % len(worse)]) if len(better) > len(worse) else (better[shifted % len(better)], worse[turns % len(worse)])


def learned_ranking(x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the measures, and the threshold, from labelled rows of both kinds."""
    spread = x.std(axis=0)
    scale = np.where(spread > 1e-9, 1 / np.maximum(spread, 1e-9), 0)
    better, worse = preference_pairs(good)
    gap = (x[better] - x[worse]) * scale
    w = np.zeros(x.shape[1])
    for _ in range(50):
        # Newton's method on the logistic loss of the differences; the ridge keeps weights finite.
        p = 1 / (1 + np.exp(np.clip(gap @ w, -30, 30)))
        slope = (gap * (p * (1 - p))[:, None]).T @ gap + np.eye(len(w)) * len(gap) / 1000
        move = np.linalg.solve(slope, gap.T @ p - w * len(gap) / 1000)
        w += np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-6:
            break
    w *= scale
    scores = x @ w
    return w, parting_score(scores, scores, good, ~good)


def parting_score(low: np.ndarray, high: np.ndarray, good: np.ndarray, poor: np.ndarray) -> float:
    """The score with the fewest errors, each label weighing the same.

    Given are ranges of scores, and how many good and poor documents lie in each.
    """
    order = np.argsort(low, kind="stable")
    low, high, good, poor = low[order], high[order], good[order], poor[order]
    wrong = np.cumsum(good)[:-1] / good.sum() + (1 - np.cumsum(poor)[:-1] / poor.sum())
    wrong[low[1:] == high[:-1]] = np.inf
    if not len(wrong) or np.isinf(wrong).all():
        return float(high[-1])
    best = int(np.argmin(wrong))
    return float((high[best] + low[best + 1]) / 2)


def _total(weights: np.ndarray) -> Column:
    return sum((F.get("measures", F.lit(i)) * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def _learn(group: pa.Table) -> pa.Table:
    """The weights that the pairs of one group teach, and its size; nothing without both labels."""
    x, good = np.array(group["measures"].to_pylist()), group["label"].to_numpy() == 1
    names = ["weights", "rows"]
    if good.all() or not good.any():
        return pa.table([pa.array([], pa.list_(pa.float64())), pa.array([], pa.int64())], names)
    order = np.lexsort((good, *x.T[::-1]))  # so that the same documents always meet
    weights, _ = learned_ranking(x[order], good[order])
    return pa.table([pa.array([weights], pa.list_(pa.float64())), pa.array([len(x)], pa.int64())], names)


def score_measured(measured: DataFrame, taught: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of ``measured`` and ``score``, taught by all rows of ``taught`` (``label, measures``)."""
    taught = staged(taught.filter("label in (0, 1)").select(F.col("label").cast("int").alias("label"), "measures"), "quality_taught")
    groups = -(-taught.count() // TOGETHER)
    dealt = taught.withColumn("dealt", F.pmod(F.xxhash64("measures"), F.lit(max(1, groups))))
    learned = dealt.groupBy("dealt").applyInArrow(_learn, "weights array<double>, rows long").toPandas()
    if not len(learned):
        return measured.select(*keep, F.lit(0.5).alias("score"))
    # Sorted, so that sums do not depend on which task ends first.
    learned = learned.sort_values("weights", key=lambda column: column.map(tuple))
    weights = np.average(np.array(learned["weights"].tolist()), axis=0, weights=learned["rows"])

    scored = taught.select("label", _total(weights).alias("score"))
    steps = scored.agg(F.percentile_approx("score", [i / STEPS for i in range(STEPS + 1)], 10 * STEPS)).first()[0]
    borders = np.unique(steps)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(np.searchsorted(borders, batch.column(1).to_numpy()))], ["label", "score", "step"])

    counted = scored.mapInArrow(place, "label int, score double, step long").groupBy("step")
    counts = counted.agg(F.min("score").alias("low"), F.max("score").alias("high"), F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("poor")).toPandas()
    threshold = parting_score(*(counts[name].to_numpy() for name in ("low", "high", "good", "poor")))
    total = _total(weights) - threshold + float(np.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE)))
    return measured.select(*keep, (1 / (1 + F.exp(-total))).alias("score"))


def score_quality(documents: DataFrame, labelled: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of ``documents`` and ``score``, taught by ``labelled`` (``text, label`` 0 or 1).

    Scores run from 0 to 1; documents above the learned threshold have more than 0.3.
    """
    return score_measured(with_measures(documents, keep), with_measures(labelled, ["label"]), keep)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents never teaches, so that scores can be judged on it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, taught by labelled ones that are not held out."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    known = labels.filter(~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("label"))
    # Measured once, so that labels meet short rows and no text moves.
    measured = staged(with_measures(documents, ["doc_id"]), "quality_measures")
    scored = score_measured(measured, measured.join(known, "doc_id"), ["doc_id"])
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD_SCORE).cast("int").alias("predicted"))
