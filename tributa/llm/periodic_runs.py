"""Stretches of text that repeat themselves: a menu printed ten times, one word a thousand times.

A run is a stretch of words in which every word equals the one ``period`` words on, four
periods long or longer, and which no neighbouring word continues. Short periods are found
by comparing each word with the one so many places on. Longer ones are looked for on
scales, each for periods up to twice as long as the scale before. On a scale, word
sequences as long as its longest period get a hash, and every window of half as many
sequences names its smallest. Inside a run, windows one period apart hold the same
sequences and name the same places in them, and no sequence recurs sooner than after one
period. So two neighbouring places that were named with equal hashes lie one period apart;
from there the run is extended both ways, by halving steps on hashes of whole stretches.

Runs never leave their document: the hashes of its words are mixed with its row.

Defined cases: NULL, empty and blank texts have no words and no runs, and an empty
``collapsed`` text; a stretch has its smallest period only; runs may overlap; rows that
repeat a document or an id are treated each, as each row stands alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributa.llm.common import WORD_PATTERN, mixed, running_hash, span_hash, text_slices, window_hashes, word_bounds, word_hashes
from tributa.llm.repeats import lowest_places

#: A run is so many periods long at least. With fewer, the windows of a scale could miss it.
TIMES = 4
#: Periods up to this one are found by comparing words directly.
SHORT = 8
_MULTIPLIER = 0xA0761D6478BD642F

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _short_runs(words: np.ndarray, least: int) -> Iterator[Runs]:
    for period in range(1, min(SHORT, len(words) // TIMES) + 1):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        change = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = change[::2], change[1::2] - change[::2] + period
        good = lengths >= max(least, TIMES * period)
        yield starts[good], lengths[good], np.full(good.sum(), period)


def _seeds(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of neighbouring equal minima, for periods over half of ``longest`` and up to it."""
    sequences = window_hashes(words, np.arange(max(0, len(words) - longest + 1)), longest)
    places = np.unique(lowest_places(sequences, longest // 2))
    order = np.argsort(sequences[places], kind="stable")
    values, places = sequences[places][order], places[order]
    distance = np.diff(places)
    seeds = (values[1:] == values[:-1]) & (distance > longest // 2) & (distance <= longest)
    return places[:-1][seeds], distance[seeds]


def _extended(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> Runs:
    """The whole stretches with these periods around ``places``."""
    prefix = running_hash(words, _MULTIPLIER)

    def reach(most: np.ndarray, step: int) -> np.ndarray:
        """How many words from each place on (or before it) equal those one period later."""
        low, high = np.zeros_like(most), most
        while (low < high).any():
            middle = (low + high + 1) // 2
            begin = places if step > 0 else places - middle
            end = begin + middle
            same = span_hash(prefix, begin, end, _MULTIPLIER) == span_hash(prefix, begin + periods, end + periods, _MULTIPLIER)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    before, after = reach(places, -1), reach(len(words) - places - periods, 1)
    return places - before, before + after + periods, periods


def runs_of(words: np.ndarray, counts: np.ndarray, least: int = 6) -> Runs:
    """``(starts, lengths, periods)`` of all runs of ``least`` words or more, in order.

    ``words`` holds the hashes of many rows' words one after another, ``counts`` of each row.
    """
    words = words ^ np.repeat(mixed(np.arange(1, len(counts) + 1, dtype=np.uint64)), counts)
    found = list(_short_runs(words, least))
    longest = 2 * SHORT
    while len(counts) and counts.max() >= TIMES * (longest // 2 + 1):
        # Only rows long enough for such a run.
        at = np.flatnonzero(np.repeat(counts >= TIMES * (longest // 2 + 1), counts))
        some = words[at]
        places, periods = _seeds(some, longest)
        if len(places):
            starts, lengths, periods = _extended(some, places, periods)
            good = lengths >= np.maximum(least, TIMES * periods)
            found.append((at[starts[good]], lengths[good], periods[good]))
        longest *= 2
    starts, lengths, periods = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((periods, lengths, starts))
    starts, lengths, periods = starts[order], lengths[order], periods[order]
    # A stretch also repeats after two or three periods; the smallest counts.
    first = np.ones(len(order), dtype=bool)
    first[1:] = (starts[1:] != starts[:-1]) | (lengths[1:] != lengths[:-1])
    starts, lengths, periods = starts[first], lengths[first], periods[first]
    order = np.lexsort((periods, starts))
    return starts[order], lengths[order], periods[order]


def find_runs(documents: DataFrame, keep: Sequence[str] = ("doc_id",), least: int = 6) -> DataFrame:
    """The columns ``keep``, ``n_words``, ``runs`` and ``collapsed`` for each row of ``documents``.

    ``runs`` has start, length and period, in words; ``collapsed`` is the text with only the
    first period of each run left, its words joined by one space.
    """
    rows = documents.select(*keep, F.col("text").alias("searched"))
    word = re.compile(WORD_PATTERN)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep))
            for first, data, offsets in text_slices(texts):
                begins, ends, by_row = word_bounds(data, offsets)
                starts, lengths, periods = runs_of(word_hashes(data, begins, ends), np.diff(by_row), least)
                change = np.zeros(len(begins) + 1, dtype=np.int64)
                np.add.at(change, starts + periods, 1)
                np.add.at(change, starts + lengths, -1)
                left = np.cumsum(change[:-1]) == 0
                bounds = np.searchsorted(starts, by_row)
                collapsed = []
                for row, (a, b) in enumerate(zip(by_row[:-1].tolist(), by_row[1:].tolist(), strict=True)):
                    words = word.findall(texts[first + row].as_py() or "")
                    if bounds[row] < bounds[row + 1]:
                        words = [w for w, stays in zip(words, left[a:b].tolist(), strict=True) if stays]
                    collapsed.append(" ".join(words))
                inside = starts - np.repeat(by_row[:-1], np.diff(bounds))
                runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (inside, lengths, periods)], fields=list(run))
                columns = [pa.array(np.diff(by_row).astype(np.int64)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), runs), pa.array(collapsed, pa.string())]
                yield pa.record_batch([*batch.slice(first, len(offsets) - 1).columns[: len(keep)], *columns], [*keep, "n_words", "runs", "collapsed"])

    kinds = dict(rows.dtypes)
    carried = "".join(f"`{name}` {kinds[name]}, " for name in keep)
    return rows.mapInArrow(search, f"{carried}n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """For each row of ``find_runs``: the run with the most periods, and digests of all runs and of the text left.

    Of runs with equally many periods the first counts, then the one with the smallest
    period. Lengths are compared crosswise with periods, which is exact.
    """
    by_periods = F.expr(
        "array_sort(runs, (a, b) -> case when a.length * b.period != b.length * a.period then if(a.length * b.period > b.length * a.period, -1, 1)"
        " when a.start != b.start then if(a.start < b.start, -1, 1) else int(sign(a.period - b.period)) end)"
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    most = F.get(by_periods, F.lit(0))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period", F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"
    )
