"""Removing repeated passages, by doubling the length of the windows compared.

A passage is a window of consecutive words whose sequence also starts somewhere else.
Short word runs are compared first. Where they repeat, runs of twice the length are, and
so on up to the whole window or until nothing repeats. On the short levels one run stands
for many windows: the one with the smallest hash in each full window. Equal windows choose
equal runs, so a window whose run occurs once in the corpus cannot repeat, and of the
shortest runs only about one in fourteen words is compared.

Texts that occur as a whole more than once repeat in every window; one of them goes on
to be compared with other texts.

Defined cases: NULL and blank texts have no words; texts shorter than a window keep all
words; rows that repeat a document count as other places, as copies do; a NULL id is
handled like any other id, by its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.llm.common import WORD_PATTERN, discard, staged, table, text_slices, window_hashes, word_bounds, word_hashes
from tributa.llm.repeats import Places, copies_by_text, keyed_texts, lowest_places, repeated_places


#: Shorter runs than this repeat by chance, so they rule out next to nothing.
SHORTEST_RUN = 8


def levels(window: int) -> list[int]:
    """Lengths to compare, each about twice the one before, up to the whole window."""
    lengths = [window]
    while (half := -(-lengths[0] // 2)) >= SHORTEST_RUN:
        lengths.insert(0, half)
    return lengths


def _candidates(window: int, length: int, ids: int, column: int, kept: int | None):
    """Hashes of the word runs of ``length`` that stand for the windows still in question, at their first words."""

    def find(batch: pa.RecordBatch) -> Iterator[Places]:
        keys = batch.column(ids).to_numpy()
        for first, data, offsets in text_slices(batch.column(column)):
            starts, ends, by_row = word_bounds(data, offsets)
            if not len(starts):
                continue
            words = word_hashes(data, starts, ends)
            runs = window_hashes(words, np.arange(max(0, len(words) - length + 1)), length)
            for row, (a, b) in enumerate(zip(by_row[:-1].tolist(), by_row[1:].tolist(), strict=True)):
                if b - a < window:
                    continue
                own = runs[a : b - length + 1]
                if kept is not None:
                    before = levels(window)[levels(window).index(length) - 1]
                    stood = lowest_places(window_hashes(words[a:b], np.arange(b - a - before + 1), before), window - before + 1)
                    alive = np.isin(stood, np.asarray(batch.column(kept)[first + row].values))
                else:
                    alive = slice(None)
                places = np.unique(lowest_places(own, window - length + 1)[alive])
                yield own[places], np.full(len(places), keys[first + row]), places

    return find


def repeated_windows(rows: DataFrame, copies: DataFrame, window: int) -> DataFrame:
    """``key, places``: first words of the texts' windows that start at two or more places."""
    found = None
    for length in levels(window):
        if found is not None:
            # Only the first of equal texts goes on.
            known = found.join(copies, "key").select("key", "places", "first_id")
            texts = rows.join(known, "key").filter(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("key", "text", "places")
            places = repeated_places(texts, _candidates(window, length, 0, 1, 2))
        else:
            places = repeated_places(rows.select("key", "text"), _candidates(window, length, 0, 1, None))
        longer = staged(places.groupBy(F.col("doc_id").alias("key")).agg(F.collect_set("place").alias("places")), "passages_level")
        if found is not None:
            discard(found)
        found = longer
        if length < window and found.isEmpty():
            break
    return found


def remove_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for each row: words in no repeated window, joined by one space."""
    rows = keyed_texts(documents)
    copies = copies_by_text(rows, "passages_texts")
    found = copies.join(repeated_windows(rows, copies, window), "key", "left")
    marked = rows.join(found, "key").select("doc_id", "text", "copies", "places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import re

        word = re.compile(WORD_PATTERN)
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, copies, places in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3), strict=True):
                words = word.findall(text.as_py() or "")
                counts.append(len(words))
                if copies > 1 and len(words) >= window:
                    words = []
                elif places.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = np.asarray(places.values)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    covered = np.cumsum(change) > 0
                    words = [w for w, c in zip(words, covered.tolist(), strict=False) if not c]
                removed.append(counts[-1] - len(words))
                texts.append(" ".join(words))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def unique_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated windows of 35 words."""
    left = remove_passages(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
