"""Which hashes occur more than once in a corpus, and where.

A plain grouping would move one row for each hash. Here tasks send arrays of hashes to
buckets, and a bucket compares them with array operations. A hash that a task holds
twice is known to repeat, so its places are passed on at once and only one of them is
sent to the bucket for the others' sake: a passage that a third of all documents share
costs its bucket one entry for each slice of texts, not one for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributa.llm.common import staged

#: Entries a task gathers before it sends them.
HELD = 1_000_000

Places = tuple[np.ndarray, np.ndarray, np.ndarray]


def keyed_texts(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``key, doc_id, text`` and the columns ``keep``: equal texts have equal keys.

    A key is a 64-bit hash, so that no text moves for it. Two different texts share one
    in about one of 30 corpora of a billion texts, and would then be cut alike.
    """
    return documents.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"), "doc_id", "text", *keep)


def copies_by_text(rows: DataFrame, job: str) -> DataFrame:
    """``key, copies, first_id``: how many rows have a text, and their smallest id."""
    return staged(rows.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")), job)


def repeated_places(texts: DataFrame, find: Callable[[pa.RecordBatch], Iterator[Places]]) -> DataFrame:
    """``(doc_id, place)`` of every hash that occurs at two or more places.

    ``find`` gives ``(hashes, document ids, places)`` for a batch of ``texts``.
    """
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def row(bucket: int, known: bool, hashes: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple:
        return bucket, known, hashes.tobytes(), ids.astype(np.int64).tobytes(), places.astype(np.int32).tobytes()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Places] = []
        size = turn = 0

        def flush() -> pa.RecordBatch:
            hashes, ids, places = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(hashes, kind="stable")
            hashes, ids, places = hashes[order], ids[order], places[order]
            first = np.ones(len(hashes), dtype=bool)
            first[1:] = hashes[1:] != hashes[:-1]
            again = ~first
            again[:-1] |= ~first[1:]
            rows = []
            if again.any():
                known = np.flatnonzero(again)
                rows += [row((turn + k) % buckets, True, hashes[:0], ids[x], places[x]) for k, x in enumerate(np.array_split(known, 1 + len(known) // 50_000))]
            hashes, ids, places = hashes[first], ids[first], places[first]
            # Hashes are in order, so buckets are ranges of them.
            bounds = np.searchsorted(hashes, np.array([k * ((1 << 64) // buckets) for k in range(1, buckets)], dtype=np.uint64))
            for bucket, (a, b) in enumerate(zip([0, *bounds], [*bounds, len(hashes)], strict=True)):
                if a < b:
                    rows.append(row(bucket, False, hashes[a:b], ids[a:b], places[a:b]))
            types = (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["bucket", "known", "hashes", "ids", "places"])

        for batch in batches:
            for found in find(batch):
                if len(found[0]):
                    held.append(found)
                    size += len(found[0])
                if size >= HELD:
                    yield flush()
                    held, size, turn = [], 0, turn + 7
        if held:
            yield flush()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []

        def answer() -> Iterator[pa.RecordBatch]:
            hashes, ids, places = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            same = hashes[1:] == hashes[:-1]
            again = np.zeros(len(hashes), dtype=bool)
            again[1:] |= same
            again[:-1] |= same
            yield batch_of(ids[order[again]], places[order[again]])

        def batch_of(ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(ids), pa.array(places)], ["doc_id", "place"])

        for batch in batches:
            for own, known, hashes, ids, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, places = np.frombuffer(ids, np.int64), np.frombuffer(places, np.int32)
                if known:
                    yield batch_of(ids, places)
                    continue
                if own != bucket and held:
                    yield from answer()
                    held = []
                bucket = own
                held.append((np.frombuffer(hashes, np.uint64), ids, places))
        if held:
            yield from answer()

    sent = texts.mapInArrow(send, "bucket int, known boolean, hashes binary, ids binary, places binary")
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "doc_id long, place int")


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of its smallest; equal runs pick equal places within them."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    # The low bits hold the place, so equal values go to the first. Their number is the same for
    # all but huge texts, since equal runs must be cut alike.
    bits = max(26, int(len(values)).bit_length())
    keyed = (values >> np.uint64(bits) << np.uint64(bits)) | np.arange(len(values), dtype=np.uint64)
    done = 1
    while done * 2 <= width:
        keyed = np.minimum(keyed[:-done], keyed[done:])
        done *= 2
    if done < width:
        keyed = np.minimum(keyed[: count], keyed[width - done : width - done + count])
    return (keyed[:count] & np.uint64((1 << bits) - 1)).astype(np.int64)
