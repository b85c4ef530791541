"""Shared helpers: reading tables, cutting lineage, and vectorised hashing of whole texts.

Texts are handled as Arrow batches: the UTF-8 bytes of many documents lie in one
buffer, so words, shingles and windows of a whole batch are found and hashed with
a few array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.session import new_run_dir

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Texts are hashed in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = (1 << 20) - 64

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Where the tables lie that this process staged.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_WORD_MULTIPLIER = 0xD6E8FEB86659FD93 | 1


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Later steps then start from files that every executor sees: a lost executor
    never repeats the work before this point, and rows whose order or numbering
    came from one run of a task stay as they were. The step's shuffle files go once
    its table is written, as nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/rows"
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` returned and that no later step reads."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def labelled_texts(documents: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents, from ``known`` (``doc_id, label`` 0 or 1, unique ids).

    The ids are chosen first, by a hash, and are few enough to send to every task, so no
    text moves but those of the chosen documents.
    """
    chosen = known.filter(F.col("label").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id").select("text", "label")


@lru_cache(maxsize=4)
def _powers(multiplier: int, size: int) -> np.ndarray:
    out = np.full(size, multiplier, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(multiplier: int, size: int) -> np.ndarray:
    """The first ``size`` powers modulo 2**64, kept between calls."""
    return _powers(multiplier, 1 << max(16, int(size - 1).bit_length()))[:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def byte_codes(fold_case: bool = False) -> np.ndarray:
    """A fixed random 64-bit code for each byte value; with ``fold_case``, A-Z take those of a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def running_hash(values: np.ndarray, multiplier: int) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gives the hash of any run of ``values``."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(multiplier, len(values)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray, multiplier: int) -> np.ndarray:
    """Hashes of the runs ``[start, end)``: equal runs have equal hashes wherever they lie."""
    inverse = pow(multiplier, -1, 1 << 64)
    return mixed((prefix[end] - prefix[start]) * powers(inverse, len(prefix))[start])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows of about ``limit`` bytes; NULL counts as empty.

    Row ``i`` of a slice holds ``bytes[offsets[i]:offsets[i + 1]]``. A longer text is a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] = inside[borders + 1]
    ends[borders - 1] = inside[borders]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    prefix = running_hash(byte_codes(fold_case)[data], _MULTIPLIER)
    return span_hash(prefix, starts, ends, _MULTIPLIER)


def window_hashes(words: np.ndarray, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Hashes of the word sequences ``words[start : start + length]``."""
    prefix = running_hash(words, _WORD_MULTIPLIER)
    return span_hash(prefix, starts, starts + length, _WORD_MULTIPLIER)


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of the links ``(a, b)``; the component is its smallest id.

    Alternates two steps until nothing changes: larger neighbours of an id move to the
    id's smallest neighbour, then smaller ones do. A few rounds flatten any shape into
    stars. Both steps are grouped minima joined back, so no id's neighbours are gathered.
    """
    edges = links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = staged(edges, "components"), None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before = now
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = near.groupBy(F.col("u").alias("v")).agg(F.least(F.min("v"), F.first("u")).alias("m"))
        moved = staged(edges.join(least, "v").select("u", F.col("m").alias("v")).distinct(), "components")
        discard(edges)
        least = moved.groupBy("u").agg(F.min("v").alias("m"))
        joined = moved.join(least, "u")
        lifted = joined.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(joined.select("u", F.col("m").alias("v")).unionByName(lifted).distinct(), "components")
        discard(moved)
