"""Phrases whose words occur together more often than apart, mined shard by shard.

A phrase is a few consecutive words with no punctuation or line end between them. One that
is frequent in the corpus is frequent in at least one of its shards, if the support is
lowered in proportion to their number. So each shard is mined completely, for phrases made
of frequent words only. The union of what the shards found frequent is counted over the
whole corpus. Up to here phrases are hashes and the results bitmaps of fixed size. What is
frequent is then counted as text, which is exact: whatever a bitmap holds by chance drops
out.

A shard has a tenth of the tasks and any number of buckets by hash, so it never has to fit
one task, and tasks add up equal phrases before they send them.

Defined cases: NULL texts count as empty; a NULL language is ``und``; rows that repeat a
text or an id count each; a phrase that is cut equally well in two places is cut in the
first; a language without phrases frequent enough has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributa.llm.common import discard, mixed, staged, table, text_slices, window_hashes, word_bounds, word_hashes

SHARDS = 10
#: Size of the bitmap of phrases to count: 2**27 bits are 16 MB. A fuller one only lets more phrases be counted.
BITS = 27
#: Phrases a task gathers before it adds equal ones up.
HELD = 2_000_000
_BREAKS = ".,;:!?"


def _spelling() -> np.ndarray:
    """Small letters for A-Z, and line ends for all marks that end a piece."""
    out = np.arange(256, dtype=np.uint8)
    out[65:91] += 32
    out[[ord(c) for c in _BREAKS]] = 10
    return out


class Phrases:
    """The words of a slice of texts, and the phrases that start at them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> None:
        self.data = _spelling()[data]
        self.starts, self.ends, by_row = word_bounds(self.data, offsets)
        self.row = np.repeat(np.arange(len(by_row) - 1), np.diff(by_row))
        self.words = word_hashes(self.data, self.starts, self.ends) ^ languages[self.row]
        ends_piece = (self.data >= 10) & (self.data <= 13)
        self.piece = np.cumsum(ends_piece)[self.starts] + self.row if len(self.starts) else np.zeros(0, np.int64)
        self.usable = np.ones(len(self.words), dtype=bool)

    def leave_out_rare_words(self, bits: np.ndarray) -> None:
        """Phrases with words that the bitmap lacks don't count from now on."""
        self.usable = listed(self.words, bits)

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all phrases of ``length`` words."""
        count = len(self.words) - length + 1
        if count <= 0:
            return np.zeros(0, np.int64), self.words[:0]
        whole = self.piece[:count] == self.piece[length - 1 :]
        for k in range(length):
            whole &= self.usable[k : k + count]
        at = np.flatnonzero(whole)
        return at, (self.words[at] if length == 1 else window_hashes(self.words, at, length))


def read_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Phrases, list[str]]]:
    """The phrases of each slice of ``(lang, code, text)`` rows, and the rows' languages."""
    for batch in batches:
        names, codes = batch.column(0).to_pylist(), mixed(batch.column(1).to_numpy().view(np.uint64))
        for first, data, offsets in text_slices(batch.column(2)):
            rows = slice(first, first + len(offsets) - 1)
            yield Phrases(data, offsets, codes[rows]), names[rows]


def listed(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the bitmap holds each hash."""
    at = hashes >> np.uint64(64 - BITS)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values in order, and the sum of the counts of each."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def bucket_bits(spark: SparkSession) -> int:
    """The first bits of a hash that name its bucket. There are four buckets a task or more, each with its own part of the bitmap."""
    return min(BITS - 10, (4 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def bucket_bounds(hashes: np.ndarray, depth: int) -> np.ndarray:
    """Where each bucket begins in ordered hashes, and where the last one ends."""
    inner = np.searchsorted(hashes, np.arange(1, 1 << depth, dtype=np.uint64) << np.uint64(64 - depth))
    return np.concatenate([[0], inner, [len(hashes)]])


def frequent_phrases(
    texts: DataFrame, lengths: range, support: int, shards: int = 1, words: np.ndarray | None = None, candidates: np.ndarray | None = None
) -> np.ndarray:
    """A bitmap of the phrases of these lengths that are frequent in at least one shard.

    ``words`` and ``candidates`` are bitmaps too: phrases with other words, and other phrases, are not counted.
    """
    spark = texts.sparkSession
    least = -(-support // shards)
    depth = bucket_bits(spark)
    known = spark.sparkContext.broadcast((words, candidates))
    by_words, by_phrase = words is not None, candidates is not None

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            hashes = np.sort(np.concatenate(held))
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            counts = np.diff(np.append(first, len(hashes))).astype(np.uint32)
            hashes = hashes[first]
            bounds = bucket_bounds(hashes, depth)
            # Within a bucket 32 more bits tell phrases apart well enough for a list of candidates.
            short = (hashes << np.uint64(depth) >> np.uint64(32)).astype(np.uint32)
            rows = []
            for bucket, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if a < b:
                    often = counts[a:b] > 1
                    rows.append((bucket * shards + shard, short[a:b][~often].tobytes(), short[a:b][often].tobytes(), counts[a:b][often].tobytes()))
            types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["part", "once", "often", "counts"])

        for phrases, _ in read_phrases(batches):
            if by_words:
                phrases.leave_out_rare_words(known.value[0])
            found = [hashes for _, hashes in map(phrases.of, lengths)]
            if by_phrase:
                found = [hashes[listed(hashes, known.value[1])] for hashes in found]
            held += [hashes for hashes in found if len(hashes)]
            if sum(map(len, held)) >= HELD:
                yield flush()
                held = []
        if held:
            yield flush()

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, values, counts = None, [], []

        def found() -> pa.RecordBatch:
            phrases, times = summed(np.concatenate(values), np.concatenate(counts))
            bits = np.zeros(1 << (BITS - depth), dtype=bool)
            bits[phrases[times >= least] >> np.uint32(32 - BITS + depth)] = True
            return pa.record_batch([pa.array([part // shards], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], ["bucket", "bits"])

        for batch in batches:
            for own, once, often, times in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != part and values:
                    yield found()
                    values, counts = [], []
                part = own
                values += [np.frombuffer(once, np.uint32), np.frombuffer(often, np.uint32)]
                counts += [np.ones(len(once) // 4, np.int64), np.frombuffer(times, np.uint32).astype(np.int64)]
        if values:
            yield found()

    def union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole: dict[int, np.ndarray] = {}
        for batch in batches:
            for bucket, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                whole[bucket] = whole.get(bucket, np.uint8(0)) | np.frombuffer(bits, np.uint8)
        yield pa.record_batch([pa.array(list(whole), pa.int32()), pa.array([x.tobytes() for x in whole.values()], pa.binary())], ["bucket", "bits"])

    sent = texts.mapInArrow(mine, "part int, once binary, often binary, counts binary")
    by_shard = sent.repartition("part").sortWithinPartitions("part").mapInArrow(frequent, "bucket int, bits binary")
    out = np.zeros((1 << depth, (1 << (BITS - depth)) // 8), dtype=np.uint8)
    found = staged(by_shard.repartition("bucket").mapInArrow(union, "bucket int, bits binary"), "collocations_bits")
    for row in found.toLocalIterator():
        out[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    discard(found)
    return out.ravel()


def phrase_counts(texts: DataFrame, longest: int, words: np.ndarray, candidates: np.ndarray) -> DataFrame:
    """``lang, phrase, words, n`` of every phrase in the bitmaps; a row without a phrase counts all words of its language.

    Tasks send one row of lists to each bucket, not one for each phrase.
    """
    known = texts.sparkSession.sparkContext.broadcast((words, candidates))
    depth = bucket_bits(texts.sparkSession)
    columns = {"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "n": pa.int64()}

    def lists(buckets: np.ndarray, bounds: np.ndarray, rows: list[tuple]) -> pa.RecordBatch:
        values = zip(zip(*rows, strict=True), columns.values(), strict=True)
        found = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(column, kind)) for column, kind in values]
        return pa.record_batch([pa.array(buckets.astype(np.int32)), *found], ["bucket", *columns])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[int, tuple[str, str, int]] = {}
        held: list[tuple[np.ndarray, np.ndarray]] = []
        totals: dict[str, int] = {}

        def flush() -> pa.RecordBatch:
            hashes, times = summed(*(np.concatenate(x) for x in zip(*held, strict=True)))
            rows = [(*names[h], n) for h, n in zip(hashes.tolist(), times.tolist(), strict=True)]
            return lists(np.arange(1 << depth), bucket_bounds(hashes, depth), rows)

        for phrases, languages in read_phrases(batches):
            text = phrases.data.tobytes()
            for row, n in enumerate(np.bincount(phrases.row, minlength=len(languages)).tolist()):
                totals[languages[row]] = totals.get(languages[row], 0) + n
            phrases.leave_out_rare_words(known.value[0])
            for length in range(1, longest + 1):
                at, hashes = phrases.of(length)
                if length > 1:
                    likely = listed(hashes, known.value[1])
                    at, hashes = at[likely], hashes[likely]
                hashes, first, times = np.unique(hashes, return_index=True, return_counts=True)
                at = at[first]
                held.append((hashes, times))
                for h, a, b, row in zip(hashes.tolist(), phrases.starts[at].tolist(), phrases.ends[at + length - 1].tolist(), phrases.row[at].tolist(), strict=True):
                    if h not in names:
                        names[h] = languages[row], b" ".join(text[a:b].split()).decode(), length
            if len(names) >= HELD // 4 or len(held) >= 500:
                if names:
                    yield flush()
                names, held = {}, []
        if names:
            yield flush()
        if totals:
            yield lists(np.zeros(1), np.array([0, len(totals)]), [(name, None, 0, n) for name, n in totals.items()])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []

        def added() -> pa.RecordBatch:
            sums = pa.concat_tables(held).group_by(["lang", "phrase", "words"]).aggregate([("n", "sum")])
            return sums.rename_columns(list(columns)).combine_chunks().to_batches()[0]

        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.column(0)[row].as_py()
                if own != bucket and held:
                    yield added()
                    held = []
                bucket = own
                found = [column[row].values for column in batch.columns[1:]]
                if len(found[0]):
                    held.append(pa.table(found, list(columns)))
        if held:
            yield added()

    sent = texts.mapInArrow(count, "bucket int, lang array<string>, phrase array<string>, words array<int>, n array<long>")
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add_up, "lang string, phrase string, words int, n long")


def _parts(longest: int) -> Column:
    """All runs of two or more words inside a phrase, itself left out."""
    split, words = F.split("phrase", " "), F.col("words")
    runs = [(n, k) for n in range(2, longest) for k in range(longest - n + 1)]
    inside = [F.when((words > n) & (words >= n + k), F.array_join(F.slice(split, k + 1, n), " ")) for n, k in runs]
    return F.array_compact(F.array(*inside, F.lit(None).cast("string")))


def score_phrases(counted: DataFrame, longest: int, contained: int) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases that no longer one holds ``contained`` percent of the time or more."""
    phrases = counted.filter("words > 1").withColumnRenamed("n", "a")
    known = counted.filter("words > 0").select("lang", F.col("phrase").alias("part"), "n")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = cuts.join(known.withColumnsRenamed({"part": "first", "n": "l"}), ["lang", "first"]).join(known.withColumnsRenamed({"part": "rest", "n": "r"}), ["lang", "rest"])
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    worst = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    around = phrases.select("lang", "a", F.explode(_parts(longest)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = worst.join(around, ["lang", "phrase"], "left").filter(f"longer is null or cast(longer as decimal(19,0)) * 100 < cast(a as decimal(19,0)) * {contained}")
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, longest: int = 4, support: int = 30, contained: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of up to ``longest`` words occurs ``a`` times, its two parts ``l`` and ``r``
    times, and ``n`` words are in its language. The score is two million times ``a / (l + r)``,
    for the cut where that is least: a million for parts that never occur apart.
    """
    language = F.coalesce("lang", F.lit("und"))
    texts = documents.select(language.alias("lang"), F.xxhash64(language).alias("code"), "text")
    lengths = range(2, longest + 1)
    words = frequent_phrases(texts, range(1, 2), support)
    candidates = frequent_phrases(texts, lengths, support, SHARDS, words)
    frequent = frequent_phrases(texts, lengths, support, 1, words, candidates)
    counted = staged(phrase_counts(texts, longest, words, frequent).filter(f"words = 0 or n >= {support}"), "collocations")
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = score_phrases(counted, longest, contained).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= most)
    totals = counted.filter("words = 0").select("lang", "n")
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def text_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of every language of the documents."""
    return collocations(table(spark, tables_dir, "documents"))
