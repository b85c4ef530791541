"""Near-duplicate documents: a grouped prefix join on word shingles.

A document is the set of its word shingles, in one order for all documents: the rarest
in the corpus first. Two sets as similar as asked for must share one of their first few
shingles, their prefix. How often shingles occur is counted in a table of fixed size
where several of them share a place. A place counts at least as much as each of its
shingles, so a frequent one never passes for rare, however large the corpus. Documents with the same set are one from
the start, and sets with the same prefix and size form a group, so only groups meet in
the lists of documents by prefix shingle.

Lists may be long where many near copies lie together, so pairs are made in two steps.
First every group is compared with one pivot of each of its lists, the one with the
fewest rare shingles, which is closest to the others. Then only pairs that are not yet
connected are made. Sizes and positions in the prefix rule out most group pairs; the
rest are expanded to their members and verified on the whole texts.

Defined cases: NULL, empty and blank texts have no shingles and link with nothing; a
text with fewer words than a shingle is one shingle; rows that repeat a text or an id
are linked like others; a NULL id is kept and takes the component of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.llm.common import components, discard, staged, table, text_slices, window_hashes, word_bounds, word_hashes

#: Places of the table that counts shingles, as a power of two.
PLACES = 21
#: Bits of a set's sketch, in words of 64.
SKETCH_WORDS = 8
#: Places that are added up together.
_TOGETHER = 1 << 12


def shingle_rows(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, shingle hashes, offsets)`` by slices of texts; letters A-Z count as a-z. Repeats stay in."""
    for first, data, offsets in text_slices(column):
        starts, ends, by_row = word_bounds(data, offsets)
        hashes = word_hashes(data, starts, ends, fold_case=True)
        counts = np.diff(by_row)
        sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
        borders = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(borders[-1]) + np.repeat(by_row[:-1] - borders[:-1], sizes)
        yield first, window_hashes(hashes, at, np.repeat(np.minimum(counts, words), sizes)) >> np.uint64(1), borders


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(63 - PLACES)).astype(np.int64)


def shingle_levels(documents: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles of each place of the table are in the corpus, on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << PLACES, dtype=np.int64)
        for batch in batches:
            for _, hashes, _ in shingle_rows(batch.column(0), words):
                counts += np.bincount(_place(hashes), minlength=len(counts))
        borders = pa.array(np.arange(0, len(counts) + 1, _TOGETHER, dtype=np.int32))
        parts = pa.array(np.arange(len(borders) - 1, dtype=np.int32))
        yield pa.record_batch([parts, pa.ListArray.from_arrays(borders, pa.array(counts))], ["part", "counts"])

    def add(counted: pa.Table) -> pa.Table:
        total = counted["counts"].combine_chunks().flatten().to_numpy().reshape(-1, _TOGETHER).sum(axis=0)
        levels = (np.log2(1.0 + total) * 1000).astype(np.int32)
        return pa.table({"part": counted["part"][:1], "levels": pa.array([levels], pa.list_(pa.int32()))})

    counted = documents.select("text").mapInArrow(count, "part int, counts array<long>")
    found = counted.groupBy("part").applyInArrow(add, "part int, levels array<int>").toPandas().sort_values("part")
    return np.concatenate([*found["levels"], np.zeros(0)]).astype(np.uint16)


def prefix_length(size: np.ndarray | int, percent: int):
    return size - (size * percent + 99) // 100 + 1


def signatures(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, sketch, prefix``: each document's set as a key, and its first shingles in the common order.

    A bit of the sketch says whether an odd number of shingles fell on it. So two sets differ in
    at least as many shingles as their sketches do in bits.
    """
    shared = documents.sparkSession.sparkContext.broadcast(shingle_levels(documents, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in batches:
            sizes, keys, sketches, prefixes = [], [], [], []
            for _, hashes, borders in shingle_rows(batch.column(1), words):
                for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
                    found = np.unique(hashes[a:b])
                    sizes.append(len(found))
                    keys.append(int((found * (found | np.uint64(1)) ^ (found >> np.uint64(29))).sum().view(np.int64)) if b > a else 0)
                    odd = np.bincount((found % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
                    sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                    rarest = np.argsort(levels[_place(found)], kind="stable")[: prefix_length(len(found), percent) if b > a else 0]
                    prefixes.append(found[rarest].view(np.int64))
            lengths = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            columns = [
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                pa.array(sketches, pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(lengths), pa.array(values)),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "sketch", "prefix"])

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_key long, sketch array<long>, prefix array<long>")


def verified(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole texts are as similar as asked for.

    Only texts that occur in a pair are moved. ``documents`` has one text for each id.
    """
    pairs = staged(pairs, "jaccard_pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    texts = staged(documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), "jaccard_texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_id, last = None, None
        for batch in batches:
            good = np.zeros(batch.num_rows, dtype=bool)
            ids = batch.column(0).to_pylist()
            row = 0
            for _, hashes, borders in shingle_rows(batch.column(3), words):
                for x, y in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
                    if ids[row] != last_id:
                        _, own, _ = next(shingle_rows(batch.column(2).slice(row, 1), words))
                        last_id, last = ids[row], np.unique(own)
                    other = np.unique(hashes[x:y])
                    at = np.minimum(np.searchsorted(last, other), len(last) - 1)
                    both = int((last[at] == other).sum())
                    good[row] = 100 * both >= percent * (len(last) + len(other) - both)
                    row += 1
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good))

    with_texts = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    links = staged(with_texts.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"), "jaccard_links")
    discard(pairs, texts)
    return links


def _may_match(n1: Column, at1: Column, n2: Column, at2: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar if their first common shingle has these places."""
    return (F.least(n1 - at1, n2 - at2) * (100 + percent) >= (n1 + n2) * percent) & (F.least(n1, n2) * 100 >= F.greatest(n1, n2) * percent)


def _sketches_match(n1: Column, sketch1: Column, n2: Column, sketch2: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar if they differ in as many shingles as their sketches do in bits."""
    bits = sum((F.bit_count(sketch1[i].bitwiseXOR(sketch2[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return bits * (100 + percent) <= (n1 + n2) * (100 - percent)


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches match and that share enough of their prefixes.

    In the common order, whatever two sets share is in both prefixes or after the end of one of them.
    """
    a = sets.select(F.col("doc").alias("a"), F.col("n").alias("na"), F.col("prefix").alias("pa"), F.col("sketch").alias("sa"))
    b = sets.select(F.col("doc").alias("b"), F.col("n").alias("nb"), F.col("prefix").alias("pb"), F.col("sketch").alias("sb"))
    after = F.greatest(F.col("na") - F.size("pa"), F.col("nb") - F.size("pb"))
    most = F.size(F.array_intersect("pa", "pb")) + after
    near = _sketches_match(F.col("na"), F.col("sa"), F.col("nb"), F.col("sb"), percent)
    return pairs.join(a, "a").join(b, "b").filter(near & (most * (100 + percent) >= (F.col("na") + F.col("nb")) * percent)).select("a", "b")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked at ``percent`` similarity or more share a component.

    ``component_id`` is the smallest id of the component.
    """
    signed = staged(signatures(documents, words, percent), "jaccard_sets")
    sets = (
        signed.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("doc"), F.first("sketch").alias("sketch"), F.first("prefix").alias("prefix"))
        .select("doc", F.col("set_key"), F.col("n_shingles").alias("n"), F.xxhash64("prefix").alias("prefix_key"), "sketch", "prefix")
    )
    sets = staged(sets, "jaccard_sets")
    slim = staged(signed.drop("sketch", "prefix"), "jaccard_keys")
    discard(signed)
    signed = slim
    groups = sets.groupBy("prefix_key", "n").agg(F.min("doc").alias("grp"), F.first("prefix").alias("prefix"))
    postings = groups.select("grp", "n", F.posexplode("prefix").alias("place", "shingle"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("lists"), F.min(F.struct("place", "grp", "n")).alias("pivot")).filter("lists > 1")
    postings = staged(postings.join(shared.select("shingle", "pivot"), "shingle"), "jaccard_postings")
    members = sets.join(groups.select("prefix_key", "n", "grp"), ["prefix_key", "n"]).select("grp", "doc", "sketch")

    # Ids may repeat with other texts; the one whose set was counted is the one to compare.
    texts = documents.groupBy("doc_id").agg(F.min("text").alias("text")) if _repeats(signed) else documents

    pivot = F.col("pivot")
    star = postings.filter(
        (F.col("grp") != pivot["grp"]) & _may_match(F.col("n"), F.col("place"), pivot["n"], pivot["place"], percent)
    ).select(pivot["grp"].alias("a"), F.col("grp").alias("b")).distinct()
    star = _plausible(star, sets, percent)
    star = star.unionByName(members.filter("grp != doc").select(F.col("grp").alias("a"), F.col("doc").alias("b")))
    links = verified(star, texts, words, percent)

    found = components(links)
    placed = staged(
        members.join(found.withColumnRenamed("id", "doc"), "doc", "left").select("grp", "doc", "sketch", F.coalesce("component", "doc").alias("component")), "jaccard_members"
    )
    # Only a group of one document has a sketch that speaks for all of it.
    alone = F.when(F.count("*") == 1, F.first("sketch")).alias("sketch")
    whole = placed.groupBy("grp").agg(F.min("component").alias("low"), F.max("component").alias("high"), alone)
    listed = postings.select("shingle", "place", "n", "grp").join(whole, "grp")
    x, y = listed.alias("x"), listed.alias("y")
    apart = (F.col("x.low") != F.col("y.low")) | (F.col("x.high") != F.col("y.high")) | (F.col("x.low") != F.col("x.high"))
    near = _may_match(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"), percent) & F.coalesce(
        _sketches_match(F.col("x.n"), F.col("x.sketch"), F.col("y.n"), F.col("y.sketch"), percent), F.lit(True)
    )
    pairs = (
        x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.grp") < F.col("y.grp")) & apart & near)
        .select(F.col("x.grp").alias("g"), F.col("y.grp").alias("h"))
        .unionByName(whole.filter("low != high").select(F.col("grp").alias("g"), F.col("grp").alias("h")))
        .distinct()
    )
    left = placed.select(F.col("grp").alias("g"), F.col("doc").alias("a"), F.col("component").alias("ca"))
    right = placed.select(F.col("grp").alias("h"), F.col("doc").alias("b"), F.col("component").alias("cb"))
    rest = pairs.join(left, "g").join(right, "h").filter("ca != cb and (g != h or a < b)").select("a", "b").distinct()
    more = verified(_plausible(rest, sets, percent), texts, words, percent)
    discard(postings, placed)
    final = components(links.unionByName(more))

    by_set = sets.select("set_key", F.col("n").alias("n_shingles"), "doc").join(final.withColumnRenamed("id", "doc"), "doc", "left")
    by_set = by_set.select("set_key", "n_shingles", F.coalesce("component", "doc").alias("set_component"))
    return signed.join(by_set, ["set_key", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("set_component", "doc_id").alias("component_id"))


def _repeats(signed: DataFrame) -> bool:
    """Whether any id occurs on several rows."""
    return bool(signed.groupBy("doc_id").count().filter("count > 1").limit(1).count())


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents that share nine tenths of their three-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=3, percent=90)
