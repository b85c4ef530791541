"""Packing tokenized documents into sequences of fixed length by hierarchical best fit.

Every document becomes a list of token ids with an end mark. A document longer than
a sequence is cut so that only its first piece may be short. Each task packs its own
pieces best-fit, longest first, and gives out the sequences that are nearly full.
The others travel up a tree as items of their own: tasks are merged ``FAN_IN`` at a
time and their underfull sequences are packed best-fit again, until one task is left.

A task holds at most ``TASK_ITEMS`` pieces, or ``CARRY`` sequences from each task
below it. Sequences beyond that number stay as they are, the fullest first, so
nothing is dropped and no task grows with the input.

Defined cases: a NULL or empty text is a document of the end mark alone; repeated
rows are packed as separate documents; an empty table gives no rows.

Texts are tokenized as the JSON tokenizer file beside the vocabulary says. A plain byte
pair encoder with the same ranks gives the same ids in less time, but it knows no added
tokens and fails on very long blank runs, so texts with either go to the JSON tokenizer.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.llm.common import staged, table

TASK_ITEMS = 1 << 16
FAN_IN = 16
CARRY = 4096

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts of more characters go to the JSON tokenizer: they may hold a run that the plain encoder cannot split.
LONG_TEXT = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
BINS = "sequence_id long, fill int, final boolean, items array<long>, offsets array<int>"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def text_encoder(ranks_file: bytes, tokenizer_json: str) -> Callable[[str], list[int]]:
    """The token ids of a text, those of added tokens included."""
    import tiktoken
    from tokenizers import Tokenizer

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    plain = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    added = [token["content"] for token in json.loads(tokenizer_json)["added_tokens"]]
    whole = cache(lambda: Tokenizer.from_str(tokenizer_json))

    def encode(text: str) -> list[int]:
        if len(text) > LONG_TEXT or any(token in text for token in added):
            return whole().encode(text, add_special_tokens=False).ids
        return plain(text)

    return encode


def token_pieces(documents: DataFrame, length: int, vocabulary: str, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for the pieces of every document, end mark included."""
    with open(vocabulary, "rb") as file:
        ranks_file = file.read()
    with open(os.path.splitext(vocabulary)[0] + ".json", encoding="utf-8") as file:
        tokenizer_json = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks_file, tokenizer_json)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                first = len(ids) % length or length
                borders = [0, *range(first, len(ids) + 1, length)]
                data = memoryview(array("I", ids)).cast("B")
                rows += [
                    (doc_id, i, a, b - a, zlib.crc32(data[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(borders, borders[1:], strict=False))
                ]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Pack items, given longest first, each into the fullest bin it fits; returns item numbers by bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item, size in enumerate(sizes):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        by_room[room - size].append(number)
        rooms |= 1 << (room - size)
    return bins


def _packer(capacity: int, slack: int, last: bool):
    """One task's round: joins the bins it reads and marks those that are final."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        read = pa.Table.from_batches(parts).sort_by([("fill", "descending"), ("sequence_id", "ascending")])
        fills = read["fill"].to_pylist()
        items, offsets = read["items"].to_pylist(), read["offsets"].to_pylist()
        made = []
        for members in best_fit(fills, capacity):
            at, all_items, all_offsets = 0, [], []
            for m in members:
                all_items += items[m]
                all_offsets += [at + o for o in offsets[m]]
                at += fills[m]
            made.append((all_items[0], at, all_items, all_offsets))
        made.sort(key=lambda b: (b[1], b[0]))
        rows = [(i, fill, last or fill >= capacity - slack or n >= CARRY, a, o) for n, (i, fill, a, o) in enumerate(made)]
        for k in range(0, len(rows), 10_000):
            columns = zip(*rows[k : k + 10_000], strict=True)
            types = (pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int32()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["sequence_id", "fill", "final", "items", "offsets"])

    return pack


def pack_items(items: DataFrame, capacity: int, slack: int) -> DataFrame:
    """``(item, sequence_id, offset)`` for ``(item, length)``: as few sequences of ``capacity`` as can be."""
    spark = items.sparkSession
    tasks = max(1, -(-items.count() // TASK_ITEMS))
    open_bins = items.select(
        F.col("item").alias("sequence_id"), F.col("length").cast("int").alias("fill"), F.lit(False).alias("final"), F.array("item").alias("items"), F.array(F.lit(0)).alias("offsets")
    )
    packed = spark.createDataFrame([], BINS)
    while True:
        dealt = open_bins.repartition(tasks, F.xxhash64("sequence_id"))
        done = staged(dealt.mapInArrow(_packer(capacity, slack, tasks == 1), BINS), "packing_round")
        packed = packed.unionByName(done.filter("final"))
        if tasks == 1:
            break
        open_bins, tasks = done.filter("not final"), -(-tasks // FAN_IN)
    return packed.select("sequence_id", F.explode(F.arrays_zip("items", "offsets")).alias("at")).select(
        F.col("at.items").alias("item"), "sequence_id", F.col("at.offsets").cast("long").alias("offset")
    )


def pack_documents(documents: DataFrame, length: int = 2048, vocabulary: str | None = None, slack: int = 4) -> DataFrame:
    """Place every piece of every document: the columns of ``token_pieces`` plus ``sequence_id`` and ``offset``."""
    pieces = staged(
        token_pieces(documents, length, vocabulary or default_vocabulary()).withColumn("item", F.monotonically_increasing_id()), "packing_pieces"
    )
    placed = pack_items(pieces.filter(F.col("length") < length).select("item", "length"), length, slack)
    whole = pieces.filter(F.col("length") == length).withColumns({"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")})
    return pieces.filter(F.col("length") < length).join(placed, "item").unionByName(whole).drop("item")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"))
