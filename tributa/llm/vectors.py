"""Vectors in shards, and queries that visit every shard in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(embedding: str = "embedding"):
    """True for vectors that have a direction: not NULL, empty or all zero, every component a finite number."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    rows_per_shard: int,
    search: Callable[..., Callable[..., Iterator[pa.RecordBatch]]],
    schema: str,
    both_ways: bool = False,
) -> DataFrame:
    """Index the ``vectors`` (``vec_id, embedding``) in shards and show every query to every shard.

    With ``both_ways`` the queries are the vectors themselves and a found pair counts for
    both its ends: then two shards meet once, with the queries of one of them. Every
    shard gets the same share of these meetings.

    ``search(ids, matrix)`` indexes one shard; what it returns is called with blocks of
    queries. A task holds one shard and one block, whatever the number of queries.
    Vectors of different lengths are never in one shard. Further columns, which both
    tables have then, are passed on after the matrix, as one array each.
    """
    shards = max(1, -(-vectors.count() // rows_per_shard))
    kind = F.size("embedding").cast("long") * (1 << 32)
    home = F.pmod(F.xxhash64("vec_id", F.lit("shard")), F.lit(shards))
    columns = ["vec_id", "embedding", *(c for c in vectors.columns if c not in ("vec_id", "embedding"))]
    rows = vectors.select((kind + home).alias("shard"), F.lit(0).alias("asks"), *columns)
    steps = F.lit(shards - 1)
    if both_ways:
        steps = F.when(home * 2 < shards, shards // 2).otherwise((shards - 1) // 2)
    visited = F.transform(F.sequence(F.lit(0), steps), lambda step: kind + F.pmod(home + step, F.lit(shards)))
    asked = queries.select(F.explode(visited).alias("shard"), F.lit(1).alias("asks"), *columns)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, answer = None, [], None
        for batch in batches:
            keys = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            borders = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, b in zip(borders, borders[1:], strict=False):
                if a == b:
                    continue
                some = batch.slice(a, b - a)
                own, asks = divmod(int(keys[a]), 2)
                if own != shard:
                    shard, parts, answer = own, [], None
                matrix = some.column(3).flatten().to_numpy().astype(np.float64).reshape(b - a, -1)
                block = [some.column(2).to_numpy(), matrix, *(column.to_numpy() for column in some.columns[4:])]
                if not asks:
                    parts.append(block)
                elif parts:
                    answer = answer or search(*map(np.concatenate, zip(*parts, strict=True)))
                    yield from answer(*block)

    # The number of a shard is that of its task; a hash of it would leave some tasks empty and others with several shards.
    dealt = rows.unionByName(asked).repartitionById(shards, (F.col("shard") % (1 << 32)).cast("int")).sortWithinPartitions("shard", "asks", "vec_id")
    return dealt.mapInArrow(visit, schema)
