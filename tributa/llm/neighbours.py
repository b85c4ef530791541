"""Approximate nearest neighbours with a permutation index.

A bounded sample of vectors serves as pivots. Every vector is represented by the
order in which the pivots are near to it, and posted in the inverted files of its
nearest pivots. A query looks into the files of its own nearest pivots, ranks what it
finds by the footrule distance between the two orders, and only the best ranked are
compared by their true inner product, with all that are as near as the last of them:
equal vectors are compared together or not at all. Each shard of the vectors answers
every query; the answers are merged by one grouped sort.

Defined cases: vectors that are NULL, empty, all zero or hold a NULL or non-finite
component neither ask nor are found; equal inner products go to the smaller id;
with fewer candidates than asked for, all are returned; a repeated id is listed as
often as it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributa.llm.common import table
from tributa.llm.vectors import search_shards, usable

#: Number of pivots, of how many vectors they are the first different ones, and in how many inverted files a vector is posted.
PIVOTS = 128
SAMPLED = 512
POSTED = 24
#: Least share of a shard, and least number of its vectors, that is compared by inner product.
RERANKED = 0.2
LEAST_RERANKED = 400
ROWS_PER_SHARD = 4096


def first_distinct(rows: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` different rows, in their order: equal pivots would have no order of their own."""
    return rows[np.sort(np.unique(rows, axis=0, return_index=True)[1])[:PIVOTS]] if len(rows) else rows


def pivot_ranks(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each row, the rank of every pivot by nearness."""
    order = np.argsort(-(matrix @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(order.shape, dtype=np.int16)
    np.put_along_axis(ranks, order, np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
    return ranks


def permutation_search(pivots: np.ndarray, k: int) -> Callable:
    def index(ids: np.ndarray, matrix: np.ndarray) -> Callable:
        own = pivots if pivots.shape[1:] == matrix.shape[1:] else first_distinct(matrix[:SAMPLED])
        ranks = pivot_ranks(matrix, own)
        posted = ranks < POSTED
        files = [np.flatnonzero(posted[:, p]) for p in range(len(own))]
        budget = max(LEAST_RERANKED, int(len(ids) * RERANKED))

        def answer(query_ids: np.ndarray, queries: np.ndarray) -> Iterator[pa.RecordBatch]:
            found: list[tuple[np.ndarray, ...]] = []
            for query_id, query, order in zip(query_ids, queries, pivot_ranks(queries, own), strict=True):
                listed = np.zeros(len(ids), dtype=bool)
                for p in np.flatnonzero(order < POSTED):
                    listed[files[p]] = True
                near = np.flatnonzero(listed & (ids != query_id))
                if len(near) < k:
                    near = np.flatnonzero(ids != query_id)
                if len(near) > budget:
                    footrule = np.abs(ranks[near] - order).sum(axis=1, dtype=np.int32)
                    near = near[footrule <= np.partition(footrule, budget - 1)[budget - 1]]
                scores = (matrix[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

        return answer

    return index


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` to each of ``queries``, by inner product."""
    vectors = vectors.select("vec_id", "embedding").filter(usable())
    queries = queries.select("vec_id", "embedding").filter(usable())
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit("pivot")), "vec_id").limit(SAMPLED).collect()
    length = max((len(row["embedding"]) for row in sample), default=0)
    pivots = first_distinct(np.array([row["embedding"] for row in sample if len(row["embedding"]) == length], dtype=np.float64))
    found = search_shards(vectors, queries, ROWS_PER_SHARD, permutation_search(pivots, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every vector whose id is divisible by 20."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
