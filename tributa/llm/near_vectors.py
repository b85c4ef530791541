"""Near-duplicate vectors, found with navigable small-world graphs in each shard.

A shard's graph has layers: all vectors at the bottom, and on each layer above a
random part of those below. On every layer a vector is linked to near ones that lie
in different directions, and to a few far ones, so that a tight cluster keeps ways in
and out. A search enters at the top, walks to the nearest vector of each layer, and at
the bottom keeps a beam of the best vectors seen, following their links until none is
better. Blocks of queries take these steps together, as array operations.

Before it answers, each graph is audited: the links of its own vectors are counted
exactly, and the beam is widened until the search finds nearly all links of a vector,
on average over vectors with few links and over those with many. A query whose beam is
filled with links is searched again with a wider one. Where a beam would hold a good part
of the shard, the query is compared with every vector of it instead, so large groups are
counted in full, and so are links that the graph does not lead to.

Equal vectors take part as one, which stands for all of them, so any number of copies
costs no more than their grouping. Every two shards meet: the graph of one answers the
vectors of the other, and a link counts for both its ends. A shard reports how many links
each vector has there, and of the links themselves only enough to tell the connected
groups: one for each vector that asks, and one for each two groups that it brings together.

Defined cases: vectors that are NULL, empty, all zero or hold a NULL or non-finite
component link with nothing and stand alone; rows that repeat an id count as one
vector, the one whose components sort first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.llm.common import components, staged, table
from tributa.llm.vectors import search_shards, usable

ROWS_PER_SHARD = 8192
LINKS = 16
#: Each layer holds one in so many of the vectors of the layer below.
THINNING = 16
FIRST_BEAM = 16
AUDITED = 256
LEAST_RECALL = 0.99
#: A beam holds at most one in so many of a shard's vectors; beyond that, comparing all of them is less work.
WIDEST_BEAM = 16


def _layer_links(matrix: np.ndarray, members: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each vector (row number) up to ``LINKS`` neighbours among ``members``; -1 where there are fewer."""
    links = np.full((len(matrix), LINKS), -1, dtype=np.int32)
    vectors = matrix[members]
    pool = min(2 * LINKS, len(members))
    for at in range(0, len(members), 1024):
        near = vectors[at : at + 1024] @ vectors.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -2
        best = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        best = np.concatenate([best, rng.integers(len(members), size=(len(near), LINKS // 2))], axis=1)
        scores = np.take_along_axis(near, best, 1)
        order = np.argsort(-scores, axis=1, kind="stable")
        best, scores = np.take_along_axis(best, order, 1), np.take_along_axis(scores, order, 1)
        # Keep a neighbour unless a kept one is nearer to it than the vector itself.
        between = np.einsum("bid,bjd->bij", vectors[best], vectors[best])
        kept = np.zeros(best.shape, dtype=bool)
        for j in range(best.shape[1]):
            kept[:, j] = (scores[:, j] > -2) & ~((between[:, j, :] > scores[:, j : j + 1]) & kept).any(axis=1)
        # Free places go to the nearest of the others.
        order = np.argsort(~kept, axis=1, kind="stable")[:, :LINKS]
        chosen = np.take_along_axis(best, order, 1)
        chosen = np.where(np.take_along_axis(scores, order, 1) > -2, members[chosen], -1)
        links[members[at : at + 1024], : chosen.shape[1]] = chosen
    return links


class SmallWorld:
    """The layered graph of one shard of unit vectors."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.matrix, rng = matrix, np.random.default_rng(len(matrix))
        members, self.layers = rng.permutation(len(matrix)), []
        while True:
            self.layers.append(self._both_ways(_layer_links(matrix, np.sort(members), rng)))
            if len(members) <= 2 * LINKS:
                break
            members = members[: -(-len(members) // THINNING)]
        self.entry = int(members[0])

    @staticmethod
    def _both_ways(links: np.ndarray) -> np.ndarray:
        """Add links back, as many as there is room for again."""
        source, place = np.nonzero(links >= 0)
        target = links[source, place]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        fits = place < LINKS
        back = np.full_like(links, -1)
        back[target[fits], place[fits]] = source[fits]
        return np.concatenate([links, back], axis=1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best vectors found for each query and their cosines; -1 and -2 where there are fewer."""
        at = np.full((len(queries), 1), self.entry, dtype=np.int64)
        for links in reversed(self.layers[1:]):
            at = self._walk(queries, at, links, 4)[0]
        return self._walk(queries, at, self.layers[0], beam)

    def _walk(self, queries: np.ndarray, start: np.ndarray, links: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.matrix) + 1), dtype=bool)  # the last column stands for "no link"
        seen[:, -1] = True
        seen[rows, start] = True
        ids = np.full((len(queries), beam), -1, dtype=np.int64)
        scores = np.full((len(queries), beam), -2.0)
        width = min(beam, start.shape[1])
        ids[:, :width] = start[:, :width]
        known = np.einsum("bkd,bd->bk", self.matrix[start[:, :width]], queries)
        scores[:, :width] = np.where(start[:, :width] >= 0, known, -2.0)
        fresh = ids >= 0
        step = max(2, beam // 8)
        live = np.arange(len(queries))
        while len(live):
            # Follow the best vectors of each beam whose links were not followed yet.
            ranked = np.where(fresh[live], scores[live], -3.0)
            best = np.argpartition(-ranked, step - 1, axis=1)[:, :step] if step < beam else np.tile(np.arange(beam), (len(live), 1))
            use = np.take_along_axis(fresh[live], best, 1)
            going = use.any(axis=1)
            live, best, use = live[going], best[going], use[going]
            if not len(live):
                break
            fresh[live[:, None], best] = False
            next_ids = links[np.where(use, ids[live[:, None], best], 0)]
            next_ids = np.where(use[:, :, None], next_ids, -1).reshape(len(live), -1)
            next_ids.sort(axis=1)
            next_ids[:, 1:][next_ids[:, 1:] == next_ids[:, :-1]] = -1
            next_ids[seen[live[:, None], next_ids]] = -1
            seen[live[:, None], next_ids] = True
            q, p = np.nonzero(next_ids >= 0)
            found = np.full(next_ids.shape, -2.0)
            found[q, p] = np.einsum("nd,nd->n", self.matrix[next_ids[q, p]], queries[live[q]])
            all_ids = np.concatenate([ids[live], next_ids], axis=1)
            all_scores = np.concatenate([scores[live], found], axis=1)
            all_fresh = np.concatenate([fresh[live], next_ids >= 0], axis=1)
            top = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
            ids[live], scores[live], fresh[live] = (np.take_along_axis(x, top, 1) for x in (all_ids, all_scores, all_fresh))
        return ids, scores


def _join(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Join the groups ``a[i]`` and ``b[i]``; each vector's entry in ``groups`` is the first vector of its group.

    Returns the pairs that were not joined before, fewer than there are groups.
    """
    apart = a != b
    joined = []
    for x, y in np.unique(np.stack([a[apart], b[apart]], axis=1), axis=0).tolist():
        while groups[x] != x:
            x = int(groups[x])
        while groups[y] != y:
            y = int(groups[y])
        if x != y:
            groups[max(x, y)] = min(x, y)
            joined.append((x, y))
    while (groups[groups] != groups).any():
        groups[:] = groups[groups]
    return joined


def link_search(least: float) -> Callable:
    def index(ids: np.ndarray, matrix: np.ndarray, copies: np.ndarray | None = None) -> Callable:
        original = matrix
        norms = np.sqrt((matrix * matrix).sum(axis=1))
        unit = matrix / norms[:, None]
        graph = SmallWorld(unit.astype(np.float32))
        copies = np.ones(len(ids), dtype=np.int64) if copies is None else copies
        groups = np.arange(len(ids))
        by_id = np.argsort(ids, kind="stable")
        margin = least - 1e-4  # the graph works in single precision; links are decided below in double

        def linked(queries: np.ndarray, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            """``(query numbers, vector numbers)`` of likely links, with wider beams where one was full of links."""
            left = np.arange(len(queries))
            while len(left) and beam * WIDEST_BEAM <= len(ids):
                block = max(1, min(384, 2_000_000 // (beam * 12)))
                again = []
                for at in range(0, len(left), block):
                    some = left[at : at + block]
                    found, scores = graph.search(queries[some], beam)
                    full = scores.min(axis=1) >= margin
                    again.append(some[full])
                    q, p = np.nonzero((scores >= margin) & ~full[:, None])
                    yield some[q], found[q, p]
                left, beam = np.concatenate(again), beam * 4
            for at in range(0, len(left), 256):
                some = left[at : at + 256]
                q, v = np.nonzero(queries[some] @ graph.matrix.T >= margin)
                yield some[q], v

        def recall(sample: np.ndarray, beam: int) -> float:
            """The share of its links that a vector of the sample finds, on average; itself does not count."""
            found = np.zeros(len(sample))
            for q, v in linked(graph.matrix[sample], beam):
                found += np.bincount(q[v != sample[q]], minlength=len(sample))
            return float((found / true[sample]).mean()) if len(sample) else 1.0

        true = np.concatenate([(graph.matrix[at : at + 256] @ graph.matrix.T >= margin).sum(axis=1) for at in range(0, len(ids), 256)]) - 1
        order = np.random.default_rng(1).permutation(len(ids))
        samples = [order[(true[order] > 0) & (true[order] < FIRST_BEAM)][:AUDITED], order[true[order] >= FIRST_BEAM][:AUDITED]]
        beam = FIRST_BEAM
        while beam * WIDEST_BEAM <= len(ids) and min(recall(sample, beam) for sample in samples) < LEAST_RECALL:
            beam *= 2

        def answer(query_ids: np.ndarray, queries: np.ndarray, asking: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
            asking = np.ones(len(query_ids), dtype=np.int64) if asking is None else asking
            sizes = np.sqrt((queries * queries).sum(axis=1))
            links = np.zeros(len(queries), dtype=np.int64)
            back = np.zeros(len(ids), dtype=np.int64)
            # One of the vectors that a query is linked with, or the query itself in its own shard; -1 while there is none.
            place = by_id[np.minimum(np.searchsorted(ids, query_ids, sorter=by_id), len(ids) - 1)]
            guest = ids[place] != query_ids  # this shard's own vectors do not ask where a guest lives
            place = np.where(guest, -1, place)
            joins = [np.empty((0, 2), dtype=np.int64)]
            for q, v in linked((queries / sizes[:, None]).astype(np.float32), beam):
                for part in range(0, len(q), 1 << 18):
                    a, b = q[part : part + (1 << 18)], v[part : part + (1 << 18)]
                    cosine = (queries[a] * original[b]).sum(axis=1) / (sizes[a] * norms[b])
                    good = (cosine >= least) & (query_ids[a] != ids[b])
                    a, b = a[good], b[good]
                    np.add.at(links, a, copies[b])
                    np.add.at(back, b[guest[a]], asking[a[guest[a]]])
                    new, where = np.unique(a, return_index=True)
                    new, where = new[place[new] < 0], where[place[new] < 0]
                    place[new] = b[where]
                    joins.append(np.stack([query_ids[new], ids[b[where]]], axis=1))
                    if pairs := _join(groups, groups[place[a]], groups[b]):
                        joins.append(ids[np.array(pairs)])
            linked_ids = np.concatenate([query_ids[links > 0], ids[back > 0]])
            a, b = np.concatenate(joins).T
            count = np.concatenate([links[links > 0], back[back > 0], np.zeros(len(a), dtype=np.int64)])
            joined = pa.concat_arrays([pa.nulls(len(linked_ids), pa.int64()), pa.array(b)])
            yield pa.record_batch([pa.array(np.concatenate([linked_ids, a])), joined, pa.array(count)], ["vec_id", "joined", "links"])

        return answer

    return index


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each vector; links have a cosine of ``least`` or more."""
    known = vectors.groupBy("vec_id").agg(F.min(F.when(usable(), F.col("embedding"))).alias("embedding"))
    known = staged(known, "near_vectors")
    # Copies of a vector are found by grouping; the smallest id stands for all.
    equal = known.filter("vec_id is not null and embedding is not null").groupBy("embedding")
    searched = staged(equal.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "near_vectors")
    found = search_shards(searched, searched, ROWS_PER_SHARD, link_search(least), "vec_id long, joined long, links long", both_ways=True)
    found = staged(found, "near_vectors")
    groups = components(found.filter("joined is not null").select(F.col("vec_id").alias("a"), F.col("joined").alias("b")))
    links = found.filter("joined is null").groupBy("vec_id").agg(F.sum("links").alias("links"))
    answers = searched.join(links, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return known.join(answers, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))
