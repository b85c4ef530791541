"""Sharding documents by a minimax contiguous partition of atomic groups.

Equal texts belong together. A hash of the text puts every document into one of
``GROUPS`` ordered atomic groups, so equal texts share a group, and one aggregation
gives the group sizes: a table of bounded size, however many documents there are.
A binary search then finds the smallest shard capacity for which a greedy pass
from the left needs no more than the given number of shards. A greedy pass from the
right gives the earliest point where each shard may end under that capacity, and
the shards are cut there or as soon after as brings them closest to equal sizes.

All steps are DataFrame expressions. Ranks inside a shard are counted by small
cells first, so a large group of copies is spread over many tasks.

Defined cases: NULL texts count as empty (no bytes) and stay together with empty
ones; repeated rows are separate documents; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributa.llm.common import staged, table

#: Number of ordered atomic groups; a shard's size is exact to about one group.
GROUPS = 1 << 14
#: Ranks are counted within this many cells of a shard first.
CELLS = 4096


def _greedy(sizes: Column, capacity: Column) -> Column:
    """Fill shards of ``capacity`` one after the other; returns ``(load, ends)``, ends as group counts."""
    start = F.struct(F.lit(0).cast("long").alias("load"), F.lit(0).alias("seen"), F.array().cast("array<int>").alias("ends"))

    def add(state: Column, size: Column) -> Column:
        full = state["load"] + size > capacity
        return F.struct(
            F.when(full, size).otherwise(state["load"] + size).alias("load"),
            (state["seen"] + 1).alias("seen"),
            F.when(full, F.concat(state["ends"], F.array(state["seen"]))).otherwise(state["ends"]).alias("ends"),
        )

    return F.aggregate(sizes, start, add)


def _smallest_capacity(sizes: Column, total: Column, shards: int) -> Column:
    """Binary search between the largest group (or an even share) and the sum of both."""
    low = F.greatest(F.array_max(sizes), F.ceil(total / shards)).cast("long")
    start = F.struct(low.alias("low"), (low + F.array_max(sizes)).alias("high"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("long")
        needed = F.aggregate(
            sizes,
            F.struct(F.lit(0).cast("long").alias("load"), F.lit(1).alias("shards")),
            lambda s, size: F.when(
                s["load"] + size > middle, F.struct(size.alias("load"), (s["shards"] + 1).alias("shards"))
            ).otherwise(F.struct((s["load"] + size).alias("load"), s["shards"].alias("shards"))),
        )["shards"]
        return F.when(needed <= shards, F.struct(state["low"].alias("low"), middle.alias("high"))).otherwise(
            F.struct((middle + 1).alias("low"), F.greatest(middle + 1, state["high"]).alias("high"))
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), start, halve)["high"]


def shard_cuts(sizes: DataFrame, shards: int) -> list[int]:
    """The first group of every shard but the first, from ``(grp, size)``: groups may be missing, sizes above 0."""
    flat = staged(
        sizes.agg(F.array_sort(F.collect_list(F.struct("grp", "size"))).alias("groups")).select(
            F.col("groups.grp").alias("ids"), F.col("groups.size").alias("sizes")
        ),
        "shard_groups",
    ).filter(F.size("ids") > 0)
    summed = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    found = flat.select(_smallest_capacity(F.col("sizes"), summed, shards).alias("capacity"), summed.alias("total"), F.size("sizes").alias("n")).first()
    if not found:
        return []
    # Filling from the right gives the earliest group at which each later shard may start.
    back = flat.select(_greedy(F.reverse("sizes"), F.lit(found["capacity"]))["ends"].alias("ends")).first()["ends"]
    starts = [0] * (shards - 1 - len(back)) + [found["n"] - end for end in reversed(back)]
    earliest = F.array(*[F.lit(x) for x in starts])
    start = F.struct(
        F.lit(0).cast("long").alias("load"), F.lit(0).cast("long").alias("done"), F.lit(0).alias("seen"), F.array().cast("array<int>").alias("cuts")
    )

    def place(state: Column, size: Column) -> Column:
        closed = F.size(state["cuts"])
        even = (F.lit(found["total"]) - state["done"]) / (F.lit(shards) - closed)
        may = (closed < shards - 1) & (state["load"] > 0) & (state["seen"] >= F.get(earliest, closed))
        must = state["load"] + size > found["capacity"]
        return F.when(
            may & (must | (state["load"] + size - even > even - state["load"])),
            F.struct(
                size.alias("load"),
                (state["done"] + state["load"]).alias("done"),
                (state["seen"] + 1).alias("seen"),
                F.concat(state["cuts"], F.array(state["seen"])).alias("cuts"),
            ),
        ).otherwise(
            F.struct((state["load"] + size).alias("load"), state["done"].alias("done"), (state["seen"] + 1).alias("seen"), state["cuts"].alias("cuts"))
        )

    cuts = F.aggregate("sizes", start, place)["cuts"]
    return list(flat.select(cuts.alias("at"), "ids").select(F.transform("at", lambda i: F.get("ids", i)).alias("cuts")).first()["cuts"])


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row: shards of near equal bytes, equal texts together.

    ``size`` is the text's UTF-8 bytes plus 1; ``slot`` numbers the rows of a shard from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("grp"),
        ),
        "shard_rows",
    )
    cuts = shard_cuts(rows.groupBy("grp").agg(F.sum("size").alias("size")), shards)
    shard = sum((F.when(F.col("grp") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    dealt = rows.withColumn("shard", shard.cast("int")).withColumn("cell", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(CELLS)))
    counts = dealt.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size"))
    return (
        dealt.withColumn("inside", inside)
        .join(starts, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("inside") - 1).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    return shard_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
