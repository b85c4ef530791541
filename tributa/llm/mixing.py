"""Mixing sources to target weights, by a low-discrepancy schedule of equal-token blocks.

The mix is a sequence of slots. Slot ``n`` draws the golden-ratio point
``frac(n * phi)``; the cumulative target weights map that point to a source, so
every stretch of the mix holds the sources in close to their target shares, with
no random draws to keep. The documents of a source are shuffled by a hash and laid
end to end, the line of words is cut into equal blocks, and the k-th slot of a
source takes its k-th block, starting over when the source is used up. The last
block a source needs is cut to length, so a source gives exactly its target,
rounded down.

Nothing passes through one task but tables of one row per source. Positions in a
source and ranks of slots are sums over small cells, then over the rows of a cell,
so a source that holds most of the rows is spread like the others.

Defined cases: NULL or blank texts have size 0 and are never taken; a NULL source
is a source of its own, ordered last; rows that repeat a document are separate
documents; an empty table gives an empty mix. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributa.llm.common import WORD_PATTERN, staged, table

GOLDEN = 0.6180339887498949
#: Documents and slots are summed by cells first; more cells make more, smaller tasks.
CELLS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all words, dealt by weight.

    Weights go to the sources in code-point order, NULL last, over and over. No
    target passes ``most`` times its source; what is over goes to the others by
    weight. That is one common level: ``target = min(most * size, level * weight)``.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    ranked = by_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    open_level = F.when(level * F.col("weight") <= F.col("cap"), level)
    return ranked.withColumn("open_level", open_level).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.max("open_level").over(everything) * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _offsets(rows: DataFrame, group: str, cell: str, order: list[Column], value: Column) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the group, by cell and then ``order``."""
    sums = rows.groupBy(group, cell).agg(F.sum(value).alias("cell_sum"))
    earlier = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col(group).alias("g"), F.col(cell).alias("c"), F.coalesce(F.sum("cell_sum").over(earlier), F.lit(0)).alias("cell_start")
    )
    inside = Window.partitionBy(group, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, F.col(group).eqNullSafe(F.col("g")) & (F.col(cell) == F.col("c")))
        .withColumn("before", F.col("cell_start") + F.col("inside"))
        .drop("g", "c", "cell_start", "inside")
    )


def slot_schedule(spark: SparkSession, targets: DataFrame, block: int) -> DataFrame:
    """``(slot, source, turn)``: which source each slot takes, and its how-manieth block that is.

    Golden-ratio points may leave a source a few slots short of its target; those
    follow at the end. Slots beyond a source's target are left out.
    """
    line = Window.orderBy(F.col("source").asc_nulls_last())
    words, size = F.floor("target"), F.col("source_size")
    # Whole passes over a source take all its blocks, the last of which is short.
    shares = (
        targets.filter(words > 0)
        .withColumn("need", F.floor(words / size) * F.ceil(size / block) + F.ceil(words % size / block))
        .withColumn("upper", F.sum("need").over(line.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("lower", F.col("upper") - F.col("need"))
    )
    total = shares.agg(F.coalesce(F.max("upper"), F.lit(0)), F.count("*")).first()
    slots, sources = int(total[0]), max(int(total[1]), 1)
    # Each source covers the grid steps that its interval touches: at most two per source besides
    # the whole ones, so finding a point's source is an equality join and a comparison.
    step = slots / sources if slots else 1.0
    steps = shares.select(
        "source", "lower", "upper", F.explode(F.sequence(F.floor(F.col("lower") / step), F.floor(F.col("upper") / step))).alias("step")
    )
    point = (F.col("id") * F.lit(GOLDEN)) % F.lit(1.0) * F.lit(float(slots))
    drawn = (
        spark.range(slots)
        .withColumn("point", point)
        .withColumn("step", F.floor(F.col("point") / step))
        .join(steps, "step")
        .filter((F.col("point") >= F.col("lower")) & (F.col("point") < F.col("upper")))
        .select("source", F.col("id").alias("slot"), F.floor(F.col("id") / CELLS).alias("stretch"))
    )
    ranked = _offsets(drawn, "source", "stretch", [F.col("slot")], F.lit(1)).select("source", "slot", F.col("before").alias("turn"))
    counts = drawn.groupBy("source").agg(F.count("*").alias("got"))
    short = (
        shares.alias("s")
        .join(counts.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")), "left")
        .select(F.col("s.source"), "need", F.coalesce("got", F.lit(0)).alias("got"))
        .filter("got < need")
        .select("source", F.explode(F.sequence(F.col("got"), F.col("need") - 1)).alias("turn"))
        .select("source", (F.lit(slots) + F.col("turn")).alias("slot"), "turn")
    )
    return ranked.unionByName(short)


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block: int = 2048
) -> tuple[DataFrame, DataFrame]:
    """The mix, and one row per document with the number of words it gives to the mix.

    ``documents`` has ``doc_id``, ``text``, ``source``. The mix has a row for each
    piece of a document in a slot: ``slot, source, doc_id, start, length`` in words.
    The second table has ``doc_id, size, source, source_size, target, taken``.
    """
    spark = documents.sparkSession
    sizes = staged(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing_sizes")
    targets = staged(source_targets(sizes, weights, share, most), "mixing_targets")
    shuffle = F.xxhash64("doc_id", F.lit("mix"))
    placed = staged(
        _offsets(sizes.withColumn("cell", F.pmod(shuffle, F.lit(CELLS))), "source", "cell", [shuffle, F.col("doc_id"), F.col("size")], F.col("size")),
        "mixing_places",
    )
    known = placed.alias("d").join(F.broadcast(targets.alias("t")), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.doc_id", "d.source", "size", "before", "source_size", "target"
    )
    # A piece is the part of a document in one block of its source's line of words.
    pieces = known.filter("size > 0").withColumn(
        "number", F.explode(F.sequence(F.floor(F.col("before") / block), F.floor((F.col("before") + F.col("size") - 1) / block)))
    )
    schedule = slot_schedule(spark, targets, block)
    blocks = F.ceil(F.col("source_size") / block)
    turns = (
        schedule.alias("s")
        .join(F.broadcast(targets.alias("t")), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "slot", "turn", "target", (F.col("turn") % blocks).alias("number"), F.floor(F.col("turn") / blocks).alias("epoch"), "source_size")
        # The last block of a line is short, so a source's words so far are counted along the line.
        .withColumn("sofar", F.col("epoch") * F.col("source_size") + F.col("number") * block)
        .withColumn("until", F.least(F.lit(block), F.floor("target") - F.col("sofar")) + F.col("number") * block)
        .select("source", "slot", "number", "until")
    )
    first = F.greatest(F.col("before"), F.col("p.number") * block)
    last = F.least(F.col("before") + F.col("size"), (F.col("p.number") + 1) * block, F.col("until"))
    mix = (
        pieces.alias("p")
        .join(turns.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")) & (F.col("p.number") == F.col("t.number")))
        .select("slot", "p.source", "doc_id", "before", (first - F.col("before")).alias("start"), (last - first).alias("length"))
        .filter("length > 0")
    )
    taken = mix.groupBy("source", "doc_id", "before").agg(F.sum("length").alias("taken"))
    same_place = (
        F.col("k.source").eqNullSafe(F.col("m.source")) & (F.col("k.doc_id").eqNullSafe(F.col("m.doc_id"))) & (F.col("k.before") == F.col("m.before")) & (F.col("size") > 0)
    )
    result = known.alias("k").join(taken.alias("m"), same_place, "left").select(
        "k.doc_id", "size", "k.source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return mix.drop("before"), result


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix of all documents uses each of them."""
    _, result = mix_sources(table(spark, tables_dir, "documents"))
    return result.select("doc_id", "size", "source_size", "target", "taken", "source")
