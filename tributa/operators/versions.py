"""Operators over versioned records: latest version per key and previous values.

Returns, headers and plan snapshots are versioned rows: an amendment or a new
snapshot is a new row with the same business key. These operators pick one row
per key or look back along a series, always with an explicit total order so that
the result does not depend on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every ``keys`` group under ``order``.

    ``order`` must spell out NULL placement (``desc_nulls_last()`` and so on):
    the default placement differs between engines. Spark plans this as a
    shuffle by ``keys`` followed by a per-group limit, with no global sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def previous_values(
    df: DataFrame,
    series_keys: Sequence[str],
    order: Sequence[Column],
    measures: dict[str, str],
) -> DataFrame:
    """Add, for each ``measure → name``, the value of the previous row of the series.

    "Previous" is the previous row in ``order`` within ``series_keys``; gaps in
    the ordering column are skipped over. The first row of a series gets NULL.
    All lags share one window, hence one sort.
    """
    w = Window.partitionBy(*series_keys).orderBy(*order)
    return df.withColumns({name: F.lag(F.col(m)).over(w) for m, name in measures.items()})


def asof_max_version(
    df: DataFrame,
    versions: DataFrame,
    on: list[tuple[Column, str]],
    as_of: Column,
    version: str,
    time: str,
    *,
    id_column: str,
    known_name: str = "version_conocida",
    final_name: str = "version_final",
) -> DataFrame:
    """Highest version known at a given time, beside the highest version overall.

    For each row of ``df`` (identified by ``id_column``), ``versions`` rows match
    on the equality pairs ``on`` (an expression of ``df``, a column of
    ``versions``). ``known_name`` is the highest ``version`` among matches with
    ``time`` at or before ``as_of``; ``final_name`` the highest among all
    matches; both NULL without matches. The equality keys keep this a hash or
    sort-merge join with a residual comparison, never a nested loop.
    """
    right = versions.select(
        *[F.col(c).alias(f"__k{i}") for i, (_, c) in enumerate(on)],
        F.col(version).alias("__ver"),
        F.col(time).alias("__time"),
    )
    left = df.select(
        F.col(id_column).alias("__id"),
        *[expr.alias(f"__l{i}") for i, (expr, _) in enumerate(on)],
        as_of.alias("__asof"),
    )
    cond = None
    for i in range(len(on)):
        c = left[f"__l{i}"] == right[f"__k{i}"]
        cond = c if cond is None else cond & c
    matched = left.join(right, cond, "left").groupBy("__id").agg(
        F.max(F.when(F.col("__time") <= F.col("__asof"), F.col("__ver"))).alias(known_name),
        F.max("__ver").alias(final_name),
    )
    return df.join(matched.withColumnRenamed("__id", id_column), id_column, "left")


def totals_before(events: DataFrame, moments: DataFrame, key: str, time: str, totals: Sequence[str]) -> DataFrame:
    """For each ``(key, time)`` of ``moments``, the sums of ``totals`` over the key's events strictly before that time.

    Events are added up per key and time first, so a window holds one row for each
    time at which something happened, not one for each event. Rows without a time are left out.
    """
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in totals]
    asked = moments.select(key, time, *[F.lit(None).cast("bigint").alias(name) for name in totals])
    timeline = events.select(key, time, *totals).unionByName(asked).filter(F.col(time).isNotNull()).groupBy(key, time).agg(*sums)
    before = Window.partitionBy(key).orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    return timeline.select(key, time, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in totals])
