"""Global ordering with 1-based positions, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributa.session import work_dir

_ID = "__mid"
_PART = "__part"


def with_position(df: DataFrame, order: Sequence[Column], name: str = "posicion") -> DataFrame:
    """Sort ``df`` by ``order`` and number the rows 1, 2, … in that order.

    ``row_number()`` over an unpartitioned window would move every row to one
    task. Instead the sort is range-partitioned across the cluster; each sorted
    partition numbers its rows locally (``monotonically_increasing_id`` keeps the
    partition index in its upper bits), and the running total of the partition
    sizes, a table with one row per partition, gives each partition's offset.
    The sorted rows are checkpointed first so both passes see the same rows in
    the same partitions. Rows equal in every ordering column take consecutive
    positions in an unspecified order.
    """
    work_dir(df.sparkSession)
    ranked = df.orderBy(*order).withColumn(_ID, F.monotonically_increasing_id()).checkpoint()
    ranked = ranked.withColumn(_PART, F.shiftright(F.col(_ID), 33))
    sizes = ranked.groupBy(_PART).agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        _PART,
        (F.sum("__size").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    local = F.col(_ID) - F.shiftleft(F.col(_PART), 33)
    return (
        ranked.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + local + 1).cast("bigint"))
        .drop(_ID, _PART, "__offset")
    )
