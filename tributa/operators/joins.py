"""Join helpers that keep NULL keys and key skew under control.

Reports often need a per-group value (a balance, a count of kinds, a rank of a
date) on every row. Computing it with a window puts each group in one task, so
one hot key (a large taxpayer, or every row with a missing account key) becomes
one huge task. These helpers instead pre-aggregate the group values, which
Spark combines map side before the shuffle, and join the small summary back.
The join is a sort-merge join that adaptive execution can split when one key is
hot, or a broadcast join when the summary proves small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_R = "__r_"


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping ``left``'s key columns only."""
    renamed = right.select(
        *[F.col(k).alias(_R + k) for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[_R + k]) for k in keys])
    return left.join(renamed, cond, how).drop(*[_R + k for k in keys])


def attach_group_values(df: DataFrame, keys: Sequence[str], **aggregates) -> DataFrame:
    """Add per-group aggregates of ``df`` to each of its rows, NULL keys grouping together.

    Equivalent to ``agg.over(Window.partitionBy(keys))`` for every aggregate, but
    planned as a partial aggregation and a join instead of one task per group.
    """
    summary = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggregates.items()])
    return join_null_safe(df, summary, keys)
