"""Operators for incremental, state-table jobs: pending work, keyed updates, rejects.

State tables (a load queue, loaded headers, return lines) are rewritten as new
snapshots by each run. These operators express the row-level changes as joins,
so a run is one set-based pass however many rows it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCH = "__matched"


def pending(df: DataFrame, status: str, final_states: Sequence[str]) -> DataFrame:
    """Rows whose ``status`` is not final; a NULL status (never tried) is pending."""
    return df.filter(F.col(status).isNull() | ~F.col(status).isin(*final_states))


def split_new_existing(incoming: DataFrame, target: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(new, existing)``: incoming rows whose key is absent from / present in ``target``."""
    present = target.select(*keys).distinct()
    return incoming.join(present, list(keys), "left_anti"), incoming.join(present, list(keys), "left_semi")


def keyed_update(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite columns of ``target`` rows whose key appears in ``changes``.

    ``changes`` holds the keys and the new values of some columns, one row per
    key. A matched row takes the new values, NULL included; other rows and
    columns are unchanged. Planned as one left join.
    """
    new_cols = [c for c in changes.columns if c not in keys]
    renamed = changes.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in new_cols]).withColumn(
        _MATCH, F.lit(True)
    )
    joined = target.join(renamed, list(keys), "left")
    out = joined.withColumns(
        {c: F.when(F.col(_MATCH), F.col(f"__new_{c}")).otherwise(F.col(c)) for c in new_cols}
    )
    return out.select(*target.columns)


def quarantine(df: DataFrame, reason: Column, reason_name: str = "motivo") -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)``: rows whose ``reason`` is NULL, and the others with their reason."""
    tagged = df.withColumn(reason_name, reason)
    return tagged.filter(F.col(reason_name).isNull()).drop(reason_name), tagged.filter(F.col(reason_name).isNotNull())
