"""Small input tables built row by row for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tributa.sources.schemas import schema_of


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with ``table``'s declared schema; columns missing from a row are NULL."""
    schema = schema_of(table)
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def write_table(df: DataFrame, folder: str, table: str) -> str:
    path = os.path.join(folder, f"{table}.parquet")
    df.write.parquet(path)
    return path


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
