"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from tributa.sources.schemas import TABLES


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``tables_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    """A hashable, engine-neutral form of one cell."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, Decimal)):
        d = Decimal(value)
        return ("n", str(d.normalize()) if d != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", round(value, 6))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "tolist"):
        return tuple(canon(v) for v in value.tolist())
    return value


def rows_multiset(rows) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, con, sql: str) -> None:
    """The Spark result and the SQL result hold the same rows, as multisets."""
    got = rows_multiset(spark_rows(spark_df))
    want = rows_multiset(duck_rows(con, sql))
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} sql={sum(want.values())}\n"
            f"only in sql: {missing}\nonly in spark: {extra}"
        )
