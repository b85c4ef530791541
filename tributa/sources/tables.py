"""Reading the input tables.

Each table is one Parquet dataset named ``<table>.parquet`` under a folder
(or a versioned snapshot folder written by :mod:`tributa.sources.snapshots`).
Reading applies the declared schema so that column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributa.sources.schemas import schema_of


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read ``table`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(tables_dir, table))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    schema: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` from another database, cast to its declared schema.

    ``table`` is the remote name, which may be qualified; ``schema`` names the
    declared table if that is not the name's last part.

    Give ``partition_column`` with bounds and ``num_partitions`` so that the
    read is split into parallel range queries instead of one connection;
    filters applied afterwards are pushed into the remote query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    raw = reader.load()
    declared = schema_of(schema or table.rpartition(".")[2].strip('"`').lower())
    lowered = {c.lower(): c for c in raw.columns}
    return raw.select(
        [raw[lowered[f.name.lower()]].cast(f.dataType).alias(f.name) for f in declared.fields]
    )


class Tables:
    """Lazy access to the input tables of one folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, table)
