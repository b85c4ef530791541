"""Shared pieces of the streaming runners: sources, idempotent batch sinks, run loops.

Every runner reads its arriving table with Structured Streaming, processes
micro-batches with ``foreachBatch`` and stops when the available input is
drained (``trigger(availableNow=True)``). Progress and aggregation state live
in a checkpoint folder, so a stopped runner resumes where it left off.

Batch outputs are written to ``<root>/epoch=<id>`` with overwrite, so a batch
replayed after a failure rewrites the same folder instead of adding rows twice.
No watermark is set: late filings, amendments and movements are legitimate
and must still count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributa.sources.schemas import schema_of

EPOCH = "__epoch"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(
    spark: SparkSession, path: str, table: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of ``table`` with its declared schema.

    ``path`` is either a folder receiving the table's files, or one Parquet
    file, in which case its folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def epoch_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/{EPOCH}={epoch}"


def write_epoch(df: DataFrame, root: str, epoch: int, partition: str | None = None) -> None:
    """Write one micro-batch's rows under its epoch, replacing a half-written earlier attempt."""
    df.write.mode("overwrite").parquet(epoch_path(root, epoch), partitionBy=partition)


def epochs_in(spark: SparkSession, root: str) -> list[int]:
    """The epochs written completely under ``root``, in order."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(
        int(s.getPath().getName().removeprefix(f"{EPOCH}="))
        for s in fs.listStatus(p)
        if s.getPath().getName().startswith(f"{EPOCH}=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )


def read_epochs(spark: SparkSession, root: str, schema, *, after: int = -1) -> DataFrame | None:
    """The epochs later than ``after`` under ``root`` with an ``__epoch`` column, or None if there are none."""
    epochs = [epoch_path(root, e) for e in epochs_in(spark, root) if e > after]
    if not epochs:
        return None
    return spark.read.schema(schema).option("basePath", root).parquet(*epochs)


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest epoch per key, NULL keys grouping together.

    Aggregation state rows emitted in update mode carry the group's full
    current value, so the last emitted row of a key is its final value.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(EPOCH).desc())
    return updates.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn", EPOCH)


def current_totals(spark: SparkSession, root: str, keys: Sequence[str], schema) -> DataFrame:
    """The last emitted row of every group, after a run has ended.

    The rows are kept under ``<root>/totals``, so the next run reads one row for each
    group and the updates written since, however many runs came before.
    """
    updates, totals = f"{root}/updates", f"{root}/totals"
    written = epochs_in(spark, totals)
    last = written[-1] if written else -1
    kept = spark.read.schema(schema).parquet(epoch_path(totals, last)) if written else spark.createDataFrame([], schema)
    news = read_epochs(spark, updates, schema, after=last)
    if news is None:
        return kept
    upto = epochs_in(spark, updates)[-1]
    write_epoch(latest_per_key(kept.withColumn(EPOCH, F.lit(last)).unionByName(news), keys), totals, upto)
    return spark.read.schema(schema).parquet(epoch_path(totals, upto))


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    *,
    output_mode: str = "append",
) -> None:
    """Run ``handle`` on every micro-batch of the available input, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
