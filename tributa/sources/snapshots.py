"""Versioned table snapshots on any Hadoop-compatible file system.

Parquet files cannot be updated in place, and overwriting a folder that the
plan is still reading destroys it. Mutable tables (headers, queue, return
lines) are therefore kept as numbered snapshots::

    <root>/<table>/v000001/part-*.parquet  _SUCCESS
    <root>/<table>/v000002/...

A writer always adds the next number; a reader takes the highest number whose
``_SUCCESS`` marker exists, so a write interrupted by a lost job is simply
ignored and the previous snapshot stays current. One writer per table is
assumed.

Headers and return lines are stored by year (``anio=2023/``). A run that
changes only some years writes only those years; the other years stay in the
folders of earlier snapshots. Each snapshot of such a table ends with a small
layout file, ``v000002.parts``, naming for every year the snapshot folder that
holds it::

    anio=2023	v000002
    anio=2022	v000001

The layout is written after the data job has committed, and a snapshot without one
is ignored, so the rule above (an interrupted write leaves the previous
snapshot current) holds for partial writes too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributa.sources.schemas import schema_of

_PREFIX = "v"
_LAYOUT = ".parts"

# Tables stored by year, and their partition column. A de-accumulation or a
# header load never moves a row to another year, so runs rewrite only the years
# they change.
PARTITION_COLUMN = {"cabecera_dj": "anio", "detalle_dj": "anio"}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def _committed_versions(spark: SparkSession, root: str, table: str) -> list[int]:
    fs, jpath, jvm = _fs_and_path(spark, f"{root.rstrip('/')}/{table}")
    if not fs.exists(jpath):
        return []
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if table in PARTITION_COLUMN:
            # The layout file is written last, once the data has committed.
            number = name[len(_PREFIX) : -len(_LAYOUT)]
            if name.startswith(_PREFIX) and name.endswith(_LAYOUT) and number.isdigit():
                versions.append(int(number))
            continue
        if not (status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit()):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name[1:]))
    return sorted(versions)


def _all_versions(spark: SparkSession, root: str, table: str) -> list[int]:
    fs, jpath, _ = _fs_and_path(spark, f"{root.rstrip('/')}/{table}")
    if not fs.exists(jpath):
        return []
    return sorted(
        int(s.getPath().getName()[1:])
        for s in fs.listStatus(jpath)
        if s.getPath().getName().startswith(_PREFIX) and s.getPath().getName()[1:].isdigit()
    )


def snapshot_path(root: str, table: str, version: int) -> str:
    return f"{root.rstrip('/')}/{table}/{_PREFIX}{version:06d}"


def _layout_path(root: str, table: str, version: int) -> str:
    return snapshot_path(root, table, version) + _LAYOUT


def _read_layout(spark: SparkSession, root: str, table: str, version: int) -> dict[str, str]:
    """Partition folder name to the snapshot folder holding it, for one snapshot."""
    fs, jpath, jvm = _fs_and_path(spark, _layout_path(root, table, version))
    stream = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(jpath), "UTF-8"))
    layout = {}
    try:
        line = stream.readLine()
        while line is not None:
            if line.strip():
                part, folder = line.split("\t")
                layout[part] = folder
            line = stream.readLine()
    finally:
        stream.close()
    return layout


def _write_layout(spark: SparkSession, root: str, table: str, version: int, layout: dict[str, str]) -> None:
    fs, jpath, _ = _fs_and_path(spark, _layout_path(root, table, version))
    text = "".join(f"{part}\t{folder}\n" for part, folder in sorted(layout.items()))
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _partition_folders(spark: SparkSession, path: str, column: str) -> list[str]:
    fs, jpath, _ = _fs_and_path(spark, path)
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(jpath)
        if s.isDirectory() and s.getPath().getName().startswith(f"{column}=")
    )


def partition_folder(column: str, value) -> str:
    """Folder name Spark gives the partition holding ``value`` of ``column`` (NULL has its own name)."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def latest_version(spark: SparkSession, root: str, table: str) -> int | None:
    versions = _committed_versions(spark, root, table)
    return versions[-1] if versions else None


def read_latest(
    spark: SparkSession, root: str, table: str, initial: DataFrame | None = None
) -> DataFrame:
    """The current snapshot of ``table``, or ``initial`` when none was written yet."""
    version = latest_version(spark, root, table)
    if version is None:
        if initial is None:
            raise FileNotFoundError(f"no committed snapshot of {table} under {root}")
        return initial
    schema = schema_of(table)
    if table not in PARTITION_COLUMN:
        return spark.read.schema(schema).parquet(snapshot_path(root, table, version))
    by_folder: dict[str, list[str]] = {}
    for part, folder in _read_layout(spark, root, table, version).items():
        by_folder.setdefault(folder, []).append(part)
    base = f"{root.rstrip('/')}/{table}"
    # One scan per snapshot folder still in use (at most one per year); each
    # keeps partition pruning on the year.
    scans = [
        spark.read.schema(schema).option("basePath", f"{base}/{folder}").parquet(*[f"{base}/{folder}/{p}" for p in parts])
        for folder, parts in sorted(by_folder.items())
    ]
    if not scans:
        return spark.createDataFrame([], schema)
    df = scans[0]
    for scan in scans[1:]:
        df = df.unionByName(scan)
    # A partitioned read returns the partition column last; keep the declared order.
    return df.select(*[f.name for f in schema.fields])


def write_snapshot(
    df: DataFrame, root: str, table: str, *, partitions: list | None = None
) -> str:
    """Write ``df`` as the next snapshot of ``table`` and return its path.

    Columns are written by name in declared order. A half-written folder left by
    an earlier failure is skipped over, never reused or deleted.

    For a table stored by year, ``partitions`` lists the years that ``df``
    replaces; ``df`` then holds the whole new content of those years and
    nothing else, and every other year is kept from the current snapshot.
    Without ``partitions`` the snapshot replaces the whole table.
    """
    spark = df.sparkSession
    existing = _all_versions(spark, root, table)
    version = (existing[-1] + 1) if existing else 1
    path = snapshot_path(root, table, version)
    ordered = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema_of(table).fields])
    writer = ordered.write.mode("errorifexists")
    column = PARTITION_COLUMN.get(table)
    if column is None:
        if partitions is not None:
            raise ValueError(f"{table} is not stored by partition")
        writer.parquet(path)
        return path
    layout: dict[str, str] = {}
    if partitions is not None:
        current = latest_version(spark, root, table)
        if current is None:
            raise ValueError(f"no snapshot of {table} under {root} to keep the other partitions from")
        replaced = {partition_folder(column, v) for v in partitions}
        layout = {
            p: f for p, f in _read_layout(spark, root, table, current).items() if p not in replaced
        }
    writer.partitionBy(column).parquet(path)
    name = path.rsplit("/", 1)[1]
    layout.update({part: name for part in _partition_folders(spark, path, column)})
    _write_layout(spark, root, table, version, layout)
    return path


def write_result(df: DataFrame, path: str) -> DataFrame:
    """Write a job's result table to ``path`` and return it read back from there.

    Reading back gives callers a stable result with a short lineage: later
    actions re-read the written files instead of recomputing the job.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
