"""Running the stateful jobs against a snapshot store.

A state root holds numbered snapshots of the mutable tables (headers, queue,
return lines) and the run logs (outcomes, rejects). Each run reads the current
snapshots, or the given initial tables on the first run, and writes new
snapshots in a fixed order (headers and lines only for the years the run
changes):

1. headers, 2. queue, 3. return lines, then the logs.

A run stopped after step 1 is recovered by the next run: the filings whose
headers were written are found in the headers and marked ``S`` instead of being
loaded twice. Intermediate results used by several writes are persisted once
(a lost executor recomputes its part from lineage, since every step is
deterministic) and released at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.plans import deaccumulation, header_load, restatement, revenue
from tributa.sources.schemas import schema_of
from tributa.sources.snapshots import latest_version, read_latest, write_snapshot


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def distinct_years(df: DataFrame) -> list:
    """Distinct values of the one-column ``df``: a handful of years, small enough to bring to the driver."""
    return [r[0] for r in df.distinct().collect()]


def in_years(df: DataFrame, years: list) -> DataFrame:
    known = [y for y in years if y is not None]
    keep = F.col("anio").isin(*known) if known else F.lit(False)
    if len(known) < len(years):
        keep = keep | F.col("anio").isNull()
    return df.filter(keep)


def run_header_load(
    spark: SparkSession,
    state_root: str,
    *,
    records: DataFrame,
    personas: DataFrame,
    calendar: DataFrame,
    initial_cabecera: DataFrame,
    initial_queue: DataFrame,
    run_ts: dt.datetime,
) -> DataFrame:
    """Load pending filings into the header snapshot; return the outcome per candidate."""
    stored = latest_version(spark, state_root, "cabecera_dj") is not None
    cabecera = read_latest(spark, state_root, "cabecera_dj", initial_cabecera)
    queue = read_latest(spark, state_root, "transacciones_proceso", initial_queue)
    classified = _persist(header_load.classify(records, queue, cabecera, personas))
    added = _persist(header_load.new_headers(classified, personas, calendar))
    try:
        load = header_load.load_return_headers(
            records, queue, cabecera, personas, calendar, run_ts, classified=classified, added=added
        )
        if not stored:
            write_snapshot(load.cabecera, state_root, "cabecera_dj")
        else:
            # New headers, and the headers whose last-filing flag they change
            # (same taxpayer and period), lie in these years; the rest is kept.
            periods = added.select("cuit", "anticipo").distinct()
            years = distinct_years(
                cabecera.join(periods, ["cuit", "anticipo"], "left_semi").select("anio").unionByName(added.select("anio"))
            )
            if years:
                write_snapshot(in_years(load.cabecera, years), state_root, "cabecera_dj", partitions=years)
        write_snapshot(load.queue, state_root, "transacciones_proceso")
        write_snapshot(load.rejects, state_root, "rechazos_carga")
        path = write_snapshot(load.outcomes, state_root, "resultado_carga")
    finally:
        added.unpersist()
        classified.unpersist()
    return spark.read.schema(schema_of("resultado_carga")).parquet(path)


def run_deaccumulation(
    spark: SparkSession,
    state_root: str,
    *,
    initial_lines: DataFrame,
    initial_cabecera: DataFrame,
    initial_queue: DataFrame,
    ready_states=("S",),
) -> DataFrame:
    """De-accumulate ready lines into a new line snapshot; return the updated lines."""
    stored = latest_version(spark, state_root, "detalle_dj") is not None
    lines = read_latest(spark, state_root, "detalle_dj", initial_lines)
    cabecera = read_latest(spark, state_root, "cabecera_dj", initial_cabecera)
    queue = read_latest(spark, state_root, "transacciones_proceso", initial_queue)
    if not stored:
        result = deaccumulation.deaccumulate_returns(lines, cabecera, queue, ready_states)
        write_snapshot(result.lines, state_root, "detalle_dj")
    else:
        # Only pending lines can change, and a line's previous month lies in its
        # own year, so the run reads and rewrites only the years with pending lines.
        years = distinct_years(lines.filter(deaccumulation.is_pending()).select("anio"))
        result = deaccumulation.deaccumulate_returns(in_years(lines, years), cabecera, queue, ready_states)
        if years:
            write_snapshot(result.lines, state_root, "detalle_dj", partitions=years)
    write_snapshot(result.rejects, state_root, "rechazos_detalle")
    return read_latest(spark, state_root, "detalle_dj")


def run_load_then_deaccumulate(
    spark: SparkSession,
    state_root: str,
    *,
    records: DataFrame,
    personas: DataFrame,
    calendar: DataFrame,
    initial_cabecera: DataFrame,
    initial_queue: DataFrame,
    initial_lines: DataFrame,
    run_ts: dt.datetime,
) -> DataFrame:
    """Load pending filings, then de-accumulate every ready line, loaded-now headers included.

    Headers loaded by this run have queue status ``C``, so the de-accumulation
    treats both ``S`` and ``C`` as ready.
    """
    run_header_load(
        spark,
        state_root,
        records=records,
        personas=personas,
        calendar=calendar,
        initial_cabecera=initial_cabecera,
        initial_queue=initial_queue,
        run_ts=run_ts,
    )
    return run_deaccumulation(
        spark,
        state_root,
        initial_lines=initial_lines,
        initial_cabecera=initial_cabecera,
        initial_queue=initial_queue,
        ready_states=("S", "C"),
    )


def run_monthly_close(spark: SparkSession, state_root: str, **inputs) -> DataFrame:
    """Load pending filings, de-accumulate ready lines and total every month; return the totals.

    ``inputs`` are those of ``run_load_then_deaccumulate``. Headers, queue, lines, rejects
    and totals are all written to ``state_root``, and a further run starts from what is
    written there. Without new filings it finds nothing to do and gives the same totals.
    """
    lines = run_load_then_deaccumulate(spark, state_root, **inputs)
    totals = revenue.monthly_totals(lines, read_latest(spark, state_root, "cabecera_dj"))
    return spark.read.schema(schema_of("cierre_mensual")).parquet(write_snapshot(totals, state_root, "cierre_mensual"))


def run_restatement(spark: SparkSession, state_root: str, *, initial_lines: DataFrame, initial_cabecera: DataFrame) -> DataFrame:
    """Correct monthly amounts that later amendments left out of date; return the corrections.

    What was found is written first; corrected lines and rejects follow from it. After
    the first run only the years with corrections are written.
    """
    stored = latest_version(spark, state_root, "detalle_dj") is not None
    lines = read_latest(spark, state_root, "detalle_dj", initial_lines)
    reviewed = restatement.review_monthly_amounts(lines, read_latest(spark, state_root, "cabecera_dj", initial_cabecera))
    write_snapshot(reviewed, state_root, "revision_mensual")
    reviewed = read_latest(spark, state_root, "revision_mensual")
    found = restatement.corrections(reviewed)
    write_snapshot(reviewed.filter(reviewed["motivo"].isNotNull()), state_root, "rechazos_detalle")
    if not stored:
        write_snapshot(restatement.corrected_lines(lines, found), state_root, "detalle_dj")
    elif years := distinct_years(found.select("anio")):
        write_snapshot(restatement.corrected_lines(in_years(lines, years), found), state_root, "detalle_dj", partitions=years)
    return found


def current(spark: SparkSession, state_root: str, table: str, initial: DataFrame | None = None) -> DataFrame:
    """The current snapshot of ``table`` in ``state_root``."""
    return read_latest(spark, state_root, table, initial)


def run_timestamp() -> dt.datetime:
    """Processing time of a run, taken once so every row of the run carries the same stamp."""
    return dt.datetime.now().replace(microsecond=0)
