"""Streaming runners of the stateful jobs: header load and de-accumulation.

Both keep what arrives, and their tables as snapshots (see
:mod:`tributa.sources.snapshots`). Every micro-batch works out the filings or years
it brings rows for from all their rows so far, so one batch or many give the same
result. What arrived is stored by bucket of filings or by year, and a batch reads only
the buckets or years it touches. Work that waits for other tables (a filing not queued
yet, a line whose header is missing) is retried once, after the input is drained.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.operators.incremental import keyed_update
from tributa.plans import deaccumulation, header_load, runs
from tributa.sources.schemas import columns_of, schema_of
from tributa.sources.snapshots import latest_version, read_latest, write_snapshot
from tributa.streaming.common import (
    EPOCH,
    read_epochs,
    run_available,
    stream_table,
    write_epoch,
)

#: Received filing records are stored in this many parts, by hash of the filing. The
#: number is part of the stored layout: a stream has to resume with the one it began with.
FILING_BUCKETS = 128
_BUCKET = "__bucket"
#: Rows that one task stores of the return lines that arrive. It sorts them by year in memory.
LINES_PER_TASK = 300_000


def _bucket() -> Column:
    return F.pmod(F.hash("transaccion_afip"), F.lit(FILING_BUCKETS))


def keep_records(batch: DataFrame, received: str, epoch: int) -> None:
    """Store the filing records of one micro-batch by bucket of filings."""
    records = batch.select(*columns_of("disquete_registros"), _bucket().alias(_BUCKET))
    write_epoch(records.hint("rebalance", F.col(_BUCKET)), received, epoch, partition=_BUCKET)


def records_of(received: DataFrame, filings: DataFrame) -> DataFrame:
    """All ``received`` records of ``filings``; only the buckets that hold them are read."""
    buckets = [r[0] for r in filings.select(_bucket()).distinct().collect()]
    return received.filter(F.col(_BUCKET).isin(buckets)).join(filings, "transaccion_afip", "left_semi")


def keep_lines(batch: DataFrame, received: str, epoch: int) -> None:
    """Store the return lines of one micro-batch by year.

    Files compress lines so well that one may hold millions. The lines are therefore dealt
    to tasks by their number, in an order that gives most tasks lines of a single year.
    """
    lines = batch.select(*columns_of("detalle_dj"))
    tasks = lines.count() // LINES_PER_TASK + 1
    dealt = lines.repartitionByRange(tasks, "anio", "numero_cuota", "cuit", "actividad") if tasks > 1 else lines
    write_epoch(dealt, received, epoch, partition="anio")


def filing_stream_load(
    spark: SparkSession,
    records_path: str,
    root: str,
    *,
    read: Callable[[str], DataFrame],
    run_ts: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load headers continuously as filing records arrive; return each filing's last outcome.

    ``read(table)`` gives the current rows of headers, queue, persons and due
    dates; it is called anew for every batch, so filings queued later are seen.

    All received records are kept. A batch decides the filings it brings
    records for, from all their records so far. A record that arrives for a
    filing already loaded therefore decides that filing again and replaces its
    header, status and outcome. After the input is drained, a closing pass
    decides the filings in the queue that have no good outcome yet.

    Decisions depend only on the received records and the tables read, so a
    batch replayed after a stop between any two writes ends in the same state.
    """
    received, state = f"{root}/received", f"{root}/state"
    key = "transaccion_afip"

    def decide(epoch: int | None) -> None:
        records = read_epochs(spark, received, schema_of("disquete_registros"))
        if records is None:
            return
        source, queue, personas = read("cabecera_dj"), read("transacciones_proceso"), read("personas")
        stamp = F.lit(run_ts or runs.run_timestamp()).cast("timestamp_ntz")
        outcomes = read_latest(spark, state, "resultado_carga", spark.createDataFrame([], schema_of("resultado_carga")))
        if epoch is None:
            filings = queue.select(key).join(outcomes.filter("estado != 'X'"), key, "left_anti")
        else:
            filings = records.filter(F.col(EPOCH) == epoch).select(key)
        decided = header_load.classify(records_of(records, filings), queue, source, personas).persist()
        added = header_load.new_headers(decided, personas, read("tbl_vencimientos")).persist()
        try:
            _replace_headers(spark, state, source, decided.select(key), added)
            news = decided.select(key, "estado", "motivo")
            every = outcomes.join(news, key, "left_anti").unionByName(news)
            write_snapshot(every, state, "resultado_carga")
            rejects = news.filter("estado = 'X'").select(key, "motivo", stamp.alias("fecha_proceso"))
            write_snapshot(rejects, state, "rechazos_carga")
            # Filings decided by earlier batches keep the time of their status.
            earlier = read_latest(spark, state, "transacciones_proceso", queue.limit(0)).join(news, key, "left_anti")
            times = earlier.groupBy(key).agg(F.max("fecha_proceso_analitic").alias("__before"))
            statuses = every.join(times, key, "left").select(
                key, F.col("estado").alias("procesado_analitic"), F.coalesce("__before", stamp).alias("fecha_proceso_analitic")
            )
            write_snapshot(keyed_update(queue, statuses, [key]), state, "transacciones_proceso")
        finally:
            added.unpersist()
            decided.unpersist()

    def handle(batch: DataFrame, epoch: int) -> None:
        keep_records(batch, received, epoch)
        decide(epoch)

    stream = stream_table(spark, records_path, "disquete_registros", max_files_per_trigger=max_files_per_trigger)
    run_available(stream, f"{root}/checkpoint", handle)
    decide(None)
    return read_latest(spark, state, "resultado_carga", spark.createDataFrame([], schema_of("resultado_carga")))


def _replace_headers(spark: SparkSession, state: str, source: DataFrame, decided: DataFrame, added: DataFrame) -> None:
    """Put the ``added`` headers in place of those that earlier batches wrote for the ``decided`` filings."""
    key, period = "transaccion_afip", ["cuit", "anticipo"]
    current = read_latest(spark, state, "cabecera_dj", source)
    own = decided.join(source, key, "left_anti")
    replaced = current.join(own, key, "left_semi")
    periods = replaced.select(*period).unionByName(added.select(*period)).distinct()
    merged = current.join(own, key, "left_anti").select(*columns_of("cabecera_dj")).unionByName(added)
    headers = header_load.recompute_last_filing(merged, periods)
    if latest_version(spark, state, "cabecera_dj") is None:
        write_snapshot(headers, state, "cabecera_dj")
        return
    changed = current.join(periods, period, "left_semi").select("anio")
    years = runs.distinct_years(changed.unionByName(replaced.select("anio")).unionByName(added.select("anio")))
    if years:
        write_snapshot(runs.in_years(headers, years), state, "cabecera_dj", partitions=years)


def return_lines_stream_deaccumulate(
    spark: SparkSession,
    lines_path: str,
    root: str,
    *,
    read: Callable[[str], DataFrame],
    ready_states=("S",),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """De-accumulate return lines as they arrive; return every line after a closing pass.

    The lines are kept as they arrived, by year. A batch works out anew the
    years it brings lines for, from all their lines so far, and writes these
    years as a new snapshot. So the order of arrival does not matter, and
    neither does a batch replayed after a stop. ``read(table)`` gives the
    current headers and queue for every batch; lines wait (stay pending) while
    their header is missing or not ready, and the closing pass works out the
    years that still hold such lines.
    """
    received, tables = f"{root}/received", f"{root}/lines"

    def advance(epoch: int | None) -> DataFrame | None:
        """Bring the years of a batch, or at last those with pending lines, up to date; return the rejected lines."""
        arrived = read_epochs(spark, received, schema_of("detalle_dj"))
        if arrived is None:
            return None
        first = latest_version(spark, tables, "detalle_dj") is None
        if epoch is None:
            touched = read_latest(spark, tables, "detalle_dj", arrived.limit(0)).filter(deaccumulation.is_pending())
        else:
            touched = arrived.filter(F.col(EPOCH) == epoch)
        years = runs.distinct_years(touched.select("anio"))
        if not years:
            return None
        lines = runs.in_years(arrived, years).select(*columns_of("detalle_dj"))
        result = deaccumulation.deaccumulate_returns(lines, read("cabecera_dj"), read("transacciones_proceso"), ready_states)
        write_snapshot(result.lines, tables, "detalle_dj", partitions=None if first else years)
        return result.rejects

    def handle(batch: DataFrame, epoch: int) -> None:
        keep_lines(batch, received, epoch)
        rejects = advance(epoch)
        if rejects is not None:
            write_epoch(rejects, f"{root}/rejects", epoch)

    stream = stream_table(spark, lines_path, "detalle_dj", max_files_per_trigger=max_files_per_trigger)
    run_available(stream, f"{root}/checkpoint", handle)
    rejects = advance(None)
    if rejects is not None:
        write_snapshot(rejects, f"{root}/final", "rechazos_detalle")
    return read_latest(spark, tables, "detalle_dj", spark.createDataFrame([], schema_of("detalle_dj")))
