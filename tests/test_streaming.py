"""Streaming runners: several micro-batches give the same result as one batch job.

Inputs are the sf0.001 tables, rewritten into several files so that the stream
delivers them over several micro-batches (one file per trigger).
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import frame
from tests.helpers import rows_multiset, sf_dir
from tributa.plans import deaccumulation, freight, header_load, ledger
from tributa.sources.schemas import schema_of
from tributa.sources.snapshots import read_latest
from tributa.sources.tables import Tables
from tributa.streaming import aggregates, common, incremental

RUN_TS = dt.datetime(2025, 6, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, sf_dir("sf0.001"))


def _split(df, folder, by, parts=4):
    """Write ``df`` as ``parts`` files ordered by ``by``: late rows arrive in later files."""
    df.repartitionByRange(parts, by).write.parquet(folder)
    return folder


def _same(a, b):
    assert rows_multiset(a.collect()) == rows_multiset(b.collect())


def test_ledger_stream_matches_batch(spark, tables, scratch_dir):
    ledger_rows = tables["cuentas_corrientes_detalle"]
    src = _split(ledger_rows, f"{scratch_dir}/in", "fecha_movimiento")
    got = aggregates.ledger_stream_balance(spark, src, f"{scratch_dir}/run", max_files_per_trigger=1)
    _same(got, ledger.ledger_balance(ledger_rows))


def test_ledger_stream_resumes_after_a_stop(spark, tables, scratch_dir):
    ledger_rows = tables["cuentas_corrientes_detalle"]
    first, second = ledger_rows.filter(F.col("anio") <= 2023), ledger_rows.filter(F.col("anio") > 2023)
    first.write.parquet(f"{scratch_dir}/in")
    aggregates.ledger_stream_balance(spark, f"{scratch_dir}/in", f"{scratch_dir}/run")
    second.write.mode("append").parquet(f"{scratch_dir}/in")
    # New files arrived; the runner restarts from its checkpoint and counts each row once.
    got = aggregates.ledger_stream_balance(spark, f"{scratch_dir}/in", f"{scratch_dir}/run")
    _same(got, ledger.ledger_balance(ledger_rows))


def test_freight_stream_matches_batch(spark, tables, scratch_dir):
    inspections = tables["tbl_relevamiento_pesado"]
    src = _split(inspections, f"{scratch_dir}/in", "fecha_ticket")
    got = aggregates.freight_stream_kpis(
        spark, src, tables["tbl_codigos"], f"{scratch_dir}/run", max_files_per_trigger=1
    )
    _same(got, freight.freight_kpis(inspections, tables["tbl_codigos"]))


@pytest.mark.parametrize("order", ["anticipo", "-try_cast(anticipo as int)", "hash(actividad, anticipo)"])
def test_line_stream_matches_batch(spark, tables, scratch_dir, order):
    # One line is repeated, so that the two meet only across batches.
    lines = tables["detalle_dj"].unionByName(tables["detalle_dj"].filter("procesado_art8 = 'N' and numero_cuota > 1").limit(1))
    src = _split(lines, f"{scratch_dir}/in", F.expr(order))
    lines = spark.read.parquet(src)
    got = incremental.return_lines_stream_deaccumulate(
        spark, src, f"{scratch_dir}/run", read=tables.__getitem__,
        max_files_per_trigger=1,
    )
    want = deaccumulation.deaccumulate_returns(lines, tables["cabecera_dj"], tables["transacciones_proceso"]).lines
    _same(got, want)


def test_lines_of_one_large_file_are_stored_by_several_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(incremental, "LINES_PER_TASK", 100)
    lines = frame(spark, "detalle_dj", [{"cuit": f"C{i}", "anio": 2025, "numero_cuota": i % 12 + 1} for i in range(800)])
    incremental.keep_lines(lines.coalesce(1), f"{scratch_dir}/received", 0)
    stored = common.read_epochs(spark, f"{scratch_dir}/received", schema_of("detalle_dj"))
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 800 and max(sizes) < 300


def _batch_load(tables):
    return header_load.load_return_headers(
        tables["disquete_registros"], tables["transacciones_proceso"], tables["cabecera_dj"], tables["personas"],
        tables["tbl_vencimientos"], RUN_TS,
    )


def test_filing_stream_matches_batch_with_scattered_records_and_late_queue_rows(spark, tables, scratch_dir):
    src = _split(tables["disquete_registros"], f"{scratch_dir}/in", F.rand(3), parts=3)
    reads = []

    def read(name):
        rows = tables[name]
        if name == "transacciones_proceso":
            reads.append(name)
            # The first batch finds only half of the queue.
            return rows.filter("transaccion_afip % 2 = 0") if len(reads) == 1 else rows
        return rows

    got = incremental.filing_stream_load(spark, src, f"{scratch_dir}/run", read=read, run_ts=RUN_TS, max_files_per_trigger=1)
    want = _batch_load(tables)
    _same(got, want.outcomes)
    _same(read_latest(spark, f"{scratch_dir}/run/state", "cabecera_dj"), want.cabecera)
    _same(read_latest(spark, f"{scratch_dir}/run/state", "transacciones_proceso"), want.queue)


@pytest.mark.parametrize("stop_at", ["resultado_carga", "transacciones_proceso"])
def test_filing_stream_resumes_after_a_stop_between_writes(spark, tables, scratch_dir, monkeypatch, stop_at):
    src = _split(tables["disquete_registros"], f"{scratch_dir}/in", F.rand(3), parts=1)
    write = incremental.write_snapshot

    def stopping(df, root, table, **options):
        if table == stop_at:
            raise RuntimeError("stopped for the test")
        return write(df, root, table, **options)

    def run():
        return incremental.filing_stream_load(spark, src, f"{scratch_dir}/run", read=tables.__getitem__, run_ts=RUN_TS)

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "write_snapshot", stopping)
        with pytest.raises(Exception, match="stopped for the test"):
            run()
    want = _batch_load(tables)
    _same(run(), want.outcomes)
    _same(read_latest(spark, f"{scratch_dir}/run/state", "cabecera_dj"), want.cabecera)


def test_line_stream_resumes_after_a_stop(spark, tables, scratch_dir):
    lines = tables["detalle_dj"]
    years = sorted(r.anio for r in lines.select("anio").distinct().collect())
    cut = years[len(years) // 2]
    lines.filter(F.col("anio") < cut).write.parquet(f"{scratch_dir}/in")
    kwargs = dict(read=tables.__getitem__)
    incremental.return_lines_stream_deaccumulate(spark, f"{scratch_dir}/in", f"{scratch_dir}/run", **kwargs)
    lines.filter(F.col("anio") >= cut).write.mode("append").parquet(f"{scratch_dir}/in")
    # The restarted runner applies only the new files and keeps the lines it already has.
    got = incremental.return_lines_stream_deaccumulate(spark, f"{scratch_dir}/in", f"{scratch_dir}/run", **kwargs)
    want = deaccumulation.deaccumulate_returns(lines, tables["cabecera_dj"], tables["transacciones_proceso"]).lines
    _same(got, want)
    again = incremental.return_lines_stream_deaccumulate(spark, f"{scratch_dir}/in", f"{scratch_dir}/run", **kwargs)
    _same(again, want)


def _spoil(folder):
    """Overwrite the data files of ``folder``, made unreadable on purpose to show that nobody reads them."""
    files = list(Path(folder).rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not a table")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def test_a_small_batch_reads_only_the_buckets_of_its_filings(spark, tables, scratch_dir):
    received = f"{scratch_dir}/received"
    records = tables["disquete_registros"]
    incremental.keep_records(records, received, 0)
    one = records.filter("transaccion_afip is not null").select("transaccion_afip").limit(1).persist()
    want = records.join(one, "transaccion_afip", "left_semi")
    bucket = want.select(incremental._bucket()).first()[0]
    for folder in Path(received).glob("*/__bucket=*"):
        if folder.name != f"__bucket={bucket}":
            _spoil(folder)
    stored = common.read_epochs(spark, received, schema_of("disquete_registros"))
    _same(incremental.records_of(stored, one).select(*records.columns), want.select(*records.columns))


def test_a_small_batch_of_lines_reads_only_its_years(spark, scratch_dir):
    def lines(year, month):
        return frame(spark, "detalle_dj", [
            {"cuit": "C1", "anio": year, "anticipo": f"{year}{month:02d}", "numero_cuota": month, "procesado_art8": "S"}
        ])

    nothing = {t: frame(spark, t, []) for t in ("cabecera_dj", "transacciones_proceso")}
    source, root = f"{scratch_dir}/in", f"{scratch_dir}/run"
    lines(2023, 1).unionByName(lines(2024, 1)).write.parquet(source)
    incremental.return_lines_stream_deaccumulate(spark, source, root, read=nothing.__getitem__)
    for folder in Path(root, "received").glob("*/anio=2023"):
        _spoil(folder)
    lines(2024, 2).write.mode("append").parquet(source)
    got = incremental.return_lines_stream_deaccumulate(spark, source, root, read=nothing.__getitem__)
    assert sorted(r.anticipo for r in got.collect()) == ["202301", "202401", "202402"]


def test_later_runs_read_totals_instead_of_earlier_updates(spark, tables, scratch_dir):
    rows = tables["cuentas_corrientes_detalle"]
    source, root = f"{scratch_dir}/in", f"{scratch_dir}/run"
    rows.filter("anio <= 2023").write.parquet(source)
    aggregates.ledger_stream_balance(spark, source, root)
    _spoil(f"{root}/updates")
    rows.filter("anio > 2023 or anio is null").write.mode("append").parquet(source)
    _same(aggregates.ledger_stream_balance(spark, source, root), ledger.ledger_balance(rows))
    _same(aggregates.ledger_stream_balance(spark, source, root), ledger.ledger_balance(rows))
