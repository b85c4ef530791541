"""Header load and de-accumulation: worked cases, reruns and recovery after a stop.

All taxpayer ids, names, amounts and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import D, T, frame
from tributa.plans import deaccumulation, header_load, returns, runs
from tributa.sources.snapshots import read_latest, write_snapshot

RUN_TS = dt.datetime(2025, 6, 1, 12, 0, 0)


def _filing(tx, cuit, *, anticipo="20250300", form=5800, version=0, jur=905, sign="0", amount="10.00"):
    return [
        {"transaccion_afip": tx, "tipo_registro": 1, "cuit": cuit, "anticipo": anticipo,
         "codigo_rectificativa": version, "formulario": form, "fecha_registro": T("2025-04-10 09:00:00")},
        {"transaccion_afip": tx, "tipo_registro": 15, "jurisdiccion": jur, "signo_impuesto": sign,
         "impuesto_determinado": D(amount), "saldo_favor": D("1.00"), "deposita_importe": D("2.00")},
    ]


@pytest.fixture(scope="module")
def load_case(spark):
    records, queue, personas, calendar, cabecera = [], [], [], [], []

    def person(cuit, sid, name="ACME", given=None):
        personas.append({"sujeto_id": sid, "cuit": cuit, "razon_social": name, "nombre": given})

    def due(sid, when, anio=2025, cuota=3):
        calendar.append({"contribuyente": sid, "impuesto": "0035", "concepto_obligacion": "0015", "anio": anio,
                         "numero_cuota": cuota, "fecha_primer_vencimiento": None if when is None else T(when)})

    def add(tx, cuit, status=None, **kw):
        records.extend(_filing(tx, cuit, **kw))
        queue.append({"transaccion_afip": tx, "procesado": "S", "procesado_analitic": status})
        person(cuit, tx)
        due(tx, "2025-04-15 00:00:00")

    add(1, "C01")
    records.append({"transaccion_afip": 1, "tipo_registro": 2, "articulo8": 1})
    add(2, "C02")
    cabecera.append({"transaccion_afip": 2, "tipo_contri": "Convenio", "cuit": "C02", "anticipo": "202503",
                     "anio": 2025, "numero_cuota": 3, "numero_rectificativa": 0, "ultima_presentacion": "S"})
    add(3, "C03", status="X")
    add(4, "C04", status="C")
    add(5, "C05", anticipo="20241200")
    add(6, "C06", form=5825)
    add(7, "C07", jur=901)
    add(8, "C08", sign="1", amount="12.50")
    add(9, "C09", sign="1", amount=None)
    add(10, "C10", anticipo="20251300")
    add(11, "C11")
    records.append({"transaccion_afip": 11, "tipo_registro": 6, "signo_base_imponible_total": "0",
                    "base_imponible_total": D(100), "signo_impuesto_total": "0", "impuesto_total": D(5)})
    records.append({"transaccion_afip": 11, "tipo_registro": 6, "signo_base_imponible_total": "1",
                    "base_imponible_total": D(30), "signo_impuesto_total": "1", "impuesto_total": D(1)})
    records.append({"transaccion_afip": 11, "tipo_registro": 6, "signo_base_imponible_total": "1",
                    "base_imponible_total": D(30), "signo_impuesto_total": "1", "impuesto_total": D(1)})
    add(12, "C12")
    add(13, "C13")
    records.append({"transaccion_afip": 13, "tipo_registro": 2, "articulo8": 0})
    add(14, "C14")
    records.append({"transaccion_afip": 14, "tipo_registro": 2, "articulo8": None})
    add(16, "C16")
    records.append({"transaccion_afip": 16, "tipo_registro": 2, "articulo8": 0})
    records.append({"transaccion_afip": 16, "tipo_registro": 2, "articulo8": 1})
    add(17, "C17")
    person("C17", 1017)
    records.extend(_filing(18, "C18"))
    queue.append({"transaccion_afip": 18, "procesado": "S", "procesado_analitic": None})
    add(19, "C19")
    calendar[:] = [c for c in calendar if c["contribuyente"] != 19]
    add(20, "C20")
    due(20, "2025-04-20 00:00:00")
    add(21, "C21", version=1)
    cabecera.append({"transaccion_afip": 121, "tipo_contri": "Convenio", "cuit": "C21", "anticipo": "202503",
                     "anio": 2025, "numero_cuota": 3, "numero_rectificativa": 0, "ultima_presentacion": "S"})
    add(22, "C22", version=2)
    cabecera.append({"transaccion_afip": 122, "tipo_contri": "Convenio", "cuit": "C22", "anticipo": "202503",
                     "anio": 2025, "numero_cuota": 3, "numero_rectificativa": 0, "ultima_presentacion": "S"})
    # An exact repeat of a whole filing counts once.
    records.extend(_filing(1, "C01"))
    tables = {
        "records": frame(spark, "disquete_registros", records),
        "queue": frame(spark, "transacciones_proceso", queue),
        "personas": frame(spark, "personas", personas),
        "calendar": frame(spark, "tbl_vencimientos", calendar),
        "cabecera": frame(spark, "cabecera_dj", cabecera),
    }
    load = header_load.load_return_headers(
        tables["records"], tables["queue"], tables["cabecera"], tables["personas"], tables["calendar"], RUN_TS
    )
    return tables, load


def test_load_outcomes(load_case):
    _, load = load_case
    got = {r.transaccion_afip: (r.estado, r.motivo) for r in load.outcomes.collect()}
    assert got == {
        1: ("C", None), 2: ("S", None), 3: ("C", None), 8: ("C", None), 9: ("X", "bad_amount"),
        10: ("X", "bad_period"), 11: ("C", None), 12: ("C", None), 13: ("C", None), 14: ("C", None),
        16: ("X", "ambiguous_art8"), 17: ("X", "ambiguous_person"), 18: ("C", None), 19: ("C", None),
        20: ("C", None), 21: ("C", None), 22: ("C", None),
    }


def test_loaded_headers(load_case):
    _, load = load_case
    h = {r.transaccion_afip: r for r in load.cabecera.collect()}
    assert h[1].anticipo == "202503" and h[1].anticipo_fecha == dt.date(2025, 3, 1)
    assert (h[1].anio, h[1].numero_cuota, h[1].ultima_presentacion) == (2025, 3, "S")
    assert h[1].razon_social == "ACME " and h[1].cm04 == "S"
    assert h[1].fecha_vencimiento == T("2025-04-15 00:00:00")
    assert h[2].razon_social is None  # already loaded: unchanged
    assert h[8].impuesto_determinado == D("-12.50")
    assert (h[11].base_imponible_pais, h[11].impuesto_pais) == (D("70.00"), D("4.00"))
    assert h[12].base_imponible_pais is None
    assert (h[13].cm04, h[14].cm04, h[12].cm04) == ("N", "S", None)
    assert h[18].razon_social is None
    assert h[19].fecha_vencimiento is None and h[20].fecha_vencimiento is None
    assert (h[121].ultima_presentacion, h[21].ultima_presentacion) == ("N", "S")
    assert (h[122].ultima_presentacion, h[22].ultima_presentacion) == ("N", "N")
    for rejected in (9, 10, 16, 17):
        assert rejected not in h
    assert len(h) == len(load.cabecera.collect())


def test_queue_statuses_are_stamped(load_case):
    _, load = load_case
    q = {r.transaccion_afip: (r.procesado_analitic, r.fecha_proceso_analitic) for r in load.queue.collect()}
    assert q[1] == ("C", RUN_TS) and q[2] == ("S", RUN_TS) and q[9] == ("X", RUN_TS)
    assert q[4] == ("C", None) and q[5] == (None, None)


def test_rerun_and_recovery_after_a_stop(spark, load_case, scratch_dir):
    tables, load = load_case
    root = f"{scratch_dir}/state"
    # A run that stopped after writing headers but before writing the queue.
    write_snapshot(load.cabecera, root, "cabecera_dj")
    kwargs = dict(records=tables["records"], personas=tables["personas"], calendar=tables["calendar"],
                  initial_cabecera=tables["cabecera"], initial_queue=tables["queue"], run_ts=RUN_TS)
    outcomes = {r.transaccion_afip: r.estado for r in runs.run_header_load(spark, root, **kwargs).collect()}
    assert outcomes[1] == "S" and outcomes[21] == "S" and outcomes[9] == "X"
    headers = read_latest(spark, root, "cabecera_dj")
    assert headers.count() == headers.select("transaccion_afip").distinct().count()
    before = sorted(map(tuple, headers.collect()))
    again = {r.transaccion_afip: r.estado for r in runs.run_header_load(spark, root, **kwargs).collect()}
    assert set(again.values()) == {"X"}
    assert sorted(map(tuple, read_latest(spark, root, "cabecera_dj").collect())) == before


def _p6_tables(spark, duplicate_january=False):
    plan = [
        ("202501", 0, "2025-02-10", 100), ("202502", 0, "2025-03-10", 250), ("202502", 1, "2025-04-20", 280),
        ("202503", 0, "2025-04-10", 400), ("202503", 1, "2025-04-20", 420), ("202505", 0, "2025-06-10", 700),
        ("202506", 0, "2025-07-10", None), ("202507", 0, "2025-08-10", 900),
    ]
    lines, headers, queue = [], [], []
    for i, (per, ver, filed, base) in enumerate(plan):
        tx = 100 + i
        lines.append({"cuit": "C1", "anticipo": per, "anio": 2025, "numero_cuota": int(per[4:]),
                      "numero_rectificativa": ver, "actividad": "A", "tipo_contrib": "Convenio", "tratamiento": "G",
                      "regimen": "CM", "base_imponible": D(base), "impuesto": D(base), "procesado_art8": "N",
                      "fecha_presentacion": T(filed)})
        headers.append({"transaccion_afip": tx, "tipo_contri": "Convenio", "cuit": "C1", "anticipo": per,
                        "anio": 2025, "numero_cuota": int(per[4:]), "numero_rectificativa": ver,
                        "fecha_presentacion": T(filed), "cm04": "S"})
        queue.append({"transaccion_afip": tx, "procesado": "S", "procesado_analitic": "S"})
    if duplicate_january:
        lines.append(dict(lines[0]))
    return (frame(spark, "detalle_dj", lines), frame(spark, "cabecera_dj", headers),
            frame(spark, "transacciones_proceso", queue))


def test_deaccumulation_cases(spark):
    lines, headers, queue = _p6_tables(spark)
    out = deaccumulation.deaccumulate_returns(lines, headers, queue).lines.collect()
    got = {(r.anticipo, r.numero_rectificativa): (r.base_imponible, r.base_imponible_art8, r.procesado_art8)
           for r in out}
    assert got == {
        ("202501", 0): (D("100.00"), None, "S"),
        ("202502", 0): (D("150.00"), D("250.00"), "S"),
        ("202502", 1): (D("180.00"), D("280.00"), "S"),
        ("202503", 0): (D("150.00"), D("400.00"), "S"),
        ("202503", 1): (D("140.00"), D("420.00"), "S"),
        ("202505", 0): (D("700.00"), D("700.00"), "S"),
        ("202506", 0): (None, None, "S"),
        ("202507", 0): (None, D("900.00"), "S"),
    }


def test_lines_that_wait_for_a_header_do_not_meet_in_one_task(spark):
    waiting = spark.range(800).selectExpr("cast(id % 100 as string) cuit", "2025 anio", "cast(id % 8 + 2 as int) numero_cuota", "cast(null as bigint) __h_tx")
    known = spark.range(1).selectExpr("'1' cuit", "2025 anio", "3 numero_cuota", "id __h_tx", "0 __prev_version")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = deaccumulation.with_previous_version(waiting, known)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 800 and max(sizes) < 300


def _rows_per_task(spark, build):
    """How many rows of ``build()`` each task holds when small partitions are not merged."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "false")
        return [r["count"] for r in build().groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(name, before)


def test_pending_lines_of_one_file_are_spread_over_tasks(spark):
    version = ["cast(id % 100 as string) cuit", "2025 anio", "cast(id % 8 + 2 as int) numero_cuota", "0 numero_rectificativa"]
    pending = spark.range(0, 800, 1, 1).selectExpr(*version)
    headers = spark.range(1).selectExpr(*version, "id __h_tx")
    sizes = _rows_per_task(spark, lambda: deaccumulation.with_ready_header(pending, headers))
    assert sum(sizes) == 800 and max(sizes) < 300


def test_stored_headers_are_spread_over_tasks_when_few_periods_change(spark):
    headers = frame(spark, "cabecera_dj", [
        {"transaccion_afip": i, "tipo_contri": "Convenio", "cuit": f"C{i % 100}", "anticipo": f"20250{i % 8 + 1}", "numero_rectificativa": 0}
        for i in range(800)
    ]).coalesce(1)
    touched = headers.filter("transaccion_afip = 1").select("cuit", "anticipo")
    sizes = _rows_per_task(spark, lambda: header_load.recompute_last_filing(headers, F.broadcast(touched)))
    assert sum(sizes) == 800 and max(sizes) < 300


def _work_on_files(df):
    """The part of the plan that runs where ``df``'s input is read, before rows are dealt to other tasks."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange ")[2]


def test_lines_are_dealt_before_their_latest_amendment_is_sought(spark):
    found = _work_on_files(returns.latest_lines(frame(spark, "detalle_dj", [])))
    assert "hashpartitioning" in found and "Sort" not in found


def test_lines_are_dealt_before_series_are_added_up(spark):
    found = _work_on_files(deaccumulation.deaccumulation_reconciliation(frame(spark, "detalle_dj", [])))
    assert "hashpartitioning" in found and "Sort" not in found and "Aggregate" not in found


def test_deaccumulation_rerun_changes_nothing(spark):
    lines, headers, queue = _p6_tables(spark)
    once = deaccumulation.deaccumulate_returns(lines, headers, queue).lines
    twice = deaccumulation.deaccumulate_returns(once, headers, queue).lines
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_duplicated_january_line_makes_february_ambiguous(spark):
    lines, headers, queue = _p6_tables(spark, duplicate_january=True)
    result = deaccumulation.deaccumulate_returns(lines, headers, queue)
    feb = [r for r in result.lines.collect() if r.anticipo == "202502"]
    assert {(r.procesado_art8, r.base_imponible) for r in feb} == {("N", D("250.00")), ("N", D("280.00"))}
    march = {r.numero_rectificativa: r.base_imponible for r in result.lines.collect() if r.anticipo == "202503"}
    assert march == {0: D("150.00"), 1: D("140.00")}
    assert {r.motivo for r in result.rejects.collect()} == {"ambiguous_previous"}
    assert result.lines.count() == lines.count()


def test_ordered_worklist_positions(spark):
    lines, headers, queue = _p6_tables(spark)
    out = deaccumulation.ordered_worklist(lines, headers, queue).orderBy("posicion").collect()
    assert [r.posicion for r in out] == list(range(1, len(out) + 1))
    assert [r.anticipo for r in out] == sorted([r.anticipo for r in out], reverse=True)
    assert out[0].anticipo == "202507"


def test_deaccumulation_run_rewrites_only_changed_years(spark, scratch_dir):
    lines, headers, queue = _p6_tables(spark)
    done_2024 = frame(spark, "detalle_dj", [{
        "cuit": "C1", "anticipo": "202412", "anio": 2024, "numero_cuota": 12, "numero_rectificativa": 0,
        "actividad": "A", "tipo_contrib": "Convenio", "tratamiento": "G", "regimen": "CM",
        "base_imponible": D(50), "impuesto": D(5), "procesado_art8": "S", "fecha_presentacion": T("2025-01-10")}])
    lines = lines.unionByName(done_2024)
    root = f"{scratch_dir}/state"
    waiting = queue.withColumn("procesado_analitic", queue["procesado_analitic"].substr(0, 0))
    kwargs = dict(initial_lines=lines, initial_cabecera=headers)
    first = runs.run_deaccumulation(spark, root, initial_queue=waiting, **kwargs)
    assert first.filter("procesado_art8 = 'N'").count() == 8
    second = runs.run_deaccumulation(spark, root, initial_queue=queue, **kwargs)
    assert sorted(p for p in os.listdir(f"{root}/detalle_dj/v000002") if p.startswith("anio=")) == ["anio=2025"]
    got = {(r.anticipo, r.numero_rectificativa): (r.base_imponible, r.procesado_art8) for r in second.collect()}
    assert got[("202412", 0)] == (D("50.00"), "S")
    assert got[("202503", 1)] == (D("140.00"), "S")
    assert len(got) == 9 and second.count() == 9
