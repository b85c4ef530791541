"""Hand-worked cases of interest, revenue build-up, reconciliations and the monthly close.

All taxpayer ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from tests.builders import D, T, frame
from tributa.plans import header_load, ledger, payment_plans, reconciliation, returns, revenue, runs

A, B = "20000000001", "20000000002"


def movement(obligation, concept, amount, day, **kw):
    kind = {"debitos": D(amount), "fecha_vencimiento": day and T(day)} if concept == 100 else {"creditos": D(amount), "fecha_movimiento_pago": day and T(day)}
    return {"numero_obligacion_impuesto": obligation, "concepto_cta_cte": concept, "fecha_movimiento": T("2026-12-20"), "cuit": A, **kind, **kw}


def test_interest_follows_the_balance(spark):
    rows = [
        # 100 from 2 December on, 40 from the 11th, nothing from the 21st: 9 days at 100, 10 at 40.
        movement(1, 100, 100, "2026-12-01T23:59:00"), movement(1, 200, -60, "2026-12-11T08:00:00"), movement(1, 200, -40, "2026-12-21"),
        # Overpaid for ten days, then owed again until the cut-off: days without debt earn nothing and give nothing back.
        movement(2, 200, -30, "2026-12-02"), movement(2, 100, 50, "2026-12-11"),
        # No due date: the day of the movement, the 20th, takes its place.
        movement(3, 100, 10, None),
        # Due on the last day: owed from the cut-off on only.
        movement(4, 100, 10, "2026-12-31"),
        # Without amount, obligation or a concept that counts.
        movement(5, 100, None, "2026-12-01"), movement(None, 100, 10, "2026-12-01"), movement(6, 9999, 10, "2026-12-01"),
    ]
    found = {r[0]: tuple(r)[1:] for r in ledger.accrued_interest(frame(spark, "cuentas_corrientes_detalle", rows)).collect()}
    assert found == {1: (19, D("1.30"), D("0.00")), 2: (20, D("0.40"), D("20.00")), 3: (11, D("0.11"), D("10.00"))}
    # Half a cent is rounded up, once at the end.
    half = frame(spark, "cuentas_corrientes_detalle", [movement(1, 100, "0.50", "2026-12-21")])
    assert ledger.accrued_interest(half).first()["interes"] == D("0.01")
    assert ledger.accrued_interest(half, dt.date(2026, 12, 22)).count() == 0


def header(cuit, number, version, filed, tax, anticipo="202601", **kw):
    return {
        "transaccion_afip": number, "tipo_contri": "Convenio", "cuit": cuit, "anticipo": anticipo, "anio": int(anticipo[:4]),
        "numero_cuota": int(anticipo[4:]), "numero_rectificativa": version, "fecha_presentacion": filed and T(filed),
        "impuesto_determinado": D(tax), **kw,
    }


def test_revenue_builds_up_as_returns_arrive(spark):
    rows = [
        header(A, 1, 0, "2026-02-10", 100), header(B, 2, 1, "2026-02-15", 50),
        # A lower version filed later, an amendment without an amount, and two in one month.
        header(B, 3, 0, "2026-03-01", 999), header(A, 4, 1, "2026-04-01", None), header(A, 5, 3, "2026-05-02", 70), header(A, 6, 2, "2026-05-03", 60),
        header(A, 7, 0, None, 5), header(A, 8, 0, "2026-02-01", 5, tipo_contri="Local"),
    ]
    found = [tuple(r) for r in revenue.revenue_development(frame(spark, "cabecera_dj", rows)).orderBy("mes").collect()]
    assert found == [
        ("202601", "202602", 2, 2, D("150.00"), D("150.00")),
        ("202601", "202603", 1, 2, D("150.00"), D("0.00")),
        ("202601", "202604", 1, 2, D("50.00"), D("-100.00")),
        ("202601", "202605", 2, 2, D("120.00"), D("70.00")),
    ]


@pytest.mark.parametrize("small", [8, 2, 0])
def test_amounts_of_sets_that_share_a_member(spark, monkeypatch, small):
    monkeypatch.setattr(payment_plans, "SMALL_SET", small)
    rng = np.random.default_rng(2)
    sets = {tuple(sorted({int(x) for x in rng.integers(0, 12, rng.integers(1, 6))})): int(rng.integers(0, 100)) for _ in range(60)}
    frame_of_sets = spark.createDataFrame([(list(s), n) for s, n in sets.items()], "deudas array<bigint>, importe bigint")
    found = {tuple(r["deudas"]): r["creditos"] for r in payment_plans.amounts_sharing_a_member(frame_of_sets).collect()}
    assert found == {s: sum(n for t, n in sets.items() if set(s) & set(t)) for s in sets}


def test_plans_that_exceed_their_debt(spark):
    def plan(number, amount, **kw):
        return {
            "plan_facilidad": number, "anio": 2024, "concepto_obligacion": "0010", "impuesto": "0035", "numero_cuota": 1,
            "numero_obligacion_impuesto": number * 10, "numero_rectificativa": 0, "importe_plan_facilidad": D(amount), "fecha_corte": T("2024-05-01"), **kw,
        }

    snapshots = [plan(1, 60), plan(1, 999, fecha_corte=T("2024-01-01")), plan(2, 50), plan(3, 300), plan(4, None), plan(5, 10), plan(6, 10)]
    # Plans 1 and 2 share debt 71, 2 and 4 share 72; a repeated row changes nothing; debt 79 is not in the ledger.
    origins = [(1, 71), (1, 71), (2, 71), (2, 72), (3, 73), (4, 72), (5, 79), (6, None)]
    owed = [movement(71, 100, 120, None), movement(71, 200, -20, None), movement(72, 100, 5, None), movement(73, 100, 200, None), movement(73, 9999, 999, None)]
    found = payment_plans.ledger_plan_reconciliation(
        frame(spark, "detalle_planes_vencimientos", snapshots),
        frame(spark, "detalle_planes_origen", [{"plan_facilidad": p, "numero_obligacion_impuesto": p * 10, "numero_obligacion_origen": d} for p, d in origins]),
        frame(spark, "cuentas_corrientes_detalle", owed),
    )
    assert {r["plan_facilidad"]: (r["deudas"], r["saldo"], r["creditos"], r["excede"]) for r in found.collect()} == {
        1: (1, D("100.00"), D("110.00"), "C"),
        2: (2, D("105.00"), D("110.00"), "C"),
        3: (1, D("200.00"), D("300.00"), "S"),
        4: (1, D("5.00"), D("50.00"), None),
        5: (1, None, D("10.00"), None),
        6: (0, None, None, None),
    }


def test_declared_and_recorded_amounts(spark):
    headers = frame(spark, "cabecera_dj", [
        header(A, 1, 0, "2026-02-01", 100, retenciones=D(9)), header(A, 2, 1, None, 80, retenciones=D(30)), header(B, 3, 0, "2026-02-01", None),
    ])
    posted = {"impuesto": "0035", "concepto_obligacion": "0015", "anio": 2026}
    owed = frame(spark, "cuentas_corrientes_detalle", [
        movement(1, 100, 50, None, numero_cuota=1, **posted), movement(1, 100, 20, None, numero_cuota=1, **posted),
        movement(1, 100, 5, None, numero_cuota=2, **posted), movement(1, 100, 5, None, numero_cuota=0, **posted),
    ])
    assert {tuple(r) for r in reconciliation.declared_vs_posted_tax(headers, owed).collect()} == {
        (A, 2026, 1, D("80.00"), D("70.00"), D("10.00"), "difiere"),
        (A, 2026, 2, None, D("5.00"), D("-5.00"), "sin_declaracion"),
        (B, 2026, 1, D("0.00"), None, D("0.00"), "sin_deuda"),
    }
    certificate = {"cuit_a": A, "numero_constancia": 1, "anticipo": "202601", "importe_retenido": D(25)}
    withheld = [certificate, certificate, {**certificate, "numero_constancia": 2, "importe_retenido": D(-5)}, {**certificate, "anticipo": None}]
    assert {tuple(r) for r in reconciliation.withholding_claims(headers, frame(spark, "snap_detalle_retenciones", withheld)).collect()} == {
        (A, "202601", D("30.00"), 2, D("20.00"), D("10.00")),
        (A, None, None, 1, D("25.00"), D("-25.00")),
        (B, "202601", D("0.00"), None, None, D("0.00")),
    }


def line(cuit, month, version, tax, **kw):
    return {
        "cuit": cuit, "anticipo": f"2026{month:02}", "anio": 2026, "numero_cuota": month, "numero_rectificativa": version, "actividad": "471000",
        "tipo_contrib": "Convenio", "tratamiento": "G", "regimen": "CM", "cod_grupo": "47", "impuesto": D(tax), "base_imponible": D(tax) and D(tax) * 10,
        "procesado_art8": "N", **kw,
    }


def test_status_of_taxpayer_periods(spark):
    headers = [
        header(A, 1, 0, "2026-02-01", 5), header(A, 2, 1, "2026-02-02", 30, cm04="S"),
        header(A, 3, 0, "2026-03-01", 7, anticipo="202602", cm04="S"), header(A, 4, 0, "2026-04-01", 7, anticipo="202603"),
    ]
    lines = [
        line(A, 1, 1, 10, procesado_art8="S"), line(A, 1, 1, 20, actividad="471001", procesado_art8="S"), line(A, 1, 0, 99),
        line(A, 2, 0, None), line(A, 3, 1, 7), line(B, 1, None, 4), line(B, 1, None, 4),
    ]
    queue = [{"transaccion_afip": 2, "procesado_analitic": "C"}, {"transaccion_afip": 3, "procesado_analitic": "X"}]
    found = reconciliation.taxpayer_period_status(frame(spark, "cabecera_dj", headers), frame(spark, "transacciones_proceso", queue), frame(spark, "detalle_dj", lines))
    assert {(r["cuit"], r["numero_cuota"]): tuple(r)[3:] for r in found.collect()} == {
        (A, 1): (1, 2, "S", "S", D("0.00"), "S"),
        (A, 2): (0, 1, "N", "N", None, "N"),
        (A, 3): (1, 1, "N", None, None, "N"),
        (B, 1): (None, 1, "N", None, None, "N"),
    }


def test_inspections_in_months_without_a_return(spark):
    headers = [header(A, 1, 0, "2026-02-01", 5), header(B, 2, 0, "2026-04-01", 5, anticipo="202603")]

    def inspection(day, km, **kw):
        return {"cuit_transportista": A, "puesto_control": 1, "fecha_relevamiento": day and T(day), "km_recorridos": D(km), "kg_base_calculo": D(3), **kw}

    rows = [
        inspection("2026-01-05", 10), inspection("2025-12-31", 10), inspection("2026-04-01", 10), inspection(None, 10),
        inspection("2026-02-28T23:00:00", 10), inspection("2026-02-28T23:00:00", 10), inspection("2026-02-01", None, puesto_control=2), inspection("2026-03-01", None),
    ]
    found = reconciliation.inspected_without_return(frame(spark, "tbl_relevamiento_pesado", rows), frame(spark, "cabecera_dj", headers))
    assert {tuple(r) for r in found.collect()} == {(A, 2026, 2, 2, 2, D("30.0000")), (A, 2026, 3, 1, 1, None)}


def test_cumulative_base_beside_the_previous_row(spark):
    rows = [
        line(A, 1, 0, 1, base_imponible_art8=D(5)), line(A, 1, 0, 1, base_imponible_art8=D(9)), line(A, 1, 0, 1),
        line(A, 3, 0, 1), line(A, 4, 0, 1, base_imponible_art8=D(20)),
    ]
    found = returns.cumulative_base_variation(frame(spark, "detalle_dj", rows)).orderBy("anticipo").collect()
    assert [(r["anticipo"], r[-2], r[-1]) for r in found] == [("202601", D("9.00"), None), ("202603", None, D("9.00")), ("202604", D("20.00"), None)]


def test_monthly_totals_count_every_line_once(spark):
    headers = [header(A, 1, 0, "2026-02-01", 5), header(A, 2, 0, "2026-03-01", 5, anticipo="202602", cm04="S")]
    lines = [
        line(A, 1, 0, 10), line(A, 1, 0, 5, actividad="1"), line(B, 1, 0, 7), line(B, 1, 0, 7, actividad="1", procesado_art8="S"),
        line(A, 2, 0, 3, procesado_art8="S", cod_grupo=None), line(A, 2, 0, 3, cod_grupo="99"), line(A, 2, 0, 8, actividad="1", cod_grupo=None),
    ]
    found = revenue.monthly_totals(frame(spark, "detalle_dj", lines), frame(spark, "cabecera_dj", headers))
    assert {tuple(r) for r in found.collect()} == {(2026, 1, "47", 2, D("220.00"), D("22.00"), 1), (2026, 2, None, 1, D("30.00"), D("3.00"), 1)}


def test_monthly_close_can_run_again(spark, scratch_dir):
    """A filing is loaded, its year-to-date line becomes monthly, and a second run changes nothing."""
    records = [
        {"transaccion_afip": 9, "tipo_registro": 1, "cuit": A, "anticipo": "20260200", "codigo_rectificativa": 0, "formulario": 5800, "fecha_registro": T("2026-03-05")},
        {"transaccion_afip": 9, "tipo_registro": 15, "jurisdiccion": 905, "impuesto_determinado": D(30)},
        {"transaccion_afip": 9, "tipo_registro": 2, "articulo8": 1},
    ]
    inputs = {
        "records": frame(spark, "disquete_registros", records),
        "personas": frame(spark, "personas", [{"sujeto_id": 1, "cuit": A, "razon_social": "Prueba"}]),
        "calendar": frame(spark, "tbl_vencimientos", []),
        "initial_cabecera": frame(spark, "cabecera_dj", [header(A, 1, 0, "2026-02-05", 10, cm04="S")]),
        "initial_queue": frame(spark, "transacciones_proceso", [{"transaccion_afip": 9, "procesado": "S"}, {"transaccion_afip": 1, "procesado": "S", "procesado_analitic": "S"}]),
        "initial_lines": frame(spark, "detalle_dj", [line(A, 1, 0, 10), line(A, 2, 0, 30), line(B, 2, 0, 4)]),
    }
    first, second = (
        {tuple(r) for r in runs.run_monthly_close(spark, f"{scratch_dir}/state", run_ts=T(f"2026-04-0{day}"), **inputs).collect()} for day in (1, 2)
    )
    assert first == {(2026, 1, "47", 1, D("100.00"), D("10.00"), 0), (2026, 2, "47", 1, D("200.00"), D("20.00"), 1)}
    assert second == first


def test_all_orders_of_arrival_end_in_the_same_revenue(spark):
    versions = [(0, 10), (1, 25), (2, 5)]
    for order in itertools.permutations(versions):
        rows = [header(A, i, version, f"2026-0{i + 2}-01", tax) for i, (version, tax) in enumerate(order)]
        last = revenue.revenue_development(frame(spark, "cabecera_dj", rows)).orderBy("mes").collect()[-1]
        assert last["impuesto"] == D("5.00")


def test_credits_pay_the_oldest_debts(spark):
    def owed(obligation, amount, due, cuit=A):
        # A debt of 1,000, paid so that ``amount`` is left.
        return [movement(obligation, 100, 1000, due, cuit=cuit), movement(obligation, 200, amount - 1000, due, cuit=cuit)]

    rows = [
        *owed(1, 50, "2026-03-01"), *owed(2, 30, "2026-01-01"), *owed(3, 20, None), *owed(4, 0, "2026-01-01"),
        *owed(11, -40, "2026-02-01"), *owed(12, -40, "2026-01-01"), *owed(20, -5, "2026-01-01", B), movement(None, 100, 9, "2026-01-01"),
    ]
    found = ledger.credit_offset(frame(spark, "cuentas_corrientes_detalle", rows)).collect()
    assert {tuple(r)[1:] for r in found} == {(12, 2, D("30.00"), D("0.00")), (12, 1, D("10.00"), D("40.00")), (11, 1, D("40.00"), D("0.00"))}


def test_expected_revenue_grows_like_older_periods(spark):
    rows = [
        # 100 in the month after the period, 150 from the third month on; another taxpayer's return comes before the period ends.
        header(A, 1, 0, "2026-02-10", 60), header(A, 2, 1, "2026-04-10", 110), header(B, 3, 0, "2026-01-20", 40),
        header(A, 4, 0, "2026-04-05", 200, "202603"),
        # Filed too late to count, a later period, no calendar month, no filing date.
        header(B, 5, 0, "2026-05-01", 999, "202603"), header(A, 6, 0, "2026-04-20", 999, "202605"),
        {**header(A, 7, 0, "2026-04-20", 999), "anticipo": "202600"}, header(B, 8, 5, None, 999),
    ]
    found = {r[0]: tuple(r)[1:] for r in revenue.expected_final_revenue(frame(spark, "cabecera_dj", rows), "202604").collect()}
    # From month 1 to 2 nothing grows, from 2 to 3 the first period grows by half.
    assert found == {"202601": (D("150.00"), 1.0, 150.0), "202603": (D("200.00"), 1.5, 300.0)}
    assert revenue.expected_final_revenue(frame(spark, "cabecera_dj", [])).count() == 0


def monthly_line(month, version, base, cumulative, *, activity="A1", state="S", **kw):
    return {
        "cuit": A, "anio": 2026, "numero_cuota": month, "anticipo": f"2026{month:02}", "numero_rectificativa": version, "actividad": activity,
        "regimen": "R", "tratamiento": "T", "tipo_contrib": "Convenio", "procesado_art8": state, "base_imponible": D(base), "base_imponible_art8": D(cumulative), **kw,
    }


def test_monthly_amounts_follow_the_latest_amendments(spark, scratch_dir):
    headers = frame(spark, "cabecera_dj", [header(A, m * 10 + v, v, "2026-09-01", 0, f"2026{m:02}") for m, v in ((1, 0), (1, 1), (2, 0), (3, 0), (4, 0))])
    lines = frame(spark, "detalle_dj", [
        # January was amended from 100 to 130 after February was worked out; March is right as it is.
        monthly_line(1, 0, 100, None), monthly_line(1, 1, 130, None, state="N"), monthly_line(2, 0, 150, 250), monthly_line(3, 0, 50, 300),
        # No line in the month before; a line without year-to-date amount; an old version; one not finished.
        monthly_line(3, 0, 5, 70, activity="A2"), monthly_line(4, 0, 9, None, activity="A2"), monthly_line(1, 0, 1, 2, activity="A3"), monthly_line(4, 0, 1, 2, activity="A3", state="N"),
        # Identical copies, and what follows them.
        monthly_line(2, 0, 1, 10, activity="A4"), monthly_line(2, 0, 1, 10, activity="A4"), monthly_line(3, 0, 1, 20, activity="A4"),
        # More than the column holds.
        monthly_line(2, 0, 1, "-9999999999999.99", activity="A5"), monthly_line(3, 0, 1, "9999999999999.99", activity="A5"),
    ])
    run = {"initial_lines": lines, "initial_cabecera": headers}
    found = runs.run_restatement(spark, scratch_dir, **run).collect()
    assert {(r["actividad"], r["numero_cuota"]): (r["base_imponible"], r["base_imponible_corregido"]) for r in found} == {
        ("A1", 2): (D("150.00"), D("120.00")), ("A2", 3): (D("5.00"), D("70.00")), ("A5", 2): (D("1.00"), D("-9999999999999.99")),
    }
    rejects = runs.current(spark, scratch_dir, "rechazos_detalle").collect()
    assert sorted((r["actividad"], r["anticipo"], r["motivo"]) for r in rejects) == [
        ("A4", "202602", "duplicate_key"), ("A4", "202602", "duplicate_key"), ("A4", "202603", "ambiguous_previous"), ("A5", "202603", "overflow"),
    ]
    written = runs.current(spark, scratch_dir, "detalle_dj")
    changed = {(r["actividad"], r["numero_cuota"]): r["base_imponible"] for r in written.exceptAll(lines).collect()}
    assert written.count() == lines.count() and changed == {("A1", 2): D("120.00"), ("A2", 3): D("70.00"), ("A5", 2): D("-9999999999999.99")}
    assert runs.run_restatement(spark, scratch_dir, **run).count() == 0


def test_headers_rebuilt_from_their_records(spark):
    def record(filing, kind=15, **kw):
        return {"transaccion_afip": filing, "tipo_registro": kind, **({"jurisdiccion": 905} if kind == 15 else {}), **kw}

    records = [
        # A negative amount as stored, an amount that differs, and the same record twice.
        *[record(1, signo_impuesto="1", impuesto_determinado=D(10), saldo_favor=D(7))] * 2,
        # Negative sign on a negative amount; country totals over two activities.
        record(2, signo_retenciones="1", retenciones=D(-3)), record(2, 6, base_imponible_total=D(4)), record(2, 6, base_imponible_total=D(1), signo_base_imponible_total="1"),
        # Another jurisdiction only; two differing records; a header of another kind.
        record(3, jurisdiccion=901), record(4, saldo_favor=D(1)), record(4, saldo_favor=D(2)), record(5, saldo_favor=D(1)),
        # A filing of which only an unknown record is left.
        record(6, 99),
    ]
    headers = [
        header(A, 1, 0, None, -10, saldo_favor=D(8)), header(A, 2, 0, None, None, retenciones=D(3), base_imponible_pais=D(3)), header(A, 3, 0, None, 1),
        header(A, 4, 0, None, 1, impuesto_pais=D(2)), header(A, 5, 0, None, 1, tipo_contri="Local"), header(A, 6, 0, None, None), header(A, 7, 0, None, 1),
    ]
    found = header_load.header_rebuild_audit(frame(spark, "cabecera_dj", headers), frame(spark, "disquete_registros", records))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "saldo_favor", D("8.00"), D("7.00")), (2, "retenciones", D("3.00"), None), (3, "sin_registro", None, None),
        (4, "ambiguo", None, None), (4, "impuesto_pais", D("2.00"), None), (6, "sin_registro", None, None),
    ]
