"""Hand-worked cases of the main jobs, on small tables built in the test.

All taxpayer ids, names, amounts and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from tests.builders import D, T, frame
from tributa.plans import freight, ledger, payment_plans, returns


def _line(anticipo, version, base, actividad="A", **kw):
    row = {
        "cuit": "20000000001",
        "anticipo": anticipo,
        "anio": int(anticipo[:4]),
        "numero_cuota": int(anticipo[4:]),
        "numero_rectificativa": version,
        "actividad": actividad,
        "tipo_contrib": "Convenio",
        "tratamiento": "G",
        "regimen": "CM",
        "base_imponible": D(base),
        "procesado_art8": "N",
    }
    row.update(kw)
    return row


def test_return_variation_latest_amendment_and_previous_row(spark):
    rows = [
        _line("202411", 0, 100),
        _line("202412", 0, 150),
        _line("202412", 1, 170),
        _line("202412", None, 999),
        _line("202502", 0, 200),
        _line("202412", 0, 40, actividad="B"),
    ]
    out = returns.return_variation(frame(spark, "detalle_dj", rows))
    got = {
        (r.actividad, r.anticipo): (r.numero_rectificativa, r.base_imponible, r.base_imponible_anterior)
        for r in out.collect()
    }
    assert got == {
        ("A", "202411"): (0, D("100.00"), None),
        ("A", "202412"): (1, D("170.00"), D("100.00")),
        ("A", "202502"): (0, D("200.00"), D("170.00")),
        ("B", "202412"): (0, D("40.00"), None),
    }
    assert len(out.columns) == 22


def test_return_variation_deltas_are_exact_and_null_on_first_row(spark):
    rows = [_line("202401", 0, "0.10"), _line("202402", 0, "0.30")]
    deltas = returns.return_variation_deltas(returns.return_variation(frame(spark, "detalle_dj", rows)))
    got = {r.anticipo: r.base_imponible_diferencia for r in deltas.collect()}
    assert got == {"202401": None, "202402": D("0.20")}


def test_payment_plan_credits_cases(spark):
    def snap(plan, corte, amount, cuota):
        return {
            "plan_facilidad": plan, "anio": 2024, "concepto_obligacion": "0010", "impuesto": "0035",
            "numero_cuota": cuota, "numero_obligacion_impuesto": plan * 10, "numero_rectificativa": 0,
            "clave_imponible": "K", "importe_plan_facilidad": D(amount),
            "fecha_corte": None if corte is None else T(corte),
        }

    snapshots = frame(spark, "detalle_planes_vencimientos", [
        snap(1, "2024-01-31", 100, 3), snap(1, "2024-02-28", 80, 3),
        snap(2, "2024-01-31", 50, 0), snap(2, None, 60, 0),
        snap(3, "2024-01-31", 70, None),
        snap(4, "2024-01-31", 10, 100),
    ])
    holders = frame(spark, "detalle_planes_facilidades", [
        {"plan_facilidad": 1, "cuit": "X"}, {"plan_facilidad": 1, "cuit": "X"},
        {"plan_facilidad": 2, "cuit": "X"},
        {"plan_facilidad": 3, "cuit": "X"}, {"plan_facilidad": 3, "cuit": "Y"},
    ])
    plan_headers = frame(spark, "cabecera_planes_facilidades", [
        {"plan_facilidad": p, "fecha_generacion": T("2024-01-01")} for p in (1, 2, 3, 4)
    ])
    codes = frame(spark, "tbl_codigos", [
        {"dominio": "concepto_obligacion", "codigo": "0010", "descripcion": "Anticipo"},
        {"dominio": "concepto_obligacion", "codigo": "0010", "descripcion": "Anticipo"},
    ])
    out = payment_plans.payment_plan_credits(snapshots, holders, plan_headers, codes).collect()
    got = sorted((r.plan_facilidad, r.cuit, r.creditos, r.periodo, r.concepto_descr, r.imp_descr) for r in out)
    assert got == [
        (1, "X", D("80.00"), 202403, "Anticipo", None),
        (2, "X", D("60.00"), 202400, "Anticipo", None),
        (3, "X", D("70.00"), 2024, "Anticipo", None),
        (3, "Y", D("70.00"), 2024, "Anticipo", None),
        (4, None, D("10.00"), None, "Anticipo", None),
    ]
    plan4 = [r for r in out if r.plan_facilidad == 4][0]
    assert plan4.fecha_movimiento is None and plan4.concepto_cta_cte == 3333


def test_freight_kpis_cases(spark):
    def insp(carrier, when, km, kg, producto=1):
        return {
            "cuit_transportista": carrier, "puesto_control": 7, "actividad": "1", "producto": producto,
            "km_recorridos": D(km), "kg_base_calculo": D(kg), "fecha_relevamiento": T(when),
        }

    inspections = frame(spark, "tbl_relevamiento_pesado", [
        insp("A", "2015-01-10 00:00:00", 100, 1000), insp("A", "2015-03-01 00:00:00", 200, 1000),
        insp("B", "2015-03-01 00:00:00", 0, 500),
        insp("C", "2014-12-31 08:00:00", 8, 1, producto=99),
        insp("D", "2014-12-31 00:00:00", 5, 5),
    ])
    codes = frame(spark, "tbl_codigos", [{"dominio": "producto", "codigo": "1", "descripcion": "Granos"}])
    got = {
        r.cuit_consignatario: (r.producto_desc, r.total_km_recorridos, r.total_monto_imponible,
                               r.eficiencia_kg_por_km, r.ranking_fecha_relevamiento)
        for r in freight.freight_kpis(inspections, codes).collect()
    }
    assert got == {
        "A": ("Granos", D("300.00"), D("300000.0000"), D("6.67"), 1),
        "B": ("Granos", D("0.00"), D("0.0000"), None, 1),
        "C": (None, D("8.00"), D("8.0000"), D("0.13"), 3),
    }


def test_instalment_audit_cases(spark):
    def mov(i, clave, anio, cuota, concept, code, deb, cred, due):
        return {
            "cta_cte_id": i, "cuit": "20000000001", "clave_imponible": clave, "anio": anio, "numero_cuota": cuota,
            "concepto_obligacion": concept, "concepto_cta_cte": code, "debitos": D(deb), "creditos": D(cred),
            "fecha_movimiento": T("2024-01-01"), "impuesto": "0035",
            "fecha_vencimiento": None if due is None else T(f"{anio}-{due}"),
        }

    rows = [
        mov(1, "K1", 2024, 0, "0010", 100, 100, None, "03-01"),
        mov(2, "K1", 2024, 0, "0010", 100, None, -100, "03-01"),
        mov(3, "K1", 2024, 1, "0010", 100, 30, None, "04-01"),
        mov(4, "K2", 2023, 0, "0010", 100, 50, None, "03-01"),
        mov(5, "K2", 2024, 0, "0010", 100, None, -50, "03-01"),
        mov(6, "K3", 2024, 0, "0010", 100, 50, None, None),
        mov(7, "K3", 2024, 0, "0015", 100, 5, None, "03-01"),
        mov(8, "K3", 2024, 1, "0010", 9999, 9, None, "04-01"),
        mov(9, "K3", 2024, 1, "0010", None, 9, None, "04-01"),
        mov(10, "K3", 2020, 0, "0010", 100, 9, None, "03-01"),
    ]
    out = ledger.instalment_audit(frame(spark, "cuentas_corrientes_detalle", rows))
    got = {r.cta_cte_id: (r.diferencia, r.cant_liquid, r.orden_vencimiento, r.corresponde) for r in out.collect()}
    assert got == {
        1: (D("0.00"), 2, 1, "N"),
        2: (D("0.00"), 2, 1, "N"),
        3: (D("30.00"), 2, 2, "S"),
        4: (D("0.00"), 1, 1, "S"),
        5: (D("0.00"), 1, 1, "S"),
        6: (D("55.00"), 1, 2, "N"),
        7: (D("55.00"), 1, 1, "S"),
    }


def test_due_date_extremes_ignore_null_dates(spark):
    rows = [
        {"cta_cte_id": 1, "cuit": "1", "clave_imponible": None, "anio": 2024, "numero_cuota": 0,
         "concepto_obligacion": "0010", "concepto_cta_cte": 100, "fecha_vencimiento": T("2024-03-01"),
         "fecha_movimiento": T("2024-01-01"), "impuesto": "0035"},
        {"cta_cte_id": 2, "cuit": "1", "clave_imponible": None, "anio": 2024, "numero_cuota": 1,
         "concepto_obligacion": "0010", "concepto_cta_cte": 100, "fecha_vencimiento": None,
         "fecha_movimiento": T("2024-01-01"), "impuesto": "0035"},
    ]
    out = {r.cta_cte_id: (r.max_fe_ven, r.max_fe_ven_c0)
           for r in ledger.due_date_extremes(frame(spark, "cuentas_corrientes_detalle", rows)).collect()}
    assert out == {1: (T("2024-03-01"), T("2024-03-01")), 2: (T("2024-03-01"), T("2024-03-01"))}


def test_period_key_edges(spark):
    from tributa.functions.expressions import period_key

    df = spark.createDataFrame([(2024, 3), (2024, None), (None, 7), (2024, 100), (2024, -1)], "y int, n int")
    got = [r[0] for r in df.select(period_key("y", "n")).collect()]
    assert got == [202403, 2024, 7, None, None]


def test_display_name_keeps_the_space(spark):
    from tributa.functions.expressions import display_name

    df = spark.createDataFrame([("ACME", None), ("Pérez", "Ana"), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(display_name("a", "b")).collect()] == ["ACME ", "Pérez Ana", " "]


def test_rate_mismatch_rounds_half_away_from_zero(spark):
    rows = [
        _line("202401", 0, "100.50", alicuota_declarada=D("1.0000"), impuesto=D("1.01")),
        _line("202402", 0, "100.50", alicuota_declarada=D("1.0000"), impuesto=D("1.00")),
    ]
    out = returns.rate_mismatch_lines(frame(spark, "detalle_dj", rows)).collect()
    assert [(r.anticipo, r.impuesto_calculado, r.diferencia) for r in out] == [("202402", D("1.01"), D("-0.01"))]


def test_amended_activity_omissions(spark):
    rows = [_line("202412", 0, 1), _line("202412", 0, 1, actividad="B"), _line("202412", 1, 2)]
    out = returns.amended_activity_omissions(frame(spark, "detalle_dj", rows)).collect()
    assert [(r.actividad, r.version_linea, r.version_periodo) for r in out] == [("B", 0, 1)]


def test_checkpoint_daily_volume_counts_repeats(spark):
    rows = [
        {"cuit_transportista": "A", "puesto_control": 1, "kg_base_calculo": D(5),
         "fecha_relevamiento": T("2020-01-01 10:00:00")},
        {"cuit_transportista": "A", "puesto_control": 1, "kg_base_calculo": D(5),
         "fecha_relevamiento": T("2020-01-01 10:00:00")},
        {"cuit_transportista": "B", "puesto_control": 1, "kg_base_calculo": None,
         "fecha_relevamiento": T("2020-01-01 23:00:00")},
    ]
    out = freight.checkpoint_daily_volume(frame(spark, "tbl_relevamiento_pesado", rows)).collect()
    assert [(r.dia, r.inspecciones, r.kg_total, r.transportistas) for r in out] == [
        (dt.date(2020, 1, 1), 3, Decimal("10.00"), 2)
    ]


def test_freight_monthly_trend_uses_calendar_month(spark):
    def insp(when, km, kg):
        return {"cuit_transportista": "A", "puesto_control": 1, "km_recorridos": D(km), "kg_base_calculo": D(kg),
                "fecha_relevamiento": T(when)}

    rows = [insp("2020-01-05", 1, 10), insp("2020-02-05", 1, 30), insp("2020-04-05", 1, 5)]
    out = freight.freight_monthly_trend(frame(spark, "tbl_relevamiento_pesado", rows)).orderBy("mes").collect()
    assert [(r.mes.month, r.variacion) for r in out] == [(1, None), (2, D("20.0000")), (4, None)]


def test_top_carriers_keep_ties_at_the_cut(spark):
    rows = [
        {"cuit_transportista": c, "puesto_control": 1, "km_recorridos": D(1), "kg_base_calculo": D(v),
         "fecha_relevamiento": T("2020-01-01")}
        for c, v in [("A", 9), ("B", 8), ("C", 8), ("D", 7), ("E", None)]
    ]
    out = freight.top_carriers_per_checkpoint(frame(spark, "tbl_relevamiento_pesado", rows), k=2).collect()
    assert sorted((r.cuit_transportista, r.posicion) for r in out) == [("A", 1), ("B", 2), ("C", 2)]


def test_no_python_evaluation_or_cartesian_product(spark):
    import io
    from contextlib import redirect_stdout

    rows = [_line("202411", 0, 100)]
    plan = returns.return_variation(frame(spark, "detalle_dj", rows))
    buf = io.StringIO()
    with redirect_stdout(buf):
        plan.explain("formatted")
    text = buf.getvalue()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
