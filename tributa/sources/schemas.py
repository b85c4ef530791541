"""Declared schemas of every input table.

Tables are read with these schemas, never inferred, so a job sees the same
types whatever wrote the files. Money is ``decimal(15,2)`` (country totals
``decimal(20,2)``), rates ``decimal(7,4)``, times ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(15,2)"
WIDE_MONEY = "decimal(20,2)"
RATE = "decimal(7,4)"

# The sixteen amounts of a jurisdiction record and of a return header, in layout order.
HEADER_AMOUNTS = [
    "impuesto_determinado",
    "saldo_favor",
    "percepciones_soportadas",
    "compensacion_percepcion",
    "percepciones_deducir",
    "retenciones_bancarias",
    "retenciones",
    "percepciones_aduaneras",
    "recargo_intereses",
    "otros_debitos",
    "creditos_anticipo",
    "pagos_no_bancarios",
    "otros_creditos",
    "diferencia_favor_fisco",
    "diferencia_favor_contri",
    "deposita_importe",
]

# Sign column of each signed amount of a jurisdiction record ('1' means negative).
AMOUNT_SIGNS = {
    "impuesto_determinado": "signo_impuesto",
    "percepciones_soportadas": "signo_percepciones_soportadas",
    "percepciones_deducir": "signo_percepciones_deducir",
    "retenciones_bancarias": "signo_retenciones_banc",
    "retenciones": "signo_retenciones",
}

# Sign column of each country-wide amount of an activity record.
COUNTRY_SIGNS = {
    "base_imponible_total": "signo_base_imponible_total",
    "impuesto_total": "signo_impuesto_total",
}

_DDL = {
    "disquete_registros": (
        "transaccion_afip bigint, tipo_registro int, cuit string, anticipo string, "
        "codigo_rectificativa int, formulario int, fecha_registro timestamp_ntz, jurisdiccion int, "
        f"signo_impuesto string, impuesto_determinado {MONEY}, saldo_favor {MONEY}, "
        f"signo_percepciones_soportadas string, percepciones_soportadas {MONEY}, "
        f"compensacion_percepcion {MONEY}, signo_percepciones_deducir string, "
        f"percepciones_deducir {MONEY}, signo_retenciones_banc string, retenciones_bancarias {MONEY}, "
        f"signo_retenciones string, retenciones {MONEY}, percepciones_aduaneras {MONEY}, "
        f"recargo_intereses {MONEY}, otros_debitos {MONEY}, creditos_anticipo {MONEY}, "
        f"pagos_no_bancarios {MONEY}, otros_creditos {MONEY}, diferencia_favor_fisco {MONEY}, "
        f"diferencia_favor_contri {MONEY}, deposita_importe {MONEY}, "
        f"signo_base_imponible_total string, base_imponible_total {MONEY}, "
        f"signo_impuesto_total string, impuesto_total {MONEY}, articulo8 int"
    ),
    "transacciones_proceso": (
        "transaccion_afip bigint, procesado string, procesado_analitic string, "
        "fecha_proceso_analitic timestamp_ntz"
    ),
    "cabecera_dj": (
        "transaccion_afip bigint, tipo_contri string, cuit string, razon_social string, "
        "anticipo string, anticipo_fecha date, anio int, numero_cuota int, "
        + ", ".join(f"{c} {MONEY}" for c in HEADER_AMOUNTS)
        + ", numero_rectificativa int, fecha_presentacion timestamp_ntz, "
        f"base_imponible_pais {WIDE_MONEY}, impuesto_pais {WIDE_MONEY}, "
        "fecha_vencimiento timestamp_ntz, cm04 string, ultima_presentacion string"
    ),
    "detalle_dj": (
        "cuit string, anticipo string, anio int, numero_cuota int, numero_rectificativa int, "
        "actividad string, tipo_contrib string, tratamiento string, regimen string, "
        "cod_grupo string, desc_grupo string, cod_subgrupo string, desc_subgrupo string, "
        f"base_imponible {MONEY}, alicuota_declarada {RATE}, impuesto {MONEY}, "
        f"base_imponible_art8 {MONEY}, impuesto_art8 {MONEY}, procesado_art8 string, "
        "anticipo_fecha date, fecha_presentacion timestamp_ntz"
    ),
    "personas": "sujeto_id bigint, cuit string, razon_social string, nombre string",
    "tbl_vencimientos": (
        "contribuyente bigint, impuesto string, concepto_obligacion string, anio int, "
        "numero_cuota int, fecha_primer_vencimiento timestamp_ntz"
    ),
    "cuentas_corrientes_detalle": (
        "cta_cte_id bigint, cuit string, razon_social string, clave_imponible string, anio int, "
        "numero_cuota int, periodo int, concepto_obligacion string, concepto_descr string, "
        "concepto_cta_cte int, cto_cta_descr string, subconcepto_cta_cte int, "
        "subconcepto_descr string, impuesto string, imp_descr string, numero_asiento bigint, "
        f"numero_obligacion_impuesto bigint, debitos {MONEY}, creditos {MONEY}, "
        "fecha_movimiento timestamp_ntz, fecha_movimiento_pago timestamp_ntz, "
        "fecha_presentacion timestamp_ntz, fecha_vencimiento timestamp_ntz, vencimiento string"
    ),
    "detalle_planes_vencimientos": (
        "plan_facilidad bigint, anio int, concepto_obligacion string, impuesto string, "
        "numero_cuota int, numero_obligacion_impuesto bigint, numero_rectificativa int, "
        f"clave_imponible string, importe_plan_facilidad {MONEY}, fecha_corte timestamp_ntz"
    ),
    "detalle_planes_facilidades": "plan_facilidad bigint, cuit string",
    "cabecera_planes_facilidades": "plan_facilidad bigint, fecha_generacion timestamp_ntz",
    "tbl_relevamiento_pesado": (
        "cuit_transportista string, puesto_control int, actividad string, producto bigint, "
        f"km_recorridos {MONEY}, km_base_calculo {MONEY}, kg_base_calculo {MONEY}, "
        "fecha_relevamiento timestamp_ntz, fecha_ticket timestamp_ntz"
    ),
    "tbl_codigos": "dominio string, codigo string, descripcion string",
    "snap_detalle_retenciones": (
        "cuit_a string, numero_constancia bigint, anticipo string, fecha_retencion timestamp_ntz, importe_retenido decimal(15,2)"
    ),
    "detalle_planes_origen": "plan_facilidad bigint, numero_obligacion_impuesto bigint, numero_obligacion_origen bigint",
    # Tables written by the jobs.
    "resultado_carga": "transaccion_afip bigint, estado string, motivo string",
    "cierre_mensual": (
        "anio int, numero_cuota int, cod_grupo string, contribuyentes bigint, base_imponible decimal(25,2), "
        "impuesto decimal(25,2), pendientes bigint"
    ),
    "rechazos_carga": "transaccion_afip bigint, motivo string, fecha_proceso timestamp_ntz",
    "rechazos_detalle": (
        "cuit string, anticipo string, numero_rectificativa int, actividad string, tipo_contrib string, "
        "tratamiento string, regimen string, motivo string"
    ),
    "revision_mensual": (
        "cuit string, anio int, numero_cuota int, actividad string, regimen string, tratamiento string, "
        f"numero_rectificativa int, anticipo string, tipo_contrib string, base_imponible {MONEY}, "
        f"base_imponible_corregido {MONEY}, impuesto {MONEY}, impuesto_corregido {MONEY}, motivo string"
    ),
    "rechazos_cm04": "transaccion_afip bigint, motivo string",
    "registros_cuarentena": "transaccion_afip bigint, tipo_registro int, motivo string, ocurrencias bigint",
}

INPUT_TABLES = (
    "disquete_registros", "transacciones_proceso", "cabecera_dj", "detalle_dj", "personas", "tbl_vencimientos",
    "cuentas_corrientes_detalle", "detalle_planes_vencimientos", "detalle_planes_facilidades",
    "cabecera_planes_facilidades", "tbl_relevamiento_pesado", "tbl_codigos",
    "snap_detalle_retenciones", "detalle_planes_origen",
)
TABLES = INPUT_TABLES


def schema_of(table: str) -> StructType:
    """The declared ``StructType`` of ``table``."""
    return StructType.fromDDL(_DDL[table])


def ddl_of(table: str) -> str:
    """The declared schema of ``table`` as a DDL string."""
    return _DDL[table]


def columns_of(table: str) -> list[str]:
    """Column names of ``table`` in declared order (no session needed)."""
    names, depth, start, ddl = [], 0, 0, _DDL[table]
    for i, ch in enumerate(ddl + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names
