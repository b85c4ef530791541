"""Raw filing-record file: layout checks, repeats, country totals and intake counts.

The file holds one row per record, typed by ``tipo_registro``: 1 (filing
identity, one per filing), 2 (art. 8 regime flag, normally one), 6 (country-wide
base and tax per activity, any number) and 15 (one per jurisdiction). Only the
columns of a row's type are set. Exact repeats of a record count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributa.functions.expressions import bad_signed_amount, period_digits, signed_amount, valid_period
from tributa.sources.schemas import AMOUNT_SIGNS, COUNTRY_SIGNS, HEADER_AMOUNTS, columns_of

HEADER, ART8, ACTIVITY, JURISDICTION = 1, 2, 6, 15
KNOWN_TYPES = (HEADER, ART8, ACTIVITY, JURISDICTION)

TYPE1_COLUMNS = ["transaccion_afip", "cuit", "anticipo", "codigo_rectificativa", "formulario", "fecha_registro"]
TYPE15_COLUMNS = ["transaccion_afip", "jurisdiccion", *AMOUNT_SIGNS.values(), *HEADER_AMOUNTS]
TYPE6_COLUMNS = ["transaccion_afip", *COUNTRY_SIGNS.values(), *COUNTRY_SIGNS.keys()]
TYPE2_COLUMNS = ["transaccion_afip", "articulo8"]


def records_of_type(records: DataFrame, tipo: int, columns: list[str]) -> DataFrame:
    """Distinct records of one type, projected to that type's columns."""
    return records.filter(F.col("tipo_registro") == tipo).select(*columns).distinct()


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _bad_sign(sign: str) -> Column:
    return F.col(sign).isNotNull() & ~F.col(sign).isin("0", "1")


def record_rule(records: DataFrame) -> Column:
    """The first layout rule a record breaks, or NULL."""
    t = F.col("tipo_registro")
    t1, t15, t6 = t == HEADER, t == JURISDICTION, t == ACTIVITY
    missing = (t1 & (F.col("cuit").isNull() | F.col("anticipo").isNull() | F.col("codigo_rectificativa").isNull())) | (
        t15 & F.col("jurisdiccion").isNull()
    )
    bad_period = t1 & ~F.coalesce(valid_period("anticipo"), F.lit(False))
    bad_sign = (t15 & _any([_bad_sign(s) for s in AMOUNT_SIGNS.values()])) | (
        t6 & _any([_bad_sign(s) for s in COUNTRY_SIGNS.values()])
    )
    bad_amount = (t15 & _any([bad_signed_amount(s, a) for a, s in AMOUNT_SIGNS.items()])) | (
        t6 & _any([bad_signed_amount(s, a) for a, s in COUNTRY_SIGNS.items()])
    )
    return (
        F.when(~t.isin(*KNOWN_TYPES), F.lit("unknown_type"))
        .when(missing, F.lit("missing_field"))
        .when(bad_period, F.lit("bad_period"))
        .when(bad_sign, F.lit("bad_sign"))
        .when(bad_amount, F.lit("bad_amount"))
    )


def filing_records_validation(records: DataFrame) -> DataFrame:
    """One row per bad record, per group of repeated records, and per filing with no or several headers.

    Rule rows come from a per-row expression; repeats from one aggregation over
    all columns (NULL equal to NULL); header checks from distinct type-1 records
    per filing id. Each part is a separate narrow or aggregated plan; the union
    is never shuffled as a whole.
    """
    cols = columns_of("disquete_registros")
    rules = (
        records.withColumn("motivo", record_rule(records))
        .filter(F.col("motivo").isNotNull())
        .select("transaccion_afip", "tipo_registro", "motivo", F.lit(1).cast("bigint").alias("ocurrencias"))
    )
    repeated = (
        records.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
        .select(
            "transaccion_afip",
            "tipo_registro",
            F.lit("repeated").alias("motivo"),
            (F.col("__n") - 1).cast("bigint").alias("ocurrencias"),
        )
    )
    headers = records_of_type(records, HEADER, TYPE1_COLUMNS).groupBy("transaccion_afip").agg(
        F.count(F.lit(1)).alias("__n")
    )
    all_ids = records.select("transaccion_afip").distinct()
    per_id = all_ids.join(headers, "transaccion_afip", "left")
    header_rows = per_id.filter(F.col("__n").isNull() | (F.col("__n") > 1)).select(
        "transaccion_afip",
        F.lit(HEADER).cast("int").alias("tipo_registro"),
        F.when(F.col("__n").isNull(), F.lit("no_header")).otherwise(F.lit("duplicate_header")).alias("motivo"),
        F.when(F.col("__n").isNull(), F.lit(1)).otherwise(F.col("__n")).cast("bigint").alias("ocurrencias"),
    )
    return rules.unionByName(repeated).unionByName(header_rows)


def valid_records(records: DataFrame) -> DataFrame:
    """Distinct records that break no layout rule."""
    return records.filter(record_rule(records).isNull()).distinct()


def duplicate_filing_records(records: DataFrame) -> DataFrame:
    """Filings repeating a record, or holding conflicting records, of types 1, 2 and 15."""
    rows = records.filter(F.col("tipo_registro").isin(HEADER, ART8, JURISDICTION))
    per_record = rows.groupBy(*columns_of("disquete_registros")).agg(F.count(F.lit(1)).alias("__n"))
    per_record = per_record.withColumn(
        "__jur", F.when(F.col("tipo_registro") == JURISDICTION, F.col("jurisdiccion"))
    )
    return (
        per_record.groupBy("transaccion_afip", "tipo_registro", F.col("__jur").alias("jurisdiccion"))
        .agg(F.sum("__n").cast("bigint").alias("registros"), F.count(F.lit(1)).alias("distintos"))
        .filter(F.col("registros") > 1)
    )


def country_totals(records: DataFrame) -> DataFrame:
    """Per filing id with activity records: signed country-wide base and tax, and the record count.

    No record, or only NULL amounts, gives a NULL total, not 0.
    """
    rows = records_of_type(records, ACTIVITY, TYPE6_COLUMNS)
    return rows.groupBy("transaccion_afip").agg(
        F.sum(signed_amount("signo_base_imponible_total", "base_imponible_total"))
        .try_cast("decimal(20,2)")
        .alias("base_imponible_pais"),
        F.sum(signed_amount("signo_impuesto_total", "impuesto_total")).try_cast("decimal(20,2)").alias("impuesto_pais"),
        F.count(F.lit(1)).alias("registros_6"),
    )


def country_totals_per_filing(records: DataFrame) -> DataFrame:
    """Country-wide signed base and tax of every filing id in the file."""
    ids = records.select("transaccion_afip").distinct()
    return ids.join(country_totals(records), "transaccion_afip", "left").select(
        "transaccion_afip",
        "base_imponible_pais",
        "impuesto_pais",
        F.coalesce("registros_6", F.lit(0)).cast("bigint").alias("registros_6"),
    )


def filing_counts_by_form_period(records: DataFrame) -> DataFrame:
    """Filings, filers and amendments per period text and form, from the type-1 records."""
    rows = records.filter(F.col("tipo_registro") == HEADER).select(
        period_digits("anticipo").alias("periodo"), "formulario", "transaccion_afip", "cuit", "codigo_rectificativa"
    )
    return rows.groupBy("periodo", "formulario").agg(
        F.countDistinct("transaccion_afip").alias("presentaciones"),
        F.countDistinct("cuit").alias("contribuyentes"),
        F.countDistinct(F.when(F.col("codigo_rectificativa") > 0, F.col("transaccion_afip"))).alias("rectificativas"),
    )


def cumulative_flag(articulo8: Column) -> Column:
    """``N`` for art. 8 value 0, ``S`` for any other value including NULL."""
    return F.when(articulo8 == 0, F.lit("N")).otherwise(F.lit("S"))


_SIGN_BAD_15 = " OR ".join(
    f"({s} IS NOT NULL AND {s} NOT IN ('0', '1'))" for s in AMOUNT_SIGNS.values()
)
_SIGN_BAD_6 = " OR ".join(f"({s} IS NOT NULL AND {s} NOT IN ('0', '1'))" for s in COUNTRY_SIGNS.values())
_AMT_BAD_15 = " OR ".join(f"({s} = '1' AND ({a} IS NULL OR {a} < 0))" for a, s in AMOUNT_SIGNS.items())
_AMT_BAD_6 = " OR ".join(f"({s} = '1' AND ({a} IS NULL OR {a} < 0))" for a, s in COUNTRY_SIGNS.items())

FILING_RECORDS_VALIDATION_SQL = f"""
WITH r AS (
  SELECT transaccion_afip, tipo_registro,
    CASE WHEN tipo_registro NOT IN (1, 2, 6, 15) THEN 'unknown_type'
         WHEN (tipo_registro = 1 AND (cuit IS NULL OR anticipo IS NULL OR codigo_rectificativa IS NULL))
           OR (tipo_registro = 15 AND jurisdiccion IS NULL) THEN 'missing_field'
         WHEN tipo_registro = 1 AND NOT coalesce(regexp_full_match(substr(anticipo, 1, 6), '[0-9]{{6}}')
              AND substr(anticipo, 5, 2) BETWEEN '01' AND '12', false) THEN 'bad_period'
         WHEN (tipo_registro = 15 AND ({_SIGN_BAD_15})) OR (tipo_registro = 6 AND ({_SIGN_BAD_6})) THEN 'bad_sign'
         WHEN (tipo_registro = 15 AND coalesce({_AMT_BAD_15}, false))
           OR (tipo_registro = 6 AND coalesce({_AMT_BAD_6}, false)) THEN 'bad_amount'
    END AS motivo
  FROM disquete_registros
)
SELECT transaccion_afip, tipo_registro, motivo, CAST(1 AS BIGINT) AS ocurrencias FROM r WHERE motivo IS NOT NULL
UNION ALL
SELECT transaccion_afip, tipo_registro, 'repeated', count(*) - 1 FROM disquete_registros
GROUP BY {", ".join(columns_of("disquete_registros"))} HAVING count(*) > 1
UNION ALL
SELECT i.transaccion_afip, 1, CASE WHEN h.n IS NULL THEN 'no_header' ELSE 'duplicate_header' END, coalesce(h.n, 1)
FROM (SELECT DISTINCT transaccion_afip FROM disquete_registros) i
LEFT JOIN (SELECT transaccion_afip, count(*) AS n FROM (
    SELECT DISTINCT transaccion_afip, cuit, anticipo, codigo_rectificativa, formulario, fecha_registro
    FROM disquete_registros WHERE tipo_registro = 1) d GROUP BY transaccion_afip) h USING (transaccion_afip)
WHERE h.n IS NULL OR h.n > 1
"""

DUPLICATE_FILING_RECORDS_SQL = """
SELECT transaccion_afip, tipo_registro, jur AS jurisdiccion, count(*) AS registros,
  count(DISTINCT (cuit, anticipo, codigo_rectificativa, formulario, fecha_registro, jurisdiccion, signo_impuesto,
    impuesto_determinado, saldo_favor, signo_percepciones_soportadas, percepciones_soportadas,
    compensacion_percepcion, signo_percepciones_deducir, percepciones_deducir, signo_retenciones_banc,
    retenciones_bancarias, signo_retenciones, retenciones, percepciones_aduaneras, recargo_intereses,
    otros_debitos, creditos_anticipo, pagos_no_bancarios, otros_creditos, diferencia_favor_fisco,
    diferencia_favor_contri, deposita_importe, signo_base_imponible_total, base_imponible_total,
    signo_impuesto_total, impuesto_total, articulo8)) AS distintos
FROM (SELECT *, CASE WHEN tipo_registro = 15 THEN jurisdiccion END AS jur FROM disquete_registros
      WHERE tipo_registro IN (1, 2, 15)) r
GROUP BY transaccion_afip, tipo_registro, jur HAVING count(*) > 1
"""

COUNTRY_TOTALS_PER_FILING_SQL = """
WITH s AS (
  SELECT DISTINCT transaccion_afip, signo_base_imponible_total, base_imponible_total, signo_impuesto_total, impuesto_total
  FROM disquete_registros WHERE tipo_registro = 6
)
SELECT i.transaccion_afip,
  CAST(sum(CASE WHEN s.signo_base_imponible_total = '1' THEN -s.base_imponible_total ELSE s.base_imponible_total END) AS DECIMAL(20,2)) AS base_imponible_pais,
  CAST(sum(CASE WHEN s.signo_impuesto_total = '1' THEN -s.impuesto_total ELSE s.impuesto_total END) AS DECIMAL(20,2)) AS impuesto_pais,
  count(s.transaccion_afip) AS registros_6
FROM (SELECT DISTINCT transaccion_afip FROM disquete_registros) i LEFT JOIN s USING (transaccion_afip)
GROUP BY i.transaccion_afip
"""

FILING_COUNTS_BY_FORM_PERIOD_SQL = """
SELECT substr(anticipo, 1, 6) AS periodo, formulario, count(DISTINCT transaccion_afip) AS presentaciones,
  count(DISTINCT cuit) AS contribuyentes,
  count(DISTINCT CASE WHEN codigo_rectificativa > 0 THEN transaccion_afip END) AS rectificativas
FROM disquete_registros WHERE tipo_registro = 1 GROUP BY 1, 2
"""
