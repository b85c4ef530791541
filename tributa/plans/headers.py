"""Return-header reports: latest versions, yearly tax, gaps, flags and timing.

A return header (``cabecera_dj``) is one filing: a taxpayer's return for a
monthly period (``anticipo``) at an amendment number. ``Convenio`` headers come
from the multi-jurisdiction loader; ``Local`` headers from another loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributa.functions.expressions import (
    days_between_dates,
    month_index,
    month_index_to_period,
    period_month,
    period_year,
)
from tributa.operators.joins import join_null_safe
from tributa.operators.lookups import scalar_lookup
from tributa.operators.versions import asof_max_version

CONVENIO = "Convenio"
DUE_TAX, DUE_CONCEPT = "0035", "0015"


def convenio(headers: DataFrame) -> DataFrame:
    return headers.filter(F.col("tipo_contri") == CONVENIO)


def latest_header_per_period(headers: DataFrame) -> DataFrame:
    """Per taxpayer, period and taxpayer type: the latest amendment and the number of headers.

    Planned as one partial aggregation of a struct maximum (version, then filing
    time with NULL lowest, then filing id), so a taxpayer with many filings
    never needs its rows in one task.
    """
    best = F.max(F.struct("numero_rectificativa", "fecha_presentacion", "transaccion_afip")).alias("__b")
    agg = headers.groupBy("cuit", "anticipo", "tipo_contri").agg(best, F.count(F.lit(1)).alias("versiones"))
    return agg.select(
        "cuit",
        "anticipo",
        "tipo_contri",
        F.col("__b.transaccion_afip").alias("transaccion_afip"),
        F.col("__b.numero_rectificativa").alias("numero_rectificativa"),
        F.col("__b.fecha_presentacion").alias("fecha_presentacion"),
        "versiones",
    )


def annual_determined_tax(headers: DataFrame) -> DataFrame:
    """Yearly determined tax and deposits per taxpayer from each period's latest Convenio header."""
    best = F.max(
        F.struct(
            "numero_rectificativa", "fecha_presentacion", "transaccion_afip", "anio", "impuesto_determinado",
            "deposita_importe",
        )
    ).alias("__b")
    latest = convenio(headers).groupBy("cuit", "anticipo").agg(best).select("cuit", "__b.*")
    return latest.groupBy("cuit", "anio").agg(
        F.count(F.lit(1)).alias("periodos"),
        F.sum("impuesto_determinado").cast("decimal(25,2)").alias("impuesto_anual"),
        F.sum("deposita_importe").cast("decimal(25,2)").alias("deposito_anual"),
    )


def top_taxpayers_by_tax(headers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` taxpayers with the highest yearly determined tax per year, ties at the cut kept."""
    annual = annual_determined_tax(headers).filter(F.col("impuesto_anual").isNotNull())
    w = Window.partitionBy("anio").orderBy(F.col("impuesto_anual").desc())
    return (
        annual.withColumn("posicion", F.rank().over(w).cast("int"))
        .filter(F.col("posicion") <= k)
        .select("anio", "cuit", "impuesto_anual", "posicion")
    )


def amendment_summary(headers: DataFrame) -> DataFrame:
    """Per taxpayer period: distinct versions, highest version and the span of filing times."""
    agg = convenio(headers).groupBy("cuit", "anticipo").agg(
        F.countDistinct("numero_rectificativa").alias("versiones"),
        F.max("numero_rectificativa").alias("version_maxima"),
        F.min("fecha_presentacion").alias("primera_fecha"),
        F.max("fecha_presentacion").alias("ultima_fecha"),
    )
    return agg.withColumn("dias_entre", days_between_dates("ultima_fecha", "primera_fecha").cast("int"))


def missing_periods(headers: DataFrame) -> DataFrame:
    """Months with no Convenio header between a taxpayer's first and last period.

    Each taxpayer's distinct months are few (bounded by the calendar span), so
    the next filed month comes from a window over them and every gap expands
    to its missing months.
    """
    months = (
        convenio(headers)
        .select("cuit", month_index(period_year("anticipo"), period_month("anticipo")).alias("__m"))
        .filter(F.col("__m").isNotNull())
        .distinct()
    )
    nxt = F.lead("__m").over(Window.partitionBy("cuit").orderBy("__m"))
    gaps = months.withColumn("__next", nxt).filter(F.col("__next") > F.col("__m") + 1)
    missing = gaps.select("cuit", F.explode(F.sequence(F.col("__m") + 1, F.col("__next") - 1)).alias("__gap"))
    return missing.select("cuit", month_index_to_period("__gap").alias("anticipo_faltante"))


def last_filing_flag_audit(headers: DataFrame) -> DataFrame:
    """Taxpayer periods whose stored last-filing flags disagree with the latest Convenio amendment.

    Consistent means: every Convenio header at the highest version says ``S``
    and every other Convenio header says ``N``. Two small aggregations: per
    version, then per period.
    """
    is_conv = F.col("tipo_contri") == CONVENIO
    per_version = headers.groupBy("cuit", "anticipo", is_conv.alias("__conv"), "numero_rectificativa").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum((F.col("ultima_presentacion") == "S").cast("long")).alias("__s"),
        F.sum(F.coalesce((F.col("ultima_presentacion") == "N").cast("long"), F.lit(0))).alias("__no"),
    )
    conv = F.col("__conv")
    all_s = F.coalesce(F.col("__s"), F.lit(0)) == F.col("__n")
    not_all_n = F.col("__no") != F.col("__n")
    per_period = per_version.groupBy("cuit", "anticipo").agg(
        F.sum("__n").alias("cabeceras"),
        F.max(F.when(conv, F.col("numero_rectificativa"))).alias("version_maxima"),
        F.sum(F.when(conv, F.coalesce(F.col("__s"), F.lit(0)))).alias("marcadas"),
        F.max(F.when(conv, F.struct(F.col("numero_rectificativa"), all_s.alias("ok")))).alias("__top"),
        F.sum(F.when(conv & not_all_n, 1).otherwise(0)).alias("__not_n"),
    )
    consistent = F.col("__top.ok") & (F.col("__not_n") == 1)
    return per_period.filter(F.col("version_maxima").isNotNull() & ~consistent).select(
        "cuit",
        "anticipo",
        F.col("cabeceras").cast("bigint"),
        "version_maxima",
        F.col("marcadas").cast("bigint"),
    )


def asof_amendment_conflicts(headers: DataFrame) -> DataFrame:
    """Convenio headers whose previous month was amended after they were filed.

    The version of the previous month known at filing time (highest amendment
    filed at or before this header) differs from the final one.
    """
    targets = convenio(headers).filter(F.col("numero_cuota") != 1)
    found = asof_max_version(
        targets,
        headers,
        [(F.col("cuit"), "cuit"), (F.col("anio"), "anio"), (F.col("numero_cuota") - 1, "numero_cuota")],
        F.col("fecha_presentacion"),
        "numero_rectificativa",
        "fecha_presentacion",
        id_column="transaccion_afip",
    )
    return found.filter(
        F.col("version_final").isNotNull() & ~F.col("version_final").eqNullSafe(F.col("version_conocida"))
    ).select("transaccion_afip", "cuit", "anticipo", "numero_rectificativa", "version_conocida", "version_final")


def approx_tax_quantiles(headers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of determined tax per year (Convenio headers).

    ``percentile_approx`` keeps a mergeable summary per year; with accuracy
    10,000 the rank error is at most n/10,000.
    """
    rows = convenio(headers).filter(F.col("impuesto_determinado").isNotNull())
    q = F.percentile_approx("impuesto_determinado", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("anio").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(
        "anio",
        "n",
        *[F.col("__q")[i].cast("decimal(15,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def sampled_tax_estimate(headers: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimated yearly determined tax of Convenio headers from a Bernoulli sample.

    Each header enters the sample with probability ``fraction``; the
    Horvitz–Thompson total ``Σ y / fraction`` is unbiased, and its standard
    error is estimated by ``sqrt((1 - f) / f² · Σ y²)`` over the sample.
    """
    sample = convenio(headers).filter(F.col("impuesto_determinado").isNotNull()).sample(
        withReplacement=False, fraction=fraction, seed=seed
    )
    y = F.col("impuesto_determinado")
    agg = sample.groupBy("anio").agg(
        F.count(F.lit(1)).alias("cabeceras_muestra"),
        F.sum(y).alias("__sum"),
        F.sum(y.cast("double") * y.cast("double")).alias("__sq"),
    )
    return agg.select(
        "anio",
        F.lit(fraction).alias("fraccion"),
        "cabeceras_muestra",
        (F.col("__sum") / F.lit(fraction)).cast("decimal(25,2)").alias("impuesto_estimado"),
        F.sqrt(F.col("__sq") * F.lit((1 - fraction) / (fraction * fraction))).alias("error_estandar"),
    )


def unique_person(personas: DataFrame) -> DataFrame:
    """``(cuit, sujeto_id, personas)``: the person id of tax ids with exactly one person row."""
    return (
        personas.groupBy("cuit")
        .agg(F.count(F.lit(1)).alias("personas"), F.max("sujeto_id").alias("__id"))
        .select("cuit", "personas", F.when(F.col("personas") == 1, F.col("__id")).alias("sujeto_id"))
    )


def header_due_dates(headers: DataFrame, personas: DataFrame, calendar: DataFrame) -> DataFrame:
    """Due date of each header from the calendar, and the number of distinct dates found.

    The person is the only registry row of the header's tax id. The due date is
    the single distinct first due date of that person for tax ``0035``, concept
    ``0015`` and the header's year and month, a NULL date counting as a value.
    No unique person, or zero or several distinct dates, give NULL; with no
    unique person ``coincidencias`` is 0. Adds ``fecha_vencimiento_calc`` and
    ``coincidencias`` to ``headers``.
    """
    with_person = headers.join(unique_person(personas).select("cuit", "sujeto_id"), "cuit", "left")
    due = calendar.filter((F.col("impuesto") == DUE_TAX) & (F.col("concepto_obligacion") == DUE_CONCEPT)).select(
        F.col("contribuyente").alias("sujeto_id"), "anio", "numero_cuota", "fecha_primer_vencimiento"
    )
    # Persons are matched by id only when unique: a NULL id must not match anything.
    due = due.filter(F.col("sujeto_id").isNotNull())
    looked = scalar_lookup(
        with_person,
        due,
        ["sujeto_id", "anio", "numero_cuota"],
        "fecha_primer_vencimiento",
        value_name="fecha_vencimiento_calc",
        count_distinct=True,
    )
    return looked.drop("sujeto_id")


def late_filings(headers: DataFrame, personas: DataFrame, calendar: DataFrame) -> DataFrame:
    """Original Convenio returns filed after their due date, with the days of delay."""
    originals = convenio(headers).filter(
        (F.col("numero_rectificativa") == 0) & F.col("fecha_presentacion").isNotNull()
    ).select("transaccion_afip", "cuit", "anticipo", "anio", "numero_cuota", "fecha_presentacion")
    dated = header_due_dates(originals, personas, calendar).filter(F.col("coincidencias") == 1)
    dias = days_between_dates("fecha_presentacion", "fecha_vencimiento_calc")
    return dated.filter(dias > 0).select(
        "transaccion_afip",
        "cuit",
        "anticipo",
        "fecha_presentacion",
        F.col("fecha_vencimiento_calc").alias("fecha_vencimiento"),
        dias.cast("int").alias("dias_atraso"),
    )


VERSION_KEY = ["cuit", "anio", "numero_cuota", "numero_rectificativa"]


def header_line_orphans(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return versions with a Convenio header but no lines, or lines but no header."""
    complete = F.lit(True)
    for c in VERSION_KEY:
        complete = complete & F.col(c).isNotNull()
    line_versions = lines.filter(complete).groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("lineas"))
    header_versions = convenio(headers).filter(complete).select(*VERSION_KEY).distinct().withColumn("__h", F.lit(True))
    both = line_versions.join(header_versions, VERSION_KEY, "full")
    lado = F.when(F.col("lineas").isNull(), F.lit("sin_lineas")).when(F.col("__h").isNull(), F.lit("sin_cabecera"))
    return both.select(*VERSION_KEY, lado.alias("lado"), F.coalesce("lineas", F.lit(0)).cast("bigint").alias("lineas")).filter(
        F.col("lado").isNotNull()
    )


def queue_status_report(queue: DataFrame, headers: DataFrame) -> DataFrame:
    """Size and age of each queue state, and how many queued filings already have a header."""
    loaded = headers.select("transaccion_afip").distinct().withColumn("__h", F.lit(1))
    rows = queue.join(loaded, "transaccion_afip", "left")
    return rows.groupBy("procesado", "procesado_analitic").agg(
        F.count(F.lit(1)).alias("filas"),
        F.min("fecha_proceso_analitic").alias("primera"),
        F.max("fecha_proceso_analitic").alias("ultima"),
        F.count("__h").alias("en_cabecera"),
    )


def ambiguous_persons(personas: DataFrame) -> DataFrame:
    """Tax ids with more than one person row, with their person ids in ascending order.

    Ids are collected only for tax ids already known to repeat, so the common
    single-row case never builds a list.
    """
    repeated = personas.groupBy("cuit").agg(F.count(F.lit(1)).alias("personas")).filter(F.col("personas") > 1)
    return (
        personas.join(repeated.select("cuit"), "cuit", "left_semi")
        .groupBy("cuit")
        .agg(F.count(F.lit(1)).alias("personas"), F.sort_array(F.collect_list("sujeto_id")).alias("sujeto_ids"))
    )


def due_date_conflicts(calendar: DataFrame) -> DataFrame:
    """Calendar keys with more than one distinct due date, a NULL date counting as one."""
    keys = ["contribuyente", "impuesto", "concepto_obligacion", "anio", "numero_cuota"]
    agg = calendar.groupBy(*keys).agg(
        (
            F.countDistinct("fecha_primer_vencimiento")
            + F.max(F.col("fecha_primer_vencimiento").isNull().cast("int"))
        ).alias("fechas"),
        F.count(F.lit(1)).alias("filas"),
        F.min("fecha_primer_vencimiento").alias("primera"),
        F.max("fecha_primer_vencimiento").alias("ultima"),
    )
    return agg.filter(F.col("fechas") > 1).select(*keys, F.col("fechas").cast("bigint"), "filas", "primera", "ultima")


LATEST_HEADER_PER_PERIOD_SQL = """
SELECT cuit, anticipo, tipo_contri, transaccion_afip, numero_rectificativa, fecha_presentacion, versiones FROM (
  SELECT *, row_number() OVER (PARTITION BY cuit, anticipo, tipo_contri
              ORDER BY numero_rectificativa DESC, fecha_presentacion DESC NULLS LAST, transaccion_afip DESC) AS rn,
            count(*) OVER (PARTITION BY cuit, anticipo, tipo_contri) AS versiones
  FROM cabecera_dj) t WHERE rn = 1
"""

ANNUAL_DETERMINED_TAX_SQL = """
SELECT cuit, anio, count(*) AS periodos, CAST(sum(impuesto_determinado) AS DECIMAL(25,2)) AS impuesto_anual,
  CAST(sum(deposita_importe) AS DECIMAL(25,2)) AS deposito_anual
FROM (
  SELECT * FROM cabecera_dj WHERE tipo_contri = 'Convenio'
  QUALIFY row_number() OVER (PARTITION BY cuit, anticipo
            ORDER BY numero_rectificativa DESC, fecha_presentacion DESC NULLS LAST, transaccion_afip DESC) = 1
) t GROUP BY cuit, anio
"""

TOP_TAXPAYERS_BY_TAX_SQL = f"""
SELECT anio, cuit, impuesto_anual, posicion FROM (
  SELECT anio, cuit, impuesto_anual,
    CAST(rank() OVER (PARTITION BY anio ORDER BY impuesto_anual DESC) AS INTEGER) AS posicion
  FROM ({ANNUAL_DETERMINED_TAX_SQL}) a WHERE impuesto_anual IS NOT NULL
) r WHERE posicion <= 10
"""

AMENDMENT_SUMMARY_SQL = """
SELECT cuit, anticipo, count(DISTINCT numero_rectificativa) AS versiones, max(numero_rectificativa) AS version_maxima,
  min(fecha_presentacion) AS primera_fecha, max(fecha_presentacion) AS ultima_fecha,
  CAST(date_diff('day', CAST(min(fecha_presentacion) AS DATE), CAST(max(fecha_presentacion) AS DATE)) AS INTEGER) AS dias_entre
FROM cabecera_dj WHERE tipo_contri = 'Convenio' GROUP BY cuit, anticipo
"""

MISSING_PERIODS_SQL = """
WITH m AS (
  SELECT DISTINCT cuit, CAST(substr(anticipo, 1, 4) AS INTEGER) * 12 + CAST(substr(anticipo, 5, 2) AS INTEGER) - 1 AS idx
  FROM cabecera_dj WHERE tipo_contri = 'Convenio'
), span AS (SELECT cuit, min(idx) AS lo, max(idx) AS hi FROM m GROUP BY cuit),
allm AS (SELECT cuit, unnest(range(lo, hi + 1)) AS idx FROM span)
SELECT a.cuit, lpad(CAST(a.idx // 12 AS VARCHAR), 4, '0') || lpad(CAST(a.idx % 12 + 1 AS VARCHAR), 2, '0') AS anticipo_faltante
FROM allm a WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.cuit = a.cuit AND m.idx = a.idx)
"""

LAST_FILING_FLAG_AUDIT_SQL = """
WITH g AS (
  SELECT cuit, anticipo, count(*) AS cabeceras,
    max(numero_rectificativa) FILTER (WHERE tipo_contri = 'Convenio') AS version_maxima,
    count(*) FILTER (WHERE tipo_contri = 'Convenio' AND ultima_presentacion = 'S') AS marcadas
  FROM cabecera_dj GROUP BY cuit, anticipo
)
SELECT g.cuit, g.anticipo, g.cabeceras, g.version_maxima, g.marcadas FROM g
WHERE g.version_maxima IS NOT NULL AND EXISTS (
  SELECT 1 FROM cabecera_dj c
  WHERE c.cuit = g.cuit AND c.anticipo = g.anticipo AND c.tipo_contri = 'Convenio'
    AND ((c.numero_rectificativa = g.version_maxima AND c.ultima_presentacion IS DISTINCT FROM 'S')
      OR (c.numero_rectificativa < g.version_maxima AND c.ultima_presentacion IS DISTINCT FROM 'N')))
"""

ASOF_AMENDMENT_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT h.transaccion_afip, h.cuit, h.anticipo, h.numero_rectificativa,
    (SELECT max(p.numero_rectificativa) FROM cabecera_dj p
      WHERE p.cuit = h.cuit AND p.anio = h.anio AND p.numero_cuota = h.numero_cuota - 1
        AND p.fecha_presentacion <= h.fecha_presentacion) AS version_conocida,
    (SELECT max(p.numero_rectificativa) FROM cabecera_dj p
      WHERE p.cuit = h.cuit AND p.anio = h.anio AND p.numero_cuota = h.numero_cuota - 1) AS version_final
  FROM cabecera_dj h WHERE h.tipo_contri = 'Convenio' AND h.numero_cuota <> 1
) t WHERE version_final IS NOT NULL AND version_final IS DISTINCT FROM version_conocida
"""

_DUE_SQL = """
  SELECT h.*, p.sujeto_id,
    (SELECT count(*) FROM (SELECT DISTINCT v.fecha_primer_vencimiento FROM tbl_vencimientos v
       WHERE v.contribuyente = p.sujeto_id AND v.impuesto = '0035' AND v.concepto_obligacion = '0015'
         AND v.anio = h.anio AND v.numero_cuota = h.numero_cuota) d) AS coincidencias,
    (SELECT max(v.fecha_primer_vencimiento) FROM tbl_vencimientos v
       WHERE v.contribuyente = p.sujeto_id AND v.impuesto = '0035' AND v.concepto_obligacion = '0015'
         AND v.anio = h.anio AND v.numero_cuota = h.numero_cuota) AS fmax
  FROM {headers} h
  LEFT JOIN (SELECT cuit, max(sujeto_id) AS sujeto_id FROM personas GROUP BY cuit HAVING count(*) = 1) p ON p.cuit = h.cuit
"""

LATE_FILINGS_SQL = f"""
SELECT transaccion_afip, cuit, anticipo, fecha_presentacion, fmax AS fecha_vencimiento,
  CAST(date_diff('day', CAST(fmax AS DATE), CAST(fecha_presentacion AS DATE)) AS INTEGER) AS dias_atraso
FROM ({_DUE_SQL.format(headers="(SELECT * FROM cabecera_dj WHERE tipo_contri = 'Convenio' AND numero_rectificativa = 0 AND fecha_presentacion IS NOT NULL)")}) x
WHERE sujeto_id IS NOT NULL AND coincidencias = 1 AND CAST(fecha_presentacion AS DATE) > CAST(fmax AS DATE)
"""

HEADER_LINE_ORPHANS_SQL = """
WITH l AS (
  SELECT cuit, anio, numero_cuota, numero_rectificativa, count(*) AS lineas FROM detalle_dj
  WHERE cuit IS NOT NULL AND anio IS NOT NULL AND numero_cuota IS NOT NULL AND numero_rectificativa IS NOT NULL
  GROUP BY ALL
), h AS (
  SELECT DISTINCT cuit, anio, numero_cuota, numero_rectificativa FROM cabecera_dj WHERE tipo_contri = 'Convenio'
)
SELECT h.cuit, h.anio, h.numero_cuota, h.numero_rectificativa, 'sin_lineas' AS lado, CAST(0 AS BIGINT) AS lineas
FROM h WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.cuit = h.cuit AND l.anio = h.anio AND l.numero_cuota = h.numero_cuota
                          AND l.numero_rectificativa = h.numero_rectificativa)
UNION ALL
SELECT l.cuit, l.anio, l.numero_cuota, l.numero_rectificativa, 'sin_cabecera', l.lineas
FROM l WHERE NOT EXISTS (SELECT 1 FROM h WHERE l.cuit = h.cuit AND l.anio = h.anio AND l.numero_cuota = h.numero_cuota
                          AND l.numero_rectificativa = h.numero_rectificativa)
"""

QUEUE_STATUS_REPORT_SQL = """
SELECT procesado, procesado_analitic, count(*) AS filas, min(fecha_proceso_analitic) AS primera,
  max(fecha_proceso_analitic) AS ultima,
  count(*) FILTER (WHERE transaccion_afip IN (SELECT transaccion_afip FROM cabecera_dj)) AS en_cabecera
FROM transacciones_proceso GROUP BY procesado, procesado_analitic
"""

AMBIGUOUS_PERSONS_SQL = """
SELECT cuit, count(*) AS personas, list_sort(list(sujeto_id)) AS sujeto_ids
FROM personas GROUP BY cuit HAVING count(*) > 1
"""

DUE_DATE_CONFLICTS_SQL = """
SELECT contribuyente, impuesto, concepto_obligacion, anio, numero_cuota,
  count(DISTINCT fecha_primer_vencimiento) + max(CASE WHEN fecha_primer_vencimiento IS NULL THEN 1 ELSE 0 END) AS fechas,
  count(*) AS filas, min(fecha_primer_vencimiento) AS primera, max(fecha_primer_vencimiento) AS ultima
FROM tbl_vencimientos GROUP BY ALL
HAVING count(DISTINCT fecha_primer_vencimiento) + max(CASE WHEN fecha_primer_vencimiento IS NULL THEN 1 ELSE 0 END) > 1
"""
