"""Return-line reports: latest amendment per line and period-over-period changes.

A return line is identified by taxpayer, period, activity, taxpayer type,
treatment and regime. Amendments add new versions of a period's lines; an
amendment may omit an activity of an earlier version, in which case the older
line still stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributa.operators.versions import latest_per_key, previous_values

LINE_KEY = ["cuit", "anticipo", "actividad", "tipo_contrib", "tratamiento", "regimen"]
SERIES_KEY = ["cuit", "actividad", "tipo_contrib", "tratamiento", "regimen"]

RETURN_VARIATION_COLUMNS = [
    "cuit", "anticipo", "anticipo_fecha", "anio", "numero_cuota", "cod_grupo", "desc_grupo",
    "cod_subgrupo", "desc_subgrupo", "tratamiento", "regimen", "base_imponible",
    "base_imponible_anterior", "alicuota_declarada", "alicuota_declarada_anterior", "impuesto",
    "impuesto_anterior", "fecha_presentacion", "fecha_pres_anterior", "tipo_contrib", "actividad",
    "numero_rectificativa",
]


def latest_lines(detalle: DataFrame, *then: str | Column) -> DataFrame:
    """One row per return line: its highest amendment (NULL lowest).

    Ties are broken by the latest filing time, then the largest base, tax and
    rate, then the largest values of ``then``, then the remaining columns, so the
    choice is deterministic.

    The lines are dealt to tasks by series before they are ranked. Left to the window,
    each task first sorts all lines of the files it reads, however many they hold.
    """
    order = [
        (F.col(c) if isinstance(c, str) else c).desc_nulls_last()
        for c in [
            "numero_rectificativa", "fecha_presentacion", "base_imponible", "impuesto",
            "alicuota_declarada", *then, "anticipo_fecha", "anio", "numero_cuota", "cod_grupo",
            "desc_grupo", "cod_subgrupo", "desc_subgrupo",
        ]
    ]
    return latest_per_key(detalle.repartition(*SERIES_KEY), LINE_KEY, order)


def return_variation(detalle: DataFrame) -> DataFrame:
    """Latest amendment of every line beside the previous period's values of its series.

    Both windows partition on keys that contain the series key, so the input is
    hash-partitioned once by the series key and the two windows share that
    exchange. A series holds one taxpayer's one activity, so even a taxpayer
    with a large share of all lines spreads over many partitions.
    """
    kept = latest_lines(detalle)
    with_prev = previous_values(
        kept,
        SERIES_KEY,
        [F.col("anticipo").asc_nulls_last()],
        {
            "base_imponible": "base_imponible_anterior",
            "alicuota_declarada": "alicuota_declarada_anterior",
            "impuesto": "impuesto_anterior",
            "fecha_presentacion": "fecha_pres_anterior",
        },
    )
    return with_prev.select(*RETURN_VARIATION_COLUMNS)


def cumulative_base_variation(detalle: DataFrame) -> DataFrame:
    """Year-to-date base of every line beside that of the previous period in its series.

    Previous means the previous row, across missing months and year ends; a NULL
    base is passed on as NULL, not skipped for an older one.
    """
    kept = latest_lines(detalle, "base_imponible_art8")
    order = [F.col("anticipo").asc_nulls_last()]
    with_prev = previous_values(kept, SERIES_KEY, order, {"base_imponible_art8": "base_imponible_art8_anterior"})
    return with_prev.select(*LINE_KEY, "base_imponible_art8", "base_imponible_art8_anterior")


CUMULATIVE_BASE_VARIATION_SQL = """
WITH kept AS (
  SELECT cuit, anticipo, actividad, tipo_contrib, tratamiento, regimen,
    first(base_imponible_art8 ORDER BY numero_rectificativa DESC NULLS LAST, fecha_presentacion DESC NULLS LAST,
      base_imponible DESC NULLS LAST, impuesto DESC NULLS LAST, alicuota_declarada DESC NULLS LAST,
      base_imponible_art8 DESC NULLS LAST) AS art8
  FROM detalle_dj GROUP BY ALL
)
SELECT k.cuit, k.anticipo, k.actividad, k.tipo_contrib, k.tratamiento, k.regimen, k.art8,
  (SELECT p.art8 FROM kept p
   WHERE p.cuit = k.cuit AND p.actividad = k.actividad AND p.tipo_contrib = k.tipo_contrib
     AND p.tratamiento = k.tratamiento AND p.regimen = k.regimen AND p.anticipo < k.anticipo
   ORDER BY p.anticipo DESC LIMIT 1)
FROM kept k
"""


def return_variation_deltas(variation: DataFrame) -> DataFrame:
    """Change in base, rate and tax from the previous period, exactly in decimal.

    Each difference is NULL when either side is NULL, hence on a series' first row.
    """
    return variation.select(
        *LINE_KEY,
        (F.col("base_imponible") - F.col("base_imponible_anterior"))
        .cast("decimal(16,2)")
        .alias("base_imponible_diferencia"),
        (F.col("alicuota_declarada") - F.col("alicuota_declarada_anterior"))
        .cast("decimal(8,4)")
        .alias("alicuota_diferencia"),
        (F.col("impuesto") - F.col("impuesto_anterior")).cast("decimal(16,2)").alias("impuesto_diferencia"),
    )


def rate_changes(variation: DataFrame) -> DataFrame:
    """Lines whose declared rate differs from the previous period's line of the series."""
    return variation.filter(
        F.col("alicuota_declarada").isNotNull()
        & F.col("alicuota_declarada_anterior").isNotNull()
        & (F.col("alicuota_declarada") != F.col("alicuota_declarada_anterior"))
    ).select(*LINE_KEY, "alicuota_declarada_anterior", "alicuota_declarada")


def rate_mismatch_lines(detalle: DataFrame) -> DataFrame:
    """Lines whose tax differs from base × rate / 100 rounded half away from zero to cents.

    Every row counts, repeats kept; rows with a NULL base, rate or tax are skipped.
    """
    calc = F.round(F.col("base_imponible") * F.col("alicuota_declarada") / F.lit(100), 2).cast(
        "decimal(15,2)"
    )
    return (
        detalle.filter(
            F.col("base_imponible").isNotNull()
            & F.col("alicuota_declarada").isNotNull()
            & F.col("impuesto").isNotNull()
        )
        .withColumn("impuesto_calculado", calc)
        .filter(F.col("impuesto") != F.col("impuesto_calculado"))
        .select(
            *LINE_KEY,
            "numero_rectificativa",
            "base_imponible",
            "alicuota_declarada",
            "impuesto",
            "impuesto_calculado",
            (F.col("impuesto") - F.col("impuesto_calculado")).cast("decimal(16,2)").alias("diferencia"),
        )
    )


def amended_activity_omissions(detalle: DataFrame) -> DataFrame:
    """Line keys whose own latest version is older than the period's latest version.

    Such a line was left out by a later amendment, so an older version still
    stands. Two aggregations: per line key, then per period, joined back on the
    period; rows with a NULL version are ignored.
    """
    versioned = detalle.filter(F.col("numero_rectificativa").isNotNull())
    per_line = versioned.groupBy(*LINE_KEY).agg(F.max("numero_rectificativa").alias("version_linea"))
    per_period = per_line.groupBy("cuit", "anticipo").agg(F.max("version_linea").alias("version_periodo"))
    return (
        per_line.join(per_period, ["cuit", "anticipo"])
        .filter(F.col("version_linea") < F.col("version_periodo"))
        .select(*LINE_KEY, "version_linea", "version_periodo")
    )


def approx_distinct_filers_per_period(detalle: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct taxpayers with lines in each period (HyperLogLog++).

    With a relative standard deviation of 1% an estimate beyond 5% of the exact
    count is a five-sigma event; the sketch is merged map side, so only one small
    register array per period and partition crosses the shuffle.
    """
    return detalle.groupBy("anticipo").agg(
        F.approx_count_distinct("cuit", rsd=relative_sd).cast("double").alias("filers_aprox")
    )


RETURN_VARIATION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY cuit, anticipo, actividad, tipo_contrib, tratamiento, regimen
      ORDER BY numero_rectificativa DESC NULLS LAST, fecha_presentacion DESC NULLS LAST,
               base_imponible DESC NULLS LAST, impuesto DESC NULLS LAST,
               alicuota_declarada DESC NULLS LAST) AS rn
  FROM detalle_dj
), kept AS (SELECT * FROM ranked WHERE rn = 1)
SELECT cuit, anticipo, anticipo_fecha, anio, numero_cuota, cod_grupo, desc_grupo, cod_subgrupo,
       desc_subgrupo, tratamiento, regimen,
       base_imponible, lag(base_imponible) OVER s AS base_imponible_anterior,
       alicuota_declarada, lag(alicuota_declarada) OVER s AS alicuota_declarada_anterior,
       impuesto, lag(impuesto) OVER s AS impuesto_anterior,
       fecha_presentacion, lag(fecha_presentacion) OVER s AS fecha_pres_anterior,
       tipo_contrib, actividad, numero_rectificativa
FROM kept
WINDOW s AS (PARTITION BY cuit, actividad, tipo_contrib, tratamiento, regimen ORDER BY anticipo)
"""

RETURN_VARIATION_DELTAS_SQL = f"""
SELECT cuit, anticipo, actividad, tipo_contrib, tratamiento, regimen,
       CAST(base_imponible - base_imponible_anterior AS DECIMAL(16,2)) AS base_imponible_diferencia,
       CAST(alicuota_declarada - alicuota_declarada_anterior AS DECIMAL(8,4)) AS alicuota_diferencia,
       CAST(impuesto - impuesto_anterior AS DECIMAL(16,2)) AS impuesto_diferencia
FROM ({RETURN_VARIATION_SQL}) v
"""

RATE_CHANGES_SQL = f"""
SELECT cuit, anticipo, actividad, tipo_contrib, tratamiento, regimen,
       alicuota_declarada_anterior, alicuota_declarada
FROM ({RETURN_VARIATION_SQL}) v
WHERE alicuota_declarada <> alicuota_declarada_anterior
"""

RATE_MISMATCH_LINES_SQL = """
SELECT cuit, anticipo, actividad, tipo_contrib, tratamiento, regimen, numero_rectificativa,
       base_imponible, alicuota_declarada, impuesto, calc AS impuesto_calculado,
       CAST(impuesto - calc AS DECIMAL(16,2)) AS diferencia
FROM (
  SELECT *, CAST(round(base_imponible * alicuota_declarada, 4) * 0.01 AS DECIMAL(15,2)) AS calc
  FROM detalle_dj
  WHERE base_imponible IS NOT NULL AND alicuota_declarada IS NOT NULL AND impuesto IS NOT NULL
) t
WHERE impuesto <> calc
"""

AMENDED_ACTIVITY_OMISSIONS_SQL = """
SELECT cuit, anticipo, actividad, tipo_contrib, tratamiento, regimen, version_linea, version_periodo
FROM (
  SELECT cuit, anticipo, actividad, tipo_contrib, tratamiento, regimen,
         max(numero_rectificativa) AS version_linea,
         max(max(numero_rectificativa)) OVER (PARTITION BY cuit, anticipo) AS version_periodo
  FROM detalle_dj WHERE numero_rectificativa IS NOT NULL
  GROUP BY cuit, anticipo, actividad, tipo_contrib, tratamiento, regimen
) t
WHERE version_linea < version_periodo
"""
