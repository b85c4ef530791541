"""Restating finished monthly amounts once later amendments have changed the month before.

De-accumulation subtracts the previous month's year-to-date amount as known when a
return was filed. A later amendment of that month leaves the monthly amount out of
date, although the year-to-date amounts (``_art8``) are still right. This job works the
monthly amounts out again from the latest amendment of every month.

A line is current if its amendment is the highest of its taxpayer's headers of that
month. Only current lines are compared, each with the current line of the month before
in the same activity, regime and treatment. The ``_art8`` columns never change, so a
second run finds nothing left to correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributa.operators.incremental import keyed_update
from tributa.plans.deaccumulation import MEASURES, VERSION_KEY

SERIES = ["cuit", "anio", "actividad", "regimen", "tratamiento"]
LINE_KEY = ["cuit", "anio", "numero_cuota", "actividad", "regimen", "tratamiento", "numero_rectificativa"]


def review_monthly_amounts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Finished current lines whose monthly amounts differ from the recomputed ones, or cannot be recomputed.

    ``motivo`` is NULL for a correction. Otherwise it says why the line keeps its amounts:
    ``duplicate_key`` (another current line has the same month and series),
    ``ambiguous_previous`` (several lines in the month before) or ``overflow``. January
    needs no correction. A line without a year-to-date amount keeps its monthly amount.

    The lines are shuffled once by series. A series is one activity of a taxpayer in
    one year, so few rows meet in a window.
    """
    latest = headers.groupBy("cuit", "anio", "numero_cuota").agg(F.max("numero_rectificativa").alias("numero_rectificativa"))
    amounts = [column for m in MEASURES for column in (m, f"{m}_art8")]
    current = lines.select(*LINE_KEY, "anticipo", "tipo_contrib", "procesado_art8", *amounts).join(latest, VERSION_KEY, "left_semi")
    months = Window.partitionBy(*SERIES).orderBy("numero_cuota")
    same, before = months.rangeBetween(0, 0), months.rangeBetween(-1, -1)
    beside = current.withColumns({
        "iguales": F.count(F.lit(1)).over(same),
        "anteriores": F.count(F.lit(1)).over(before),
        **{f"{m}_anterior": F.max(F.coalesce(f"{m}_art8", m)).over(before) for m in MEASURES},
    })
    restated, differs, overflow = {}, F.lit(False), F.lit(False)
    for m in MEASURES:
        cumulative = F.col(f"{m}_art8")
        exact = F.when(cumulative.isNull(), F.col(m)).when(F.col("anteriores") == 0, cumulative).otherwise(cumulative - F.col(f"{m}_anterior"))
        restated[f"{m}_corregido"] = exact.try_cast("decimal(15,2)")
        overflow = overflow | (exact.isNotNull() & restated[f"{m}_corregido"].isNull())
        differs = differs | ~F.col(m).eqNullSafe(restated[f"{m}_corregido"])
    reason = (
        F.when(F.col("iguales") > 1, F.lit("duplicate_key"))
        .when(F.col("anteriores") > 1, F.lit("ambiguous_previous"))
        .when(overflow, F.lit("overflow"))
    )
    finished = (F.col("procesado_art8") == "S") & F.col("numero_cuota").between(2, 12)
    return beside.filter(finished).withColumns({"motivo": reason, **restated}).filter(F.col("motivo").isNotNull() | differs)


def corrections(reviewed: DataFrame) -> DataFrame:
    """The lines to correct, each with its stored and its recomputed amounts."""
    return reviewed.filter(F.col("motivo").isNull()).select(
        "cuit", "anio", "numero_cuota", "actividad", "regimen", "tratamiento", "numero_rectificativa",
        *[column for m in MEASURES for column in (m, f"{m}_corregido")],
    )


def corrected_lines(lines: DataFrame, found: DataFrame) -> DataFrame:
    """All lines, with the recomputed amounts where ``found`` (see :func:`corrections`) has them."""
    return keyed_update(lines, found.select(*LINE_KEY, *[F.col(f"{m}_corregido").alias(m) for m in MEASURES]), LINE_KEY)


MONTHLY_AMOUNT_RESTATEMENT_SQL = """
WITH latest AS (
  SELECT cuit, anio, numero_cuota, max(numero_rectificativa) AS numero_rectificativa FROM cabecera_dj GROUP BY ALL
), vigentes AS (
  SELECT d.* FROM detalle_dj d JOIN latest USING (cuit, anio, numero_cuota, numero_rectificativa)
), meses AS (
  SELECT cuit, anio, numero_cuota, actividad, regimen, tratamiento, count(*) AS n,
    max(coalesce(base_imponible_art8, base_imponible)) AS base, max(coalesce(impuesto_art8, impuesto)) AS imp
  FROM vigentes GROUP BY ALL
), r AS (
  SELECT v.*, p.n AS anteriores,
    CASE WHEN v.base_imponible_art8 IS NULL THEN v.base_imponible
         WHEN p.n IS NULL THEN v.base_imponible_art8 ELSE v.base_imponible_art8 - p.base END AS base_c,
    CASE WHEN v.impuesto_art8 IS NULL THEN v.impuesto
         WHEN p.n IS NULL THEN v.impuesto_art8 ELSE v.impuesto_art8 - p.imp END AS imp_c
  FROM vigentes v
  JOIN meses m USING (cuit, anio, numero_cuota, actividad, regimen, tratamiento)
  LEFT JOIN meses p ON p.cuit = v.cuit AND p.anio = v.anio AND p.numero_cuota = v.numero_cuota - 1
    AND p.actividad = v.actividad AND p.regimen = v.regimen AND p.tratamiento = v.tratamiento
  WHERE v.procesado_art8 = 'S' AND v.numero_cuota BETWEEN 2 AND 12 AND m.n = 1
)
SELECT cuit, anio, numero_cuota, actividad, regimen, tratamiento, numero_rectificativa,
  base_imponible, CAST(base_c AS DECIMAL(15,2)), impuesto, CAST(imp_c AS DECIMAL(15,2))
FROM r
WHERE coalesce(anteriores, 1) = 1 AND coalesce(abs(base_c) < 10000000000000, true) AND coalesce(abs(imp_c) < 10000000000000, true)
  AND (base_c IS DISTINCT FROM base_imponible OR imp_c IS DISTINCT FROM impuesto)
"""
