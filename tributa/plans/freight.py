"""Heavy-freight inspection jobs: checkpoint KPIs, rankings, volumes and data checks.

An inspection records a carrier (``cuit_transportista``) passing a checkpoint
(``puesto_control``) with a product, distance and weight. Carriers and
checkpoints are skewed; inspections may be entered more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributa.operators.lookups import code_descriptions, resolve_party

DEFAULT_CUTOFF = dt.datetime(2014, 12, 31, 0, 0, 0)

KPI_KEYS = ["cuit_consignatario", "puesto_control", "actividad", "producto_desc"]
KPI_COLUMNS = [
    *KPI_KEYS, "total_km_recorridos", "total_monto_imponible", "eficiencia_kg_por_km",
    "ranking_fecha_relevamiento",
]
INSPECTION_COLUMNS = [
    "cuit_transportista", "puesto_control", "actividad", "producto", "km_recorridos", "km_base_calculo",
    "kg_base_calculo", "fecha_relevamiento", "fecha_ticket",
]


def after_cutoff(inspections: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Inspections strictly after ``cutoff`` (a zone-less timestamp); NULL times are dropped."""
    return inspections.filter(F.col("fecha_relevamiento") > F.lit(cutoff).cast("timestamp_ntz"))


def product_descriptions(codes: DataFrame) -> DataFrame:
    """``(producto_codigo, producto_desc)``: the product domain of the code table, read once."""
    return code_descriptions(codes, "producto", "producto_codigo", "producto_desc")


def kg_km(kg: str = "kg_base_calculo", km: str = "km_recorridos") -> F.Column:
    return F.col(kg) * F.col(km)


def kpi_totals(inspections: DataFrame, codes: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per carrier, checkpoint, activity and product description: sums and the latest inspection.

    The product dictionary is small and bounded, so it is broadcast after a size
    check; the aggregation combines partial sums before the shuffle.
    """
    products = product_descriptions(codes)
    rows = after_cutoff(inspections, cutoff)
    rows = rows.join(products, rows["producto"].cast("string") == products["producto_codigo"], "left")
    return rows.groupBy(
        F.col("cuit_transportista").alias("cuit_consignatario"), "puesto_control", "actividad", "producto_desc"
    ).agg(
        F.sum("km_recorridos").alias("__km"),
        F.sum("kg_base_calculo").alias("__kg"),
        F.sum(kg_km()).alias("__kgkm"),
        F.max("fecha_relevamiento").alias("__latest"),
    )


def finish_kpis(totals: DataFrame) -> DataFrame:
    """KPI columns and the recency rank per checkpoint from aggregated totals.

    Groups are ranked within each checkpoint and day; the groups of later days,
    counted per day, come before them. So no task orders a whole checkpoint.
    """
    ratio = F.round(F.try_divide(F.col("__kg"), F.col("__km")), 2)
    totals = totals.withColumn("__day", F.to_date("__latest"))
    recency = Window.partitionBy("puesto_control", "__day").orderBy(F.col("__latest").desc())
    later = Window.partitionBy("__checkpoint").orderBy(F.col("__day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = totals.groupBy(F.col("puesto_control").alias("__checkpoint"), "__day").agg(F.count("*").alias("__groups"))
    days = days.select(
        "__checkpoint",
        F.col("__day").alias("__counted_day"),
        F.coalesce(F.sum("__groups").over(later), F.lit(0)).alias("__later"),
    )
    same_day = F.col("puesto_control").eqNullSafe(F.col("__checkpoint")) & (F.col("__day") == F.col("__counted_day"))
    return totals.withColumn("__rank", F.rank().over(recency)).join(days, same_day).select(
        *KPI_KEYS,
        F.col("__km").cast("decimal(25,2)").alias("total_km_recorridos"),
        F.col("__kgkm").cast("decimal(38,4)").alias("total_monto_imponible"),
        F.when(F.col("__km") != 0, ratio).cast("decimal(20,2)").alias("eficiencia_kg_por_km"),
        (F.col("__rank") + F.col("__later")).cast("int").alias("ranking_fecha_relevamiento"),
    )


def freight_kpis(inspections: DataFrame, codes: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Distance, kg·km and kg per km per carrier, checkpoint, activity and product description."""
    return finish_kpis(kpi_totals(inspections, codes, cutoff))


def freight_party_kpis(
    inspections: DataFrame, codes: DataFrame, personas: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Freight KPIs with the carrier's registered name and number of person matches."""
    kpis = freight_kpis(inspections, codes, cutoff)
    resolved = resolve_party(kpis, personas, "cuit_consignatario")
    return resolved.select(*KPI_COLUMNS, "razon_social", "coincidencias")


def resolve_carriers(inspections: DataFrame, personas: DataFrame) -> DataFrame:
    """Each distinct carrier tax id with its person id, display name and match count."""
    carriers = inspections.select(F.col("cuit_transportista").alias("cuit")).distinct()
    return resolve_party(carriers, personas, "cuit").select("cuit", "sujeto_id", "razon_social", "coincidencias")


def top_carriers_per_checkpoint(
    inspections: DataFrame, k: int = 5, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """The ``k`` carriers with the most kg·km per checkpoint, ties at the cut kept.

    The rank filter lets Spark keep only the top rows of each checkpoint
    before the final window.
    """
    totals = (
        after_cutoff(inspections, cutoff)
        .groupBy("puesto_control", "cuit_transportista")
        .agg(F.sum(kg_km()).cast("decimal(38,4)").alias("kg_km"))
        .filter(F.col("kg_km").isNotNull())
    )
    w = Window.partitionBy("puesto_control").orderBy(F.col("kg_km").desc())
    return (
        totals.withColumn("posicion", F.rank().over(w).cast("int"))
        .filter(F.col("posicion") <= k)
        .select("puesto_control", "cuit_transportista", "kg_km", "posicion")
    )


def checkpoint_daily_volume(inspections: DataFrame) -> DataFrame:
    """Inspections, weight and distinct carriers per checkpoint and calendar day."""
    return (
        inspections.filter(F.col("fecha_relevamiento").isNotNull())
        .groupBy("puesto_control", F.to_date("fecha_relevamiento").alias("dia"))
        .agg(
            F.count(F.lit(1)).alias("inspecciones"),
            F.sum("kg_base_calculo").cast("decimal(25,2)").alias("kg_total"),
            F.countDistinct("cuit_transportista").alias("transportistas"),
        )
    )


def freight_monthly_trend(inspections: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Monthly kg·km per checkpoint and the change from the previous calendar month.

    The previous month is found by an equi-join of the monthly totals on
    ``mes - 1 month``, so a month with no inspections gives NULL, not the last
    month that had some.
    """
    monthly = (
        after_cutoff(inspections, cutoff)
        .groupBy("puesto_control", F.trunc(F.to_date("fecha_relevamiento"), "month").alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("inspecciones"),
            F.sum(kg_km()).cast("decimal(38,4)").alias("kg_km_total"),
        )
    )
    previous = monthly.select(
        "puesto_control",
        F.add_months("mes", 1).alias("mes"),
        F.col("kg_km_total").alias("__prev"),
    )
    return monthly.join(previous, ["puesto_control", "mes"], "left").select(
        "puesto_control",
        "mes",
        "inspecciones",
        "kg_km_total",
        (F.col("kg_km_total") - F.col("__prev")).cast("decimal(38,4)").alias("variacion"),
    )


def inspection_duplicates(inspections: DataFrame) -> DataFrame:
    """Inspection records entered more than once, with their number of copies."""
    return (
        inspections.groupBy(*INSPECTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copias"))
        .filter(F.col("copias") > 1)
    )


def unknown_products(inspections: DataFrame, codes: DataFrame) -> DataFrame:
    """Product codes on inspections that the product dictionary does not know."""
    products = product_descriptions(codes)
    rows = inspections.filter(F.col("producto").isNotNull())
    unknown = rows.join(products, rows["producto"].cast("string") == products["producto_codigo"], "left_anti")
    return unknown.groupBy("producto").agg(
        F.count(F.lit(1)).alias("inspecciones"),
        F.min("fecha_relevamiento").alias("primera"),
        F.max("fecha_relevamiento").alias("ultima"),
    )


def unregistered_carriers(inspections: DataFrame, personas: DataFrame) -> DataFrame:
    """Carriers with no row in the person registry.

    Inspections are pre-aggregated per carrier before the anti-join, so the join
    moves one row per carrier.
    """
    per_carrier = inspections.groupBy("cuit_transportista").agg(
        F.count(F.lit(1)).alias("inspecciones"),
        F.countDistinct("puesto_control").alias("puestos"),
        F.min("fecha_relevamiento").alias("primera"),
        F.max("fecha_relevamiento").alias("ultima"),
    )
    known = personas.select(F.col("cuit").alias("cuit_transportista")).distinct()
    return per_carrier.join(known, "cuit_transportista", "left_anti")


def approx_top_carriers(inspections: DataFrame, share: float = 0.01) -> DataFrame:
    """Carriers with at least ``share`` of all inspections, with their counts.

    Counts are exact: a partial aggregation per carrier costs one pass and one
    small shuffle, the same as a sketch at this grain, and needs no error
    margin. The total is a scalar subquery, evaluated once.
    """
    total = inspections.select(F.count(F.lit(1))).scalar()
    counts = inspections.groupBy("cuit_transportista").agg(F.count(F.lit(1)).alias("__n"))
    return counts.filter(F.col("__n") >= F.lit(share) * total).select(
        "cuit_transportista", F.col("__n").cast("double").alias("inspecciones_aprox")
    )


_FREIGHT_TOTALS_SQL = """
WITH codes AS (SELECT codigo, max(descripcion) AS producto_desc FROM tbl_codigos WHERE dominio = 'producto' GROUP BY codigo),
g AS (
  SELECT r.cuit_transportista AS cuit_consignatario, r.puesto_control, r.actividad, c.producto_desc,
    sum(r.km_recorridos) AS km, sum(r.kg_base_calculo) AS kg,
    sum(r.kg_base_calculo * r.km_recorridos) AS kgkm, max(r.fecha_relevamiento) AS latest,
    CAST(sum(r.kg_base_calculo) * 100 AS HUGEINT) AS kgc, CAST(sum(r.km_recorridos) * 100 AS HUGEINT) AS kmc
  FROM tbl_relevamiento_pesado r LEFT JOIN codes c ON c.codigo = CAST(r.producto AS VARCHAR)
  WHERE r.fecha_relevamiento > TIMESTAMP '2014-12-31 00:00:00'
  GROUP BY ALL
)"""

FREIGHT_KPIS_SQL = _FREIGHT_TOTALS_SQL + """
SELECT cuit_consignatario, puesto_control, actividad, producto_desc,
  CAST(km AS DECIMAL(25,2)) AS total_km_recorridos, CAST(kgkm AS DECIMAL(38,4)) AS total_monto_imponible,
  CASE WHEN kmc <> 0 THEN CAST(sign(kgc) * sign(kmc) * ((abs(200 * kgc) + abs(kmc)) // (2 * abs(kmc))) AS DECIMAL(38,0)) * 0.01 END
    ::DECIMAL(20,2) AS eficiencia_kg_por_km,
  CAST(rank() OVER (PARTITION BY puesto_control ORDER BY latest DESC NULLS LAST) AS INTEGER) AS ranking_fecha_relevamiento
FROM g
"""

FREIGHT_PARTY_KPIS_SQL = f"""
WITH k AS ({FREIGHT_KPIS_SQL}),
p AS (SELECT cuit, count(*) AS n, max(coalesce(razon_social, '') || ' ' || coalesce(nombre, '')) AS nm FROM personas GROUP BY cuit)
SELECT k.*, CASE WHEN p.n = 1 THEN p.nm END AS razon_social, coalesce(p.n, 0) AS coincidencias
FROM k LEFT JOIN p ON p.cuit = k.cuit_consignatario
"""

RESOLVE_PARTY_SQL = """
SELECT c.cuit,
  CASE WHEN (SELECT count(*) FROM personas p WHERE p.cuit = c.cuit) = 1
       THEN (SELECT max(sujeto_id) FROM personas p WHERE p.cuit = c.cuit) END AS sujeto_id,
  CASE WHEN (SELECT count(*) FROM personas p WHERE p.cuit = c.cuit) = 1
       THEN (SELECT max(coalesce(razon_social, '') || ' ' || coalesce(nombre, '')) FROM personas p WHERE p.cuit = c.cuit) END AS razon_social,
  (SELECT count(*) FROM personas p WHERE p.cuit = c.cuit) AS coincidencias
FROM (SELECT DISTINCT cuit_transportista AS cuit FROM tbl_relevamiento_pesado) c
"""

TOP_CARRIERS_PER_CHECKPOINT_SQL = """
SELECT puesto_control, cuit_transportista, kg_km, posicion FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY puesto_control ORDER BY kg_km DESC) AS INTEGER) AS posicion
  FROM (
    SELECT puesto_control, cuit_transportista, CAST(sum(kg_base_calculo * km_recorridos) AS DECIMAL(38,4)) AS kg_km
    FROM tbl_relevamiento_pesado WHERE fecha_relevamiento > TIMESTAMP '2014-12-31 00:00:00'
    GROUP BY puesto_control, cuit_transportista
  ) t WHERE kg_km IS NOT NULL
) r WHERE posicion <= 5
"""

CHECKPOINT_DAILY_VOLUME_SQL = """
SELECT puesto_control, CAST(fecha_relevamiento AS DATE) AS dia, count(*) AS inspecciones,
  CAST(sum(kg_base_calculo) AS DECIMAL(25,2)) AS kg_total, count(DISTINCT cuit_transportista) AS transportistas
FROM tbl_relevamiento_pesado WHERE fecha_relevamiento IS NOT NULL
GROUP BY puesto_control, CAST(fecha_relevamiento AS DATE)
"""

FREIGHT_MONTHLY_TREND_SQL = """
WITH m AS (
  SELECT puesto_control, CAST(date_trunc('month', fecha_relevamiento) AS DATE) AS mes, count(*) AS inspecciones,
    CAST(sum(kg_base_calculo * km_recorridos) AS DECIMAL(38,4)) AS kg_km_total
  FROM tbl_relevamiento_pesado WHERE fecha_relevamiento > TIMESTAMP '2014-12-31 00:00:00'
  GROUP BY ALL
)
SELECT a.puesto_control, a.mes, a.inspecciones, a.kg_km_total,
  CAST(a.kg_km_total - b.kg_km_total AS DECIMAL(38,4)) AS variacion
FROM m a LEFT JOIN m b ON b.puesto_control = a.puesto_control AND b.mes = CAST(a.mes - INTERVAL 1 MONTH AS DATE)
"""

INSPECTION_DUPLICATES_SQL = """
SELECT cuit_transportista, puesto_control, actividad, producto, km_recorridos, km_base_calculo,
  kg_base_calculo, fecha_relevamiento, fecha_ticket, count(*) AS copias
FROM tbl_relevamiento_pesado GROUP BY ALL HAVING count(*) > 1
"""

UNKNOWN_PRODUCTS_SQL = """
SELECT producto, count(*) AS inspecciones, min(fecha_relevamiento) AS primera, max(fecha_relevamiento) AS ultima
FROM tbl_relevamiento_pesado r
WHERE producto IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM tbl_codigos c WHERE c.dominio = 'producto' AND c.codigo = CAST(r.producto AS VARCHAR))
GROUP BY producto
"""

UNREGISTERED_CARRIERS_SQL = """
SELECT cuit_transportista, count(*) AS inspecciones, count(DISTINCT puesto_control) AS puestos,
  min(fecha_relevamiento) AS primera, max(fecha_relevamiento) AS ultima
FROM tbl_relevamiento_pesado r
WHERE NOT EXISTS (SELECT 1 FROM personas p WHERE p.cuit = r.cuit_transportista)
GROUP BY cuit_transportista
"""
