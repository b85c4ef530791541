"""Revenue over time: how declared tax builds up, and the monthly close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributa.functions.expressions import month_index, period_month, period_year
from tributa.plans.headers import convenio
from tributa.plans.returns import latest_lines


def revenue_development(headers: DataFrame) -> DataFrame:
    """Determined tax of every period as known at the end of each month in which returns for it arrived.

    A header that becomes its taxpayer's latest version adds its tax and takes away
    that of the version before, in the month it was filed; a lower version filed later
    changes nothing. The changes are added up per period and month, and their running
    sum is what was known. So every month's state comes from one pass over the headers,
    and only the few rows of one taxpayer's period meet in a window.
    """
    filed = convenio(headers).filter(F.col("fecha_presentacion").isNotNull())
    version = F.struct(
        "numero_rectificativa", "fecha_presentacion", "transaccion_afip", F.coalesce("impuesto_determinado", F.lit(0)).alias("impuesto")
    )
    by_month = filed.groupBy("anticipo", "cuit", F.date_format("fecha_presentacion", "yyyyMM").alias("mes")).agg(
        F.max(version).alias("mejor"), F.count(F.lit(1)).alias("presentaciones")
    )
    so_far = Window.partitionBy("anticipo", "cuit").orderBy("mes")
    known = F.max("mejor").over(so_far)
    before = F.max("mejor").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    changes = by_month.select("anticipo", "mes", "presentaciones", known.alias("vigente"), before.alias("anterior"))
    months = changes.groupBy("anticipo", "mes").agg(
        F.sum("presentaciones").alias("presentaciones"),
        F.count(F.when(F.col("anterior").isNull(), 1)).alias("nuevos"),
        F.sum(F.col("vigente.impuesto") - F.coalesce("anterior.impuesto", F.lit(0))).cast("decimal(26,2)").alias("cambio"),
    )
    of_period = Window.partitionBy("anticipo").orderBy("mes")
    return months.select(
        "anticipo",
        "mes",
        "presentaciones",
        F.sum("nuevos").over(of_period).alias("contribuyentes"),
        F.sum("cambio").over(of_period).cast("decimal(25,2)").alias("impuesto"),
        "cambio",
    )


REVENUE_DEVELOPMENT_SQL = """
WITH filed AS (
  SELECT *, strftime(fecha_presentacion, '%Y%m') AS mes FROM cabecera_dj
  WHERE tipo_contri = 'Convenio' AND fecha_presentacion IS NOT NULL
), months AS (
  SELECT anticipo, mes, count(*) AS presentaciones FROM filed GROUP BY anticipo, mes
), known AS (
  SELECT m.anticipo, m.mes, m.presentaciones, f.cuit, coalesce(f.impuesto_determinado, 0) AS impuesto
  FROM months m JOIN filed f ON f.anticipo = m.anticipo AND f.mes <= m.mes
  QUALIFY row_number() OVER (PARTITION BY m.anticipo, m.mes, f.cuit
    ORDER BY f.numero_rectificativa DESC, f.fecha_presentacion DESC, f.transaccion_afip DESC) = 1
), totals AS (
  SELECT anticipo, mes, presentaciones, count(*) AS contribuyentes, sum(impuesto) AS impuesto FROM known GROUP BY ALL
)
SELECT *, impuesto - lag(impuesto, 1, 0) OVER (PARTITION BY anticipo ORDER BY mes) FROM totals
"""


def _month(period: str) -> Column:
    return month_index(period_year(period), period_month(period))


def expected_final_revenue(headers: DataFrame, last_month: str = "202612") -> DataFrame:
    """Tax to expect of every period once late returns and amendments are in (a chain-ladder projection).

    Periods are compared at equal age, in months since the period. From each age to the
    next, tax grows by the ratio of what all periods old enough declared at the two ages.
    A period's tax so far is multiplied by the growth of all ages that it has yet to
    reach, up to the age of the oldest period. ``last_month`` is the last one whose
    filings count; later periods, and those that are no calendar month, are left out.

    Only the first step reads headers. The others work on one row per period and age.
    """
    in_time = (F.date_format("fecha_presentacion", "yyyyMM") <= last_month) & (F.col("anticipo") <= last_month)
    used = headers.filter(in_time & F.col("anticipo").rlike("^[0-9]{4}(0[1-9]|1[0-2])$"))
    changes = revenue_development(used).withColumn("hoy", _month(F.lit(last_month)) - _month("anticipo"))
    # What was filed before the period had ended counts from age 0 on.
    filed = changes.select("anticipo", "hoy", F.greatest(_month("mes") - _month("anticipo"), F.lit(0)).alias("edad"), "cambio")
    ages = changes.select("anticipo", "hoy").distinct().select("*", F.explode(F.sequence(F.lit(0), "hoy")).alias("edad"), F.lit(0).alias("cambio"))
    by_age = Window.partitionBy("anticipo").orderBy("edad")
    known = (
        filed.unionByName(ages).groupBy("anticipo", "hoy", "edad").agg(F.sum("cambio").alias("cambio"))
        .select("anticipo", "hoy", "edad", F.sum("cambio").over(by_age).cast("decimal(25,2)").alias("impuesto"))
        .withColumn("siguiente", F.lead("impuesto").over(by_age))
    )
    now, later = F.sum("impuesto").cast("double"), F.sum("siguiente").cast("double")
    growth = known.filter("edad < hoy").groupBy("edad").agg(F.when(now == 0, 1.0).otherwise(later / now).alias("razon"))
    # The growth at an age concerns every period of that age or younger; multiplied in order of age, so that reruns agree.
    ahead = growth.select(F.explode(F.sequence(F.lit(0), "edad")).alias("hoy"), F.struct("edad", "razon").alias("paso"))
    factors = ahead.groupBy("hoy").agg(
        F.aggregate(F.sort_array(F.collect_list("paso")), F.lit(1.0), lambda product, step: product * step["razon"]).alias("factor")
    )
    current = known.filter("edad = hoy").join(factors, "hoy", "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))
    return current.select(
        "anticipo", F.col("impuesto").alias("impuesto_actual"), "factor", (F.col("impuesto").cast("double") * F.col("factor")).alias("impuesto_esperado")
    )


EXPECTED_FINAL_REVENUE_SQL = """
WITH filed AS (
  SELECT *, CAST(anticipo[:4] AS INT) * 12 + CAST(anticipo[5:] AS INT) AS periodo,
    year(fecha_presentacion) * 12 + month(fecha_presentacion) AS mes
  FROM cabecera_dj
  WHERE tipo_contri = 'Convenio' AND regexp_full_match(anticipo, '[0-9]{4}(0[1-9]|1[0-2])') AND anticipo <= '202612'
    AND strftime(fecha_presentacion, '%Y%m') <= '202612'
), ages AS (
  SELECT *, unnest(range(hoy + 1)) AS edad FROM (SELECT DISTINCT anticipo, periodo, 2026 * 12 + 12 - periodo AS hoy FROM filed)
), best AS (
  SELECT a.anticipo, a.hoy, a.edad, coalesce(f.impuesto_determinado, 0) AS impuesto
  FROM ages a LEFT JOIN filed f ON f.anticipo = a.anticipo AND f.mes <= a.periodo + a.edad
  QUALIFY row_number() OVER (PARTITION BY a.anticipo, a.edad, f.cuit
    ORDER BY f.numero_rectificativa DESC NULLS LAST, f.fecha_presentacion DESC, f.transaccion_afip DESC NULLS LAST) = 1
), known AS (
  SELECT anticipo, hoy, edad, sum(impuesto) AS impuesto FROM best GROUP BY ALL
), growth AS (
  SELECT a.edad, CASE WHEN sum(a.impuesto) = 0 THEN 1 ELSE sum(b.impuesto) / sum(a.impuesto) END AS razon
  FROM known a JOIN known b ON b.anticipo = a.anticipo AND b.edad = a.edad + 1 GROUP BY a.edad
)
SELECT k.anticipo, k.impuesto, coalesce(product(g.razon), 1) AS factor, k.impuesto * coalesce(product(g.razon), 1)
FROM known k LEFT JOIN growth g ON g.edad >= k.edad WHERE k.edad = k.hoy GROUP BY k.anticipo, k.impuesto
"""


def monthly_totals(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Taxable base and tax per month and activity group, from the latest version of every line.

    Only lines known to hold the month's own amounts are added up: finished ones, and
    those whose return is not under the cumulative regime. Others may hold year-to-date
    amounts and are counted as pending, so every line is in exactly one of the two.
    """
    kept = latest_lines(lines, F.coalesce(F.col("procesado_art8") == "S", F.lit(False)), "cod_grupo")
    version = ["cuit", "anio", "numero_cuota", "numero_rectificativa"]
    regimes = headers.groupBy(*version).agg(F.max(F.coalesce(F.col("cm04") == "S", F.lit(False))).alias("acumulado"))
    monthly = F.coalesce((F.col("procesado_art8") == "S"), F.lit(False)) | F.coalesce(~F.col("acumulado"), F.lit(False))
    marked = kept.join(regimes, version, "left").withColumn("mensual", monthly)
    return marked.groupBy("anio", "numero_cuota", "cod_grupo").agg(
        F.count_distinct(F.when(F.col("mensual"), F.col("cuit"))).alias("contribuyentes"),
        F.sum(F.when(F.col("mensual"), F.col("base_imponible"))).cast("decimal(25,2)").alias("base_imponible"),
        F.sum(F.when(F.col("mensual"), F.col("impuesto"))).cast("decimal(25,2)").alias("impuesto"),
        F.count(F.when(~F.col("mensual"), 1)).alias("pendientes"),
    )
