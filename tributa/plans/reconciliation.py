"""What taxpayers declared against what other records say: ledger, withholdings, lines and inspections."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributa.plans.headers import CONVENIO, DUE_CONCEPT, DUE_TAX, LATE_FILINGS_SQL, MISSING_PERIODS_SQL, convenio
from tributa.plans.ledger import DEBT, UNPAID_OBLIGATIONS_SQL


def latest_declared(headers: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """``keys`` and ``declarado``: the amount in the latest Convenio header of each key, NULL as 0."""
    version = F.struct("numero_rectificativa", "fecha_presentacion", "transaccion_afip", F.coalesce(amount, F.lit(0)).alias("importe"))
    latest = convenio(headers).groupBy(*keys).agg(F.max(version).alias("ultima"))
    return latest.select(*keys, F.col("ultima.importe").cast("decimal(15,2)").alias("declarado"))


def two_sided(declared: DataFrame, recorded: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Every key of either side once, with ``diferencia``: declared less recorded, an absent amount counting as 0.

    Both sides have one row per key. A key with a NULL in it matches nothing and stays a row of its own.
    """
    difference = F.coalesce("declarado", F.lit(0)) - F.coalesce(amount, F.lit(0))
    return declared.join(recorded, list(keys), "full").withColumn("diferencia", difference.cast("decimal(26,2)"))


def declared_vs_posted_tax(headers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Taxpayer periods whose declared tax and posted debt differ, or that only one side knows."""
    keys = ["cuit", "anio", "numero_cuota"]
    of_returns = (F.col("impuesto") == DUE_TAX) & (F.col("concepto_obligacion") == DUE_CONCEPT) & (F.col("concepto_cta_cte") == DEBT)
    posted = (
        ledger.filter(of_returns & F.col("numero_cuota").between(1, 12))
        .groupBy(*keys)
        .agg(F.sum(F.coalesce("debitos", F.lit(0))).cast("decimal(25,2)").alias("registrado"))
    )
    compared = two_sided(latest_declared(headers, keys, "impuesto_determinado"), posted, keys, "registrado")
    state = F.when(F.col("registrado").isNull(), "sin_deuda").when(F.col("declarado").isNull(), "sin_declaracion").otherwise("difiere")
    found = compared.withColumn("estado", state).filter((F.col("estado") != "difiere") | (F.col("diferencia") != 0))
    return found.select(*keys, "declarado", "registrado", "diferencia", "estado")


DECLARED_VS_POSTED_TAX_SQL = """
WITH declared AS (
  SELECT cuit, anio, numero_cuota, coalesce(impuesto_determinado, 0) AS declarado FROM cabecera_dj WHERE tipo_contri = 'Convenio'
  QUALIFY row_number() OVER (PARTITION BY cuit, anio, numero_cuota
    ORDER BY numero_rectificativa DESC, fecha_presentacion DESC NULLS LAST, transaccion_afip DESC) = 1
), posted AS (
  SELECT cuit, anio, numero_cuota, sum(coalesce(debitos, 0)) AS registrado FROM cuentas_corrientes_detalle
  WHERE impuesto = '0035' AND concepto_obligacion = '0015' AND concepto_cta_cte = 100 AND numero_cuota BETWEEN 1 AND 12
  GROUP BY ALL
)
SELECT cuit, anio, numero_cuota, declarado, registrado, declarado - registrado, 'difiere'
FROM declared JOIN posted USING (cuit, anio, numero_cuota) WHERE declarado <> registrado
UNION ALL
SELECT cuit, anio, numero_cuota, declarado, NULL, declarado, 'sin_deuda' FROM declared ANTI JOIN posted USING (cuit, anio, numero_cuota)
UNION ALL
SELECT cuit, anio, numero_cuota, NULL, registrado, -registrado, 'sin_declaracion' FROM posted ANTI JOIN declared USING (cuit, anio, numero_cuota)
"""


def withholding_claims(headers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Withholdings deducted in each taxpayer's latest return beside those that certificates show.

    Repeated rows of the snapshot count once. Certificates without a period form one
    row per taxpayer, which no return can match.
    """
    keys = ["cuit", "anticipo"]
    withheld = (
        snapshot.distinct()
        .groupBy(F.col("cuit_a").alias("cuit"), "anticipo")
        .agg(F.count(F.lit(1)).alias("constancias"), F.sum(F.coalesce("importe_retenido", F.lit(0))).cast("decimal(25,2)").alias("informado"))
    )
    compared = two_sided(latest_declared(headers, keys, "retenciones"), withheld, keys, "informado")
    return compared.select(*keys, "declarado", "constancias", "informado", "diferencia")


WITHHOLDING_CLAIMS_SQL = """
WITH declared AS (
  SELECT cuit, anticipo, coalesce(retenciones, 0) AS declarado FROM cabecera_dj WHERE tipo_contri = 'Convenio'
  QUALIFY row_number() OVER (PARTITION BY cuit, anticipo
    ORDER BY numero_rectificativa DESC, fecha_presentacion DESC NULLS LAST, transaccion_afip DESC) = 1
), withheld AS (
  SELECT cuit_a AS cuit, anticipo, count(*) AS constancias, sum(coalesce(importe_retenido, 0)) AS informado
  FROM (SELECT DISTINCT * FROM snap_detalle_retenciones) GROUP BY ALL
), keys AS (SELECT cuit, anticipo FROM declared UNION SELECT cuit, anticipo FROM withheld)
SELECT k.cuit, k.anticipo, declarado, constancias, informado, coalesce(declarado, 0) - coalesce(informado, 0)
FROM keys k
LEFT JOIN declared d ON d.cuit = k.cuit AND d.anticipo = k.anticipo
LEFT JOIN withheld w ON w.cuit = k.cuit AND w.anticipo IS NOT DISTINCT FROM k.anticipo
"""


def taxpayer_period_status(headers: DataFrame, queue: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether the latest amendment of every taxpayer period is loaded, de-accumulated and consistent with its lines.

    The latest amendment is the highest number that a header or a line has. Each side
    is reduced to its own latest version first, so the two meet with one row per period;
    the side with the lower number has nothing to say about the period.
    """
    keys = ["cuit", "anio", "numero_cuota"]
    loaded = queue.filter(F.col("procesado_analitic").isin("C", "S")).select("transaccion_afip", F.lit(True).alias("en_cola"))
    header = F.max(F.struct("numero_rectificativa", "fecha_presentacion", "transaccion_afip", "cm04", "impuesto_determinado")).alias("c")
    declared = convenio(headers).groupBy(*keys).agg(header).select(*keys, "c", F.col("c.transaccion_afip").alias("transaccion_afip"))
    declared = declared.join(loaded, "transaccion_afip", "left").drop("transaccion_afip")

    missing, done = F.col("impuesto").isNull(), F.coalesce(F.col("procesado_art8") == "S", F.lit(False))
    versions = (
        lines.filter(F.col("tipo_contrib") == CONVENIO)
        .distinct()
        .groupBy(*keys, "numero_rectificativa")
        .agg(F.count(F.lit(1)).alias("lineas"), F.sum("impuesto").alias("suma"), F.max(missing).alias("incompleta"), F.min(done).alias("terminada"))
    )
    detailed = versions.groupBy(*keys).agg(F.max(F.struct("numero_rectificativa", "lineas", "suma", "incompleta", "terminada")).alias("d"))

    both = declared.join(detailed, keys, "full").withColumn("numero_rectificativa", F.greatest("c.numero_rectificativa", "d.numero_rectificativa"))
    has_header = F.col("c").isNotNull() & F.col("c.numero_rectificativa").eqNullSafe(F.col("numero_rectificativa"))
    has_lines = F.col("d").isNotNull() & F.col("d.numero_rectificativa").eqNullSafe(F.col("numero_rectificativa"))
    difference = F.when(has_header & has_lines & ~F.col("d.incompleta"), F.col("c.impuesto_determinado") - F.col("d.suma")).cast("decimal(26,2)")
    return both.select(
        *keys,
        "numero_rectificativa",
        F.when(has_lines, F.col("d.lineas")).otherwise(0).alias("lineas"),
        F.when(has_header & F.col("en_cola").isNotNull(), "S").otherwise("N").alias("cargada"),
        F.when(has_header & (F.col("c.cm04") == "S"), F.when(has_lines & F.col("d.terminada"), "S").otherwise("N")).alias("desacumulada"),
        difference.alias("diferencia"),
        F.when(difference == 0, "S").otherwise("N").alias("coherente"),
    )


TAXPAYER_PERIOD_STATUS_SQL = """
WITH h AS (SELECT * FROM cabecera_dj WHERE tipo_contri = 'Convenio'),
l AS (SELECT DISTINCT * FROM detalle_dj WHERE tipo_contrib = 'Convenio'),
periods AS (
  SELECT cuit, anio, numero_cuota, max(numero_rectificativa) AS v
  FROM (SELECT cuit, anio, numero_cuota, numero_rectificativa FROM h
        UNION ALL SELECT cuit, anio, numero_cuota, numero_rectificativa FROM l) GROUP BY ALL
), facts AS (
  SELECT p.*,
    (SELECT h.transaccion_afip FROM h WHERE h.cuit = p.cuit AND h.anio = p.anio AND h.numero_cuota = p.numero_cuota
       AND h.numero_rectificativa = p.v ORDER BY fecha_presentacion DESC NULLS LAST, transaccion_afip DESC LIMIT 1) AS id,
    count(l.cuit) AS lineas, sum(l.impuesto) AS suma, count(l.impuesto) AS con_impuesto,
    count(*) FILTER (l.procesado_art8 = 'S') AS hechas
  FROM periods p LEFT JOIN l ON l.cuit = p.cuit AND l.anio = p.anio AND l.numero_cuota = p.numero_cuota
    AND l.numero_rectificativa IS NOT DISTINCT FROM p.v
  GROUP BY ALL
), joined AS (
  SELECT f.*, h.cm04, q.procesado_analitic,
    CASE WHEN lineas > 0 AND con_impuesto = lineas THEN h.impuesto_determinado - suma END AS diferencia
  FROM facts f LEFT JOIN h ON h.transaccion_afip = f.id LEFT JOIN transacciones_proceso q ON q.transaccion_afip = f.id
)
SELECT cuit, anio, numero_cuota, v, lineas, CASE WHEN procesado_analitic IN ('C', 'S') THEN 'S' ELSE 'N' END,
  CASE WHEN cm04 = 'S' THEN CASE WHEN lineas > 0 AND hechas = lineas THEN 'S' ELSE 'N' END END,
  diferencia, CASE WHEN diferencia = 0 THEN 'S' ELSE 'N' END
FROM joined
"""


def inspected_without_return(inspections: DataFrame, headers: DataFrame) -> DataFrame:
    """Carriers inspected in months for which they filed no return.

    Months before the first or after the last one with headers are left out, as there
    are no returns to compare with. Repeated inspection rows count once.
    """
    month = F.col("anio") * 12 + F.col("numero_cuota")
    first, last = headers.select(F.min(month)).scalar(), headers.select(F.max(month)).scalar()
    dated = inspections.filter(F.col("fecha_relevamiento").isNotNull()).distinct()
    dated = dated.withColumns({"anio": F.year("fecha_relevamiento"), "mes": F.month("fecha_relevamiento")})
    monthly = dated.filter((F.col("anio") * 12 + F.col("mes")).between(first, last)).groupBy("cuit_transportista", "anio", "mes").agg(
        F.count(F.lit(1)).alias("inspecciones"),
        F.count_distinct("puesto_control").alias("puestos"),
        F.sum(F.col("kg_base_calculo") * F.col("km_recorridos")).cast("decimal(38,4)").alias("kg_km"),
    )
    filed = headers.select(F.col("cuit").alias("cuit_transportista"), "anio", F.col("numero_cuota").alias("mes"))
    return monthly.join(filed, ["cuit_transportista", "anio", "mes"], "left_anti")


INSPECTED_WITHOUT_RETURN_SQL = """
SELECT cuit_transportista, year(fecha_relevamiento), month(fecha_relevamiento), count(*), count(DISTINCT puesto_control),
  sum(kg_base_calculo * km_recorridos)
FROM (SELECT DISTINCT * FROM tbl_relevamiento_pesado) r
WHERE strftime(fecha_relevamiento, '%Y%m') BETWEEN (SELECT min(anio * 100 + numero_cuota)::VARCHAR FROM cabecera_dj)
    AND (SELECT max(anio * 100 + numero_cuota)::VARCHAR FROM cabecera_dj)
  AND NOT EXISTS (SELECT 1 FROM cabecera_dj c WHERE c.cuit = r.cuit_transportista
    AND c.anio = year(r.fecha_relevamiento) AND c.numero_cuota = month(r.fecha_relevamiento))
GROUP BY ALL
"""


def audit_case_file(unpaid: DataFrame, late: DataFrame, missing: DataFrame, claims: DataFrame, undeclared: DataFrame) -> DataFrame:
    """Five findings side by side per taxpayer: debt, late and missing returns, excess withholdings, undeclared freight months.

    Each finding is a report of its own. Their rows are put below one another and added
    up once, so no taxpayer is lost for want of a match and none is counted twice.
    """
    amount = "decimal(28,2)"
    found = {
        "deuda": unpaid.select("cuit", F.col("saldo").cast(amount).alias("deuda")),
        "atrasos": late.select("cuit", F.lit(1).alias("atrasos")),
        "faltantes": missing.select("cuit", F.lit(1).alias("faltantes")),
        "retenciones_exceso": claims.filter(F.col("diferencia") > 0).select("cuit", F.col("diferencia").cast(amount).alias("retenciones_exceso")),
        "meses_sin_declarar": undeclared.select(F.col("cuit_transportista").alias("cuit"), F.lit(1).alias("meses_sin_declarar")),
    }
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found.values())
    kinds = {name: amount if name in ("deuda", "retenciones_exceso") else "bigint" for name in found}
    totals = rows.groupBy("cuit").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in kinds.items()])
    findings = sum(((F.col(name) > 0).cast("int") for name in found), F.lit(0))
    return totals.withColumn("hallazgos", findings).filter(F.col("hallazgos") > 0)


AUDIT_CASE_FILE_SQL = f"""
WITH owed AS (SELECT cuit, sum(saldo) AS n FROM ({UNPAID_OBLIGATIONS_SQL}) GROUP BY cuit),
late AS (SELECT cuit, count(*) AS n FROM ({LATE_FILINGS_SQL}) GROUP BY cuit),
missing AS (SELECT cuit, count(*) AS n FROM ({MISSING_PERIODS_SQL}) GROUP BY cuit),
claims AS (SELECT cuit, sum(diferencia) AS n FROM ({WITHHOLDING_CLAIMS_SQL}) t(cuit, anticipo, declarado, constancias, informado, diferencia)
  WHERE diferencia > 0 GROUP BY cuit),
undeclared AS (SELECT cuit_transportista AS cuit, count(*) AS n FROM ({INSPECTED_WITHOUT_RETURN_SQL}) GROUP BY ALL),
everyone AS (SELECT cuit FROM owed UNION SELECT cuit FROM late UNION SELECT cuit FROM missing UNION SELECT cuit FROM claims UNION SELECT cuit FROM undeclared)
SELECT e.cuit, coalesce(o.n, 0), coalesce(l.n, 0), coalesce(m.n, 0), coalesce(c.n, 0), coalesce(u.n, 0),
  (o.n IS NOT NULL)::INTEGER + (l.n IS NOT NULL)::INTEGER + (m.n IS NOT NULL)::INTEGER + (c.n IS NOT NULL)::INTEGER + (u.n IS NOT NULL)::INTEGER
FROM everyone e LEFT JOIN owed o USING (cuit) LEFT JOIN late l USING (cuit) LEFT JOIN missing m USING (cuit)
LEFT JOIN claims c USING (cuit) LEFT JOIN undeclared u USING (cuit)
"""
