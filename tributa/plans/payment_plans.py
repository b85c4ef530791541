"""Payment-plan jobs: plan credits as ledger movements, coverage, gaps and groups.

A payment plan (``plan_facilidad``) refinances obligations. Its obligations are
snapshotted periodically (``fecha_corte``); holders and generation dates live in
separate tables that may miss or repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributa.functions.expressions import period_key
from tributa.operators.graph import connected_components
from tributa.operators.lookups import code_descriptions, dictionary_lookup
from tributa.operators.versions import latest_per_key
from tributa.plans import ledger as ledger_jobs

OBLIGATION_KEY = [
    "plan_facilidad", "anio", "concepto_obligacion", "impuesto", "numero_cuota",
    "numero_obligacion_impuesto", "numero_rectificativa",
]

CREDIT_COLUMNS = [
    "fecha_movimiento", "fecha_movimiento_pago", "fecha_presentacion", "periodo", "creditos", "debitos",
    "concepto_descr", "imp_descr", "concepto_cta_cte", "subconcepto_cta_cte", "numero_asiento",
    "cto_cta_descr", "subconcepto_descr", "anio", "concepto_obligacion", "impuesto", "numero_cuota",
    "plan_facilidad", "cuit", "clave_imponible",
]

PLAN_CONCEPT = 3333
PLAN_CONCEPT_DESCRIPTION = "Acogimiento plan de pago"


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per plan obligation: latest ``fecha_corte``, a NULL date counting as latest.

    Ties go to the largest amount, then the largest account key.
    """
    order = [
        F.col("fecha_corte").desc_nulls_first(),
        F.col("importe_plan_facilidad").desc_nulls_last(),
        F.col("clave_imponible").desc_nulls_last(),
    ]
    return latest_per_key(snapshots, OBLIGATION_KEY, order)


def plan_holders(holders: DataFrame, plan_headers: DataFrame) -> DataFrame:
    """Distinct ``(cuit, plan_facilidad, fecha_generacion)`` of holders beside their plan headers."""
    return holders.select("cuit", "plan_facilidad").join(plan_headers, "plan_facilidad", "left").distinct()


def payment_plan_credits(
    snapshots: DataFrame, holders: DataFrame, plan_headers: DataFrame, codes: DataFrame
) -> DataFrame:
    """Latest plan snapshots shaped as ledger credit movements, one per obligation and holder.

    A plan with two holders or two generation dates repeats its credit; a plan
    with no holder keeps one row with NULL holder and dates.
    """
    kept = latest_snapshots(snapshots)
    with_holders = kept.join(plan_holders(holders, plan_headers), "plan_facilidad", "left")
    concepts = code_descriptions(codes, "concepto_obligacion", "concepto_obligacion", "concepto_descr")
    taxes = code_descriptions(codes, "impuesto", "impuesto", "imp_descr")
    described = dictionary_lookup(dictionary_lookup(with_holders, concepts, "concepto_obligacion"), taxes, "impuesto")
    return described.select(
        F.col("fecha_generacion").alias("fecha_movimiento"),
        F.col("fecha_generacion").alias("fecha_movimiento_pago"),
        F.col("fecha_generacion").alias("fecha_presentacion"),
        period_key("anio", "numero_cuota").alias("periodo"),
        F.col("importe_plan_facilidad").cast("decimal(15,2)").alias("creditos"),
        F.lit(0).cast("decimal(15,2)").alias("debitos"),
        "concepto_descr",
        "imp_descr",
        F.lit(PLAN_CONCEPT).cast("int").alias("concepto_cta_cte"),
        F.lit(PLAN_CONCEPT).cast("int").alias("subconcepto_cta_cte"),
        F.lit(0).cast("bigint").alias("numero_asiento"),
        F.lit(PLAN_CONCEPT_DESCRIPTION).alias("cto_cta_descr"),
        F.lit(PLAN_CONCEPT_DESCRIPTION).alias("subconcepto_descr"),
        "anio",
        "concepto_obligacion",
        "impuesto",
        "numero_cuota",
        "plan_facilidad",
        "cuit",
        "clave_imponible",
    )


#: Debt sets up to this size are compared through their subsets, of which there are at most 255.
SMALL_SET = 8


def amounts_sharing_a_member(sets: DataFrame) -> DataFrame:
    """For each set of ``(deudas, importe)``: the amounts of all sets that share a member with it, itself included.

    Sets that share several members must count once, and one member may be in very
    many sets, so pairs of sets are not made. Instead every set adds its amount to
    each of its subsets. A set then adds up what its own subsets received, those of
    odd size counting for it and those of even size against it, which leaves each
    sharing set exactly once (inclusion and exclusion). Sets over ``SMALL_SET``
    members have too many subsets; they are rare, and are paired with the sets they meet.
    """
    small, large = sets.filter(F.size("deudas") <= SMALL_SET), sets.filter(F.size("deudas") > SMALL_SET)
    subsets = F.expr(
        "filter(aggregate(deudas, array(cast(array() as array<bigint>)), (found, d) -> concat(found, transform(found, s -> concat(s, array(d))))),"
        " s -> size(s) > 0)"
    )
    parts = small.select("deudas", "importe", F.explode(subsets).alias("parte"))
    received = parts.groupBy("parte").agg(F.sum("importe").alias("recibido"))
    sign = F.when(F.size("parte") % 2 == 1, F.col("recibido")).otherwise(-F.col("recibido"))
    among_small = parts.join(received, "parte").groupBy("deudas").agg(F.sum(sign).alias("creditos"))

    wide = large.select(F.col("deudas").alias("grandes"), F.col("importe").alias("importe_grandes"), F.explode("deudas").alias("deuda"))
    met = wide.join(sets.select("deudas", "importe", F.explode("deudas").alias("deuda")), "deuda").drop("deuda").distinct()
    with_large = met.select("deudas", F.col("importe_grandes").alias("creditos")).unionByName(
        met.filter(F.size("deudas") <= SMALL_SET).select(F.col("grandes").alias("deudas"), F.col("importe").alias("creditos"))
    )
    return among_small.unionByName(with_large).groupBy("deudas").agg(F.sum("creditos").alias("creditos"))


def ledger_plan_reconciliation(snapshots: DataFrame, origins: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger debt that each plan obligation refinances beside the plan's amount and that of all plans on the same debt.

    Plan obligations that refinance the same debts are grouped before anything is
    compared. ``excede`` is ``S`` where the plan alone exceeds the debt, ``C`` where
    only all plans on it together do.
    """
    kept = latest_snapshots(snapshots).select(*OBLIGATION_KEY, F.col("importe_plan_facilidad").alias("importe"))
    plan_obligation = ["plan_facilidad", "numero_obligacion_impuesto"]
    debts_of = (
        origins.filter(F.col("numero_obligacion_origen").isNotNull())
        .groupBy(*plan_obligation)
        .agg(F.sort_array(F.collect_set("numero_obligacion_origen")).alias("deudas"))
    )
    rows = kept.join(debts_of, plan_obligation, "left")
    sets = rows.filter(F.col("deudas").isNotNull()).groupBy("deudas").agg(F.sum(F.coalesce("importe", F.lit(0))).alias("importe"))
    balances = (
        ledger.filter(F.col("numero_obligacion_impuesto").isNotNull() & F.col("concepto_cta_cte").isin(ledger_jobs.DEBT, ledger_jobs.PAYMENT))
        .groupBy(F.col("numero_obligacion_impuesto").alias("deuda"))
        .agg(F.sum(F.coalesce(F.when(F.col("concepto_cta_cte") == ledger_jobs.DEBT, F.col("debitos")).otherwise(F.col("creditos")), F.lit(0))).alias("saldo"))
    )
    owed = sets.select("deudas", F.explode("deudas").alias("deuda")).join(balances, "deuda").groupBy("deudas").agg(F.sum("saldo").alias("saldo"))
    compared = rows.join(owed, "deudas", "left").join(amounts_sharing_a_member(sets), "deudas", "left")
    saldo, creditos = F.col("saldo").cast("decimal(26,2)"), F.col("creditos").cast("decimal(25,2)")
    return compared.select(
        *OBLIGATION_KEY,
        "importe",
        F.coalesce(F.array_size("deudas"), F.lit(0)).cast("bigint").alias("deudas"),
        saldo.alias("saldo"),
        creditos.alias("creditos"),
        F.when(F.col("importe").isNull() | saldo.isNull(), None)
        .when(F.col("importe") > saldo, "S")
        .when(creditos > saldo, "C")
        .otherwise("N")
        .alias("excede"),
    )


LEDGER_PLAN_RECONCILIATION_SQL = """
WITH kept AS (
  SELECT plan_facilidad, anio, concepto_obligacion, impuesto, numero_cuota, numero_obligacion_impuesto, numero_rectificativa,
    importe_plan_facilidad AS importe, row_number() OVER () AS id
  FROM detalle_planes_vencimientos
  QUALIFY row_number() OVER (
    PARTITION BY plan_facilidad, anio, concepto_obligacion, impuesto, numero_cuota, numero_obligacion_impuesto, numero_rectificativa
    ORDER BY fecha_corte DESC NULLS FIRST, importe_plan_facilidad DESC NULLS LAST) = 1
), debts AS (
  SELECT DISTINCT id, importe, numero_obligacion_origen AS d
  FROM kept JOIN detalle_planes_origen o USING (plan_facilidad, numero_obligacion_impuesto)
  WHERE numero_obligacion_origen IS NOT NULL
), owed AS (
  SELECT id, sum(CASE WHEN concepto_cta_cte = 100 THEN coalesce(debitos, 0) ELSE coalesce(creditos, 0) END) AS saldo
  FROM debts JOIN cuentas_corrientes_detalle l ON l.numero_obligacion_impuesto = d
  WHERE concepto_cta_cte IN (100, 200) GROUP BY id
), together AS (
  SELECT id, sum(coalesce(importe, 0)) AS creditos
  FROM (SELECT DISTINCT a.id, b.id AS other, b.importe FROM debts a JOIN debts b USING (d)) GROUP BY id
)
SELECT plan_facilidad, anio, concepto_obligacion, impuesto, numero_cuota, numero_obligacion_impuesto, numero_rectificativa,
  importe, (SELECT count(*) FROM debts WHERE debts.id = kept.id), saldo, creditos,
  CASE WHEN importe IS NULL OR saldo IS NULL THEN NULL WHEN importe > saldo THEN 'S' WHEN creditos > saldo THEN 'C' ELSE 'N' END
FROM kept LEFT JOIN owed USING (id) LEFT JOIN together USING (id)
"""


def plan_coverage(ledger: DataFrame, credits: DataFrame) -> DataFrame:
    """Ledger balance beside plan credits per account key and year (full outer join).

    Both sides are aggregated first, so the join moves one row per account-year.
    """
    balance = (
        ledger.filter(F.col("concepto_cta_cte").isin(ledger_jobs.DEBT, ledger_jobs.PAYMENT))
        .filter(F.col("clave_imponible").isNotNull())
        .groupBy("clave_imponible", "anio")
        .agg(
            F.sum(F.coalesce(F.col("debitos"), F.lit(0)) + F.coalesce(F.col("creditos"), F.lit(0)))
            .cast("decimal(26,2)")
            .alias("saldo_cuenta")
        )
    )
    plans = (
        credits.filter(F.col("clave_imponible").isNotNull())
        .groupBy("clave_imponible", "anio")
        .agg(F.sum("creditos").cast("decimal(25,2)").alias("credito_plan"))
    )
    return balance.join(plans, ["clave_imponible", "anio"], "full").select(
        "clave_imponible", "anio", "saldo_cuenta", "credito_plan"
    )


def ledger_with_plan_credits(ledger: DataFrame, credits: DataFrame) -> DataFrame:
    """Ledger rows plus plan credits as ledger movements, credits negated to the ledger's sign."""
    plan_rows = credits.select(
        F.lit(None).cast("bigint").alias("cta_cte_id"),
        "cuit",
        F.lit(None).cast("string").alias("razon_social"),
        "clave_imponible",
        "anio",
        "numero_cuota",
        "periodo",
        "concepto_obligacion",
        "concepto_descr",
        "concepto_cta_cte",
        "cto_cta_descr",
        "subconcepto_cta_cte",
        "subconcepto_descr",
        "impuesto",
        "imp_descr",
        "numero_asiento",
        F.lit(None).cast("bigint").alias("numero_obligacion_impuesto"),
        "debitos",
        (-F.col("creditos")).cast("decimal(15,2)").alias("creditos"),
        "fecha_movimiento",
        "fecha_movimiento_pago",
        "fecha_presentacion",
        F.lit(None).cast("timestamp_ntz").alias("fecha_vencimiento"),
        F.lit(None).cast("string").alias("vencimiento"),
        "plan_facilidad",
    )
    ledger_rows = ledger.select(*ledger_jobs.LEDGER_COLUMNS, F.lit(None).cast("bigint").alias("plan_facilidad"))
    return ledger_rows.unionByName(plan_rows)


def ledger_with_plan_credits_audit(ledger: DataFrame, credits: DataFrame) -> DataFrame:
    """The instalment audit over the ledger with plan credits added as movements."""
    combined = ledger_with_plan_credits(ledger, credits)
    audited = ledger_jobs.instalment_audit_rows(ledger_jobs.audited_rows(combined))
    return audited.select(*ledger_jobs.LEDGER_COLUMNS, *ledger_jobs.AUDIT_COLUMNS, "plan_facilidad")


def plan_holder_gaps(snapshots: DataFrame, holders: DataFrame, plan_headers: DataFrame) -> DataFrame:
    """Plans with no holder, several holders, no header or conflicting generation dates."""
    plans = snapshots.select("plan_facilidad").distinct()
    holder_counts = holders.groupBy("plan_facilidad").agg(F.countDistinct("cuit").alias("titulares"))
    header_counts = plan_headers.groupBy("plan_facilidad").agg(
        F.count(F.lit(1)).alias("cabeceras"), F.countDistinct("fecha_generacion").alias("fechas")
    )
    out = plans.join(holder_counts, "plan_facilidad", "left").join(header_counts, "plan_facilidad", "left")
    out = out.select(
        "plan_facilidad",
        F.coalesce("titulares", F.lit(0)).cast("bigint").alias("titulares"),
        F.coalesce("cabeceras", F.lit(0)).cast("bigint").alias("cabeceras"),
        F.coalesce("fechas", F.lit(0)).cast("bigint").alias("fechas"),
    )
    return out.filter(
        (F.col("titulares") == 0) | (F.col("titulares") > 1) | (F.col("cabeceras") == 0) | (F.col("fechas") > 1)
    )


def plan_amount_changes(snapshots: DataFrame) -> DataFrame:
    """Amount of each plan obligation at its first and latest dated snapshot.

    At the earliest date ties go to the smallest amount, at the latest to the
    largest; a NULL amount is used only when no amount is known at that date.
    """
    dated = snapshots.filter(F.col("fecha_corte").isNotNull())
    agg = dated.groupBy(*OBLIGATION_KEY).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min(
            F.struct(
                F.col("fecha_corte"), F.col("importe_plan_facilidad").isNull(), F.col("importe_plan_facilidad")
            )
        ).alias("__first"),
        F.max(
            F.struct(
                F.col("fecha_corte"), F.col("importe_plan_facilidad").isNotNull(), F.col("importe_plan_facilidad")
            )
        ).alias("__last"),
    )
    first = F.col("__first").getField("importe_plan_facilidad")
    last = F.col("__last").getField("importe_plan_facilidad")
    return agg.filter(F.col("snapshots") >= 2).select(
        *OBLIGATION_KEY,
        "snapshots",
        F.col("__first").getField("fecha_corte").alias("primera_fecha"),
        F.col("__last").getField("fecha_corte").alias("ultima_fecha"),
        first.alias("importe_inicial"),
        last.alias("importe_final"),
        (last - first).cast("decimal(16,2)").alias("cambio"),
    )


def economic_groups(holders: DataFrame) -> DataFrame:
    """Taxpayers connected through shared payment plans, followed transitively.

    ``grupo`` is the smallest tax id of the connected component and ``miembros``
    its number of distinct tax ids.
    """
    labels = connected_components(holders, "cuit", "plan_facilidad")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("miembros"))
    return labels.join(sizes, "component").select(
        "cuit", F.col("component").alias("grupo"), F.col("miembros").cast("bigint")
    )


PAYMENT_PLAN_CREDITS_SQL = """
WITH latest AS (
  SELECT * FROM detalle_planes_vencimientos
  QUALIFY row_number() OVER (
    PARTITION BY plan_facilidad, anio, concepto_obligacion, impuesto, numero_cuota,
                 numero_obligacion_impuesto, numero_rectificativa
    ORDER BY fecha_corte DESC NULLS FIRST, importe_plan_facilidad DESC NULLS LAST,
             clave_imponible DESC NULLS LAST) = 1
), holders AS (
  SELECT DISTINCT h.cuit, h.plan_facilidad, c.fecha_generacion
  FROM detalle_planes_facilidades h LEFT JOIN cabecera_planes_facilidades c USING (plan_facilidad)
), codes AS (SELECT DISTINCT dominio, codigo, descripcion FROM tbl_codigos)
SELECT h.fecha_generacion AS fecha_movimiento, h.fecha_generacion AS fecha_movimiento_pago,
  h.fecha_generacion AS fecha_presentacion,
  CAST(CASE WHEN l.numero_cuota < 0 OR l.numero_cuota > 99 THEN NULL
            WHEN l.anio IS NULL THEN l.numero_cuota
            WHEN l.numero_cuota IS NULL THEN l.anio
            ELSE l.anio * 100 + l.numero_cuota END AS INTEGER) AS periodo,
  l.importe_plan_facilidad AS creditos, CAST(0 AS DECIMAL(15,2)) AS debitos,
  (SELECT descripcion FROM codes WHERE dominio = 'concepto_obligacion' AND codigo = l.concepto_obligacion) AS concepto_descr,
  (SELECT descripcion FROM codes WHERE dominio = 'impuesto' AND codigo = l.impuesto) AS imp_descr,
  3333 AS concepto_cta_cte, 3333 AS subconcepto_cta_cte, CAST(0 AS BIGINT) AS numero_asiento,
  'Acogimiento plan de pago' AS cto_cta_descr, 'Acogimiento plan de pago' AS subconcepto_descr,
  l.anio, l.concepto_obligacion, l.impuesto, l.numero_cuota, l.plan_facilidad, h.cuit, l.clave_imponible
FROM latest l LEFT JOIN holders h ON h.plan_facilidad = l.plan_facilidad
"""

PLAN_COVERAGE_SQL = f"""
WITH ledger AS (
  SELECT clave_imponible, anio,
    CAST(sum(coalesce(debitos, 0) + coalesce(creditos, 0)) AS DECIMAL(26,2)) AS saldo_cuenta
  FROM cuentas_corrientes_detalle
  WHERE concepto_cta_cte IN (100, 200) AND clave_imponible IS NOT NULL
  GROUP BY clave_imponible, anio
), plans AS (
  SELECT clave_imponible, anio, CAST(sum(creditos) AS DECIMAL(25,2)) AS credito_plan
  FROM ({PAYMENT_PLAN_CREDITS_SQL}) p WHERE clave_imponible IS NOT NULL
  GROUP BY clave_imponible, anio
)
SELECT coalesce(l.clave_imponible, p.clave_imponible) AS clave_imponible, coalesce(l.anio, p.anio) AS anio,
       l.saldo_cuenta, p.credito_plan
FROM ledger l FULL OUTER JOIN plans p ON l.clave_imponible = p.clave_imponible AND l.anio = p.anio
"""

LEDGER_WITH_PLAN_CREDITS_AUDIT_SQL = ledger_jobs._AUDIT_SQL_TEMPLATE.format(
    source=f"""(
  SELECT {', '.join(ledger_jobs.LEDGER_COLUMNS)}, CAST(NULL AS BIGINT) AS plan_facilidad
  FROM cuentas_corrientes_detalle
  UNION ALL
  SELECT NULL, cuit, NULL, clave_imponible, anio, numero_cuota, periodo, concepto_obligacion,
         concepto_descr, concepto_cta_cte, cto_cta_descr, subconcepto_cta_cte, subconcepto_descr,
         impuesto, imp_descr, numero_asiento, NULL, debitos, CAST(-creditos AS DECIMAL(15,2)),
         fecha_movimiento, fecha_movimiento_pago, fecha_presentacion, NULL, NULL, plan_facilidad
  FROM ({PAYMENT_PLAN_CREDITS_SQL}) p
) u""",
    columns=", ".join(ledger_jobs.LEDGER_COLUMNS),
    extra=", plan_facilidad",
)

PLAN_HOLDER_GAPS_SQL = """
SELECT plan_facilidad, titulares, cabeceras, fechas FROM (
  SELECT p.plan_facilidad,
    (SELECT count(DISTINCT cuit) FROM detalle_planes_facilidades h WHERE h.plan_facilidad = p.plan_facilidad) AS titulares,
    (SELECT count(*) FROM cabecera_planes_facilidades c WHERE c.plan_facilidad = p.plan_facilidad) AS cabeceras,
    (SELECT count(DISTINCT fecha_generacion) FROM cabecera_planes_facilidades c WHERE c.plan_facilidad = p.plan_facilidad) AS fechas
  FROM (SELECT DISTINCT plan_facilidad FROM detalle_planes_vencimientos) p
) t
WHERE titulares = 0 OR titulares > 1 OR cabeceras = 0 OR fechas > 1
"""

PLAN_AMOUNT_CHANGES_SQL = """
WITH d AS (SELECT * FROM detalle_planes_vencimientos WHERE fecha_corte IS NOT NULL),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY plan_facilidad, anio, concepto_obligacion, impuesto, numero_cuota,
                       numero_obligacion_impuesto, numero_rectificativa
                       ORDER BY fecha_corte ASC, importe_plan_facilidad ASC NULLS LAST) AS rf,
    row_number() OVER (PARTITION BY plan_facilidad, anio, concepto_obligacion, impuesto, numero_cuota,
                       numero_obligacion_impuesto, numero_rectificativa
                       ORDER BY fecha_corte DESC, importe_plan_facilidad DESC NULLS LAST) AS rl,
    count(*) OVER (PARTITION BY plan_facilidad, anio, concepto_obligacion, impuesto, numero_cuota,
                   numero_obligacion_impuesto, numero_rectificativa) AS snapshots
  FROM d
)
SELECT f.plan_facilidad, f.anio, f.concepto_obligacion, f.impuesto, f.numero_cuota,
       f.numero_obligacion_impuesto, f.numero_rectificativa, f.snapshots,
       f.fecha_corte AS primera_fecha, l.fecha_corte AS ultima_fecha,
       f.importe_plan_facilidad AS importe_inicial, l.importe_plan_facilidad AS importe_final,
       CAST(l.importe_plan_facilidad - f.importe_plan_facilidad AS DECIMAL(16,2)) AS cambio
FROM r f JOIN r l
  ON f.plan_facilidad IS NOT DISTINCT FROM l.plan_facilidad AND f.anio IS NOT DISTINCT FROM l.anio
 AND f.concepto_obligacion IS NOT DISTINCT FROM l.concepto_obligacion
 AND f.impuesto IS NOT DISTINCT FROM l.impuesto AND f.numero_cuota IS NOT DISTINCT FROM l.numero_cuota
 AND f.numero_obligacion_impuesto IS NOT DISTINCT FROM l.numero_obligacion_impuesto
 AND f.numero_rectificativa IS NOT DISTINCT FROM l.numero_rectificativa
WHERE f.rf = 1 AND l.rl = 1 AND f.snapshots >= 2
"""

ECONOMIC_GROUPS_SQL = """
WITH RECURSIVE holders AS (SELECT DISTINCT plan_facilidad, cuit FROM detalle_planes_facilidades),
edges AS (SELECT DISTINCT a.cuit AS x, b.cuit AS y FROM holders a JOIN holders b USING (plan_facilidad)),
reach(x, y) AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x)
SELECT x AS cuit, min(y) AS grupo, count(DISTINCT y) AS miembros FROM reach GROUP BY x
"""
