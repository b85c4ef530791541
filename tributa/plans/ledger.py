"""Tax-ledger jobs: instalment audit, due-date extremes, debts and payments.

The ledger holds one row per movement: debts (``concepto_cta_cte`` 100,
positive ``debitos``), payments (200, negative ``creditos``) and adjustments
(9999, 9998). An obligation is identified by ``numero_obligacion_impuesto``; an
account by ``clave_imponible``, which may be missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributa.functions.expressions import days_between_dates
from tributa.operators.joins import attach_group_values, join_null_safe

LEDGER_COLUMNS = [
    "cta_cte_id", "cuit", "razon_social", "clave_imponible", "anio", "numero_cuota", "periodo",
    "concepto_obligacion", "concepto_descr", "concepto_cta_cte", "cto_cta_descr",
    "subconcepto_cta_cte", "subconcepto_descr", "impuesto", "imp_descr", "numero_asiento",
    "numero_obligacion_impuesto", "debitos", "creditos", "fecha_movimiento", "fecha_movimiento_pago",
    "fecha_presentacion", "fecha_vencimiento", "vencimiento",
]
AUDIT_COLUMNS = ["tipo_cuota", "diferencia", "cant_liquid", "orden_vencimiento", "corresponde"]

DEBT, PAYMENT = 100, 200
ADJUSTMENTS = (9999, 9998)


def audited_rows(ledger: DataFrame, after_year: int = 2020, excluded=ADJUSTMENTS) -> DataFrame:
    """Rows the audit looks at: a known, non-adjustment ledger concept and a year after ``after_year``.

    A NULL concept is dropped with the excluded ones. The filter reaches the
    Parquet scan as pushed predicates.
    """
    return ledger.filter(
        F.col("concepto_cta_cte").isNotNull()
        & ~F.col("concepto_cta_cte").isin(*excluded)
        & (F.col("anio") > after_year)
    )


def instalment_type(numero_cuota) -> F.Column:
    """``'C0'`` for instalment zero, ``'RC'`` for any other instalment, NULL included."""
    return F.when(F.col(numero_cuota) == 0, F.lit("C0")).otherwise(F.lit("RC"))


def instalment_audit_rows(rows: DataFrame, reference_concept: int = 10) -> DataFrame:
    """The audit columns over already filtered ledger rows.

    * ``diferencia``: balance (debits plus credits, NULL as 0) per taxpayer,
      instalment and account across years;
    * ``cant_liquid``: kinds of instalment (``C0``/``RC``) per account-year;
    * ``orden_vencimiento``: dense rank of the due date per account-year, NULL last;
    * ``corresponde``: whether an instalment-zero row should count, first rule wins.

    Each per-group value is a pre-aggregated summary joined back. One
    aggregation at (year, account, due date) grain gives both the kinds of
    instalment per account-year and the distinct dates that the rank runs over,
    so the rank's window sees one row per distinct due date, not every movement.
    """
    base = rows.withColumn("tipo_cuota", instalment_type("numero_cuota"))
    amount = F.coalesce(F.col("debitos"), F.lit(0)) + F.coalesce(F.col("creditos"), F.lit(0))
    base = attach_group_values(
        base, ["cuit", "numero_cuota", "clave_imponible"], diferencia=F.sum(amount).cast("decimal(25,2)")
    )

    year_keys = ["anio", "clave_imponible"]
    per_date = base.groupBy(*year_keys, "fecha_vencimiento").agg(
        F.max((F.col("tipo_cuota") == "C0").cast("int")).alias("__c0"),
        F.max((F.col("tipo_cuota") == "RC").cast("int")).alias("__rc"),
    )
    kinds = per_date.groupBy(*year_keys).agg(
        (F.max("__c0") + F.max("__rc")).cast("bigint").alias("cant_liquid")
    )
    ranked = per_date.select(
        *year_keys,
        "fecha_vencimiento",
        F.dense_rank()
        .over(Window.partitionBy(*year_keys).orderBy(F.col("fecha_vencimiento").asc_nulls_last()))
        .cast("int")
        .alias("orden_vencimiento"),
    )
    per_date = join_null_safe(ranked, kinds, year_keys, "inner")
    out = join_null_safe(base, per_date, [*year_keys, "fecha_vencimiento"])

    concept = F.col("concepto_obligacion").try_cast("decimal(38,0)")
    zero = F.col("numero_cuota") == 0
    corresponde = (
        F.when(concept.isNotNull() & (concept != reference_concept), F.lit("S"))
        .when(zero & (F.col("diferencia") > 0), F.lit("N"))
        .when(F.col("cant_liquid") == 1, F.lit("S"))
        .when(zero & (F.col("cant_liquid") > 1), F.lit("N"))
        .otherwise(F.lit("S"))
    )
    return out.withColumn("corresponde", corresponde)


def instalment_audit(ledger: DataFrame, after_year: int = 2020, excluded=ADJUSTMENTS) -> DataFrame:
    """Due-date order and instalment-zero validity of every audited ledger row."""
    return instalment_audit_rows(audited_rows(ledger, after_year, excluded)).select(
        *LEDGER_COLUMNS, *AUDIT_COLUMNS
    )


def due_date_extremes(ledger: DataFrame, after_year: int = 2020, excluded=ADJUSTMENTS) -> DataFrame:
    """Latest due date per account-year, and latest instalment-zero due date per concept.

    One aggregation at the finer grain (taxpayer, concept, year, account) gives
    both maxima; the coarser maximum is rolled up from it, so the ledger is
    joined back once.
    """
    rows = audited_rows(ledger, after_year, excluded)
    fine_keys = ["cuit", "concepto_obligacion", "anio", "clave_imponible"]
    coarse_keys = ["cuit", "anio", "clave_imponible"]
    fine = rows.groupBy(*fine_keys).agg(
        F.max("fecha_vencimiento").alias("__max_all"),
        F.max(F.when(F.col("numero_cuota") == 0, F.col("fecha_vencimiento"))).alias("max_fe_ven_c0"),
    )
    coarse = fine.groupBy(*coarse_keys).agg(F.max("__max_all").alias("max_fe_ven"))
    summary = join_null_safe(fine, coarse, coarse_keys, "inner").drop("__max_all")
    return join_null_safe(rows.select("cta_cte_id", *fine_keys), summary, fine_keys).select(
        "cta_cte_id", "max_fe_ven", "max_fe_ven_c0"
    )


def account_year_classification(ledger: DataFrame, after_year: int = 2020, excluded=ADJUSTMENTS) -> DataFrame:
    """Whether each audited account-year holds only instalment zero, only regular instalments, or both."""
    rows = audited_rows(ledger, after_year, excluded)
    zero = F.coalesce(F.col("numero_cuota") == 0, F.lit(False)).cast("long")
    agg = rows.groupBy("clave_imponible", "anio").agg(F.count(F.lit(1)).alias("filas"), F.sum(zero).alias("ceros"))
    tipo = (
        F.when(F.col("ceros") == F.col("filas"), F.lit("solo_C0"))
        .when(F.col("ceros") == 0, F.lit("solo_RC"))
        .otherwise(F.lit("ambos"))
    )
    return agg.select("clave_imponible", "anio", "filas", tipo.alias("tipo"))


def obligation_balances(ledger: DataFrame) -> DataFrame:
    """Debt, payments, balance, holder and due date of every obligation (debt and payment rows only)."""
    rows = ledger.filter(F.col("concepto_cta_cte").isin(DEBT, PAYMENT))
    is_debt = F.col("concepto_cta_cte") == DEBT
    is_payment = F.col("concepto_cta_cte") == PAYMENT
    agg = rows.groupBy("numero_obligacion_impuesto").agg(
        F.min("cuit").alias("cuit"),
        F.sum(F.when(is_debt, F.coalesce(F.col("debitos"), F.lit(0)))).alias("__deuda"),
        F.sum(F.when(is_payment, F.coalesce(F.col("creditos"), F.lit(0)))).alias("__pagado"),
        F.max(F.when(is_debt, F.col("fecha_vencimiento"))).alias("vencimiento"),
    )
    deuda = F.coalesce(F.col("__deuda"), F.lit(0)).cast("decimal(25,2)")
    pagado = F.coalesce(F.col("__pagado"), F.lit(0)).cast("decimal(25,2)")
    return agg.select(
        "numero_obligacion_impuesto",
        "cuit",
        deuda.alias("deuda"),
        pagado.alias("pagado"),
        (deuda + pagado).cast("decimal(26,2)").alias("saldo"),
        "vencimiento",
    )


def unpaid_obligations(ledger: DataFrame) -> DataFrame:
    """Obligations whose payments do not cover the debt."""
    return obligation_balances(ledger).filter(F.col("saldo") > 0)


def aging_band(dias: F.Column, vencimiento: F.Column) -> F.Column:
    return (
        F.when(vencimiento.isNull(), F.lit("sin_fecha"))
        .when(dias <= 0, F.lit("no_vencida"))
        .when(dias <= 30, F.lit("1-30"))
        .when(dias <= 90, F.lit("31-90"))
        .when(dias <= 365, F.lit("91-365"))
        .otherwise(F.lit(">365"))
    )


def debt_aging(ledger: DataFrame, cutoff: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Outstanding debt per taxpayer in overdue-age bands at ``cutoff``."""
    unpaid = unpaid_obligations(ledger)
    dias = F.datediff(F.lit(cutoff), F.to_date("vencimiento"))
    return (
        unpaid.withColumn("tramo", aging_band(dias, F.col("vencimiento")))
        .groupBy("cuit", "tramo")
        .agg(F.count(F.lit(1)).alias("obligaciones"), F.sum("saldo").cast("decimal(28,2)").alias("saldo"))
    )


def payment_delay(ledger: DataFrame) -> DataFrame:
    """Days from due date to first payment of every paid obligation; negative when early."""
    agg = ledger.filter(F.col("concepto_cta_cte").isin(DEBT, PAYMENT)).groupBy("numero_obligacion_impuesto").agg(
        F.max(F.when(F.col("concepto_cta_cte") == DEBT, F.col("fecha_vencimiento"))).alias("vencimiento"),
        F.min(F.when(F.col("concepto_cta_cte") == PAYMENT, F.col("fecha_movimiento_pago"))).alias("primer_pago"),
    )
    return agg.filter(F.col("vencimiento").isNotNull() & F.col("primer_pago").isNotNull()).select(
        "numero_obligacion_impuesto",
        "vencimiento",
        "primer_pago",
        days_between_dates("primer_pago", "vencimiento").cast("int").alias("dias_demora"),
    )


def ledger_balance(ledger: DataFrame) -> DataFrame:
    """Debit, credit and balance totals and movement count per taxpayer account and year."""
    return finish_ledger_balance(
        ledger.groupBy("cuit", "clave_imponible", "anio").agg(
            F.sum(F.coalesce(F.col("debitos"), F.lit(0))).alias("total_debitos"),
            F.sum(F.coalesce(F.col("creditos"), F.lit(0))).alias("total_creditos"),
            F.count(F.lit(1)).alias("movimientos"),
        )
    )


def finish_ledger_balance(totals: DataFrame) -> DataFrame:
    deb = F.col("total_debitos").cast("decimal(25,2)")
    cred = F.col("total_creditos").cast("decimal(25,2)")
    return totals.select(
        "cuit",
        "clave_imponible",
        "anio",
        deb.alias("total_debitos"),
        cred.alias("total_creditos"),
        (deb + cred).cast("decimal(26,2)").alias("saldo"),
        F.col("movimientos").cast("bigint").alias("movimientos"),
    )


_AUDIT_SQL_TEMPLATE = """
WITH kept AS (
  SELECT * FROM {source}
  WHERE concepto_cta_cte IS NOT NULL AND concepto_cta_cte NOT IN (9999, 9998) AND anio > 2020
), w AS (
  SELECT *,
    CASE WHEN numero_cuota = 0 THEN 'C0' ELSE 'RC' END AS tipo_cuota,
    CAST(sum(coalesce(debitos, 0) + coalesce(creditos, 0))
         OVER (PARTITION BY cuit, numero_cuota, clave_imponible) AS DECIMAL(25,2)) AS diferencia,
    CAST(count(DISTINCT CASE WHEN numero_cuota = 0 THEN 'C0' ELSE 'RC' END)
         OVER (PARTITION BY anio, clave_imponible) AS BIGINT) AS cant_liquid,
    CAST(dense_rank() OVER (PARTITION BY anio, clave_imponible
                            ORDER BY fecha_vencimiento ASC NULLS LAST) AS INTEGER) AS orden_vencimiento
  FROM kept
)
SELECT {columns}, tipo_cuota, diferencia, cant_liquid, orden_vencimiento,
  CASE WHEN TRY_CAST(concepto_obligacion AS DECIMAL(38,0)) <> 10 THEN 'S'
       WHEN numero_cuota = 0 AND diferencia > 0 THEN 'N'
       WHEN cant_liquid = 1 THEN 'S'
       WHEN numero_cuota = 0 AND cant_liquid > 1 THEN 'N'
       ELSE 'S' END AS corresponde{extra}
FROM w
"""

INSTALMENT_AUDIT_SQL = _AUDIT_SQL_TEMPLATE.format(
    source="cuentas_corrientes_detalle", columns=", ".join(LEDGER_COLUMNS), extra=""
)

DUE_DATE_EXTREMES_SQL = """
SELECT cta_cte_id,
  max(fecha_vencimiento) OVER (PARTITION BY cuit, anio, clave_imponible) AS max_fe_ven,
  max(CASE WHEN numero_cuota = 0 THEN fecha_vencimiento END)
      OVER (PARTITION BY cuit, concepto_obligacion, anio, clave_imponible) AS max_fe_ven_c0
FROM cuentas_corrientes_detalle
WHERE concepto_cta_cte IS NOT NULL AND concepto_cta_cte NOT IN (9999, 9998) AND anio > 2020
"""

ACCOUNT_YEAR_CLASSIFICATION_SQL = """
SELECT clave_imponible, anio, count(*) AS filas,
  CASE WHEN bool_and(coalesce(numero_cuota = 0, false)) THEN 'solo_C0'
       WHEN NOT bool_or(coalesce(numero_cuota = 0, false)) THEN 'solo_RC'
       ELSE 'ambos' END AS tipo
FROM cuentas_corrientes_detalle
WHERE concepto_cta_cte IS NOT NULL AND concepto_cta_cte NOT IN (9999, 9998) AND anio > 2020
GROUP BY clave_imponible, anio
"""

_BALANCES_SQL = """
SELECT numero_obligacion_impuesto, min(cuit) AS cuit,
  CAST(coalesce(sum(CASE WHEN concepto_cta_cte = 100 THEN coalesce(debitos, 0) END), 0) AS DECIMAL(25,2)) AS deuda,
  CAST(coalesce(sum(CASE WHEN concepto_cta_cte = 200 THEN coalesce(creditos, 0) END), 0) AS DECIMAL(25,2)) AS pagado,
  max(CASE WHEN concepto_cta_cte = 100 THEN fecha_vencimiento END) AS vencimiento
FROM cuentas_corrientes_detalle WHERE concepto_cta_cte IN (100, 200)
GROUP BY numero_obligacion_impuesto
"""

UNPAID_OBLIGATIONS_SQL = f"""
SELECT numero_obligacion_impuesto, cuit, deuda, pagado, CAST(deuda + pagado AS DECIMAL(26,2)) AS saldo, vencimiento
FROM ({_BALANCES_SQL}) b WHERE deuda + pagado > 0
"""

DEBT_AGING_SQL = f"""
SELECT cuit, tramo, count(*) AS obligaciones, CAST(sum(saldo) AS DECIMAL(28,2)) AS saldo
FROM (
  SELECT *, CASE WHEN vencimiento IS NULL THEN 'sin_fecha'
                 WHEN dias <= 0 THEN 'no_vencida'
                 WHEN dias <= 30 THEN '1-30'
                 WHEN dias <= 90 THEN '31-90'
                 WHEN dias <= 365 THEN '91-365'
                 ELSE '>365' END AS tramo
  FROM (SELECT *, date_diff('day', CAST(vencimiento AS DATE), DATE '2027-01-01') AS dias
        FROM ({UNPAID_OBLIGATIONS_SQL}) u) d
) t
GROUP BY cuit, tramo
"""

PAYMENT_DELAY_SQL = """
SELECT numero_obligacion_impuesto, vencimiento, primer_pago,
       CAST(date_diff('day', CAST(vencimiento AS DATE), CAST(primer_pago AS DATE)) AS INTEGER) AS dias_demora
FROM (
  SELECT numero_obligacion_impuesto,
    max(fecha_vencimiento) FILTER (WHERE concepto_cta_cte = 100) AS vencimiento,
    min(fecha_movimiento_pago) FILTER (WHERE concepto_cta_cte = 200) AS primer_pago
  FROM cuentas_corrientes_detalle GROUP BY numero_obligacion_impuesto
) t
WHERE vencimiento IS NOT NULL AND primer_pago IS NOT NULL
"""

LEDGER_BALANCE_SQL = """
SELECT cuit, clave_imponible, anio,
  CAST(sum(coalesce(debitos, 0)) AS DECIMAL(25,2)) AS total_debitos,
  CAST(sum(coalesce(creditos, 0)) AS DECIMAL(25,2)) AS total_creditos,
  CAST(sum(coalesce(debitos, 0)) + sum(coalesce(creditos, 0)) AS DECIMAL(26,2)) AS saldo,
  count(*) AS movimientos
FROM cuentas_corrientes_detalle GROUP BY cuit, clave_imponible, anio
"""


def accrued_interest(ledger: DataFrame, cutoff: dt.date = dt.date(2027, 1, 1), daily_rate: str = "0.001") -> DataFrame:
    """Simple interest on every obligation's positive balances, day by day up to ``cutoff``.

    A debt counts from the day after it falls due, a payment from its own day. The
    balance is a step function, so it is kept as dated changes: their running sum
    holds until the next change, and each step is multiplied by its days. No row
    per day is made. Changes are added up per day first, so an obligation has at
    most one row a day in its window, however many movements it has.
    """
    rows = ledger.filter(F.col("numero_obligacion_impuesto").isNotNull() & F.col("concepto_cta_cte").isin(DEBT, PAYMENT))
    is_debt = F.col("concepto_cta_cte") == DEBT
    due = F.date_add(F.coalesce("fecha_vencimiento", "fecha_movimiento").cast("date"), 1)
    paid = F.coalesce("fecha_movimiento_pago", "fecha_movimiento").cast("date")
    changes = (
        rows.select(
            "numero_obligacion_impuesto",
            F.when(is_debt, due).otherwise(paid).alias("dia"),
            F.coalesce(F.when(is_debt, F.col("debitos")).otherwise(F.col("creditos")), F.lit(0)).alias("cambio"),
        )
        .filter(F.col("dia") < F.lit(cutoff))
        .groupBy("numero_obligacion_impuesto", "dia")
        .agg(F.sum("cambio").alias("cambio"))
    )
    in_order = Window.partitionBy("numero_obligacion_impuesto").orderBy("dia")
    steps = changes.select(
        "numero_obligacion_impuesto",
        F.sum("cambio").over(in_order).cast("decimal(26,2)").alias("saldo"),
        F.date_diff(F.lead("dia", 1, cutoff).over(in_order), "dia").alias("dias"),
        "cambio",
    )
    owed = F.col("saldo") > 0
    balance_days = F.sum(F.when(owed, F.col("saldo") * F.col("dias")).cast("decimal(30,2)"))
    return (
        steps.groupBy("numero_obligacion_impuesto")
        .agg(
            F.sum(F.when(owed, F.col("dias"))).cast("int").alias("dias"),
            F.round(balance_days.cast("decimal(30,2)") * F.lit(daily_rate).cast("decimal(7,6)"), 2).cast("decimal(28,2)").alias("interes"),
            F.sum("cambio").cast("decimal(26,2)").alias("saldo"),
        )
        .filter(F.col("dias") > 0)
    )


ACCRUED_INTEREST_SQL = """
WITH movements AS (
  SELECT numero_obligacion_impuesto AS o,
    CASE WHEN concepto_cta_cte = 100 THEN coalesce(fecha_vencimiento, fecha_movimiento)::DATE + 1
         ELSE coalesce(fecha_movimiento_pago, fecha_movimiento)::DATE END AS d,
    coalesce(CASE WHEN concepto_cta_cte = 100 THEN debitos ELSE creditos END, 0) AS amount
  FROM cuentas_corrientes_detalle
  WHERE numero_obligacion_impuesto IS NOT NULL AND concepto_cta_cte IN (100, 200)
), days AS (
  SELECT o, unnest(generate_series(min(d)::TIMESTAMP, TIMESTAMP '2026-12-31', INTERVAL 1 DAY))::DATE AS d
  FROM movements GROUP BY o
), changes AS (
  SELECT o, d, sum(amount) AS amount FROM movements GROUP BY o, d
), balances AS (
  SELECT days.o, days.d, sum(coalesce(amount, 0)) OVER (PARTITION BY days.o ORDER BY days.d)::DECIMAL(26,2) AS saldo
  FROM days LEFT JOIN changes USING (o, d)
)
SELECT o, count(*) FILTER (saldo > 0), round(sum(saldo) FILTER (saldo > 0) * 0.001, 2), arg_max(saldo, d)
FROM balances GROUP BY o HAVING count(*) FILTER (saldo > 0) > 0
"""


def valid_account_balance(audited: DataFrame) -> DataFrame:
    """Balance per taxpayer, account and year over the audited rows that count, and what the discarded ones add up to.

    ``audited`` are rows of the instalment audit; each is in exactly one of the two.
    """
    counts = F.col("corresponde") == "S"

    def total(which: F.Column, *amounts: str) -> F.Column:
        return F.sum(F.when(which, sum((F.coalesce(a, F.lit(0)) for a in amounts), F.lit(0))).otherwise(0)).cast("decimal(25,2)")

    totals = audited.groupBy("cuit", "clave_imponible", "anio").agg(
        total(counts, "debitos").alias("debitos"),
        total(counts, "creditos").alias("creditos"),
        F.count(F.when(~counts, 1)).alias("descartadas"),
        total(~counts, "debitos", "creditos").cast("decimal(26,2)").alias("saldo_descartado"),
    )
    balance = (F.col("debitos") + F.col("creditos")).cast("decimal(26,2)").alias("saldo")
    return totals.select("cuit", "clave_imponible", "anio", "debitos", "creditos", balance, "descartadas", "saldo_descartado")


VALID_ACCOUNT_BALANCE_SQL = f"""
SELECT cuit, clave_imponible, anio, sum(d * s), sum(c * s), sum((d + c) * s), sum(1 - s), sum((d + c) * (1 - s))
FROM (SELECT *, coalesce(debitos, 0) AS d, coalesce(creditos, 0) AS c, (corresponde = 'S')::INTEGER AS s FROM ({INSTALMENT_AUDIT_SQL}))
GROUP BY cuit, clave_imponible, anio
"""


def credit_offset(ledger: DataFrame) -> DataFrame:
    """Overpaid obligations of each taxpayer set against their unpaid ones, oldest first.

    Laid end to end in order, a taxpayer's debts cover a line from 0 on, and so do the
    credits. Where a debt or a credit ends, the next one follows; between two such points
    one credit pays one debt. So the points are put in order once, and each takes the
    first debt and the first credit that end there or later. No pairs are tried.
    """
    balances = obligation_balances(ledger.filter(F.col("numero_obligacion_impuesto").isNotNull())).filter(F.col("saldo") != 0)
    sides = balances.select("cuit", "numero_obligacion_impuesto", "vencimiento", F.abs("saldo").alias("importe"), (F.col("saldo") > 0).alias("es_deuda"))
    oldest = Window.partitionBy("cuit", "es_deuda").orderBy(F.col("vencimiento").asc_nulls_last(), "numero_obligacion_impuesto")
    ends = sides.withColumn("fin", F.sum("importe").over(oldest).cast("decimal(30,2)"))

    def of(kind: F.Column) -> F.Column:
        return F.max(F.when(kind, F.struct("numero_obligacion_impuesto", "fin")))

    points = ends.groupBy("cuit", "fin").agg(of(F.col("es_deuda")).alias("deuda"), of(~F.col("es_deuda")).alias("credito"))
    in_order = Window.partitionBy("cuit").orderBy("fin")
    following = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    met = points.select(
        "cuit",
        (F.col("fin") - F.lag("fin", 1, 0).over(in_order)).cast("decimal(26,2)").alias("importe"),
        F.first("deuda", ignorenulls=True).over(following).alias("deuda"),
        F.first("credito", ignorenulls=True).over(following).alias("credito"),
        "fin",
    ).filter(F.col("deuda").isNotNull() & F.col("credito").isNotNull())
    return met.select(
        "cuit",
        F.col("credito.numero_obligacion_impuesto").alias("obligacion_credito"),
        F.col("deuda.numero_obligacion_impuesto").alias("obligacion_deuda"),
        "importe",
        (F.col("deuda.fin") - F.col("fin")).cast("decimal(26,2)").alias("deuda_restante"),
    )


CREDIT_OFFSET_SQL = """
WITH b AS (
  SELECT numero_obligacion_impuesto AS o, min(cuit) AS cuit,
    max(CASE WHEN concepto_cta_cte = 100 THEN fecha_vencimiento END) AS v,
    sum(CASE WHEN concepto_cta_cte = 100 THEN coalesce(debitos, 0) ELSE coalesce(creditos, 0) END) AS saldo
  FROM cuentas_corrientes_detalle WHERE concepto_cta_cte IN (100, 200) AND numero_obligacion_impuesto IS NOT NULL GROUP BY ALL
), spans AS (
  SELECT *, sum(abs(saldo)) OVER (PARTITION BY cuit, saldo > 0 ORDER BY v NULLS LAST, o) AS hi FROM b WHERE saldo <> 0
)
SELECT d.cuit, c.o, d.o, least(d.hi, c.hi) - greatest(d.hi - d.saldo, c.hi + c.saldo), d.hi - least(d.hi, c.hi)
FROM spans d JOIN spans c ON d.cuit = c.cuit AND d.saldo > 0 AND c.saldo < 0
WHERE least(d.hi, c.hi) > greatest(d.hi - d.saldo, c.hi + c.saldo)
"""
