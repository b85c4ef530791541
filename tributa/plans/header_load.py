"""Incremental load of multi-jurisdiction filings into return headers.

A run takes the filings waiting in the load queue, validates them, appends one
header per good filing, recomputes the last-filing flag of the touched taxpayer
periods, and writes back each filing's outcome:

* ``S``: the header was already loaded (an earlier run stopped after writing
  headers but before writing the queue); nothing changes;
* ``C``: loaded now;
* ``X``: rejected with a reason; retried by the next run.

The whole run is set-based: every per-filing fact (its identity record, its
jurisdiction record, its country totals, its art. 8 record, its person, its due
date) is aggregated to one row per filing id and joined, so all joins share
the filing-id partitioning and none multiplies rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributa.functions.expressions import (
    bad_signed_amount,
    display_name,
    is_six_digits,
    period_digits,
    period_month,
    period_start_date,
    period_year,
    signed_amount,
    valid_period,
)
from tributa.operators.incremental import keyed_update, pending
from tributa.plans.filings import (
    ACTIVITY,
    ART8,
    COUNTRY_TOTALS_PER_FILING_SQL,
    HEADER,
    JURISDICTION,
    TYPE1_COLUMNS,
    TYPE6_COLUMNS,
    TYPE15_COLUMNS,
    cumulative_flag,
    records_of_type,
)
from tributa.plans.headers import CONVENIO, convenio, header_due_dates
from tributa.sources.schemas import AMOUNT_SIGNS, HEADER_AMOUNTS, columns_of

# Forms that carry a monthly multi-jurisdiction return: 5800–5824 and seven others.
LOADABLE_FORMS = (*range(5800, 5825), 5850, 5851, 5852, 5862, 5863, 5866, 5867)
LOADED_JURISDICTION = 905
FIRST_PERIOD = 202501
FINAL_STATES = ("S", "C")
COUNTRY_TOTALS = ("base_imponible_pais", "impuesto_pais")


@dataclass
class HeaderLoad:
    """The outcome of one load: per-candidate status and the new state of every table."""

    outcomes: DataFrame  # transaccion_afip, estado, motivo
    cabecera: DataFrame
    queue: DataFrame
    rejects: DataFrame  # transaccion_afip, motivo, fecha_proceso


def candidate_period(anticipo: str | Column) -> Column:
    """Periods taken by the loader: six digits from ``FIRST_PERIOD`` on, or anything not six digits."""
    p = period_digits(anticipo)
    six = F.coalesce(is_six_digits(p), F.lit(False))
    return ~six | (p.try_cast("int") >= FIRST_PERIOD)


def filing_facts(records: DataFrame) -> DataFrame:
    """One row per filing id with every per-filing fact, from one pass over the records.

    Each record is projected to its type's columns, so identical repeats of a
    record collapse in one ``distinct``. The records are shuffled once by filing
    id; the ``distinct`` and the per-filing aggregation both run on that
    partitioning without another exchange. A filing holds a handful of records
    (one per jurisdiction and activity), so no group is large.
    """
    t = F.col("tipo_registro")
    typed = {HEADER: TYPE1_COLUMNS[1:], JURISDICTION: TYPE15_COLUMNS[1:], ACTIVITY: TYPE6_COLUMNS[1:], ART8: ["articulo8"]}
    projected = records.filter(t.isin(*typed)).select(
        "transaccion_afip",
        "tipo_registro",
        *[F.when(t == tipo, F.col(c)).alias(c) for tipo, cols in typed.items() for c in cols],
    )
    distinct = projected.repartition("transaccion_afip").distinct()
    identity = t == HEADER
    loaded_jurisdiction = (t == JURISDICTION) & (F.col("jurisdiccion") == LOADED_JURISDICTION)
    loadable = identity & F.col("formulario").isin(*LOADABLE_FORMS) & candidate_period("anticipo")
    activity = t == ACTIVITY
    return distinct.groupBy("transaccion_afip").agg(
        F.count(F.when(identity, 1)).alias("n_identity"),
        F.max(F.when(identity, F.struct(*TYPE1_COLUMNS[1:]))).alias("r1"),
        F.max(F.when(loadable, 1)).alias("__loadable"),
        F.count(F.when(loaded_jurisdiction, 1)).alias("n_jurisdiction"),
        F.max(F.when(loaded_jurisdiction, F.struct(*TYPE15_COLUMNS[1:]))).alias("r15"),
        F.count(F.when(t == ART8, 1)).alias("n_art8"),
        F.max(F.when(t == ART8, F.col("articulo8"))).alias("articulo8"),
        F.sum(F.when(activity, signed_amount("signo_base_imponible_total", "base_imponible_total")))
        .try_cast("decimal(20,2)")
        .alias("base_imponible_pais"),
        F.sum(F.when(activity, signed_amount("signo_impuesto_total", "impuesto_total")))
        .try_cast("decimal(20,2)")
        .alias("impuesto_pais"),
    )


def load_candidates(records: DataFrame, queue: DataFrame) -> DataFrame:
    """Facts of the filings the run must decide on.

    A loadable form and period on an identity record, a record of the loaded
    jurisdiction, and a queue row that is ready and not in a final state. The
    queue is applied first, so only records of waiting filings are shuffled.
    """
    ready = pending(queue.filter(F.col("procesado") == "S"), "procesado_analitic", FINAL_STATES)
    waiting = records.join(ready.select("transaccion_afip"), "transaccion_afip", "left_semi")
    return filing_facts(waiting).filter((F.col("__loadable") == 1) & (F.col("n_jurisdiction") > 0))


def person_names(personas: DataFrame) -> DataFrame:
    """Per tax id: number of person rows and the display name when there is exactly one."""
    return personas.groupBy("cuit").agg(
        F.count(F.lit(1)).alias("n_personas"),
        F.max(display_name("razon_social", "nombre")).alias("__name"),
    ).select("cuit", "n_personas", F.when(F.col("n_personas") == 1, F.col("__name")).alias("nombre_persona"))


def classify(records, queue, cabecera, personas) -> DataFrame:
    """Every candidate with ``estado``, ``motivo`` and the facts needed to build its header."""
    facts = load_candidates(records, queue)
    loaded = cabecera.select("transaccion_afip").distinct().withColumn("__loaded", F.lit(True))
    facts = facts.join(loaded, "transaccion_afip", "left").withColumn("cuit", F.col("r1.cuit"))
    facts = facts.join(person_names(personas), "cuit", "left")
    bad_amount = F.lit(False)
    for amount, sign in AMOUNT_SIGNS.items():
        bad_amount = bad_amount | bad_signed_amount(F.col(f"r15.{sign}"), F.col(f"r15.{amount}"))
    motivo = (
        F.when(F.col("__loaded"), F.lit(None))
        .when((F.col("n_identity") > 1) | (F.col("n_jurisdiction") > 1), F.lit("duplicate_key"))
        .when(F.col("n_personas") > 1, F.lit("ambiguous_person"))
        .when(~F.coalesce(valid_period(F.col("r1.anticipo")), F.lit(False)), F.lit("bad_period"))
        .when(bad_amount, F.lit("bad_amount"))
        .when(F.col("n_art8") > 1, F.lit("ambiguous_art8"))
    )
    estado = (
        F.when(F.col("__loaded"), F.lit("S")).when(motivo.isNotNull(), F.lit("X")).otherwise(F.lit("C"))
    )
    return facts.withColumn("motivo", motivo).withColumn("estado", estado)


def new_headers(classified: DataFrame, personas: DataFrame, calendar: DataFrame) -> DataFrame:
    """Header rows of the filings loaded now, in ``cabecera_dj`` layout (last-filing flag unset)."""
    good = classified.filter(F.col("estado") == "C")
    amounts = {}
    for amount in HEADER_AMOUNTS:
        value = F.col(f"r15.{amount}")
        if amount in AMOUNT_SIGNS:
            value = signed_amount(F.col(f"r15.{AMOUNT_SIGNS[amount]}"), value)
        amounts[amount] = value.cast("decimal(15,2)")
    anticipo = F.col("r1.anticipo")
    rows = good.select(
        "transaccion_afip",
        F.lit(CONVENIO).alias("tipo_contri"),
        "cuit",
        F.col("nombre_persona").alias("razon_social"),
        period_digits(anticipo).alias("anticipo"),
        period_start_date(anticipo).alias("anticipo_fecha"),
        period_year(anticipo).alias("anio"),
        period_month(anticipo).alias("numero_cuota"),
        *[v.alias(k) for k, v in amounts.items()],
        F.col("r1.codigo_rectificativa").alias("numero_rectificativa"),
        F.col("r1.fecha_registro").alias("fecha_presentacion"),
        "base_imponible_pais",
        "impuesto_pais",
        F.when(F.col("n_art8") >= 1, cumulative_flag(F.col("articulo8"))).alias("cm04"),
        F.lit(None).cast("string").alias("ultima_presentacion"),
    )
    dated = header_due_dates(rows, personas, calendar)
    return dated.withColumn("fecha_vencimiento", F.col("fecha_vencimiento_calc")).select(*columns_of("cabecera_dj"))


def header_rebuild_audit(cabecera: DataFrame, records: DataFrame) -> DataFrame:
    """Amounts of loaded headers that differ from what their raw filing records give.

    One row per header and amount, with the stored and the recomputed value. A header
    whose filing has no record of the loaded jurisdiction gets one row ``sin_registro``
    for all amounts of that record, and ``ambiguo`` where several records differ; its
    country totals are compared all the same. An amount that cannot be decoded (a
    negative sign on a negative amount) is recomputed as NULL.
    """
    headers = convenio(cabecera).select("transaccion_afip", *HEADER_AMOUNTS, *COUNTRY_TOTALS)
    loaded = headers.join(records.select("transaccion_afip"), "transaccion_afip", "left_semi")
    facts = filing_facts(records.join(headers.select("transaccion_afip"), "transaccion_afip", "left_semi")).select(
        "transaccion_afip", "n_jurisdiction", "r15", *[F.col(c).alias(f"__{c}") for c in COUNTRY_TOTALS]
    )

    def compared(name: str, recomputed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("columna"),
            F.col(name).cast("decimal(20,2)").alias("guardado"),
            recomputed.cast("decimal(20,2)").alias("recalculado"),
        )

    amounts = []
    for name in HEADER_AMOUNTS:
        value = F.col(f"r15.{name}")
        if name in AMOUNT_SIGNS:
            sign = F.col(f"r15.{AMOUNT_SIGNS[name]}")
            value = F.when(~bad_signed_amount(sign, value), signed_amount(sign, value))
        amounts.append(compared(name, value))
    found = F.coalesce("n_jurisdiction", F.lit(0))
    nothing = F.lit(None).cast("decimal(20,2)")
    problem = F.struct(
        F.when(found == 0, "sin_registro").otherwise("ambiguo").alias("columna"), nothing.alias("guardado"), nothing.alias("recalculado")
    )
    totals = F.array(*[compared(c, F.col(f"__{c}")) for c in COUNTRY_TOTALS])
    differing = F.filter(F.concat(F.when(found == 1, F.array(*amounts)).otherwise(F.array()), totals), lambda x: ~x["guardado"].eqNullSafe(x["recalculado"]))
    rows = F.concat(F.when(found == 1, F.array()).otherwise(F.array(problem)), differing)
    return loaded.join(facts, "transaccion_afip", "left").select("transaccion_afip", F.inline(rows))


def recompute_last_filing(cabecera: DataFrame, touched: DataFrame) -> DataFrame:
    """Re-stamp ``ultima_presentacion`` of the Convenio headers of the touched taxpayer periods.

    ``S`` where the amendment number equals the number of headers of the
    taxpayer period (any taxpayer type) minus one, else ``N``. This assumes
    amendments are numbered 0…n−1, as the stored flags do; a period with a gap
    in its numbering gets no ``S``. Other periods keep their flags.

    The headers are dealt to tasks by taxpayer period. Left to the join, a small set of
    counts is sent to every task instead, and one task may then read all stored headers.
    """
    keys = ["cuit", "anticipo"]
    counts = (
        cabecera.join(touched.select(*keys).distinct(), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__count"))
    )
    out = cabecera.repartition(*keys).join(counts, keys, "left")
    stamp = F.when(F.col("numero_rectificativa") == F.col("__count") - 1, F.lit("S")).otherwise(F.lit("N"))
    recomputed = F.when(
        F.col("__count").isNotNull() & (F.col("tipo_contri") == CONVENIO), stamp
    ).otherwise(F.col("ultima_presentacion"))
    return out.withColumn("ultima_presentacion", recomputed).select(*columns_of("cabecera_dj"))


def load_return_headers(
    records: DataFrame,
    queue: DataFrame,
    cabecera: DataFrame,
    personas: DataFrame,
    calendar: DataFrame,
    run_ts: dt.datetime,
    classified: DataFrame | None = None,
    added: DataFrame | None = None,
) -> HeaderLoad:
    """Decide every pending filing and build the next state of headers and queue.

    ``classified`` and ``added`` may pass in already materialized results of
    :func:`classify` and :func:`new_headers`, so that the several outputs do
    not each recompute them.
    """
    if classified is None:
        classified = classify(records, queue, cabecera, personas)
    outcomes = classified.select("transaccion_afip", "estado", "motivo")
    if added is None:
        added = new_headers(classified, personas, calendar)
    merged = cabecera.select(*columns_of("cabecera_dj")).unionByName(added)
    updated_headers = recompute_last_filing(merged, added)
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    changes = outcomes.select(
        "transaccion_afip", F.col("estado").alias("procesado_analitic"), stamp.alias("fecha_proceso_analitic")
    )
    updated_queue = keyed_update(queue, changes, ["transaccion_afip"])
    rejects = outcomes.filter(F.col("estado") == "X").select("transaccion_afip", "motivo", stamp.alias("fecha_proceso"))
    return HeaderLoad(outcomes, updated_headers, updated_queue, rejects)


def refresh_header_due_dates(cabecera: DataFrame, personas: DataFrame, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, cabecera)``: recomputed due date of every Convenio header, and the headers with it.

    The report has one row per Convenio header with the new date and the number
    of distinct dates found. In the headers, Convenio rows take the new date,
    NULL included; Local rows and all other columns are unchanged.
    """
    conv = cabecera.filter(F.col("tipo_contri") == CONVENIO).select("transaccion_afip", "cuit", "anio", "numero_cuota")
    dated = header_due_dates(conv, personas, calendar)
    report = dated.select(
        "transaccion_afip", F.col("fecha_vencimiento_calc").alias("fecha_vencimiento"), "coincidencias"
    )
    updated = keyed_update(cabecera, report.select("transaccion_afip", "fecha_vencimiento"), ["transaccion_afip"])
    return report, updated


def refresh_cumulative_flags(cabecera: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, cabecera)``: re-derived cumulative-regime flag of loaded Convenio headers.

    For Convenio headers whose filing id is in the record file: no art. 8
    record gives NULL; one gives ``N`` for 0 and ``S`` otherwise (NULL
    included); several keep the stored flag and report ``ambiguous_art8``.
    """
    in_file = records.select("transaccion_afip").distinct()
    conv = cabecera.filter(F.col("tipo_contri") == CONVENIO).join(in_file, "transaccion_afip", "left_semi")
    art8 = (
        records_of_type(records, ART8, ["transaccion_afip", "articulo8"])
        .groupBy("transaccion_afip")
        .agg(F.count(F.lit(1)).alias("__n"), F.max("articulo8").alias("__a8"))
    )
    rows = conv.select("transaccion_afip", F.col("cm04").alias("cm04_anterior")).join(art8, "transaccion_afip", "left")
    n = F.coalesce(F.col("__n"), F.lit(0))
    nuevo = (
        F.when(n == 0, F.lit(None).cast("string"))
        .when(n == 1, cumulative_flag(F.col("__a8")))
        .otherwise(F.col("cm04_anterior"))
    )
    report = rows.select(
        "transaccion_afip",
        "cm04_anterior",
        nuevo.alias("cm04_nuevo"),
        F.when(n > 1, F.lit("ambiguous_art8")).alias("motivo"),
    )
    updated = keyed_update(cabecera, report.select("transaccion_afip", F.col("cm04_nuevo").alias("cm04")), ["transaccion_afip"])
    return report, updated


_BAD_AMOUNT_SQL = " OR ".join(f"({s} = '1' AND ({a} IS NULL OR {a} < 0))" for a, s in AMOUNT_SIGNS.items())

LOAD_RETURN_HEADERS_SQL = f"""
WITH t1 AS (
  SELECT DISTINCT transaccion_afip, cuit, anticipo, codigo_rectificativa, formulario, fecha_registro
  FROM disquete_registros WHERE tipo_registro = 1
), j AS (
  SELECT DISTINCT * EXCLUDE (tipo_registro, cuit, anticipo, codigo_rectificativa, formulario, fecha_registro,
                             signo_base_imponible_total, base_imponible_total, signo_impuesto_total,
                             impuesto_total, articulo8)
  FROM disquete_registros WHERE tipo_registro = 15 AND jurisdiccion = 905
), a8 AS (SELECT DISTINCT transaccion_afip, articulo8 FROM disquete_registros WHERE tipo_registro = 2),
cand AS (
  SELECT DISTINCT transaccion_afip FROM t1
  WHERE (formulario BETWEEN 5800 AND 5824 OR formulario IN (5850, 5851, 5852, 5862, 5863, 5866, 5867))
    AND (NOT coalesce(regexp_full_match(substr(anticipo, 1, 6), '[0-9]{{6}}'), false)
         OR TRY_CAST(substr(anticipo, 1, 6) AS INTEGER) >= 202501)
    AND transaccion_afip IN (SELECT transaccion_afip FROM j)
    AND transaccion_afip IN (SELECT transaccion_afip FROM transacciones_proceso
                             WHERE procesado = 'S' AND (procesado_analitic IS NULL OR procesado_analitic NOT IN ('S', 'C')))
), f AS (
  SELECT c.transaccion_afip,
    (SELECT count(*) FROM t1 WHERE t1.transaccion_afip = c.transaccion_afip) AS n1,
    (SELECT count(*) FROM j WHERE j.transaccion_afip = c.transaccion_afip) AS n15,
    (SELECT count(*) FROM a8 WHERE a8.transaccion_afip = c.transaccion_afip) AS n2,
    (SELECT max(cuit) FROM t1 WHERE t1.transaccion_afip = c.transaccion_afip) AS cuit,
    (SELECT max(anticipo) FROM t1 WHERE t1.transaccion_afip = c.transaccion_afip) AS anticipo,
    (SELECT bool_or(coalesce({_BAD_AMOUNT_SQL}, false)) FROM j WHERE j.transaccion_afip = c.transaccion_afip) AS bad_amt,
    EXISTS (SELECT 1 FROM cabecera_dj h WHERE h.transaccion_afip = c.transaccion_afip) AS loaded
  FROM cand c
), m AS (
  SELECT transaccion_afip, loaded, CASE WHEN loaded THEN NULL
    WHEN n1 > 1 OR n15 > 1 THEN 'duplicate_key'
    WHEN (SELECT count(*) FROM personas p WHERE p.cuit = f.cuit) > 1 THEN 'ambiguous_person'
    WHEN NOT coalesce(regexp_full_match(substr(anticipo, 1, 6), '[0-9]{{6}}')
                      AND substr(anticipo, 5, 2) BETWEEN '01' AND '12', false) THEN 'bad_period'
    WHEN bad_amt THEN 'bad_amount'
    WHEN n2 > 1 THEN 'ambiguous_art8' END AS motivo
  FROM f
)
SELECT transaccion_afip, CASE WHEN loaded THEN 'S' WHEN motivo IS NOT NULL THEN 'X' ELSE 'C' END AS estado, motivo
FROM m
"""

REFRESH_HEADER_DUE_DATES_SQL = """
SELECT h.transaccion_afip,
  CASE WHEN p.sujeto_id IS NOT NULL AND
    (SELECT count(*) FROM (SELECT DISTINCT v.fecha_primer_vencimiento FROM tbl_vencimientos v
       WHERE v.contribuyente = p.sujeto_id AND v.impuesto = '0035' AND v.concepto_obligacion = '0015'
         AND v.anio = h.anio AND v.numero_cuota = h.numero_cuota) d) = 1
  THEN (SELECT max(v.fecha_primer_vencimiento) FROM tbl_vencimientos v
       WHERE v.contribuyente = p.sujeto_id AND v.impuesto = '0035' AND v.concepto_obligacion = '0015'
         AND v.anio = h.anio AND v.numero_cuota = h.numero_cuota) END AS fecha_vencimiento,
  CASE WHEN p.sujeto_id IS NULL THEN 0 ELSE
    (SELECT count(*) FROM (SELECT DISTINCT v.fecha_primer_vencimiento FROM tbl_vencimientos v
       WHERE v.contribuyente = p.sujeto_id AND v.impuesto = '0035' AND v.concepto_obligacion = '0015'
         AND v.anio = h.anio AND v.numero_cuota = h.numero_cuota) d) END AS coincidencias
FROM cabecera_dj h
LEFT JOIN (SELECT cuit, max(sujeto_id) AS sujeto_id FROM personas GROUP BY cuit HAVING count(*) = 1) p ON p.cuit = h.cuit
WHERE h.tipo_contri = 'Convenio'
"""

REFRESH_CUMULATIVE_FLAGS_SQL = """
SELECT h.transaccion_afip, h.cm04 AS cm04_anterior,
  CASE WHEN a.n IS NULL THEN NULL WHEN a.n = 1 THEN CASE WHEN a.a8 = 0 THEN 'N' ELSE 'S' END ELSE h.cm04 END AS cm04_nuevo,
  CASE WHEN a.n > 1 THEN 'ambiguous_art8' END AS motivo
FROM cabecera_dj h
LEFT JOIN (SELECT transaccion_afip, count(*) AS n, max(articulo8) AS a8
           FROM (SELECT DISTINCT transaccion_afip, articulo8 FROM disquete_registros WHERE tipo_registro = 2) d
           GROUP BY transaccion_afip) a ON a.transaccion_afip = h.transaccion_afip
WHERE h.tipo_contri = 'Convenio' AND h.transaccion_afip IN (SELECT transaccion_afip FROM disquete_registros)
"""

HEADER_REBUILD_AUDIT_SQL = f"""
WITH registros AS (
  SELECT DISTINCT {", ".join(TYPE15_COLUMNS)} FROM disquete_registros WHERE tipo_registro = 15 AND jurisdiccion = {LOADED_JURISDICTION}
), cargadas AS (
  SELECT c.*, (SELECT count(*) FROM registros r WHERE r.transaccion_afip = c.transaccion_afip) AS n FROM cabecera_dj c
  WHERE tipo_contri = 'Convenio' AND transaccion_afip IN (SELECT transaccion_afip FROM disquete_registros)
), comparadas AS (
""" + " UNION ALL ".join(
    f"SELECT c.transaccion_afip, '{a}' AS columna, c.{a} AS guardado, "
    + (f"CASE WHEN r.{AMOUNT_SIGNS[a]} = '1' THEN CASE WHEN r.{a} >= 0 THEN -r.{a} END ELSE r.{a} END" if a in AMOUNT_SIGNS else f"r.{a}")
    + " AS recalculado FROM cargadas c JOIN registros r USING (transaccion_afip) WHERE c.n = 1"
    for a in HEADER_AMOUNTS
) + "".join(
    f" UNION ALL SELECT c.transaccion_afip, '{a}', c.{a}, p.{a} FROM cargadas c JOIN ({COUNTRY_TOTALS_PER_FILING_SQL}) p USING (transaccion_afip)"
    for a in COUNTRY_TOTALS
) + """
)
SELECT * FROM comparadas WHERE guardado IS DISTINCT FROM recalculado
UNION ALL
SELECT transaccion_afip, CASE n WHEN 0 THEN 'sin_registro' ELSE 'ambiguo' END, NULL, NULL FROM cargadas WHERE n <> 1
"""
