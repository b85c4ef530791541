"""Turning year-to-date return amounts into the month's amounts.

Under the cumulative art. 8 regime a return line declares the taxable base and
tax accumulated since January. De-accumulation rewrites each ready line: the
cumulative value moves to the ``_art8`` columns and the line keeps only the
month's part, the cumulative value minus the previous month's cumulative value.

"Previous month" means the version of the previous month known when this
return was filed: the highest amendment among the taxpayer's headers of the
previous month filed at or before this return's header. Its line with the same
activity, regime and treatment gives the previous cumulative value
(``coalesce(x_art8, x)``, whether or not that line was already processed). No
such line means the previous value is 0; several mean the line is ambiguous and
left pending. January lines are only marked processed.

One set-based pass is equivalent to processing lines one by one in any order,
because the previous value is read as ``coalesce(x_art8, x)``, which is the
cumulative value before and after processing. A rerun changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributa.operators.ordering import with_position
from tributa.operators.versions import asof_max_version
from tributa.session import work_dir
from tributa.sources.schemas import columns_of

MEASURES = ("base_imponible", "impuesto")
VERSION_KEY = ["cuit", "anio", "numero_cuota", "numero_rectificativa"]
MATCH_KEY = ["actividad", "regimen", "tratamiento"]
DUPLICATE_KEY = ["cuit", "anticipo", "numero_rectificativa", *MATCH_KEY]
FILING_KEY = ["cuit", "anio", "numero_cuota", "__h_tx"]
REJECT_COLUMNS = columns_of("rechazos_detalle")


@dataclass
class Deaccumulation:
    lines: DataFrame  # every input line, updated where processed
    rejects: DataFrame  # candidate lines left pending, with the reason


def is_pending() -> Column:
    """Lines still waiting for de-accumulation (``procesado_art8 = 'N'``); the only ones a run can change."""
    return F.coalesce(F.col("procesado_art8") == "N", F.lit(False))


def ready_headers(cabecera: DataFrame, queue: DataFrame, ready_states=("S",)) -> DataFrame:
    """Per return version: the header that makes its lines ready, if any.

    A header is ready when it is in the cumulative regime (``cm04 = 'S'``) and
    its queue row has ``procesado = 'S'`` and ``procesado_analitic`` in
    ``ready_states``. Of several, the latest filing time wins, then the largest
    filing id.
    """
    ready_queue = queue.filter((F.col("procesado") == "S") & F.col("procesado_analitic").isin(*ready_states))
    headers = cabecera.filter(F.col("cm04") == "S").join(
        ready_queue.select("transaccion_afip"), "transaccion_afip", "left_semi"
    )
    return headers.groupBy(*VERSION_KEY).agg(
        F.max(F.struct("fecha_presentacion", "transaccion_afip")).alias("__h")
    ).select(
        *VERSION_KEY,
        F.col("__h.fecha_presentacion").alias("__h_fecha"),
        F.col("__h.transaccion_afip").alias("__h_tx"),
    )


def candidate_lines(lines: DataFrame, cabecera: DataFrame, queue: DataFrame, ready_states=("S",)) -> DataFrame:
    """Pending lines (``procesado_art8 = 'N'``) whose return version has a ready header."""
    return lines.filter(F.col("procesado_art8") == "N").join(
        ready_headers(cabecera, queue, ready_states), VERSION_KEY, "left_semi"
    )


def with_ready_header(pending: DataFrame, headers: DataFrame) -> DataFrame:
    """Attach the ready header of each pending line's version; ``__cand`` tells whether there is one.

    The lines are dealt to tasks by version. Left to the join, few headers are sent to every
    task instead, and all lines of a file stay in the task that reads it, however many it holds.
    """
    return pending.repartition(*VERSION_KEY).join(headers, VERSION_KEY, "left").withColumn(
        "__cand", F.col("__h_tx").isNotNull()
    )


def with_previous_version(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Attach the previous month's version that was known when each line's header was filed.

    Most pending lines may still wait for a header and have no filing to look up. The
    join is therefore on the taxpayer and month too, which spread such lines over all
    tasks; by the filing alone they would all meet in one.
    """
    return lines.join(known.select(*FILING_KEY, "__prev_version"), FILING_KEY, "left")


def deaccumulate_returns(
    lines: DataFrame, cabecera: DataFrame, queue: DataFrame, ready_states=("S",)
) -> Deaccumulation:
    """Replace cumulative amounts of ready lines by the month's amounts.

    Only pending lines (``procesado_art8 = 'N'``) can change. The table is
    split: lines that are not pending pass through untouched (a scan feeding
    the write, with no shuffle), and the pending ones, usually a small share,
    are enriched. Every per-line fact comes from a lookup aggregated to one row
    per key and joined with a left join, so the row count never changes:

    * the ready header of the line's version (one per version), looked up only
      for versions that have pending lines;
    * how many candidates share the line's update key (duplicates are rejected);
    * the previous month's version known at filing, computed once per header
      with an as-of join on the previous month's headers;
    * the previous month's line of that version: count and cumulative values,
      aggregated only over the return versions some candidate needs.

    The pending lines with their ready header are checkpointed (in the
    session's checkpoint folder) when this function is called, since every
    lookup starts from them.
    """
    pending = lines.filter(is_pending())
    rest = lines.filter(~is_pending())

    pending_versions = pending.select(*VERSION_KEY).distinct()
    headers = ready_headers(
        cabecera.join(pending_versions, VERSION_KEY, "left_semi"), queue, ready_states
    )
    staged = with_ready_header(pending, headers)
    # The pending lines feed several lookups; materialize them once so that the
    # lookups read the (small) checkpointed rows instead of recomputing the join.
    work_dir(lines.sparkSession)
    staged = staged.checkpoint()

    dup = (
        staged.filter(F.col("__cand"))
        .groupBy(*DUPLICATE_KEY)
        .agg(F.count(F.lit(1)).alias("__dups"))
    )
    staged = staged.join(dup, DUPLICATE_KEY, "left")

    header_rows = staged.filter(F.col("__cand") & (F.col("numero_cuota") != 1)).select(
        "cuit", "anio", "numero_cuota", "__h_fecha", "__h_tx"
    ).distinct()
    month_keys = header_rows.select("cuit", "anio", (F.col("numero_cuota") - 1).alias("numero_cuota")).distinct()
    known = asof_max_version(
        header_rows,
        cabecera.join(month_keys, ["cuit", "anio", "numero_cuota"], "left_semi"),
        [(F.col("cuit"), "cuit"), (F.col("anio"), "anio"), (F.col("numero_cuota") - 1, "numero_cuota")],
        F.col("__h_fecha"),
        "numero_rectificativa",
        "fecha_presentacion",
        id_column="__h_tx",
        known_name="__prev_version",
        final_name="__prev_final",
    ).select(*FILING_KEY, (F.col("numero_cuota") - 1).alias("__prev_cuota"), "__prev_version")
    staged = with_previous_version(staged, known)

    needed = (
        known.filter(F.col("__prev_version").isNotNull())
        .select(
            "cuit",
            "anio",
            F.col("__prev_cuota").alias("numero_cuota"),
            F.col("__prev_version").alias("numero_rectificativa"),
        )
        .distinct()
    )
    previous = lines.join(needed, VERSION_KEY, "left_semi").groupBy(*VERSION_KEY, *MATCH_KEY).agg(
        F.count(F.lit(1)).alias("__prev_n"),
        *[F.max(F.coalesce(F.col(f"{m}_art8"), F.col(m))).alias(f"__prev_{m}") for m in MEASURES],
    )
    previous = previous.select(
        F.col("cuit"),
        F.col("anio"),
        (F.col("numero_cuota") + 1).alias("numero_cuota"),
        F.col("numero_rectificativa").alias("__prev_version"),
        *MATCH_KEY,
        "__prev_n",
        *[f"__prev_{m}" for m in MEASURES],
    )
    staged = staged.join(previous, ["cuit", "anio", "numero_cuota", "__prev_version", *MATCH_KEY], "left")

    january = F.col("numero_cuota") == 1
    prev_n = F.coalesce(F.col("__prev_n"), F.lit(0))
    monthly = {
        m: F.when(prev_n == 0, F.col(m)).otherwise(F.col(m) - F.col(f"__prev_{m}")) for m in MEASURES
    }
    overflow = F.lit(False)
    for m in MEASURES:
        overflow = overflow | (monthly[m].isNotNull() & monthly[m].try_cast("decimal(15,2)").isNull())
    reason = (
        F.when(~F.col("__cand") | january, F.lit(None))
        .when(F.col("__dups") > 1, F.lit("duplicate_key"))
        .when(prev_n > 1, F.lit("ambiguous_previous"))
        .when(overflow, F.lit("overflow"))
    )
    staged = staged.withColumn("__reason", reason)
    update = F.col("__cand") & F.col("__reason").isNull() & ~january
    flag_only = F.col("__cand") & january
    out = staged.withColumns(
        {
            **{f"{m}_art8": F.when(update, F.col(m)).otherwise(F.col(f"{m}_art8")) for m in MEASURES},
            **{m: F.when(update, monthly[m].try_cast("decimal(15,2)")).otherwise(F.col(m)) for m in MEASURES},
            "procesado_art8": F.when(update | flag_only, F.lit("S")).otherwise(F.col("procesado_art8")),
        }
    )
    columns = columns_of("detalle_dj")
    updated = rest.select(*columns).unionByName(out.select(*columns))
    rejects = out.filter(F.col("__reason").isNotNull()).select(
        *[c for c in REJECT_COLUMNS if c != "motivo"], F.col("__reason").alias("motivo")
    )
    return Deaccumulation(updated, rejects)


def ordered_worklist(lines: DataFrame, cabecera: DataFrame, queue: DataFrame, ready_states=("S",)) -> DataFrame:
    """Pending cumulative-regime lines in work order, with their 1-based position.

    Positions come from a distributed sort: each sorted partition numbers its
    rows locally, and a running total of the (few) partition sizes gives each
    partition's offset; no single task sees all rows.
    """
    rows = candidate_lines(lines, cabecera, queue, ready_states).select(
        "cuit", "anticipo", "numero_rectificativa", "actividad", "regimen", "tratamiento", "base_imponible", "impuesto"
    )
    order = [
        F.col("cuit").asc_nulls_last(),
        F.col("anticipo").desc_nulls_last(),
        F.col("numero_rectificativa").asc_nulls_last(),
        F.col("actividad").asc_nulls_last(),
        F.col("regimen").asc_nulls_last(),
        F.col("tratamiento").asc_nulls_last(),
    ]
    return with_position(rows, order, "posicion").select(
        "posicion", "cuit", "anticipo", "numero_rectificativa", "actividad", "regimen", "tratamiento",
        "base_imponible", "impuesto",
    )


def negative_monthly_amounts(processed: DataFrame) -> DataFrame:
    """De-accumulated lines whose monthly base came out negative (a downward restatement)."""
    return processed.filter(
        (F.col("procesado_art8") == "S") & F.col("base_imponible_art8").isNotNull() & (F.col("base_imponible") < 0)
    ).select(
        "cuit", "anticipo", "numero_rectificativa", "actividad", "regimen", "tratamiento", "base_imponible",
        "base_imponible_art8",
    )


def deaccumulation_reconciliation(processed: DataFrame) -> DataFrame:
    """Clean unamended year series whose monthly bases do not add up to the final cumulative base.

    A series is a taxpayer's activity, regime and treatment in one year; it is
    clean when every line is an original, processed, with a known base, and the
    months are exactly 1…n (n ≥ 2) with one line each.

    The lines are dealt to tasks by series before they are added up. Otherwise each task
    first sorts all lines of the files it reads, and few of them share a series and month.
    """
    keys = ["cuit", "anio", "actividad", "regimen", "tratamiento"]
    clean_line = (
        (F.col("numero_rectificativa") == 0)
        & (F.col("procesado_art8") == "S")
        & F.col("base_imponible").isNotNull()
    )
    agg = processed.repartition(*keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__lines"),
        F.sum(F.coalesce(clean_line, F.lit(False)).cast("int")).alias("__clean"),
        F.countDistinct("numero_cuota").alias("__months"),
        F.min("numero_cuota").alias("__first"),
        F.max("numero_cuota").alias("meses"),
        F.sum("base_imponible").alias("__sum"),
        F.max(F.struct("numero_cuota", "base_imponible_art8")).alias("__last"),
    )
    ok = (
        (F.col("__clean") == F.col("__lines"))
        & (F.col("__lines") == F.col("meses"))
        & (F.col("__months") == F.col("meses"))
        & (F.col("__first") == 1)
        & (F.col("meses") >= 2)
    )
    suma = F.col("__sum").cast("decimal(25,2)")
    final = F.col("__last.base_imponible_art8")
    diferencia = (final - suma).cast("decimal(26,2)")
    return (
        agg.filter(ok)
        .select(
            *keys,
            F.col("meses").cast("int"),
            suma.alias("suma_mensual"),
            final.alias("acumulado_final"),
            diferencia.alias("diferencia"),
        )
        .filter(F.col("diferencia").isNull() | (F.col("diferencia") != 0))
    )


DEACCUMULATE_RETURNS_SQL = """
WITH rh AS (
  SELECT cuit, anio, numero_cuota, numero_rectificativa, fecha_presentacion AS h_fecha FROM cabecera_dj
  WHERE cm04 = 'S' AND transaccion_afip IN (
    SELECT transaccion_afip FROM transacciones_proceso WHERE procesado = 'S' AND procesado_analitic IN ('S'))
  QUALIFY row_number() OVER (PARTITION BY cuit, anio, numero_cuota, numero_rectificativa
                             ORDER BY fecha_presentacion DESC NULLS LAST, transaccion_afip DESC) = 1
), c AS (
  SELECT d.*, rh.h_fecha, coalesce(rh.cuit IS NOT NULL AND d.procesado_art8 = 'N', false) AS cand
  FROM detalle_dj d LEFT JOIN rh ON rh.cuit = d.cuit AND rh.anio = d.anio AND rh.numero_cuota = d.numero_cuota
                                AND rh.numero_rectificativa = d.numero_rectificativa
), c2 AS (
  SELECT c.*,
    count(*) FILTER (WHERE cand) OVER (PARTITION BY cuit, anticipo, numero_rectificativa, actividad, regimen, tratamiento) AS dups,
    (SELECT max(p.numero_rectificativa) FROM cabecera_dj p
      WHERE p.cuit = c.cuit AND p.anio = c.anio AND p.numero_cuota = c.numero_cuota - 1
        AND p.fecha_presentacion <= c.h_fecha) AS pv
  FROM c
), c3 AS (
  SELECT c2.*, coalesce(q.pn, 0) AS pn, q.pb, q.pi
  FROM c2 LEFT JOIN (
    SELECT cuit, anio, numero_cuota, numero_rectificativa, actividad, regimen, tratamiento, count(*) AS pn,
      max(coalesce(base_imponible_art8, base_imponible)) AS pb, max(coalesce(impuesto_art8, impuesto)) AS pi
    FROM detalle_dj GROUP BY ALL
  ) q ON q.cuit = c2.cuit AND q.anio = c2.anio AND q.numero_cuota = c2.numero_cuota - 1
     AND q.numero_rectificativa = c2.pv AND q.actividad = c2.actividad AND q.regimen = c2.regimen
     AND q.tratamiento = c2.tratamiento
), c4 AS (
  SELECT *,
    CASE WHEN pn = 0 THEN base_imponible ELSE base_imponible - pb END AS mb,
    CASE WHEN pn = 0 THEN impuesto ELSE impuesto - pi END AS mi
  FROM c3
), c5 AS (
  SELECT *, cand AND numero_cuota <> 1 AND dups <= 1 AND pn <= 1
            AND coalesce(abs(mb) < 10000000000000, true) AND coalesce(abs(mi) < 10000000000000, true) AS upd
  FROM c4
)
SELECT cuit, anticipo, anio, numero_cuota, numero_rectificativa, actividad, tipo_contrib, tratamiento, regimen,
  cod_grupo, desc_grupo, cod_subgrupo, desc_subgrupo,
  CAST(CASE WHEN upd THEN mb ELSE base_imponible END AS DECIMAL(15,2)) AS base_imponible,
  alicuota_declarada,
  CAST(CASE WHEN upd THEN mi ELSE impuesto END AS DECIMAL(15,2)) AS impuesto,
  CASE WHEN upd THEN base_imponible ELSE base_imponible_art8 END AS base_imponible_art8,
  CASE WHEN upd THEN impuesto ELSE impuesto_art8 END AS impuesto_art8,
  CASE WHEN upd OR (cand AND numero_cuota = 1) THEN 'S' ELSE procesado_art8 END AS procesado_art8,
  anticipo_fecha, fecha_presentacion
FROM c5
"""

NEGATIVE_MONTHLY_AMOUNTS_SQL = f"""
SELECT cuit, anticipo, numero_rectificativa, actividad, regimen, tratamiento, base_imponible, base_imponible_art8
FROM ({DEACCUMULATE_RETURNS_SQL}) p
WHERE procesado_art8 = 'S' AND base_imponible_art8 IS NOT NULL AND base_imponible < 0
"""

DEACCUMULATION_RECONCILIATION_SQL = f"""
WITH p AS ({DEACCUMULATE_RETURNS_SQL}),
w AS (
  SELECT *, first_value(base_imponible_art8) OVER (
      PARTITION BY cuit, anio, actividad, regimen, tratamiento ORDER BY numero_cuota DESC) AS fin
  FROM p
), g AS (
  SELECT cuit, anio, actividad, regimen, tratamiento, CAST(max(numero_cuota) AS INTEGER) AS meses,
    CAST(sum(base_imponible) AS DECIMAL(25,2)) AS suma_mensual, max(fin) AS acumulado_final
  FROM w GROUP BY cuit, anio, actividad, regimen, tratamiento
  HAVING bool_and(coalesce(numero_rectificativa = 0 AND procesado_art8 = 'S' AND base_imponible IS NOT NULL, false))
     AND count(*) = max(numero_cuota) AND count(DISTINCT numero_cuota) = count(*)
     AND min(numero_cuota) = 1 AND max(numero_cuota) >= 2
)
SELECT *, CAST(acumulado_final - suma_mensual AS DECIMAL(26,2)) AS diferencia FROM g
WHERE acumulado_final IS NULL OR acumulado_final <> suma_mensual
"""
