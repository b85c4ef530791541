"""Streaming aggregations: ledger balances and freight KPIs kept up to date as rows arrive.

Both are stateful ``groupBy`` aggregations in update mode. Each micro-batch
emits the groups it changed with their full current totals; the sink appends
them per epoch, and the final table is the latest emitted row of every group. Each
run keeps that table, so the next one reads only the updates written since.
Late rows, however late, update their group: no watermark drops them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.plans import freight, ledger
from tributa.streaming.common import current_totals, run_available, stream_table, write_epoch

BALANCE_KEYS = ["cuit", "clave_imponible", "anio"]


def ledger_stream_balance(
    spark: SparkSession,
    ledger_path: str,
    root: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running debit, credit and balance totals per taxpayer account and year.

    ``root`` holds the checkpoint and the emitted updates; rerunning with the
    same root resumes and only reads files not seen before.
    """
    movements = stream_table(spark, ledger_path, "cuentas_corrientes_detalle", max_files_per_trigger=max_files_per_trigger)
    totals = movements.groupBy(*BALANCE_KEYS).agg(
        F.sum(F.coalesce(F.col("debitos"), F.lit(0))).alias("total_debitos"),
        F.sum(F.coalesce(F.col("creditos"), F.lit(0))).alias("total_creditos"),
        F.count(F.lit(1)).alias("movimientos"),
    )
    updates = f"{root}/updates"
    run_available(
        totals, f"{root}/checkpoint", lambda df, epoch: write_epoch(df, updates, epoch), output_mode="update"
    )
    return ledger.finish_ledger_balance(current_totals(spark, root, BALANCE_KEYS, totals.schema))


def freight_stream_kpis(
    spark: SparkSession,
    inspections_path: str,
    codes: DataFrame,
    root: str,
    *,
    cutoff: dt.datetime = freight.DEFAULT_CUTOFF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Freight KPIs over inspections read as a stream; the product dictionary is static.

    Sums and the latest inspection time per group are kept in state; the
    recency rank per checkpoint needs every group, so it is computed over the
    final totals.
    """
    inspections = stream_table(
        spark, inspections_path, "tbl_relevamiento_pesado", max_files_per_trigger=max_files_per_trigger
    )
    totals = freight.kpi_totals(inspections, codes, cutoff)
    updates = f"{root}/updates"
    run_available(
        totals, f"{root}/checkpoint", lambda df, epoch: write_epoch(df, updates, epoch), output_mode="update"
    )
    return freight.finish_kpis(current_totals(spark, root, freight.KPI_KEYS, totals.schema))
