"""Entry points: one function per report or job, taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one ``<table>.parquet`` dataset per input
table. Reports return a lazy DataFrame. Jobs that change state (loading
headers, de-accumulating lines) write new snapshots under a fresh run folder in
the session's shared work folder (``spark.checkpoint.dir``) and return their
outcome read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributa.plans import (
    deaccumulation,
    filings,
    freight,
    header_load,
    headers,
    ledger,
    models,
    payment_plans,
    reconciliation,
    returns,
    revenue,
    runs,
    withholdings,
)
from tributa.session import new_run_dir
from tributa.sources.snapshots import write_result, write_snapshot
from tributa.sources.tables import Tables, table_path
from tributa.streaming import aggregates, incremental


def return_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest amendment of every return line with the previous period's values, written as a table."""
    report = returns.return_variation(Tables(spark, tables_dir)["detalle_dj"])
    return write_result(report, f"{new_run_dir(spark, 'return_variation')}/return_variation")


def return_variation_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period-over-period change in base, rate and tax of every return line."""
    return returns.return_variation_deltas(returns.return_variation(Tables(spark, tables_dir)["detalle_dj"]))


def rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lines whose declared rate changed from the previous period."""
    return returns.rate_changes(returns.return_variation(Tables(spark, tables_dir)["detalle_dj"]))


def rate_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lines whose tax is not base times rate."""
    return returns.rate_mismatch_lines(Tables(spark, tables_dir)["detalle_dj"])


def amended_activity_omissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lines left out by a later amendment of their period."""
    return returns.amended_activity_omissions(Tables(spark, tables_dir)["detalle_dj"])


def approx_distinct_filers_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct filers per period."""
    return returns.approx_distinct_filers_per_period(Tables(spark, tables_dir)["detalle_dj"])


def instalment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Due-date order and instalment-zero validity of every audited ledger row."""
    return ledger.instalment_audit(Tables(spark, tables_dir)["cuentas_corrientes_detalle"])


def due_date_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest due dates per account-year and per concept on each audited ledger row."""
    return ledger.due_date_extremes(Tables(spark, tables_dir)["cuentas_corrientes_detalle"])


def account_year_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instalment mix of every audited account-year."""
    return ledger.account_year_classification(Tables(spark, tables_dir)["cuentas_corrientes_detalle"])


def unpaid_obligations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Obligations with an outstanding balance."""
    return ledger.unpaid_obligations(Tables(spark, tables_dir)["cuentas_corrientes_detalle"])


def debt_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outstanding debt per taxpayer by overdue-age band."""
    return ledger.debt_aging(Tables(spark, tables_dir)["cuentas_corrientes_detalle"])


def payment_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from due date to first payment of every paid obligation."""
    return ledger.payment_delay(Tables(spark, tables_dir)["cuentas_corrientes_detalle"])


def _plan_credits(t: Tables) -> DataFrame:
    return payment_plans.payment_plan_credits(
        t["detalle_planes_vencimientos"], t["detalle_planes_facilidades"], t["cabecera_planes_facilidades"],
        t["tbl_codigos"],
    )


def payment_plan_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest payment-plan snapshots as ledger credit movements."""
    return _plan_credits(Tables(spark, tables_dir))


def plan_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger balance beside payment-plan credits per account key and year."""
    t = Tables(spark, tables_dir)
    return payment_plans.plan_coverage(t["cuentas_corrientes_detalle"], _plan_credits(t))


def ledger_with_plan_credits_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instalment audit over the ledger with plan credits added as movements."""
    t = Tables(spark, tables_dir)
    return payment_plans.ledger_with_plan_credits_audit(t["cuentas_corrientes_detalle"], _plan_credits(t))


def plan_holder_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans with missing or conflicting holders and headers."""
    t = Tables(spark, tables_dir)
    return payment_plans.plan_holder_gaps(
        t["detalle_planes_vencimientos"], t["detalle_planes_facilidades"], t["cabecera_planes_facilidades"]
    )


def plan_amount_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest amount of every plan obligation."""
    return payment_plans.plan_amount_changes(Tables(spark, tables_dir)["detalle_planes_vencimientos"])


def economic_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxpayers connected through shared payment plans."""
    return payment_plans.economic_groups(Tables(spark, tables_dir)["detalle_planes_facilidades"])


def freight_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight KPIs per carrier, checkpoint, activity and product description."""
    t = Tables(spark, tables_dir)
    return freight.freight_kpis(t["tbl_relevamiento_pesado"], t["tbl_codigos"])


def freight_party_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight KPIs with the carrier's registered name."""
    t = Tables(spark, tables_dir)
    return freight.freight_party_kpis(t["tbl_relevamiento_pesado"], t["tbl_codigos"], t["personas"])


def resolve_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person id and display name of every inspected carrier."""
    t = Tables(spark, tables_dir)
    return freight.resolve_carriers(t["tbl_relevamiento_pesado"], t["personas"])


def top_carriers_per_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top carriers by kg·km per checkpoint."""
    return freight.top_carriers_per_checkpoint(Tables(spark, tables_dir)["tbl_relevamiento_pesado"])


def checkpoint_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspections, weight and carriers per checkpoint and day."""
    return freight.checkpoint_daily_volume(Tables(spark, tables_dir)["tbl_relevamiento_pesado"])


def freight_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly kg·km per checkpoint with the change from the previous month."""
    return freight.freight_monthly_trend(Tables(spark, tables_dir)["tbl_relevamiento_pesado"])


def inspection_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspection records entered more than once."""
    return freight.inspection_duplicates(Tables(spark, tables_dir)["tbl_relevamiento_pesado"])


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspected product codes missing from the product dictionary."""
    t = Tables(spark, tables_dir)
    return freight.unknown_products(t["tbl_relevamiento_pesado"], t["tbl_codigos"])


def unregistered_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspected carriers missing from the person registry."""
    t = Tables(spark, tables_dir)
    return freight.unregistered_carriers(t["tbl_relevamiento_pesado"], t["personas"])


def approx_top_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers with at least one percent of all inspections."""
    return freight.approx_top_carriers(Tables(spark, tables_dir)["tbl_relevamiento_pesado"])


def latest_header_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest amendment among the headers of each taxpayer, period and taxpayer type."""
    return headers.latest_header_per_period(Tables(spark, tables_dir)["cabecera_dj"])


def annual_determined_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly determined tax and deposits per taxpayer."""
    return headers.annual_determined_tax(Tables(spark, tables_dir)["cabecera_dj"])


def top_taxpayers_by_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten taxpayers with the highest yearly determined tax per year."""
    return headers.top_taxpayers_by_tax(Tables(spark, tables_dir)["cabecera_dj"])


def amendment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amendments and filing span per taxpayer period."""
    return headers.amendment_summary(Tables(spark, tables_dir)["cabecera_dj"])


def missing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months without a return between a taxpayer's first and last period."""
    return headers.missing_periods(Tables(spark, tables_dir)["cabecera_dj"])


def last_filing_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxpayer periods with inconsistent last-filing flags."""
    return headers.last_filing_flag_audit(Tables(spark, tables_dir)["cabecera_dj"])


def asof_amendment_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns whose previous month was amended after they were filed."""
    return headers.asof_amendment_conflicts(Tables(spark, tables_dir)["cabecera_dj"])


def approx_tax_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of determined tax per year."""
    return headers.approx_tax_quantiles(Tables(spark, tables_dir)["cabecera_dj"])


def sampled_tax_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly determined tax estimated from a random sample of headers."""
    return headers.sampled_tax_estimate(Tables(spark, tables_dir)["cabecera_dj"])


def late_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original returns filed after their due date."""
    t = Tables(spark, tables_dir)
    return headers.late_filings(t["cabecera_dj"], t["personas"], t["tbl_vencimientos"])


def header_line_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return versions with a header but no lines, or lines but no header."""
    t = Tables(spark, tables_dir)
    return headers.header_line_orphans(t["detalle_dj"], t["cabecera_dj"])


def queue_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and age of each load-queue state."""
    t = Tables(spark, tables_dir)
    return headers.queue_status_report(t["transacciones_proceso"], t["cabecera_dj"])


def ambiguous_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax ids with more than one person row."""
    return headers.ambiguous_persons(Tables(spark, tables_dir)["personas"])


def due_date_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar keys with conflicting due dates."""
    return headers.due_date_conflicts(Tables(spark, tables_dir)["tbl_vencimientos"])


def _state_root(spark: SparkSession, job: str) -> str:
    return f"{new_run_dir(spark, job)}/state"


def load_return_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load pending filings into headers; write headers, queue, rejects; return outcomes."""
    t = Tables(spark, tables_dir)
    return runs.run_header_load(
        spark,
        _state_root(spark, "load_return_headers"),
        records=t["disquete_registros"],
        personas=t["personas"],
        calendar=t["tbl_vencimientos"],
        initial_cabecera=t["cabecera_dj"],
        initial_queue=t["transacciones_proceso"],
        run_ts=runs.run_timestamp(),
    )


def deaccumulate_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-accumulate ready lines; write the line snapshot and rejects; return every line."""
    t = Tables(spark, tables_dir)
    return runs.run_deaccumulation(
        spark,
        _state_root(spark, "deaccumulate_returns"),
        initial_lines=t["detalle_dj"],
        initial_cabecera=t["cabecera_dj"],
        initial_queue=t["transacciones_proceso"],
    )


def load_then_deaccumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load pending filings, then de-accumulate every ready line including those loaded now."""
    t = Tables(spark, tables_dir)
    return runs.run_load_then_deaccumulate(
        spark,
        _state_root(spark, "load_then_deaccumulate"),
        records=t["disquete_registros"],
        personas=t["personas"],
        calendar=t["tbl_vencimientos"],
        initial_cabecera=t["cabecera_dj"],
        initial_queue=t["transacciones_proceso"],
        initial_lines=t["detalle_dj"],
        run_ts=runs.run_timestamp(),
    )


def monthly_revenue_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly close: load filings, de-accumulate lines, then total base and tax per month and activity group."""
    t = Tables(spark, tables_dir)
    return runs.run_monthly_close(
        spark,
        _state_root(spark, "monthly_revenue_close"),
        records=t["disquete_registros"],
        personas=t["personas"],
        calendar=t["tbl_vencimientos"],
        initial_cabecera=t["cabecera_dj"],
        initial_queue=t["transacciones_proceso"],
        initial_lines=t["detalle_dj"],
        run_ts=runs.run_timestamp(),
    )


def ordered_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending cumulative-regime lines in de-accumulation work order."""
    t = Tables(spark, tables_dir)
    return deaccumulation.ordered_worklist(t["detalle_dj"], t["cabecera_dj"], t["transacciones_proceso"])


def _deaccumulated(t: Tables) -> DataFrame:
    return deaccumulation.deaccumulate_returns(t["detalle_dj"], t["cabecera_dj"], t["transacciones_proceso"]).lines


def negative_monthly_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-accumulated lines with a negative monthly base."""
    return deaccumulation.negative_monthly_amounts(_deaccumulated(Tables(spark, tables_dir)))


def deaccumulation_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean year series whose monthly bases do not add up to the final cumulative base."""
    return deaccumulation.deaccumulation_reconciliation(_deaccumulated(Tables(spark, tables_dir)))


def filing_records_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the record file; write valid records and the quarantine; return the quarantine."""
    records = Tables(spark, tables_dir)["disquete_registros"]
    root = new_run_dir(spark, "filing_records_validation")
    filings.valid_records(records).write.parquet(f"{root}/disquete_registros_validos")
    return write_result(filings.filing_records_validation(records), f"{root}/registros_cuarentena")


def duplicate_filing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings with repeated or conflicting records."""
    return filings.duplicate_filing_records(Tables(spark, tables_dir)["disquete_registros"])


def country_totals_per_filing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-wide signed base and tax of every filing."""
    return filings.country_totals_per_filing(Tables(spark, tables_dir)["disquete_registros"])


def filing_counts_by_form_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings, filers and amendments per period and form."""
    return filings.filing_counts_by_form_period(Tables(spark, tables_dir)["disquete_registros"])


def refresh_header_due_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute header due dates; write the headers snapshot; return the per-header report."""
    t = Tables(spark, tables_dir)
    report, updated = header_load.refresh_header_due_dates(t["cabecera_dj"], t["personas"], t["tbl_vencimientos"])
    root = _state_root(spark, "refresh_header_due_dates")
    write_snapshot(updated, root, "cabecera_dj")
    return report


def refresh_cumulative_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-derive header cumulative flags; write the headers snapshot and ambiguous filings; return the report."""
    t = Tables(spark, tables_dir)
    report, updated = header_load.refresh_cumulative_flags(t["cabecera_dj"], t["disquete_registros"])
    root = _state_root(spark, "refresh_cumulative_flags")
    write_snapshot(updated, root, "cabecera_dj")
    write_snapshot(report.filter(report["motivo"].isNotNull()).select("transaccion_afip", "motivo"), root, "rechazos_cm04")
    return report


def ledger_stream_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running ledger totals per account and year, with the ledger read as a stream."""
    root = new_run_dir(spark, "ledger_stream_balance")
    return aggregates.ledger_stream_balance(spark, table_path(tables_dir, "cuentas_corrientes_detalle"), root)


def freight_stream_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight KPIs with inspections read as a stream."""
    root = new_run_dir(spark, "freight_stream_kpis")
    codes = Tables(spark, tables_dir)["tbl_codigos"]
    return aggregates.freight_stream_kpis(spark, table_path(tables_dir, "tbl_relevamiento_pesado"), codes, root)


def filing_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header load run as filing records arrive; the last outcome of every filing."""
    return incremental.filing_stream_load(
        spark,
        table_path(tables_dir, "disquete_registros"),
        new_run_dir(spark, "filing_stream_load"),
        read=lambda name: Tables(spark, tables_dir)[name],
    )


def return_lines_stream_deaccumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-accumulation run as return lines arrive; every line after the closing pass."""
    return incremental.return_lines_stream_deaccumulate(
        spark,
        table_path(tables_dir, "detalle_dj"),
        new_run_dir(spark, "return_lines_stream_deaccumulate"),
        read=lambda name: Tables(spark, tables_dir)[name],
    )


def amendment_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each original return gets amended."""
    t = Tables(spark, tables_dir)
    return models.amendment_risk_model(t["cabecera_dj"], t["detalle_dj"]).scores


def late_payment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each obligation is paid after its due date."""
    return models.late_payment_model(Tables(spark, tables_dir)["cuentas_corrientes_detalle"]).scores


def taxpayer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour segments of taxpayers for audit selection."""
    t = Tables(spark, tables_dir)
    return models.taxpayer_segments(t["cabecera_dj"], t["cuentas_corrientes_detalle"]).scores


def return_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lines scored against their own series' history."""
    return models.return_anomaly_scores(Tables(spark, tables_dir)["detalle_dj"])


def deaccumulation_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ready lines that de-accumulation leaves pending, with the reason, for follow-up."""
    t = Tables(spark, tables_dir)
    return deaccumulation.deaccumulate_returns(t["detalle_dj"], t["cabecera_dj"], t["transacciones_proceso"]).rejects


def withholding_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxpayer ids of the withholdings snapshot, repeats kept."""
    return withholdings.withholding_ids(Tables(spark, tables_dir)["snap_detalle_retenciones"])


def accrued_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest on overdue obligations, with payments lowering the balance from their own day."""
    return ledger.accrued_interest(Tables(spark, tables_dir)["cuentas_corrientes_detalle"])


def revenue_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each period's determined tax builds up, month by month."""
    return revenue.revenue_development(Tables(spark, tables_dir)["cabecera_dj"])


def ledger_plan_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger debt that each plan obligation refinances, beside the plans' amounts."""
    t = Tables(spark, tables_dir)
    return payment_plans.ledger_plan_reconciliation(
        t["detalle_planes_vencimientos"], t["detalle_planes_origen"], t["cuentas_corrientes_detalle"]
    )


def taxpayer_period_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of the latest amendment of every taxpayer period."""
    t = Tables(spark, tables_dir)
    return reconciliation.taxpayer_period_status(t["cabecera_dj"], t["transacciones_proceso"], t["detalle_dj"])


def withholding_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withholdings deducted in returns beside the withholdings snapshot."""
    t = Tables(spark, tables_dir)
    return reconciliation.withholding_claims(t["cabecera_dj"], t["snap_detalle_retenciones"])


def declared_vs_posted_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxpayer periods whose declared tax is not the debt posted in the ledger."""
    t = Tables(spark, tables_dir)
    return reconciliation.declared_vs_posted_tax(t["cabecera_dj"], t["cuentas_corrientes_detalle"])


def inspected_without_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers inspected in months for which they filed no return."""
    t = Tables(spark, tables_dir)
    return reconciliation.inspected_without_return(t["tbl_relevamiento_pesado"], t["cabecera_dj"])


def cumulative_base_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date base of every line beside the previous period's."""
    return returns.cumulative_base_variation(Tables(spark, tables_dir)["detalle_dj"])


def expected_final_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax to expect of every period once late returns and amendments are in."""
    return revenue.expected_final_revenue(Tables(spark, tables_dir)["cabecera_dj"])


def header_rebuild_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts of loaded headers that differ from their raw filing records."""
    t = Tables(spark, tables_dir)
    return header_load.header_rebuild_audit(t["cabecera_dj"], t["disquete_registros"])


def monthly_amount_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct monthly amounts that later amendments left out of date; write lines and rejects; return the corrections."""
    t = Tables(spark, tables_dir)
    root = _state_root(spark, "monthly_amount_restatement")
    return runs.run_restatement(spark, root, initial_lines=t["detalle_dj"], initial_cabecera=t["cabecera_dj"])


def valid_account_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account balances without the instalment-zero rows that should not count.

    The audited rows are written first, those that count and those discarded in folders of their own.
    """
    audited = ledger.instalment_audit(Tables(spark, tables_dir)["cuentas_corrientes_detalle"])
    path = f"{new_run_dir(spark, 'valid_account_balance')}/movimientos_auditados"
    audited.write.partitionBy("corresponde").parquet(path)
    return ledger.valid_account_balance(spark.read.schema(audited.schema).parquet(path))


def credit_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overpaid obligations set against the taxpayer's oldest unpaid ones."""
    return ledger.credit_offset(Tables(spark, tables_dir)["cuentas_corrientes_detalle"])


def audit_case_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debt, late and missing returns, excess withholdings and undeclared freight months per taxpayer."""
    reports = (unpaid_obligations, late_filings, missing_periods, withholding_claims, inspected_without_return)
    return reconciliation.audit_case_file(*(report(spark, tables_dir) for report in reports))
