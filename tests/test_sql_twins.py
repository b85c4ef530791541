"""Every report with a SQL twin gives the same rows as its twin in DuckDB.

Run over sf0.01 and over the small tables with nulls, repeated rows and
repeated keys. The twins are written in a different form from the Spark plans
(correlated subqueries and windows where the jobs use joins and aggregations).
"""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duck_for, sf_dir
from tributa import jobs
from tributa.plans import deaccumulation, filings, freight, header_load, headers, ledger, payment_plans, reconciliation, restatement, returns, revenue, withholdings

TWINS = [
    ("withholding_ids", jobs.withholding_ids, withholdings.WITHHOLDING_IDS_SQL),
    ("return_variation", jobs.return_variation, returns.RETURN_VARIATION_SQL),
    ("return_variation_deltas", jobs.return_variation_deltas, returns.RETURN_VARIATION_DELTAS_SQL),
    ("rate_changes", jobs.rate_changes, returns.RATE_CHANGES_SQL),
    ("rate_mismatch_lines", jobs.rate_mismatch_lines, returns.RATE_MISMATCH_LINES_SQL),
    ("amended_activity_omissions", jobs.amended_activity_omissions, returns.AMENDED_ACTIVITY_OMISSIONS_SQL),
    ("instalment_audit", jobs.instalment_audit, ledger.INSTALMENT_AUDIT_SQL),
    ("due_date_extremes", jobs.due_date_extremes, ledger.DUE_DATE_EXTREMES_SQL),
    ("account_year_classification", jobs.account_year_classification, ledger.ACCOUNT_YEAR_CLASSIFICATION_SQL),
    ("unpaid_obligations", jobs.unpaid_obligations, ledger.UNPAID_OBLIGATIONS_SQL),
    ("debt_aging", jobs.debt_aging, ledger.DEBT_AGING_SQL),
    ("payment_delay", jobs.payment_delay, ledger.PAYMENT_DELAY_SQL),
    ("payment_plan_credits", jobs.payment_plan_credits, payment_plans.PAYMENT_PLAN_CREDITS_SQL),
    ("plan_coverage", jobs.plan_coverage, payment_plans.PLAN_COVERAGE_SQL),
    ("ledger_with_plan_credits_audit", jobs.ledger_with_plan_credits_audit, payment_plans.LEDGER_WITH_PLAN_CREDITS_AUDIT_SQL),
    ("plan_holder_gaps", jobs.plan_holder_gaps, payment_plans.PLAN_HOLDER_GAPS_SQL),
    ("plan_amount_changes", jobs.plan_amount_changes, payment_plans.PLAN_AMOUNT_CHANGES_SQL),
    ("economic_groups", jobs.economic_groups, payment_plans.ECONOMIC_GROUPS_SQL),
    ("freight_kpis", jobs.freight_kpis, freight.FREIGHT_KPIS_SQL),
    ("freight_party_kpis", jobs.freight_party_kpis, freight.FREIGHT_PARTY_KPIS_SQL),
    ("resolve_party", jobs.resolve_party, freight.RESOLVE_PARTY_SQL),
    ("top_carriers_per_checkpoint", jobs.top_carriers_per_checkpoint, freight.TOP_CARRIERS_PER_CHECKPOINT_SQL),
    ("checkpoint_daily_volume", jobs.checkpoint_daily_volume, freight.CHECKPOINT_DAILY_VOLUME_SQL),
    ("freight_monthly_trend", jobs.freight_monthly_trend, freight.FREIGHT_MONTHLY_TREND_SQL),
    ("inspection_duplicates", jobs.inspection_duplicates, freight.INSPECTION_DUPLICATES_SQL),
    ("unknown_products", jobs.unknown_products, freight.UNKNOWN_PRODUCTS_SQL),
    ("unregistered_carriers", jobs.unregistered_carriers, freight.UNREGISTERED_CARRIERS_SQL),
    ("latest_header_per_period", jobs.latest_header_per_period, headers.LATEST_HEADER_PER_PERIOD_SQL),
    ("annual_determined_tax", jobs.annual_determined_tax, headers.ANNUAL_DETERMINED_TAX_SQL),
    ("top_taxpayers_by_tax", jobs.top_taxpayers_by_tax, headers.TOP_TAXPAYERS_BY_TAX_SQL),
    ("amendment_summary", jobs.amendment_summary, headers.AMENDMENT_SUMMARY_SQL),
    ("missing_periods", jobs.missing_periods, headers.MISSING_PERIODS_SQL),
    ("last_filing_flag_audit", jobs.last_filing_flag_audit, headers.LAST_FILING_FLAG_AUDIT_SQL),
    ("asof_amendment_conflicts", jobs.asof_amendment_conflicts, headers.ASOF_AMENDMENT_CONFLICTS_SQL),
    ("late_filings", jobs.late_filings, headers.LATE_FILINGS_SQL),
    ("header_line_orphans", jobs.header_line_orphans, headers.HEADER_LINE_ORPHANS_SQL),
    ("queue_status_report", jobs.queue_status_report, headers.QUEUE_STATUS_REPORT_SQL),
    ("ambiguous_persons", jobs.ambiguous_persons, headers.AMBIGUOUS_PERSONS_SQL),
    ("due_date_conflicts", jobs.due_date_conflicts, headers.DUE_DATE_CONFLICTS_SQL),
    ("filing_records_validation", jobs.filing_records_validation, filings.FILING_RECORDS_VALIDATION_SQL),
    ("duplicate_filing_records", jobs.duplicate_filing_records, filings.DUPLICATE_FILING_RECORDS_SQL),
    ("country_totals_per_filing", jobs.country_totals_per_filing, filings.COUNTRY_TOTALS_PER_FILING_SQL),
    ("filing_counts_by_form_period", jobs.filing_counts_by_form_period, filings.FILING_COUNTS_BY_FORM_PERIOD_SQL),
    ("load_return_headers", jobs.load_return_headers, header_load.LOAD_RETURN_HEADERS_SQL),
    ("refresh_header_due_dates", jobs.refresh_header_due_dates, header_load.REFRESH_HEADER_DUE_DATES_SQL),
    ("refresh_cumulative_flags", jobs.refresh_cumulative_flags, header_load.REFRESH_CUMULATIVE_FLAGS_SQL),
    ("deaccumulate_returns", jobs.deaccumulate_returns, deaccumulation.DEACCUMULATE_RETURNS_SQL),
    ("negative_monthly_amounts", jobs.negative_monthly_amounts, deaccumulation.NEGATIVE_MONTHLY_AMOUNTS_SQL),
    ("deaccumulation_reconciliation", jobs.deaccumulation_reconciliation, deaccumulation.DEACCUMULATION_RECONCILIATION_SQL),
    ("ledger_stream_balance", jobs.ledger_stream_balance, ledger.LEDGER_BALANCE_SQL),
    ("freight_stream_kpis", jobs.freight_stream_kpis, freight.FREIGHT_KPIS_SQL),
    ("filing_stream_load", jobs.filing_stream_load, header_load.LOAD_RETURN_HEADERS_SQL),
    ("return_lines_stream_deaccumulate", jobs.return_lines_stream_deaccumulate, deaccumulation.DEACCUMULATE_RETURNS_SQL),
    ("valid_account_balance", jobs.valid_account_balance, ledger.VALID_ACCOUNT_BALANCE_SQL),
    ("credit_offset", jobs.credit_offset, ledger.CREDIT_OFFSET_SQL),
    ("audit_case_file", jobs.audit_case_file, reconciliation.AUDIT_CASE_FILE_SQL),
    ("accrued_interest", jobs.accrued_interest, ledger.ACCRUED_INTEREST_SQL),
    ("revenue_development", jobs.revenue_development, revenue.REVENUE_DEVELOPMENT_SQL),
    ("ledger_plan_reconciliation", jobs.ledger_plan_reconciliation, payment_plans.LEDGER_PLAN_RECONCILIATION_SQL),
    ("taxpayer_period_status", jobs.taxpayer_period_status, reconciliation.TAXPAYER_PERIOD_STATUS_SQL),
    ("withholding_claims", jobs.withholding_claims, reconciliation.WITHHOLDING_CLAIMS_SQL),
    ("declared_vs_posted_tax", jobs.declared_vs_posted_tax, reconciliation.DECLARED_VS_POSTED_TAX_SQL),
    ("inspected_without_return", jobs.inspected_without_return, reconciliation.INSPECTED_WITHOUT_RETURN_SQL),
    ("cumulative_base_variation", jobs.cumulative_base_variation, returns.CUMULATIVE_BASE_VARIATION_SQL),
    ("monthly_amount_restatement", jobs.monthly_amount_restatement, restatement.MONTHLY_AMOUNT_RESTATEMENT_SQL),
    ("header_rebuild_audit", jobs.header_rebuild_audit, header_load.HEADER_REBUILD_AUDIT_SQL),
    ("expected_final_revenue", jobs.expected_final_revenue, revenue.EXPECTED_FINAL_REVENUE_SQL),
]

DATASETS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    folder = sf_dir(request.param)
    return folder, duck_for(folder)


@pytest.mark.parametrize("name,job,sql", TWINS, ids=[t[0] for t in TWINS])
def test_matches_sql_twin(spark, dataset, name, job, sql):
    folder, con = dataset
    assert_same_rows(job(spark, folder), con, sql)
