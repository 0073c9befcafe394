"""Every exact job equals its plain SQL statement, on regular and odd tables."""

from __future__ import annotations

import os

import pytest

from pursefit.plans import (
    corrections, corrections_sql, daily_life, daily_life_sql, finance, finance_sql, fitness,
    fitness_sql, ingest, ingest_sql, ledger, ledger_sql, review, review_sql, rules,
)
from pursefit.sources import activities, bank, payloads_sql, shared, wearables
from tests.conftest import data_root
from tests.helpers import assert_same, duck

CASES = {
    "category_rule_coverage": (rules.category_rule_coverage,
                               payloads_sql.CATEGORY_RULE_COVERAGE_SQL),
    "ledger_drift": (ledger.ledger_drift, ledger_sql.LEDGER_DRIFT_SQL),
    "daily_life_log": (daily_life.daily_life_log, daily_life_sql.DAILY_LIFE_LOG_SQL),
    "habit_correlations": (daily_life.habit_correlations, daily_life_sql.HABIT_CORRELATIONS_SQL),
    "load_bank_backfill": (corrections.load_bank_backfill, corrections_sql.LOAD_BANK_BACKFILL_SQL),
    "sync_shared_expenses": (corrections.sync_shared_expenses,
                             corrections_sql.SYNC_SHARED_EXPENSES_SQL),
    "restated_spend": (corrections.restated_spend, corrections_sql.RESTATED_SPEND_SQL),
    "bank_page_coverage": (bank.bank_page_coverage, payloads_sql.BANK_PAGE_COVERAGE_SQL),
    "bank_resume_dates": (ingest.bank_resume_dates, ingest_sql.BANK_RESUME_DATES_SQL),
    "group_settle_up": (finance.group_settle_up, finance_sql.GROUP_SETTLE_UP_SQL),
    "ski_trip_costs": (daily_life.ski_trip_costs, daily_life_sql.SKI_TRIP_COSTS_SQL),
    "match_settlements": (ledger.match_settlements, ledger_sql.MATCH_SETTLEMENTS_SQL),
    "net_wallet_inflows": (ledger.net_wallet_inflows, ledger_sql.NET_WALLET_INFLOWS_SQL),
    "apply_group_shares": (ledger.apply_group_shares, ledger_sql.APPLY_GROUP_SHARES_SQL),
    "ledger": (ledger.ledger, ledger_sql.LEDGER_SQL),
    "ledger_best_match": (ledger.ledger_best_match, ledger_sql.LEDGER_BEST_MATCH_SQL),
    "reconciliation_audit": (ledger.reconciliation_audit, ledger_sql.RECONCILIATION_AUDIT_SQL),
    "unmatched_repayments": (ledger.unmatched_repayments, ledger_sql.UNMATCHED_REPAYMENTS_SQL),
    "weekly_variable_spend": (ledger.weekly_variable_spend, ledger_sql.WEEKLY_VARIABLE_SPEND_SQL),
    "trailing_spend_by_category": (ledger.trailing_spend_by_category,
                                   ledger_sql.TRAILING_SPEND_BY_CATEGORY_SQL),
    "recent_transactions": (ledger.recent_transactions, ledger_sql.RECENT_TRANSACTIONS_SQL),
    "monthly_category_spend": (ledger.monthly_category_spend,
                               ledger_sql.MONTHLY_CATEGORY_SPEND_SQL),
    "daily_spend_calendar": (ledger.daily_spend_calendar, ledger_sql.DAILY_SPEND_CALENDAR_SQL),
    "category_rule_table": (rules.category_rule_table_job, payloads_sql.CATEGORY_RULE_TABLE_SQL),
    "categorize_transactions": (bank.categorize_transactions_job,
                                payloads_sql.CATEGORIZE_TRANSACTIONS_SQL),
    "categorize_shared_labels": (shared.categorize_shared_labels_job,
                                 payloads_sql.CATEGORIZE_SHARED_LABELS_SQL),
    "rule_hit_report": (bank.rule_hit_report, payloads_sql.RULE_HIT_REPORT_SQL),
    "recategorized_transactions": (bank.recategorized_transactions,
                                   payloads_sql.RECATEGORIZED_TRANSACTIONS_SQL),
    "normalize_bank_transactions": (bank.normalize_bank_transactions_job,
                                    payloads_sql.NORMALIZE_BANK_TRANSACTIONS_SQL),
    "bank_page_violations": (bank.bank_page_violations_job, payloads_sql.BANK_PAGE_VIOLATIONS_SQL),
    "page_completeness": (bank.page_completeness_job, payloads_sql.PAGE_COMPLETENESS_SQL),
    "normalize_shared_expenses": (shared.normalize_shared_expenses_job,
                                  payloads_sql.NORMALIZE_SHARED_EXPENSES_SQL),
    "expense_revisions": (shared.expense_revisions_job, payloads_sql.EXPENSE_REVISIONS_SQL),
    "normalize_activities": (activities.normalize_activities_job,
                             payloads_sql.NORMALIZE_ACTIVITIES_SQL),
    "normalize_heart_zones": (wearables.normalize_heart_zones_job,
                              payloads_sql.NORMALIZE_HEART_ZONES_SQL),
    "normalize_sleep": (wearables.normalize_sleep_job, payloads_sql.NORMALIZE_SLEEP_SQL),
    "normalize_metric_series": (wearables.normalize_metric_series_job,
                                payloads_sql.NORMALIZE_METRIC_SERIES_SQL),
    "ingest_bank_pages": (ingest.ingest_bank_pages, ingest_sql.INGEST_BANK_PAGES_SQL),
    "ingest_shared_expenses": (ingest.ingest_shared_expenses, ingest_sql.INGEST_SHARED_EXPENSES_SQL),
    "ingest_activities": (ingest.ingest_activities, ingest_sql.INGEST_ACTIVITIES_SQL),
    "ingest_heart_rates": (ingest.ingest_heart_rates, ingest_sql.INGEST_HEART_RATES_SQL),
    "ingest_sleeps": (ingest.ingest_sleeps, ingest_sql.INGEST_SLEEPS_SQL),
    "ingest_body_metrics": (ingest.ingest_body_metrics, ingest_sql.INGEST_BODY_METRICS_SQL),
    "content_id": (ingest.content_id, ingest_sql.CONTENT_ID_SQL),
    "merge_stats": (ingest.merge_stats_job, ingest_sql.MERGE_STATS_SQL),
    "late_bank_rows": (ingest.late_bank_rows, ingest_sql.LATE_BANK_ROWS_SQL),
    "conflicting_bank_ids": (ingest.conflicting_bank_ids, ingest_sql.CONFLICTING_BANK_IDS_SQL),
    "high_watermark": (ingest.high_watermark, ingest_sql.HIGH_WATERMARK_SQL),
    "backfill_windows": (ingest.backfill_windows_job, ingest_sql.BACKFILL_WINDOWS_SQL),
    "ski_log": (fitness.ski_log, fitness_sql.SKI_LOG_SQL),
    "ski_season_daily": (fitness.ski_season_daily, fitness_sql.SKI_SEASON_DAILY_SQL),
    "vitals": (fitness.vitals, fitness_sql.VITALS_SQL),
    "vitals_wide": (fitness.vitals_wide, fitness_sql.VITALS_WIDE_SQL),
    "latest_vitals": (fitness.latest_vitals, fitness_sql.LATEST_VITALS_SQL),
    "activity_monthly_summary": (fitness.activity_monthly_summary,
                                 fitness_sql.ACTIVITY_MONTHLY_SUMMARY_SQL),
    "sleep_nightly": (fitness.sleep_nightly, fitness_sql.SLEEP_NIGHTLY_SQL),
    "heart_zone_weekly": (fitness.heart_zone_weekly, fitness_sql.HEART_ZONE_WEEKLY_SQL),
    "body_metrics_daily": (fitness.body_metrics_daily, fitness_sql.BODY_METRICS_DAILY_SQL),
    "group_balances": (finance.group_balances, finance_sql.GROUP_BALANCES_SQL),
    "owner_share_by_month": (finance.owner_share_by_month, finance_sql.OWNER_SHARE_BY_MONTH_SQL),
    "monthly_cash_flow": (finance.monthly_cash_flow, finance_sql.MONTHLY_CASH_FLOW_SQL),
    "review_summary": (review.review_summary, review_sql.REVIEW_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)
