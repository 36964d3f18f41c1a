"""Every query with reference SQL returns exactly what the SQL returns.

Run over the small and the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from reachwise.plans import (audiences, audiences_sql, checks, onboarding, onboarding_sql, reports,
                            reports_sql)
from tests.conftest import assert_same, data_dir, duck

CASES = {
    "account_base": (audiences.account_base, audiences_sql.ACCOUNT_BASE_SQL),
    "exclusion_flags": (audiences.exclusion_flags, audiences_sql.EXCLUSION_FLAGS_SQL),
    "waterfall_reason": (audiences.waterfall_reason, audiences_sql.WATERFALL_REASON_SQL),
    "eligible_base": (audiences.eligible_base, audiences_sql.ELIGIBLE_BASE_SQL),
    "seasonal_waterfall_report": (audiences.seasonal_waterfall_report,
                                  audiences_sql.SEASONAL_WATERFALL_REPORT_SQL),
    "travel_waterfall_report": (audiences.travel_waterfall_report,
                                audiences_sql.TRAVEL_WATERFALL_REPORT_SQL),
    "rate_waterfall_report": (audiences.rate_waterfall_report, audiences_sql.RATE_WATERFALL_REPORT_SQL),
    "exclusion_flag_combinations": (audiences.exclusion_flag_combinations,
                                    audiences_sql.EXCLUSION_FLAG_COMBINATIONS_SQL),
    "transactor_flag": (audiences.transactor_flag, audiences_sql.TRANSACTOR_FLAG_SQL),
    "risk_suppression": (audiences.risk_suppression, audiences_sql.RISK_SUPPRESSION_SQL),
    "partner_segment": (audiences.partner_segment, audiences_sql.PARTNER_SEGMENT_SQL),
    "combine_scores": (audiences.combine_scores, audiences_sql.COMBINE_SCORES_SQL),
    "rank_by_scores": (audiences.rank_by_scores, audiences_sql.RANK_BY_SCORES_SQL),
    "seasonal_spend_baseline": (audiences.seasonal_spend_baseline,
                                audiences_sql.SEASONAL_SPEND_BASELINE_SQL),
    "travel_period_spend": (audiences.travel_period_spend, audiences_sql.TRAVEL_PERIOD_SPEND_SQL),
    "enrich_transactions": (audiences.enrich_transactions, audiences_sql.ENRICH_TRANSACTIONS_SQL),
    "monthly_spend_summary": (audiences.monthly_spend_summary, audiences_sql.MONTHLY_SPEND_SUMMARY_SQL),
    "seasonal_tier": (audiences.seasonal_tier, audiences_sql.SEASONAL_TIER_SQL),
    "spend_target": (audiences.spend_target, audiences_sql.SPEND_TARGET_SQL),
    "cap_target": (audiences.cap_target, audiences_sql.CAP_TARGET_SQL),
    "target_band": (audiences.target_band, audiences_sql.TARGET_BAND_SQL),
    "stratified_holdout": (audiences.stratified_holdout, audiences_sql.STRATIFIED_HOLDOUT_SQL),
    "split_arms": (audiences.split_arms, audiences_sql.SPLIT_ARMS_SQL),
    "travel_tier": (audiences.travel_tier, audiences_sql.TRAVEL_TIER_SQL),
    "nested_split": (audiences.nested_split, audiences_sql.NESTED_SPLIT_SQL),
    "stamp_campaign": (audiences.stamp_campaign, audiences_sql.STAMP_CAMPAIGN_SQL),
    "audience_waterfall_by_product": (audiences.audience_waterfall_by_product,
                                      audiences_sql.AUDIENCE_WATERFALL_BY_PRODUCT_SQL),
    "seasonal_target_profile": (audiences.seasonal_target_profile,
                                audiences_sql.SEASONAL_TARGET_PROFILE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    query, sql = CASES[name]
    assert_same(query(spark, root), duck(root), sql)




ONBOARDING_CASES = {
    "onboarding_cohort": (onboarding.onboarding_cohort, onboarding_sql.ONBOARDING_COHORT_SQL),
    "normalize_merchant": (onboarding.normalize_merchant, onboarding_sql.NORMALIZE_MERCHANT_SQL),
    "activity_flags": (onboarding.activity_flags, onboarding_sql.ACTIVITY_FLAGS_SQL),
    "task_score": (onboarding.task_score, onboarding_sql.TASK_SCORE_SQL),
    "hash_holdout": (onboarding.hash_holdout, onboarding_sql.HASH_HOLDOUT_SQL),
    "first_milestones": (onboarding.first_milestones, onboarding_sql.FIRST_MILESTONES_SQL),
    "activity_totals": (onboarding.activity_totals, onboarding_sql.ACTIVITY_TOTALS_SQL),
    "onboarding_status": (onboarding.onboarding_status_rows, onboarding_sql.ONBOARDING_STATUS_SQL),
    "onboarding_milestones": (onboarding.onboarding_milestones_rows,
                              onboarding_sql.ONBOARDING_MILESTONES_SQL),
    "onboarding_funnel": (onboarding.onboarding_funnel_rows, onboarding_sql.ONBOARDING_FUNNEL_SQL),
    "funnel_stage_counts": (onboarding.funnel_stage_counts, onboarding_sql.FUNNEL_STAGE_COUNTS_SQL),
    "onboarding_milestone_rates": (onboarding.onboarding_milestone_rates,
                                   onboarding_sql.ONBOARDING_MILESTONE_RATES_SQL),
    "onboarding_weekly_cohorts": (onboarding.onboarding_weekly_cohorts,
                                  onboarding_sql.ONBOARDING_WEEKLY_COHORTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ONBOARDING_CASES))
def test_onboarding_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    query, sql = ONBOARDING_CASES[name]
    assert_same(query(spark, root), duck(root), sql)


REPORT_CASES = {
    "parse_campaign_name": (reports.parse_campaign_name, reports_sql.PARSE_CAMPAIGN_NAME_SQL),
    "select_campaigns": (reports.select_campaigns, reports_sql.SELECT_CAMPAIGNS_SQL),
    "contact_events": (reports.contact_events, reports_sql.CONTACT_EVENTS_SQL),
    "offer_labels": (reports.offer_labels, reports_sql.OFFER_LABELS_SQL),
    "drop_test_rows": (reports.drop_test_rows, reports_sql.DROP_TEST_ROWS_SQL),
    "attribute_engagement": (reports.attribute_engagement, reports_sql.ATTRIBUTE_ENGAGEMENT_SQL),
    "seasonal_report": (reports.seasonal_report_rows, reports_sql.SEASONAL_REPORT_SQL),
    "travel_report": (reports.travel_report_rows, reports_sql.TRAVEL_REPORT_SQL),
    "rate_report": (reports.rate_report_rows, reports_sql.RATE_REPORT_SQL),
    "report_stage_counts": (reports.report_stage_counts, reports_sql.REPORT_STAGE_COUNTS_SQL),
    "report_daily_engagement": (reports.report_daily_engagement,
                                reports_sql.REPORT_DAILY_ENGAGEMENT_SQL),
    "holdout_spend_comparison": (reports.holdout_spend_comparison,
                                 reports_sql.HOLDOUT_SPEND_COMPARISON_SQL),
    "holdout_lift": (reports.holdout_lift, reports_sql.HOLDOUT_LIFT_SQL),
    "frequency": (checks.frequency, reports_sql.FREQUENCY_SQL),
    "crosstab": (checks.crosstab, reports_sql.CROSSTAB_SQL),
    "duplicate_rows": (checks.duplicate_rows, reports_sql.DUPLICATE_ROWS_SQL),
    "profile": (checks.profile, reports_sql.PROFILE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_CASES))
def test_reports_match_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    query, sql = REPORT_CASES[name]
    assert_same(query(spark, root), duck(root), sql)
