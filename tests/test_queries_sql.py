"""Every query with a SQL statement of its result, against that statement."""

from __future__ import annotations

import pytest

from reachlens import jobs
from reachlens.plans import sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

PERIOD = jobs.DEFAULT_PERIOD

CASES = [
    (jobs.strip_utm, sql.STRIP_UTM_SQL),
    (jobs.strip_final_suffix_job, sql.STRIP_FINAL_SUFFIX_SQL),
    (jobs.truncate_description, sql.TRUNCATE_DESCRIPTION_SQL),
    (jobs.effective_send_time_job, sql.EFFECTIVE_SEND_TIME_SQL),
    (jobs.split_date_time, sql.SPLIT_DATE_TIME_SQL),
    (jobs.shift_local_time, sql.SHIFT_LOCAL_TIME_SQL),
    (jobs.coerce_content_id, sql.COERCE_CONTENT_ID_SQL),
    (jobs.decode_delivery_status_job, sql.DECODE_DELIVERY_STATUS_SQL),
    (jobs.decode_crm_status_job, sql.DECODE_CRM_STATUS_SQL),
    (jobs.decode_sending_type_job, sql.DECODE_SENDING_TYPE_SQL),
    (jobs.ytd_window_filter, sql.YTD_WINDOW_FILTER_SQL),
    (jobs.month_window_filter, sql.MONTH_WINDOW_FILTER_SQL),
    (jobs.target_month_filter, sql.TARGET_MONTH_FILTER_SQL),
    (jobs.test_link_filter, sql.TEST_LINK_FILTER_SQL),
    (jobs.complete_links, sql.COMPLETE_LINKS_SQL),
    (jobs.scope_filter, sql.SCOPE_FILTER_SQL),
    (jobs.campaign_dimensions, sql.CAMPAIGN_DIMENSIONS_SQL),
    (jobs.campaign_templates, sql.CAMPAIGN_TEMPLATES_SQL),
    (jobs.user_profile, sql.USER_PROFILE_SQL),
    (jobs.user_dimension, sql.USER_DIMENSION_SQL),
    (jobs.content_category, sql.CONTENT_CATEGORY_SQL),
    (jobs.union_content_types, sql.UNION_CONTENT_TYPES_SQL),
    (jobs.content_specialities, sql.CONTENT_SPECIALITIES_SQL),
    (jobs.content_tag_lists, sql.CONTENT_TAG_LISTS_SQL),
    (jobs.content_reach, sql.CONTENT_REACH_SQL),
    (jobs.content_catalog, sql.CONTENT_CATALOG_SQL),
    (jobs.content_reach_by_speciality, sql.CONTENT_REACH_BY_SPECIALITY_SQL),
    (jobs.explode_transaction_ids, sql.EXPLODE_TRANSACTION_IDS_SQL),
    (jobs.malformed_request_ids, sql.MALFORMED_REQUEST_IDS_SQL),
    (jobs.content_age_at_send, sql.CONTENT_AGE_AT_SEND_SQL),
    (jobs.campaign_rejects, sql.CAMPAIGN_REJECTS_SQL),
    (jobs.unresolved_transactions, sql.UNRESOLVED_TRANSACTIONS_SQL),
    (jobs.keyed_scan, sql.KEYED_SCAN_SQL),
    (jobs.delivery_join, sql.DELIVERY_JOIN_SQL),
    (jobs.recipient_clicks, sql.RECIPIENT_CLICKS_SQL),
    (jobs.publication_join, sql.PUBLICATION_JOIN_SQL),
    (jobs.click_rate_by_state, sql.CLICK_RATE_BY_STATE_SQL),
    (jobs.delivery_funnel, sql.DELIVERY_FUNNEL_SQL),
    (jobs.monthly_click_trend, sql.MONTHLY_CLICK_TREND_SQL),
    (jobs.user_engagement_profile, sql.USER_ENGAGEMENT_PROFILE_SQL),
    (jobs.link_performance, sql.LINK_PERFORMANCE_SQL),
    (jobs.unmatched_links, sql.UNMATCHED_LINKS_SQL),
    (jobs.late_click_share, sql.LATE_CLICK_SHARE_SQL),
    (jobs.template_click_rate, sql.TEMPLATE_CLICK_RATE_SQL),
    (jobs.content_age_trend, sql.CONTENT_AGE_TREND_SQL),
    (jobs.related_content, sql.RELATED_CONTENT_SQL),
    (jobs.campaign_report_trace, sql.CAMPAIGN_REPORT_TRACE_SQL),
    (jobs.campaign_content_uptake, sql.CAMPAIGN_CONTENT_UPTAKE_SQL),
    (jobs.audience_coverage, sql.AUDIENCE_COVERAGE_SQL),
    (jobs.channel_switch_effect, sql.CHANNEL_SWITCH_EFFECT_SQL),
    (jobs.message_fatigue, sql.MESSAGE_FATIGUE_SQL),
    (jobs.new_content_audience, sql.NEW_CONTENT_AUDIENCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, query):
    source = data_dir(scale)
    df = job(spark, source)
    assert_same_rows(df, source, sql.for_period(query, PERIOD), columns=df.columns)


INCREMENTAL = [
    (jobs.streaming_last_click, sql.STREAMING_LAST_CLICK_SQL),
    (jobs.streaming_best_status, sql.STREAMING_BEST_STATUS_SQL),
    (jobs.streaming_content_reach, sql.STREAMING_CONTENT_REACH_SQL),
    (jobs.streaming_daily_link_visits, sql.STREAMING_DAILY_LINK_VISITS_SQL),
    (jobs.upsert_last_clicks, sql.UPSERT_LAST_CLICKS_SQL),
    (jobs.merge_delivery_status, sql.MERGE_DELIVERY_STATUS_SQL),
    (jobs.fallback_migration, sql.FALLBACK_MIGRATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", INCREMENTAL, ids=[c[0].__name__ for c in INCREMENTAL])
def test_incremental_matches_sql(spark, scale, job, query, out_dir):
    source = data_dir(scale)
    df = job(spark, source, output_dir=out_dir)
    assert_same_rows(df, source, query, columns=df.columns)
