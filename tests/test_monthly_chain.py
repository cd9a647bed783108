"""The monthly run's stage tables and reports against the SQL statement of them."""

from __future__ import annotations

import pytest

from reachlens import jobs
from reachlens.plans import sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

PERIOD = "2025-06"

CASES = [
    ("campaign_base", sql.CAMPAIGN_BASE_SQL),
    ("campaign_links", sql.CAMPAIGN_LINKS_SQL),
    ("resolve_messages", sql.RESOLVE_MESSAGES_SQL),
    ("resolve_delivery_logs", sql.RESOLVE_DELIVERY_LOGS_SQL),
    ("best_status", sql.BEST_STATUS_SQL),
    ("dedup_messages", sql.DEDUP_MESSAGES_SQL),
    ("last_click", sql.LAST_CLICK_SQL),
    ("engagement_fact", sql.ENGAGEMENT_FACT_SQL),
    ("click_rate_summary", sql.CLICK_RATE_SUMMARY_SQL),
    ("speciality_age_report", sql.SPECIALITY_AGE_REPORT_SQL),
    ("template_report", sql.TEMPLATE_REPORT_SQL),
    ("campaign_click_rate", sql.CAMPAIGN_CLICK_RATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, query):
    source = data_dir(scale)
    df = getattr(jobs, name)(spark, source, PERIOD)
    assert_same_rows(df, source, sql.for_period(query, PERIOD), columns=df.columns)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_session_time_zone_does_not_matter(spark, zone):
    source = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = jobs.engagement_fact(spark, source, PERIOD)
        assert_same_rows(df, source, sql.for_period(sql.ENGAGEMENT_FACT_SQL, PERIOD), columns=df.columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
