"""A small hand-worked month, end to end.

Six campaigns, a handful of links, messages, events, visits and users, with
the fact and the three reports worked out by hand.  All rows are made up
for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from reachlens.plans.content import corrected_registry
from reachlens.plans.monthly import MonthlyRun
from reachlens.sources.schemas import SCHEMAS
from reachlens.sources.tables import Sources

T = dt.datetime
PERIOD = "2024-06"


def _frames(spark):
    lookups = [
        (101, "service", "MedWiki"), (102, "service", "SPQs"), (103, "service", "Training"),
        (201, "channel", "sms"), (202, "channel", "whatsapp"), (203, "channel", "email"),
        (501, "speciality", "Cardiology"),
        (601, "master_user_type", "doctor"), (602, "master_user_type", "Medical Student"),
    ]
    templates = [(1, "sms", "A", "A"), (2, "whatsapp", "B", "B"), (3, "email", "S", "S")]

    def campaign(cid, utm, service, content, channel, code, tmpl, final, sched, ids):
        return (cid, f"c{cid}", utm, content, service, None, None, channel, code, tmpl, 1, final, sched, ids)

    campaigns = [
        campaign(1, " u1 ", 101, "10", 201, "sms", 1, T(2024, 6, 5, 9), None, '["t1","t2"]'),
        campaign(2, "u2", 101, "10", 202, "whatsapp", 2, T(2024, 5, 30, 9), T(2024, 6, 2, 9), '["t3"]'),
        campaign(3, "u3", 102, "20", 201, "sms", 1, T(2024, 6, 10, 9), None, '["t4"]'),
        campaign(4, "u4", 101, "10", 201, "sms", 1, T(2024, 1, 15, 9), None, '["t5"]'),
        campaign(5, "rehab", 101, "10", 201, "sms", 1, T(2024, 6, 11, 9), None, '["t6"]'),
        campaign(6, "u6", 103, "30", 203, "email", 3, T(2024, 6, 12, 9), None, '["t7"]'),
    ]
    link_names = [(101, "u1_final"), (102, "u1"), (103, "u1_ab"), (201, "u2"), (301, "u3"),
                  (401, "u4"), (501, "rehab"), (601, "u6")]
    created = T(2024, 1, 2)
    dictionary = [(f"k{i}", "svc", 10, "author", name, created) for i, name in link_names]
    short_urls = [(i, f"k{i}", created) for i, _ in link_names]
    messages = [(m, t, created, "primary") for m, t in
                [(1001, "t1"), (1003, "t3"), (1004, "t3"), (1005, "t4"), (1006, "t5"), (1007, "t6"), (1008, "t7")]]
    messages += [(1002, "t2", created, "fallback"), (1999, "t1", created, "fallback")]
    logs = [(m, s, u, "sms", "primary") for m, s, u in
            [(1001, 1, 1), (1001, 4, 1), (1002, 3, 2), (1003, 2, 1), (1005, 2, 1), (1006, 2, 1), (1007, 2, 1), (1008, 2, 1)]]
    logs += [(1004, 1, 3, "sms", "fallback"), (1002, 4, 2, "sms", "fallback")]
    visits = [(101, 1, T(2024, 6, 5, 11)), (101, 1, T(2024, 6, 30, 19)), (102, 1, T(2024, 6, 5, 12)),
              (201, 3, T(2024, 6, 2, 12)), (301, 2, T(2024, 6, 10, 12))]
    users = [
        (1, "a", "b", "M", 1, None, 501, None, None, None, None, None, None, 601),
        (2, "c", "d", "F", 1, None, 501, None, None, None, None, None, None, 602),
        (3, "e", "f", "M", 1, None, None, None, None, None, None, None, None, 601),
    ]
    content = [
        (10, "MedWiki", "w", "text", None, None, T(2024, 4, 30), 1, [501]),
        (20, "SPQs", "s", None, None, "cat", T(2024, 6, 1), 1, None),
        (30, "Training", "t", None, None, None, T(2023, 1, 1), 1, []),
    ]
    rows = {
        "code_lookups": lookups, "templates": templates, "campaigns": campaigns,
        "link_dictionary": dictionary, "short_urls": short_urls, "message_temp": messages,
        "delivery_log": logs, "url_visits": visits, "physicians": users, "content_items": content,
        "content_tags": [], "user_activities": [],
    }
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}


@pytest.fixture()
def run(spark, out_dir):
    return MonthlyRun(Sources(spark, frames=_frames(spark)), PERIOD, out_dir)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_fact(run):
    got = _rows(run.fact(), ["campaign_id", "shorturl_id", "temp_id", "status", "uid", "click_date", "click_time", "user_clicked"])
    d = dt.date
    assert got == [
        (1, 101, 1001, "Seen", 1, d(2024, 7, 1), "00:30:00", 1),
        (1, 101, 1002, "Rejected", 2, None, None, 0),
        (1, 102, 1001, "Seen", 1, d(2024, 6, 5), "17:30:00", 1),
        (1, 102, 1002, "Rejected", 2, None, None, 0),
        (2, 201, 1003, "Delivered", 1, None, None, 0),
        (2, 201, 1004, "Sent", 3, d(2024, 6, 2), "17:30:00", 1),
        (3, 301, 1005, "Delivered", 1, None, None, 0),
        (6, 601, 1008, "Delivered", 1, None, None, 0),
    ]


def test_base_cleaning(run):
    base = {r.campaign_id: r for r in run.base().collect()}
    assert sorted(base) == [1, 2, 3, 5, 6]
    assert base[1].campaign_utmsource == "u1"
    assert base[1].department_name == "not found"
    assert base[2].final_datetime == T(2024, 6, 2, 9)
    assert base[1].template_content == "A" and base[2].template_content == "B"


def test_click_rate_summary(run):
    got = _rows(run.click_rate_summary(), ["campaign_id", "Speciality", "service_name", "campaign_content_id",
                                          "usertype", "uid_count", "user_clicked_count", "click_rate"])
    assert got == [
        (1, "Cardiology", "MedWiki", 10, "Medical Student", 1, 0, 0.0),
        (1, "Cardiology", "MedWiki", 10, "doctor", 1, 2, 200.0),
        (2, "Cardiology", "MedWiki", 10, "doctor", 1, 0, 0.0),
        (3, "Cardiology", "SPQs", 20, "doctor", 1, 0, 0.0),
    ]


def test_speciality_age_report(run):
    got = _rows(run.speciality_age_report(), ["service_name", "campaign_content_id", "Speciality", "month_diff",
                                              "count_uid", "distinct_uid", "count_user_clicked", "unique_campaign_id", "Date"])
    assert got == [("MedWiki", 10, "Cardiology", "2", 5, 2, 2, 2, "01-06-2024")]


def test_template_report(run):
    got = _rows(run.template_report(), ["service_name", "campaign_content_id", "channel_name", "template_content",
                                        "count_uid", "distinct_uid", "count_user_clicked", "unique_campaign_id", "Date"])
    assert got == [
        ("MedWiki", 10, "sms", "A", 4, 2, 2, 1, "01-06-2024"),
        ("MedWiki", 10, "whatsapp", "B", 2, 2, 1, 1, "01-06-2024"),
    ]


def test_surveys_enter_reports_with_corrected_names(spark, out_dir):
    run = MonthlyRun(Sources(spark, frames=_frames(spark)), PERIOD, out_dir, registry=corrected_registry())
    age = _rows(run.speciality_age_report(), ["service_name", "campaign_content_id", "Speciality", "month_diff",
                                              "count_uid", "distinct_uid", "count_user_clicked", "unique_campaign_id"])
    assert ("SPQs", 20, "Cardiology", "1", 1, 1, 0, 1) in age
    tmpl = _rows(run.template_report(), ["service_name", "campaign_content_id", "channel_name", "template_content",
                                         "count_uid", "distinct_uid", "count_user_clicked", "unique_campaign_id"])
    assert ("SPQs", 20, "sms", "A", 1, 1, 0, 1) in tmpl


def test_whole_run_writes_every_output(spark, out_dir):
    run = MonthlyRun(Sources(spark, frames=_frames(spark)), PERIOD, out_dir)
    ledger = {r.step: r for r in run.run_all().collect()}
    for step in ["campaign_base", "campaign_links", "messages_raw", "delivery_logs", "messages",
                 "delivery_status", "last_clicks", "engagement_fact", "users", "content_catalog",
                 "click_rate_summary", "speciality_age_report", "template_report"]:
        assert step in ledger
    assert ledger["engagement_fact"].rows == 8
