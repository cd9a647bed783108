"""Edge cases of the monthly run on tiny made-up inputs."""

from __future__ import annotations

import datetime as dt

from reachlens.plans.monthly import MonthlyRun
from reachlens.sources.schemas import SCHEMAS
from reachlens.sources.tables import Sources

T = dt.datetime
LOOKUPS = [(101, "service", "MedWiki"), (201, "channel", "sms")]
CREATED = T(2024, 1, 2)


def _campaign(cid, final, sched=None, ids='["t1"]', utm=None, content="10"):
    return (cid, f"c{cid}", utm or f"u{cid}", content, 101, None, None, 201, "sms", 1, 1, final, sched, ids)


def _sources(spark, campaigns, messages=(), logs=(), links=None):
    links = links if links is not None else [(f"k{c[0]}", "svc", 10, "author", c[2], CREATED) for c in campaigns]
    rows = {
        "code_lookups": LOOKUPS,
        "templates": [(1, "sms", "A", "A")],
        "campaigns": campaigns,
        "link_dictionary": links,
        "short_urls": [(i, k[0], CREATED) for i, k in enumerate(links, start=1)],
        "message_temp": list(messages),
        "delivery_log": list(logs),
        "url_visits": [],
        "physicians": [],
        "content_items": [],
        "content_tags": [],
        "user_activities": [],
    }
    return Sources(spark, frames={n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})


def _ids(df, col="campaign_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_schedule_decides_the_month_but_not_the_year_window(spark, out_dir):
    campaigns = [
        _campaign(1, T(2023, 12, 30), T(2024, 6, 1)),  # final time before the year: out
        _campaign(2, T(2024, 6, 1), T(2025, 3, 1)),  # scheduled into another year: month 3 is in the window
        _campaign(3, T(2024, 6, 1), T(2024, 1, 10)),  # scheduled into January: out
    ]
    run = MonthlyRun(_sources(spark, campaigns), "2024-06", out_dir, save=())
    assert _ids(run.base()) == [2]


def test_january_rule(spark, out_dir):
    campaigns = [_campaign(1, T(2024, 1, 15)), _campaign(2, T(2024, 6, 3))]
    src = _sources(spark, campaigns)
    assert _ids(MonthlyRun(src, "2024-01", out_dir, save=()).base()) == [1]
    assert _ids(MonthlyRun(src, "2024-06", out_dir, save=()).base()) == [2]
    assert _ids(MonthlyRun(src, "2024-06", out_dir, save=(), include_january=True).base()) == [1, 2]


def test_content_id_forms(spark, out_dir):
    campaigns = [
        _campaign(1, T(2024, 6, 3), content=None),
        _campaign(2, T(2024, 6, 3), content="12.0"),
        _campaign(3, T(2024, 6, 3), content="x"),
        _campaign(4, T(2024, 6, 3), content="12.5"),
    ]
    base = {r.campaign_id: r.campaign_content_id for r in MonthlyRun(_sources(spark, campaigns), "2024-06", out_dir, save=()).base().collect()}
    assert base == {1: 0, 2: 12}


def test_link_patterns(spark, out_dir):
    names = ["x_ab", "X_AB", "rehab", None, "ab", "x_ab_final", "myself", "y_final_final"]
    campaigns = [_campaign(i + 1, T(2024, 6, 3), utm=n or "none") for i, n in enumerate(names)]
    campaigns.append(_campaign(99, T(2024, 6, 3), utm="y_final"))
    links = [(f"k{i}", "svc", 10, "author", n, CREATED) for i, n in enumerate(names)]
    run = MonthlyRun(_sources(spark, campaigns, links=links), "2024-06", out_dir, save=())
    matched = sorted(r.campaign_utmsource for r in run.links().collect())
    assert matched == ["ab", "x_ab", "y_final"]


def test_fallbacks(spark, out_dir):
    campaigns = [_campaign(1, T(2024, 6, 3), ids='["t1","t2"]')]
    messages = [
        (11, "t1", None, "primary"),  # incomplete primary copy: t1 falls back
        (12, "t1", T(2024, 6, 3), "fallback"),
        (21, "t2", T(2024, 6, 3), "primary"),
        (22, "t2", T(2024, 6, 3), "fallback"),  # t2 is answered by the primary store
    ]
    logs = [
        (12, 2, 5, "sms", "primary"),
        (21, 2, None, "sms", "primary"),  # incomplete primary event: dropped, not replaced
        (21, 4, 6, "sms", "fallback"),
    ]
    run = MonthlyRun(_sources(spark, campaigns, messages, logs), "2024-06", out_dir, save=())
    assert _ids(run.messages_raw(), "id") == [12, 21]
    assert _ids(run.delivery_logs(), "id") == [12]


def test_best_status_priority_and_ties(spark, out_dir):
    campaigns = [_campaign(1, T(2024, 6, 3), ids='["t1"]')]
    messages = [(1, "t1", T(2024, 6, 3), "primary"), (2, "t1", T(2024, 6, 3), "primary")]
    logs = [
        (1, 3, 9, "sms", "primary"), (1, 1, 9, "sms", "primary"),  # Rejected ranks below Sent
        (2, 4, 7, "sms", "primary"), (2, 4, 5, "sms", "primary"),  # equal Seen: lowest uid
    ]
    run = MonthlyRun(_sources(spark, campaigns, messages, logs), "2024-06", out_dir, save=())
    best = {r.id: (r.status, r.uid) for r in run.status().collect()}
    assert best == {1: ("Sent", 9), 2: ("Seen", 5)}


def test_shared_transaction_goes_to_lowest_campaign(spark, out_dir):
    campaigns = [_campaign(9, T(2024, 6, 3), ids='["t1"]'), _campaign(4, T(2024, 6, 4), ids='["t1"]')]
    messages = [(1, "t1", T(2024, 6, 3), "primary")]
    run = MonthlyRun(_sources(spark, campaigns, messages), "2024-06", out_dir, save=())
    assert [(r.campaign_id, r.temp_id) for r in run.messages().collect()] == [(4, 1)]


def test_empty_inputs_give_empty_reports(spark, out_dir):
    run = MonthlyRun(_sources(spark, []), "2024-06", out_dir)
    assert run.fact().count() == 0
    assert run.click_rate_summary().count() == 0
    assert run.template_report().count() == 0
