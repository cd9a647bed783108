"""The engagement fact on hand-worked rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from reachlens.plans import engagement


def test_each_row_gets_the_click_on_its_own_link_before_the_campaign_details(spark):
    last = engagement.FACT_COLUMNS.index("user_name")
    others = [c for c in engagement.FACT_COLUMNS[: last + 1] if c not in ("campaign_id", "shorturl_id", "url_key")]
    links = spark.createDataFrame(
        [("2025-06", 1, '["t1"]', 10, "a"), ("2025-06", 1, '["t1"]', 11, "b"), ("2025-06", 2, '["t2"]', 11, "b")],
        "period string, campaign_id long, transaction_id string, shorturl_id long, url_key string",
    ).select("*", *[F.lit("-").alias(c) for c in others])
    messages = spark.createDataFrame(
        [("2025-06", 1, "t1", 100), ("2025-06", 1, "t1", 101), ("2025-06", 2, "t2", 102)],
        "period string, campaign_id long, transaction_id string, temp_id long",
    )
    status = spark.createDataFrame(
        [("2025-06", 100, "Seen", 7, "sms"), ("2025-06", 101, "Sent", 8, "sms"), ("2025-06", 102, "Sent", 7, "sms")],
        "period string, id long, status string, uid long, channel string",
    )
    clicks = spark.createDataFrame(
        [("2025-06", 11, 7, "2025-06-03", "10:00:00"), ("2025-05", 10, 8, "2025-05-03", "10:00:00"), ("2025-06", 10, 9, "2025-06-03", "10:00:00")],
        "period string, short_url_id long, uid long, date string, time string",
    )
    fact = engagement.engagement_fact(links, messages, status, clicks)
    rows = fact.select("campaign_id", "temp_id", "shorturl_id", "click_time", "user_clicked").collect()
    assert sorted(map(tuple, rows), key=lambda row: row[:3]) == [
        (1, 100, 10, None, 0), (1, 100, 11, "10:00:00", 1), (1, 101, 10, None, 0), (1, 101, 11, None, 0), (2, 102, 11, "10:00:00", 1)
    ]
    # Rows that are one for each link carry no more of their campaign than reports filter by.
    assert not {"department_name", "final_time"} & set(_shuffled_by_link(fact))


def _shuffled_by_link(fact) -> list[str]:
    """Columns of the rows that meet the clicks on their link."""
    plan = fact._jdf.queryExecution().optimizedPlan().toString().splitlines()
    at = next(k for k, line in enumerate(plan) if "Join LeftOuter" in line and "shorturl_id#" in line)
    return re.findall(r"(\w+)#", next(line for line in plan[at + 1 :] if "Project [" in line))
