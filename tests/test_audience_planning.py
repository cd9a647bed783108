"""Jobs that plan further campaigns, on hand-worked rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from reachlens.period import Period
from reachlens.plans import audience, messages, migration


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_fatigue_counts_only_earlier_sends_of_thirty_days(spark):
    sends = [
        (7, 1, "2025-05-02 10:00:00", 0),  # exactly 720 hours before campaign 3
        (7, 2, "2025-05-02 09:59:59", 1),  # a second too early for it
        (7, 3, "2025-06-01 10:00:00", 1),
        (7, 3, "2025-06-01 10:00:00", 0),  # a second link of the same campaign
        (7, 4, "2025-06-01 10:00:00", 0),  # at the same moment
        (8, 3, "2025-06-01 10:00:00", 0),
    ]
    fact = spark.createDataFrame(sends, "uid long, campaign_id long, sent string, user_clicked int").select(
        F.lit("2025-06").alias("period"), "uid", "campaign_id", F.to_timestamp_ntz("sent").alias("final_datetime"), "user_clicked"
    )
    columns = ["earlier_sends", "sends", "recipients", "clicked_sends", "click_rate"]
    assert _rows(audience.message_fatigue(fact), *columns) == [(0, 1, 1, 0, 0.0), (1, 2, 1, 1, 50.0)]


def test_audience_of_new_content_leaves_out_its_users_and_ranks_ties_by_uid(spark):
    june, may = datetime(2025, 6, 3), datetime(2025, 5, 3)
    items = spark.createDataFrame([("MedWiki", 1, june), ("MedWiki", 2, may)], "content_type string, item_id long, published_at timestamp_ntz")
    tags = spark.createDataFrame(
        [(1, 1, 50, 1), (1, 1, 51, 2), (1, 2, 50, 1), (1, 2, 51, 1), (1, 3, 51, 2), (1, 4, 50, 3)],
        "content_type int, content_id long, mesh_id long, tag_status int",
    )
    uses = [(9, 2, may), (9, 2, may), (9, 3, may), (5, 3, may), (4, 2, may), (6, 2, may), (6, 1, may), (3, 2, june), (2, 4, may), (99, 2, may)]
    activities = spark.createDataFrame(
        [(2, item, uid, at) for uid, item, at in uses],
        "activity_service_type_id int, activity_page_id long, user_data_id long, activity_at timestamp_ntz",
    )
    physicians = spark.createDataFrame([(uid,) for uid in range(10)], "uid long")
    chosen = audience.new_content_audience(items, tags, activities, physicians, Period.parse("2025-06"), 2)
    assert _rows(chosen, "item_id", "rank", "uid", "score") == [(1, 1, 9, 2), (1, 2, 4, 1)]


def test_messages_resolve_alike_without_the_fallback_store(spark):
    at = datetime(2025, 6, 3)
    table = spark.createDataFrame(
        [
            (1, "a", at, "primary"), (2, "a", at, "fallback"),  # answered: not copied
            (3, "b", None, "primary"), (4, "b", at, "fallback"), (4, "b", at, "fallback"),  # incomplete; repeated
            (5, "c", at, "fallback"), (6, "c", None, "fallback"), (7, "C", at, "primary"),
        ],
        "id long, transaction_id string, created_at timestamp_ntz, store string",
    )
    ids = spark.createDataFrame([("2025-06", 1, t) for t in "abcC"], "period string, campaign_id long, transaction_id string")
    copied = migration.messages_to_copy(table)
    assert _rows(copied, "id") == [(4,), (4,), (5,)]
    after = messages.resolve_messages(ids, migration.primary_store(table, copied))
    assert _rows(after, *after.columns) == _rows(messages.resolve_messages(ids, table), *after.columns)


def test_an_incomplete_primary_event_keeps_the_fallback_ones_out(spark):
    log = spark.createDataFrame(
        [(1, None, 5, "sms", "primary"), (1, 2, 5, "sms", "fallback"), (2, 2, 5, "sms", "fallback"), (3, 2, None, "sms", "fallback")],
        "temp_id long, status int, uid long, channel string, store string",
    )
    assert _rows(migration.events_to_copy(log), "temp_id") == [(2,)]
