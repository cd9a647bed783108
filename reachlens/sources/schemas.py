"""Declared schemas of the source tables.

Sources are read with these schemas instead of inferring types, so a file
with a missing or extra column fails loudly or is pruned, and every
downstream expression sees the types it was written for.  Timestamps have no
time zone, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "code_lookups": _schema(("id", L), ("dim", S), ("name", S)),
    "templates": _schema(("template_id", L), ("channel_code", S), ("name", S), ("content", S)),
    "campaigns": _schema(
        ("id", L),
        ("name", S),
        ("campaign_utmsource", S),
        ("campaign_content_id", S),
        ("campaign_service_id", L),
        ("campaign_department_id", L),
        ("campaign_campaigntype_id", L),
        ("campaign_channel_id", L),
        ("campaign_channel_code", S),
        ("template_id", L),
        ("campaign_sending_type", I),
        ("final_datetime", TS),
        ("schedule_date_time", TS),
        ("final_request_id", S),
    ),
    "link_dictionary": _schema(
        ("url_key", S),
        ("service_code", S),
        ("page_id", L),
        ("user_name", S),
        ("campaign", S),
        ("created_at", TS),
    ),
    "short_urls": _schema(("id", L), ("url_key", S), ("created_at", TS)),
    "message_temp": _schema(("id", L), ("transaction_id", S), ("created_at", TS), ("store", S)),
    "delivery_log": _schema(("temp_id", L), ("status", I), ("uid", L), ("channel", S), ("store", S)),
    "url_visits": _schema(("short_url_id", L), ("uid", L), ("visited_at", TS)),
    "physicians": _schema(
        ("uid", L),
        ("first_name", S),
        ("last_name", S),
        ("gender", S),
        ("crmstatus", I),
        ("zone", L),
        ("primary_specialty", L),
        ("city", L),
        ("state", L),
        ("country", L),
        ("medical_council", L),
        ("user_type_id", L),
        ("degree", L),
        ("master_user_type_id", L),
    ),
    "content_items": _schema(
        ("item_id", L),
        ("content_type", S),
        ("title", S),
        ("description", S),
        ("category_id", L),
        ("category_text", S),
        ("published_at", TS),
        ("status", I),
        ("speciality_ids", ArrayType(L)),
    ),
    "content_tags": _schema(("content_id", L), ("content_type", I), ("mesh_id", L), ("tag_status", I)),
    "user_activities": _schema(
        ("activity_page_id", L),
        ("activity_service_type_id", I),
        ("user_data_id", L),
        ("activity_at", TS),
    ),
}

TABLES = tuple(SCHEMAS)
