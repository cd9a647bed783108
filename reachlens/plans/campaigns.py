"""Campaigns: names, templates, the base stage table and its short links."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions.codes import decode_sending_type
from reachlens.functions.ids import transaction_id_list
from reachlens.functions.numbers import parse_content_id
from reachlens.functions.text import strip_final_suffix, strip_unicode_space
from reachlens.functions.time import effective_send_time, ntz_literal, time_of_day
from reachlens.operators.filters import in_range, send_month_in_window, test_link_filter
from reachlens.operators.lookups import with_names
from reachlens.period import Period
from reachlens.plans import PERIOD, as_periods

# (campaign id column, dictionary dimension, output name) of the campaign lookups.
CAMPAIGN_NAMES = (
    ("campaign_service_id", "service", "service_name"),
    ("campaign_department_id", "department", "department_name"),
    ("campaign_campaigntype_id", "campaign_type", "campaign_type"),
    ("campaign_channel_id", "channel", "channel_name"),
)

# Label given to a missing department or service in the base stage table.
NOT_FOUND = "not found"

BASE_COLUMNS = (
    "campaign_id",
    "name",
    "campaign_utmsource",
    "department_name",
    "service_name",
    "campaign_content_id",
    "campaign_type",
    "channel_name",
    "transaction_id",
    "final_datetime",
    "sending_type",
    "template_name",
    "template_content",
    "final_date",
    "final_time",
)

LINK_COLUMNS = ("shorturl_id", "url_key", "service_code", "page_id", "user_name", "created_at")


def campaign_dimensions(campaigns: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add service, department, campaign type and channel names (null when unknown)."""
    return with_names(campaigns, lookups, CAMPAIGN_NAMES)


def template_table(templates: DataFrame) -> DataFrame:
    """Templates keyed by (lower-case channel code, template id).

    Channel codes are matched ignoring case; should two stored codes differ
    only in case for one id, the one that sorts first wins, so a campaign
    never matches two templates.
    """
    return templates.groupBy(
        F.lower("channel_code").alias("__channel"), F.col("template_id").alias("__template_id")
    ).agg(
        F.min_by(F.struct("name", "content"), F.col("channel_code")).alias("__template")
    ).select(
        "__channel",
        "__template_id",
        F.col("__template.name").alias("template_name"),
        F.col("__template.content").alias("template_content"),
    )


def campaign_templates(campaigns: DataFrame, templates: DataFrame) -> DataFrame:
    """Attach the template of the campaign's channel: SMS, WhatsApp, platform or
    email, whose subject is its content.  Case is ignored, white space is not."""
    t = template_table(templates)
    cond = (F.lower(campaigns["campaign_channel_code"]) == t["__channel"]) & (
        campaigns["template_id"] == t["__template_id"]
    )
    return campaigns.join(t, cond, "left").drop("__channel", "__template_id")


def period_tags(
    periods: Iterable[Period], include_january: bool = False, final: str = "final_datetime"
) -> Column:
    """Array of the labels of the periods whose window holds a campaign: its final
    time in the period's year up to the end of the month, and its effective
    send month in the month window (the year of the send is not tested)."""
    send = effective_send_time()
    tags = [
        F.when(
            in_range(final, p.year_start, p.next_month_start)
            & send_month_in_window(send, p, include_january),
            F.lit(p.label),
        )
        for p in periods
    ]
    return F.filter(F.array(*tags), lambda x: x.isNotNull())


def window_campaigns(
    campaigns: DataFrame, periods: Period | str | Iterable[Period | str], include_january: bool = False
) -> DataFrame:
    """Campaign rows tagged with each period whose window holds them.

    The outer range on ``final_datetime`` is pushed to the Parquet reader.
    """
    ps = as_periods(periods)
    lo = min(p.year_start for p in ps)
    hi = max(p.next_month_start for p in ps)
    return campaigns.where(in_range("final_datetime", lo, hi)).withColumn(
        PERIOD, F.explode(period_tags(ps, include_january))
    )


def campaign_base(
    campaigns: DataFrame,
    lookups: DataFrame,
    templates: DataFrame,
    periods: Period | str | Iterable[Period | str],
    include_january: bool = False,
) -> DataFrame:
    """Base stage table: the period's year-to-date campaigns with names, template,
    effective send time and cleaned fields, one row per (period, campaign)."""
    content_id = parse_content_id("campaign_content_id")
    cleaned = (
        window_campaigns(campaigns, periods, include_january)
        .where(
            F.col("campaign_utmsource").isNotNull()
            & F.col("final_request_id").isNotNull()
            & content_id.isNotNull()
        )
        .withColumn("__send", effective_send_time())
    )
    named = campaign_templates(campaign_dimensions(cleaned, lookups), templates)
    return named.select(
        PERIOD,
        F.col("id").alias("campaign_id"),
        "name",
        strip_unicode_space("campaign_utmsource").alias("campaign_utmsource"),
        F.coalesce("department_name", F.lit(NOT_FOUND)).alias("department_name"),
        F.coalesce("service_name", F.lit(NOT_FOUND)).alias("service_name"),
        content_id.alias("campaign_content_id"),
        "campaign_type",
        "channel_name",
        F.col("final_request_id").alias("transaction_id"),
        F.col("__send").alias("final_datetime"),
        decode_sending_type().alias("sending_type"),
        "template_name",
        "template_content",
        F.to_date("__send").alias("final_date"),
        time_of_day("__send").alias("final_time"),
    )


def clean_links(
    link_dictionary: DataFrame, short_urls: DataFrame, periods: Iterable[Period]
) -> DataFrame:
    """Link entries created since the earliest period's 1 January, without test
    variants, with one trailing '_final' removed and their short url attached
    (left join: ``shorturl_id`` is null for a key without a short url)."""
    lo = min(p.year_start for p in periods)
    links = test_link_filter(
        link_dictionary.where(F.col("created_at") >= ntz_literal(lo))
    ).select(
        "url_key",
        "service_code",
        "page_id",
        "user_name",
        strip_final_suffix("campaign").alias("campaign"),
        F.col("created_at").alias("__listed_at"),
    )
    urls = short_urls.select(F.col("id").alias("shorturl_id"), F.col("url_key").alias("__url_key"), "created_at")
    return links.join(urls, links["url_key"] == urls["__url_key"], "left").drop("__url_key")


def campaign_links(
    base: DataFrame,
    link_dictionary: DataFrame,
    short_urls: DataFrame,
    periods: Period | str | Iterable[Period | str],
) -> DataFrame:
    """Link stage table: every base campaign paired with every complete link whose
    cleaned campaign name equals its UTM source, many to many, repeats kept."""
    ps = as_periods(periods)
    starts = F.create_map(*[x for p in ps for x in (F.lit(p.label), ntz_literal(p.year_start))])
    links = clean_links(link_dictionary, short_urls, ps).na.drop(subset=list(LINK_COLUMNS))
    joined = base.join(links, base["campaign_utmsource"] == links["campaign"], "inner")
    return joined.where(F.col("__listed_at") >= starts[F.col(PERIOD)]).select(
        PERIOD, *BASE_COLUMNS, *LINK_COLUMNS
    )


def transaction_ids(base: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """One row per entry of each campaign's transaction-id list, with its position."""
    return base.select(
        PERIOD,
        "campaign_id",
        *extra,
        F.posexplode(transaction_id_list("transaction_id")).alias("pos", "__tx"),
    ).withColumnRenamed("__tx", "transaction_id")
