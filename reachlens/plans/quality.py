"""Data-quality views: what the monthly run drops, and why."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.ids import malformed_request_ids as is_malformed
from reachlens.functions.numbers import parse_content_id
from reachlens.functions.time import age_bucket, effective_send_time, month_diff, ntz_literal
from reachlens.operators.filters import CONTENT_SERVICES, REPORT_CHANNELS, in_range, one_of, send_month_in_window, target_month
from reachlens.operators.lookups import dimension
from reachlens.period import Period
from reachlens.plans import PERIOD, as_periods
from reachlens.plans.campaigns import clean_links
from reachlens.plans.content import REGISTRY, service_content_type


def campaign_rejects(
    campaigns: DataFrame, periods: Period | str | Iterable[Period | str], include_january: bool = False
) -> DataFrame:
    """Quarantine: year-to-date campaigns the base stage drops, with the first
    failing reason."""
    rows = []
    for p in as_periods(periods):
        in_ytd = campaigns.where(in_range("final_datetime", p.year_start, p.next_month_start))
        reason = (
            F.when(~send_month_in_window(effective_send_time(), p, include_january), F.lit("outside_month_window"))
            .when(F.col("campaign_utmsource").isNull(), F.lit("null_utm_source"))
            .when(F.col("final_request_id").isNull(), F.lit("null_request_ids"))
            .when(parse_content_id("campaign_content_id").isNull(), F.lit("bad_content_id"))
        )
        rows.append(
            in_ytd.select(F.lit(p.label).alias(PERIOD), "id", reason.alias("reason")).where(
                F.col("reason").isNotNull()
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def malformed_request_ids(campaigns: DataFrame) -> DataFrame:
    """Campaigns whose request-id field is empty or not valid JSON."""
    return campaigns.where(is_malformed("final_request_id")).select("id", F.col("final_request_id").alias("raw"))


def unmatched_links(
    base: DataFrame,
    link_dictionary: DataFrame,
    short_urls: DataFrame,
    periods: Period | str | Iterable[Period | str],
) -> DataFrame:
    """Link entries past the test-link filter that reach no campaign of the
    period ('no_campaign') or have no short url ('no_short_url')."""
    ps = as_periods(periods)
    out = None
    for p in ps:
        links = clean_links(link_dictionary, short_urls, [p]).where(
            F.col("__listed_at") >= ntz_literal(p.year_start)
        )
        utms = base.where(F.col(PERIOD) == p.label).select(F.col("campaign_utmsource").alias("__utm")).distinct()
        flagged = links.join(utms, links["campaign"] == utms["__utm"], "left")
        per_key = flagged.groupBy("url_key").agg(
            F.max(F.col("shorturl_id").isNull().cast("int")).alias("__no_url"),
            F.max(F.col("__utm").isNotNull().cast("int")).alias("__has_campaign"),
        )
        reason = F.when(F.col("__no_url") == 1, F.lit("no_short_url")).when(
            F.col("__has_campaign") == 0, F.lit("no_campaign")
        )
        part = per_key.select(F.lit(p.label).alias(PERIOD), "url_key", reason.alias("reason")).where(
            F.col("reason").isNotNull()
        )
        out = part if out is None else out.unionByName(part)
    return out


def dated_sends(campaigns: DataFrame, lookups: DataFrame, items: DataFrame, registry=REGISTRY) -> DataFrame:
    """Campaigns that promote a dated content item, with their service, send time and the calendar months
    from publication to send."""
    services = dimension(lookups, "service", "__service_id", "service_name")
    c = campaigns.join(services, campaigns["campaign_service_id"] == services["__service_id"], "inner").select(
        "id",
        "service_name",
        service_content_type("service_name", registry).alias("__type"),
        parse_content_id("campaign_content_id").alias("__content_id"),
        effective_send_time().alias("send_time"),
    ).where(F.col("__type").isNotNull() & F.col("send_time").isNotNull() & F.col("campaign_content_id").isNotNull())
    dated = items.where(F.col("published_at").isNotNull()).select(
        F.col("content_type").alias("__type"), F.col("item_id").alias("__content_id"), "published_at"
    )
    joined = c.join(dated, ["__type", "__content_id"], "inner")
    return joined.select("id", "service_name", "send_time", month_diff("send_time", "published_at").alias("month_diff"))


def content_age_at_send(
    campaigns: DataFrame, lookups: DataFrame, items: DataFrame, registry=REGISTRY
) -> DataFrame:
    """Per campaign promoting a dated content item: calendar months from
    publication to send and the age bucket."""
    sends = dated_sends(campaigns, lookups, items, registry)
    return sends.select("id", "month_diff", age_bucket("month_diff").alias("age_bucket"))


def content_age_trend(
    campaigns: DataFrame, lookups: DataFrame, items: DataFrame, registry=REGISTRY
) -> DataFrame:
    """Per send month and service: campaigns, those whose content was four or more calendar months old,
    and their share in percent."""
    g = dated_sends(campaigns, lookups, items, registry).groupBy(
        F.trunc("send_time", "month").alias("send_month"), "service_name"
    ).agg(
        F.count(F.lit(1)).alias("sends"),
        F.count(F.when(age_bucket("month_diff") == "3+", 1)).alias("old_sends"),
    )
    return g.withColumn("old_share", F.col("old_sends") / F.col("sends") * 100)


def campaign_report_trace(
    campaigns: DataFrame,
    base: DataFrame,
    links: DataFrame,
    messages: DataFrame,
    fact: DataFrame,
    publication: DataFrame,
    period: Period,
) -> DataFrame:
    """What became of each campaign sent in the period's month: ``reported`` with its number of fact rows
    in the content reports, or the first stage that lost it.

    ``base``: not among the period's base campaigns; ``link``: no short link; ``message``: no message of
    its own (one shared with a lower campaign id belongs to that one); ``delivery``: no delivered
    message; ``scope``: a channel, service or content id that the content reports leave out;
    ``content``: no catalogue item with a publication date.
    """
    def found(stage: DataFrame, name: str) -> DataFrame:
        rows = stage.where(F.col(PERIOD) == period.label).groupBy(F.col("campaign_id").alias("id"))
        return rows.agg(F.count(F.lit(1)).alias(name))

    sent = target_month(campaigns, period).select("id")
    known = base.where(F.col(PERIOD) == period.label).select(
        F.col("campaign_id").alias("id"), "channel_name", "service_name", "campaign_content_id", F.lit(1).alias("base")
    )
    dated = publication.select(
        F.col("__service").alias("service_name"), F.col("__content_id").alias("campaign_content_id"), F.lit(1).alias("content")
    ).distinct()
    rows = sent.join(known, "id", "left").join(dated, ["service_name", "campaign_content_id"], "left")
    for stage, name in ((links, "link"), (messages, "message"), (fact, "delivery")):
        rows = rows.join(found(stage, name), "id", "left")
    in_scope = (
        one_of("channel_name", REPORT_CHANNELS) & one_of("service_name", CONTENT_SERVICES) & (F.col("campaign_content_id") != 0)
    )
    outcome = F.when(F.col("base").isNull(), "base")
    for name in ("link", "message", "delivery"):
        outcome = outcome.when(F.col(name).isNull(), name)
    outcome = outcome.when(~F.coalesce(in_scope, F.lit(False)), "scope").when(F.col("content").isNull(), "content").otherwise("reported")
    return rows.select(F.col("id").alias("campaign_id"), outcome.alias("outcome"), "delivery").select(
        "campaign_id", "outcome", F.when(F.col("outcome") == "reported", F.col("delivery")).otherwise(0).alias("report_rows")
    )
