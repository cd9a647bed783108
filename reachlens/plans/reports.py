"""Engagement reports built on the fact.

Every report works on period-tagged fact rows and groups by the period as
well, so one plan serves a single month and a whole-year backfill alike.
Rows are narrowed to the columns a report needs before its joins, and the
profile and publication lookups are keyed joins that Spark broadcasts only
when their size estimate is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.numbers import click_rate_percent
from reachlens.functions.time import age_bucket, month_diff
from reachlens.operators.approx import approx_distinct_counts
from reachlens.operators.filters import CONTENT_SERVICES, REPORT_CHANNELS, REPORT_USER_TYPES
from reachlens.plans import PERIOD

CLICK_RATE_KEYS = ("campaign_id", "Speciality", "service_name", "campaign_content_id", "usertype")
AGE_KEYS = ("service_name", "campaign_content_id", "Speciality", "month_diff")
TEMPLATE_KEYS = ("service_name", "campaign_content_id", "channel_name", "template_content")
MEASURES = ("count_uid", "distinct_uid", "count_user_clicked", "unique_campaign_id")


def _period_bounds(col: str = "final_datetime"):
    """Send time inside the month of the row's period tag."""
    start = F.to_timestamp_ntz(F.concat(F.col(PERIOD), F.lit("-01 00:00:00")))
    return (F.col(col) >= start) & (F.col(col) < F.add_months(start.cast("date"), 1).cast("timestamp_ntz"))


def target_month_rows(fact: DataFrame) -> DataFrame:
    """Fact rows sent inside their period's month on a reported channel."""
    return fact.where(_period_bounds() & F.col("channel_name").isin(list(REPORT_CHANNELS)))


def with_profile(rows: DataFrame, profile: DataFrame, columns=("Speciality", "usertype", "State")) -> DataFrame:
    """Left join of the user profile by uid; unknown users get nulls."""
    p = profile.select(F.col("uid").alias("__profile_uid"), *columns)
    return rows.join(p, rows["uid"] == p["__profile_uid"], "left").drop("__profile_uid")


def _click_rate(rows: DataFrame, segment: str) -> DataFrame:
    keys = [PERIOD, "campaign_id", segment, "service_name", "campaign_content_id", "usertype"]
    grouped = rows.groupBy(*keys).agg(
        F.countDistinct("uid").alias("uid_count"),
        F.sum("user_clicked").cast("bigint").alias("user_clicked_count"),
    )
    return grouped.withColumn("click_rate", click_rate_percent("user_clicked_count", "uid_count"))


def click_rate_summary(fact: DataFrame, profile: DataFrame, segment: str = "Speciality") -> DataFrame:
    """Click rate of each target-month SMS or WhatsApp campaign by ``segment``
    (Speciality, or State), service, content and user type, for doctors and
    medical students.  ``user_clicked_count`` sums clicked fact rows, so a
    user counts once per link and the rate can pass 100."""
    rows = with_profile(
        target_month_rows(fact).select(
            PERIOD, "final_datetime", "campaign_id", "service_name", "campaign_content_id", "uid", "user_clicked"
        ),
        profile,
        (segment, "usertype"),
    ).where(F.col("usertype").isin(list(REPORT_USER_TYPES)) & F.col(segment).isNotNull())
    return _click_rate(rows, segment)


def content_rows(fact: DataFrame, publication: DataFrame) -> DataFrame:
    """Target-month fact rows of in-scope services and dated content, with the
    content's age at send."""
    rows = target_month_rows(fact).where(
        F.col("service_name").isin(list(CONTENT_SERVICES)) & (F.col("campaign_content_id") != 0)
    ).select(
        PERIOD,
        "final_datetime",
        "campaign_id",
        "service_name",
        "campaign_content_id",
        "channel_name",
        "template_content",
        "uid",
        "user_clicked",
    )
    cond = (rows["service_name"] == publication["__service"]) & (
        rows["campaign_content_id"] == publication["__content_id"]
    )
    dated = rows.join(publication, cond, "inner").drop("__service", "__content_id")
    return dated.withColumn("month_diff", age_bucket(month_diff("final_datetime", "publication_date")))


def _measures(rows: DataFrame, keys) -> DataFrame:
    return rows.groupBy(PERIOD, *keys).agg(
        F.count("uid").alias("count_uid"),
        F.countDistinct("uid").alias("distinct_uid"),
        F.sum("user_clicked").cast("bigint").alias("count_user_clicked"),
        F.countDistinct("campaign_id").alias("unique_campaign_id"),
    )


def report_date():
    """``01-MM-YYYY`` label of the period tag."""
    return F.concat(F.lit("01-"), F.substring(PERIOD, 6, 2), F.lit("-"), F.substring(PERIOD, 1, 4))


def speciality_age_report(fact: DataFrame, profile: DataFrame, publication: DataFrame) -> DataFrame:
    """Engagement with in-scope content by service, content, speciality and
    content age bucket at send time; recipients without a speciality drop out."""
    rows = with_profile(content_rows(fact, publication), profile, ("Speciality",)).where(F.col("Speciality").isNotNull())
    return _measures(rows, AGE_KEYS).withColumn("Date", report_date())


def template_report(fact: DataFrame, publication: DataFrame) -> DataFrame:
    """Same rows as the speciality report before its speciality condition, by
    service, content, channel and exact template text (null is its own group)."""
    rows = content_rows(fact, publication)
    return _measures(rows, TEMPLATE_KEYS).withColumn("Date", report_date())


def campaign_click_rate(fact: DataFrame) -> DataFrame:
    """Per campaign: fact rows, distinct recipients, distinct clickers, clicked
    rows and the share of recipients who clicked."""
    g = fact.groupBy(PERIOD, "campaign_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("uid").alias("recipients"),
        F.countDistinct(F.when(F.col("user_clicked") == 1, F.col("uid"))).alias("clickers"),
        F.sum("user_clicked").cast("bigint").alias("clicked_rows"),
    )
    return g.withColumn("click_rate", click_rate_percent("clickers", "recipients"))


def approx_campaign_recipients(fact: DataFrame) -> DataFrame:
    """Per campaign: approximate recipients and clickers, exact row count."""
    return approx_distinct_counts(
        fact,
        [PERIOD, "campaign_id"],
        {
            "approx_recipients": F.col("uid"),
            "approx_clickers": F.when(F.col("user_clicked") == 1, F.col("uid")),
        },
        {"fact_rows": F.count(F.lit(1))},
    )


def monthly_click_trend(fact: DataFrame) -> DataFrame:
    """Sends and clicks per send month and service over the year to date."""
    return fact.groupBy(
        PERIOD, F.trunc("final_datetime", "month").alias("send_month"), "service_name"
    ).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("uid").alias("recipients"),
        F.sum("user_clicked").cast("bigint").alias("clicked_rows"),
        F.countDistinct("campaign_id").alias("campaigns"),
    )


def user_engagement_profile(fact: DataFrame) -> DataFrame:
    """Per recipient: messages and campaigns received, campaigns clicked, last click."""
    return fact.groupBy(PERIOD, "uid").agg(
        F.countDistinct("temp_id").alias("messages"),
        F.countDistinct("campaign_id").alias("campaigns"),
        F.countDistinct(F.when(F.col("user_clicked") == 1, F.col("campaign_id"))).alias("clicked_campaigns"),
        F.max("click_date").alias("last_click_date"),
    )


def delivery_funnel(status: DataFrame, base: DataFrame) -> DataFrame:
    """Messages and recipients by campaign channel and best status."""
    channels = base.select(PERIOD, "campaign_id", "channel_name")
    joined = status.join(channels, [PERIOD, "campaign_id"], "left")
    return joined.groupBy(PERIOD, "channel_name", "status").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("uid").alias("recipients"),
    )


def link_performance(links: DataFrame, fact: DataFrame, url_visits: DataFrame) -> DataFrame:
    """Per campaign link: recipients and clickers from the fact against all its
    visits and distinct real visitors."""
    link_ids = links.select(PERIOD, "shorturl_id").distinct()
    reached = fact.groupBy(PERIOD, "shorturl_id").agg(
        F.countDistinct("uid").alias("recipients"),
        F.countDistinct(F.when(F.col("user_clicked") == 1, F.col("uid"))).alias("clickers"),
    )
    visits = url_visits.join(
        links.select(F.col("shorturl_id").alias("short_url_id")).distinct(), "short_url_id", "left_semi"
    ).groupBy(F.col("short_url_id").alias("shorturl_id")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct(F.when(F.col("uid") != 0, F.col("uid"))).alias("visitors"),
    )
    out = link_ids.join(reached, [PERIOD, "shorturl_id"], "left").join(visits, "shorturl_id", "left")
    return out.select(
        PERIOD,
        "shorturl_id",
        F.coalesce("recipients", F.lit(0)).cast("bigint").alias("recipients"),
        F.coalesce("clickers", F.lit(0)).cast("bigint").alias("clickers"),
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
    )


# Days after the send date beyond which a click counts as late.
LATE_CLICK_DAYS = 30


def late_click_share(fact: DataFrame, days: int = LATE_CLICK_DAYS) -> DataFrame:
    """Per campaign channel: clicked fact rows, those whose local click date is
    more than ``days`` after the send date, those before it, and the late
    share in percent (two decimals, halves to even).  Any click counts toward
    the click rate, so this shows how much of it comes long after the send."""
    clicked = fact.where(F.col("user_clicked") == 1)
    gap = F.datediff("click_date", "final_date")
    g = clicked.groupBy(PERIOD, "channel_name").agg(
        F.count(F.lit(1)).alias("clicked_rows"),
        F.count(F.when(gap > days, 1)).alias("late_rows"),
        F.count(F.when(gap < 0, 1)).alias("before_send_rows"),
    )
    return g.withColumn("late_share", click_rate_percent("late_rows", "clicked_rows"))


def template_click_rate(fact: DataFrame) -> DataFrame:
    """Per channel and template of the target month's SMS and WhatsApp sends:
    campaigns, distinct recipients, distinct clickers and their share."""
    rows = target_month_rows(fact)
    g = rows.groupBy(PERIOD, "channel_name", "template_name").agg(
        F.countDistinct("campaign_id").alias("campaigns"),
        F.countDistinct("uid").alias("recipients"),
        F.countDistinct(F.when(F.col("user_clicked") == 1, F.col("uid"))).alias("clickers"),
    )
    return g.withColumn("click_rate", click_rate_percent("clickers", "recipients"))
