"""Who the campaigns reach, and what that changes: views of the engagement fact by user.

Each view first reduces the fact to one row per user and whatever it compares, then joins and counts
those, so many messages, links or campaigns of one user never meet a large log row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.time import ntz_literal
from reachlens.operators.filters import CONTENT_SERVICES, REPORT_CHANNELS, in_range
from reachlens.period import Period
from reachlens.plans import PERIOD
from reachlens.plans.content import REGISTRY, registered_activities, service_content_type, tag_type_label
from reachlens.plans.fitting import best_users
from reachlens.plans.reports import _period_bounds


def _clicked():
    return F.max("user_clicked").alias("clicked")


def campaign_content_uptake(fact: DataFrame, activities: DataFrame, registry=REGISTRY) -> DataFrame:
    """Per campaign with a content item: recipients, those who had used the item before the send, those
    who first used it at or after the send, how many of these clicked, and the share of newly active
    among the recipients who were not active yet (percent; null when all were)."""
    promoted = fact.where((F.col("campaign_content_id") != 0) & F.col("service_name").isin(list(CONTENT_SERVICES)))
    recipients = promoted.groupBy(
        PERIOD, "campaign_id", "final_datetime", "uid",
        service_content_type("service_name", registry).alias("content_type"),
        F.col("campaign_content_id").alias("activity_page_id"),
    ).agg(_clicked())
    # The first use decides: before the send, or else after it.
    first_uses = registered_activities(activities, registry).groupBy(
        "content_type", "activity_page_id", F.col("user_data_id").alias("uid")
    ).agg(F.min("activity_at").alias("first_use"))
    joined = recipients.join(first_uses, ["content_type", "activity_page_id", "uid"], "left")
    new = F.col("first_use") >= F.col("final_datetime")
    counts = joined.groupBy(PERIOD, "campaign_id").agg(
        F.count("uid").alias("recipients"),
        F.count(F.when(F.col("first_use") < F.col("final_datetime"), 1)).alias("already_active"),
        F.count(F.when(new, 1)).alias("newly_active"),
        F.count(F.when(new & (F.col("clicked") == 1), 1)).alias("newly_active_clickers"),
    )
    inactive = F.col("recipients") - F.col("already_active")
    return counts.withColumn("uptake_rate", F.when(inactive > 0, F.col("newly_active") / inactive * 100))


def audience_coverage(
    fact: DataFrame, profile: DataFrame, activities: DataFrame, period: Period, registry=REGISTRY
) -> DataFrame:
    """Per speciality and state, over all known users: how many there are, how many the month's campaigns
    reached, how many of these clicked, and how many used content in the month without being reached."""
    reached = fact.where(_period_bounds() & (F.col(PERIOD) == period.label)).groupBy("uid").agg(_clicked())
    month = in_range("activity_at", period.month_start, period.next_month_start)
    active = registered_activities(activities, registry).where(month).select(
        F.col("user_data_id").alias("uid"), F.lit(True).alias("active")
    ).distinct()
    users = profile.join(reached, "uid", "left").join(active, "uid", "left")
    return users.groupBy("Speciality", "State").agg(
        F.count(F.lit(1)).alias("physicians"),
        F.count("clicked").alias("reached"),
        F.count(F.when(F.col("clicked") == 1, 1)).alias("clickers"),
        F.count(F.when(F.col("active") & F.col("clicked").isNull(), 1)).alias("active_unreached"),
    )


def channel_switch_effect(fact: DataFrame) -> DataFrame:
    """Click rate of SMS and of WhatsApp among the users who were sent campaigns on both in a month: two
    rows a month over the same recipients, so the difference lies in the channel, not in the audience."""
    rows = fact.where(F.col("channel_name").isin(list(REPORT_CHANNELS)))
    per_user = rows.groupBy(PERIOD, F.trunc("final_datetime", "month").alias("send_month"), "uid").agg(
        *[F.max(F.when(F.col("channel_name") == c, F.col("user_clicked"))).alias(c) for c in REPORT_CHANNELS]
    ).na.drop(subset=["uid", *REPORT_CHANNELS])  # null: not reached on that channel
    months = per_user.groupBy(PERIOD, "send_month").agg(
        F.count(F.lit(1)).alias("recipients"), *[F.sum(c).cast("bigint").alias(c) for c in REPORT_CHANNELS]
    )
    channels = F.explode(F.array(*[F.struct(F.lit(c).alias("channel_name"), F.col(c).alias("clickers")) for c in REPORT_CHANNELS]))
    return months.select(PERIOD, "send_month", "recipients", channels.alias("c")).select(
        PERIOD, "send_month", "c.channel_name", "recipients", "c.clickers",
        (F.col("c.clickers") / F.col("recipients") * 100).alias("click_rate"),
    )


def message_fatigue(fact: DataFrame) -> DataFrame:
    """Click rate of the month's sends by how many other campaigns the user got in the 30 days before.

    A send is one campaign to one user, so a user's window holds no more rows than there are campaigns.
    Sends at the same moment don't count for each other.
    """
    sends = fact.groupBy(PERIOD, "uid", "campaign_id", "final_datetime").agg(_clicked())
    before = F.expr(f"""count(*) over (partition by {PERIOD}, uid order by final_datetime
        range between interval '720:00:00' hour to second preceding and interval '0:00:00.000001' hour to second preceding)""")
    counted = sends.withColumn("earlier_sends", before).where(_period_bounds())
    # One row per user first: a count of distinct users would send every send over the network again.
    per_user = counted.groupBy(PERIOD, "earlier_sends", "uid").agg(F.count(F.lit(1)).alias("sends"), F.sum("clicked").alias("clicked"))
    return per_user.groupBy(PERIOD, "earlier_sends").agg(
        F.sum("sends").alias("sends"),
        F.count(F.lit(1)).alias("recipients"),
        F.sum("clicked").cast("bigint").alias("clicked_sends"),
    ).withColumn("click_rate", F.col("clicked_sends") / F.col("sends") * 100)


def new_content_audience(
    items: DataFrame, tags: DataFrame, activities: DataFrame, physicians: DataFrame, period: Period, size: int, registry=REGISTRY
) -> DataFrame:
    """For each content item published in the month, the ``size`` physicians who had used the most other
    items that share a tag with it, without those who had used the item itself.

    No row is made for each user and item: only the best users of each item leave the task that scores them.
    """
    item = ["content_type", "item_id"]
    new = items.where(in_range("published_at", period.month_start, period.next_month_start)).select(*item).distinct()
    tagged = tags.where(F.col("tag_status").isin(1, 2)).select(
        tag_type_label("content_type", registry).alias("content_type"), F.col("content_id").alias("item_id"), "mesh_id"
    ).distinct()
    uids = physicians.where("uid > 0").select("uid")
    uses = registered_activities(activities, registry).where(F.col("activity_at") < ntz_literal(period.month_start)).select(
        "content_type", F.col("activity_page_id").alias("item_id"), F.col("user_data_id").alias("uid")
    ).join(uids, "uid", "left_semi")
    scores = best_users(uses, tagged, new, physicians.count(), size, [t.label for t in registry])
    rank = F.row_number().over(Window.partitionBy(*item).orderBy(F.desc("score"), "uid"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= size).select(*item, "rank", "uid", "score")
