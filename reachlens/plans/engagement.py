"""The recipient-level engagement fact.

Every campaign link is paired with every message of the campaign, so a
campaign with k links and n messages yields k*n rows.  Messages are joined
to their status first (one row per message), and only then fanned out over
the few links of their campaign: the large side of every join is keyed by
message, and a very large campaign is split by adaptive skew handling
instead of landing in one task.  What else is known of a campaign joins last:
until then, rows carry keys and the short columns that reports filter by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.plans import PERIOD
from reachlens.plans.campaigns import transaction_ids

FACT_COLUMNS = (
    "campaign_id",
    "name",
    "campaign_utmsource",
    "department_name",
    "service_name",
    "campaign_content_id",
    "campaign_type",
    "channel_name",
    "final_datetime",
    "sending_type",
    "template_name",
    "template_content",
    "final_date",
    "final_time",
    "shorturl_id",
    "url_key",
    "user_name",
    "temp_id",
    "status",
    "uid",
    "channel",
    "transaction_id",
    "click_date",
    "click_time",
    "user_clicked",
)

# The same for all rows of a campaign, and not needed by reports that do without texts.
CAMPAIGN_DETAILS = (
    "name",
    "campaign_utmsource",
    "department_name",
    "campaign_type",
    "sending_type",
    "template_name",
    "template_content",
    "final_time",
)

RECIPIENT_COLUMNS = ("campaign_id", "shorturl_id", "transaction_id", "temp_id", "status", "uid", "channel")


def message_status(messages: DataFrame, status: DataFrame) -> DataFrame:
    """Each deduplicated message with its best status, uid and channel."""
    best = status.select(
        PERIOD, F.col("id").alias("temp_id"), "status", "uid", "channel"
    )
    return messages.join(best, [PERIOD, "temp_id"], "inner")


def link_transactions(links: DataFrame) -> DataFrame:
    """Campaign link rows expanded by their parsed transaction ids (repeats kept)."""
    link_cols = [c for c in links.columns if c not in (PERIOD, "campaign_id", "transaction_id")]
    link_row = F.struct(*link_cols)
    expanded = transaction_ids(links.withColumn("__link", link_row), extra=["__link"])
    return expanded.select(PERIOD, "campaign_id", "transaction_id", "__link.*")


def delivery_join(links: DataFrame, messages: DataFrame, status: DataFrame) -> DataFrame:
    """Recipients: link rows × messages × best status, before clicks."""
    return link_transactions(links).join(
        message_status(messages, status), [PERIOD, "campaign_id", "transaction_id"], "inner"
    )


def engagement_fact(
    links: DataFrame, messages: DataFrame, status: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Fact stage table: recipients with their last click on the link, if any.

    ``clicks`` is the period-tagged click stage table."""
    recipients = delivery_join(links.drop(*CAMPAIGN_DETAILS), messages, status)
    c = clicks.select(
        F.col(PERIOD).alias("__click_period"),
        F.col("short_url_id").alias("__click_link"),
        F.col("uid").alias("__click_uid"),
        F.col("date").alias("click_date"),
        F.col("time").alias("click_time"),
    )
    cond = (
        (recipients[PERIOD] == c["__click_period"])
        & (recipients["shorturl_id"] == c["__click_link"])
        & (recipients["uid"] == c["__click_uid"])
    )
    # One row for each key and a left join: Spark leaves the join out where none of them is read.
    details = links.groupBy(PERIOD, "campaign_id").agg(*[F.any_value(name).alias(name) for name in CAMPAIGN_DETAILS])
    joined = recipients.join(c, cond, "left").join(details, [PERIOD, "campaign_id"], "left")
    return joined.select(
        PERIOD,
        *FACT_COLUMNS[:-1],
        F.col("__click_link").isNotNull().cast("int").alias("user_clicked"),
    )
