"""Runnable jobs: each takes a Spark session and the folder holding the source
tables (``<name>.parquet``) and returns a DataFrame.

Jobs that build stage tables save them under an output folder: the
``output_dir`` argument when given, else a folder inside the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster is
shared storage.

Jobs of the monthly run report on ``period`` (``YYYY-MM``, or ``"last month"``
for the calendar month before today), by default :data:`DEFAULT_PERIOD`.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.codes import decode_crm_status, decode_delivery_status, decode_sending_type
from reachlens.functions.ids import transaction_id_list
from reachlens.functions.numbers import parse_content_id
from reachlens.functions.text import strip_final_suffix, strip_unicode_space, truncate_text
from reachlens.functions.time import effective_send_time, local_time, ntz_literal, time_of_day
from reachlens.operators import filters as flt
from reachlens.period import Period
from reachlens.plans import PERIOD, related
from reachlens.plans import audience as aud
from reachlens.plans import campaigns as camp
from reachlens.plans import content as cnt
from reachlens.plans import delivery as dlv
from reachlens.plans import messages as msg
from reachlens.plans import migration as mig
from reachlens.plans import quality as qa
from reachlens.plans import reports as rep
from reachlens.plans import users as usr
from reachlens.plans.monthly import MonthlyRun, latest_stage
from reachlens.sources.sinks import write_table
from reachlens.sources.tables import Sources
from reachlens.storage import checkpoint_folder

# Reporting month used when a job is run without one.
DEFAULT_PERIOD = "2025-06"
# Year rebuilt by the backfill jobs when none is given.
DEFAULT_YEAR = 2025


def output_root(spark: SparkSession) -> str:
    """Folder for saved tables: inside the session's checkpoint directory."""
    return os.path.join(checkpoint_folder(spark), "reachlens")


def monthly_run(
    spark: SparkSession,
    source_dir: str,
    period: str | Period = DEFAULT_PERIOD,
    output_dir: str | None = None,
    **options,
) -> MonthlyRun:
    """A :class:`MonthlyRun` over the tables in ``source_dir``."""
    sources = Sources(spark, source_dir)
    out = output_dir or os.path.join(output_root(spark), sources.fingerprint)
    return MonthlyRun(sources, period, out, **options)


def _saving(spark, source_dir, period, *stages, output_dir=None) -> MonthlyRun:
    """A run that keeps only ``stages`` as stage tables."""
    return monthly_run(spark, source_dir, period, output_dir, save=stages)


def _drop_period(df: DataFrame) -> DataFrame:
    return df.drop(PERIOD)


def _stage_job(spark, source_dir, period, stage: str, method: str) -> DataFrame:
    """Build and save one stage table of the period and return it."""
    run = _saving(spark, source_dir, period, stage)
    return _drop_period(getattr(run, method)())


def _stage_job_on(run: MonthlyRun, stage: str, build) -> DataFrame:
    return _drop_period(run._stage(stage, build))


def _result_job(run: MonthlyRun, name: str, df: DataFrame) -> DataFrame:
    """Save a job's result and return the saved rows."""
    return _drop_period(run.deliver(name, df))


# ---------------------------------------------------------------- columns
def strip_utm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign UTM sources without leading or trailing white space of any kind."""
    c = Sources(spark, source_dir)["campaigns"]
    return c.select("id", strip_unicode_space("campaign_utmsource").alias("campaign_utmsource"))


def strip_final_suffix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short-link campaign names with one trailing '_final' removed."""
    d = Sources(spark, source_dir)["link_dictionary"]
    return d.select("url_key", strip_final_suffix("campaign").alias("campaign"))


def truncate_description(spark: SparkSession, source_dir: str) -> DataFrame:
    """Content descriptions cut to 200 characters, '' for none."""
    i = Sources(spark, source_dir)["content_items"]
    return i.select("content_type", "item_id", truncate_text("description").alias("description"))


def effective_send_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign's scheduled time, else its final time."""
    c = Sources(spark, source_dir)["campaigns"]
    return c.select("id", effective_send_time().alias("send_time"))


def split_date_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign's send time as a date and an HH:mm:ss text."""
    c = Sources(spark, source_dir)["campaigns"]
    send = effective_send_time()
    return c.select("id", F.to_date(send).alias("final_date"), time_of_day(send).alias("final_time"))


def shift_local_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link visits with their local time, 5 hours 30 minutes after the stored time."""
    v = Sources(spark, source_dir)["url_visits"]
    return v.select("short_url_id", "uid", "visited_at", local_time("visited_at").alias("local_time"))


def content_age_at_send(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar-month age of each campaign's content at send, with its bucket."""
    s = Sources(spark, source_dir)
    return qa.content_age_at_send(s["campaigns"], s["code_lookups"], s["content_items"])


def content_age_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of campaigns that promote content older than three months, per send month and service."""
    s = Sources(spark, source_dir)
    return qa.content_age_trend(s["campaigns"], s["code_lookups"], s["content_items"])


def explode_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per transaction id of each campaign's request-id field."""
    c = Sources(spark, source_dir)["campaigns"]
    return c.select(
        "id", F.posexplode(transaction_id_list("final_request_id")).alias("pos", "transaction_id")
    ).select("id", F.col("pos").cast("int").alias("pos"), "transaction_id")


def coerce_content_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign content ids as integers: null is 0, bad text is null."""
    c = Sources(spark, source_dir)["campaigns"]
    return c.select("id", parse_content_id("campaign_content_id").alias("content_id"))


def decode_delivery_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery events with their status label."""
    d = Sources(spark, source_dir)["delivery_log"]
    return d.select("temp_id", "status", decode_delivery_status("status").alias("status_label"), "uid", "channel", "store")


def decode_crm_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physicians with their CRM status label."""
    p = Sources(spark, source_dir)["physicians"]
    return p.select("uid", decode_crm_status("crmstatus").alias("crmstatus"))


def decode_sending_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns with their sending type label."""
    c = Sources(spark, source_dir)["campaigns"]
    return c.select("id", decode_sending_type().alias("sending_type"))


# ---------------------------------------------------------------- filters
def ytd_window_filter(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Campaigns with a final time from 1 January to the end of the period's month."""
    return flt.ytd_window(Sources(spark, source_dir)["campaigns"], Period.parse(period))


def month_window_filter(
    spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD, include_january: bool = False
) -> DataFrame:
    """Campaigns whose send month lies between February and the period's month, any year."""
    return flt.month_window(Sources(spark, source_dir)["campaigns"], Period.parse(period), include_january)


def target_month_filter(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Campaigns sent inside the period's month."""
    return flt.target_month(Sources(spark, source_dir)["campaigns"], Period.parse(period))


def test_link_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link entries with a service code that are not self-test or A/B variants."""
    return flt.test_link_filter(Sources(spark, source_dir)["link_dictionary"])


def complete_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link entries with every field the click attribution needs."""
    d = Sources(spark, source_dir)["link_dictionary"]
    return flt.complete_rows(d, ["url_key", "service_code", "page_id", "user_name", "campaign", "created_at"])


def scope_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns on SMS or WhatsApp for one of the seven content services with a real content id."""
    s = Sources(spark, source_dir)
    named = camp.campaign_dimensions(s["campaigns"], s["code_lookups"])
    content_id = F.when(F.col("campaign_content_id").isNotNull(), parse_content_id("campaign_content_id"))
    return named.select("id", "service_name", "channel_name", content_id.alias("content_id")).where(
        flt.one_of("channel_name", flt.REPORT_CHANNELS)
        & flt.one_of("service_name", flt.CONTENT_SERVICES)
        & F.col("content_id").isNotNull()
        & (F.col("content_id") != 0)
    )


# ---------------------------------------------------------------- lookups
def campaign_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns with service, department, campaign type and channel names."""
    s = Sources(spark, source_dir)
    return camp.campaign_dimensions(s["campaigns"], s["code_lookups"]).select(
        "id", "service_name", "department_name", "campaign_type", "channel_name"
    )


def campaign_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns with the template of their channel."""
    s = Sources(spark, source_dir)
    return camp.campaign_templates(s["campaigns"], s["templates"]).select("id", "template_name", "template_content")


def user_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Speciality, user type and state of every user."""
    s = Sources(spark, source_dir)
    return usr.user_profile(s["physicians"], s["code_lookups"])


def content_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category name of every content item."""
    s = Sources(spark, source_dir)
    return cnt.content_category(s["content_items"], s["code_lookups"]).select(
        "content_type", "item_id", "category_name"
    )


def content_specialities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct speciality names of each content item."""
    s = Sources(spark, source_dir)
    return cnt.content_specialities(s["content_items"], s["code_lookups"])


def content_tag_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary and secondary tag names of each content item."""
    s = Sources(spark, source_dir)
    return cnt.content_tag_lists(s["content_tags"], s["code_lookups"])


def content_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time reach and popularity of each content item."""
    return cnt.content_reach(Sources(spark, source_dir)["user_activities"])


def union_content_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """All content types in one table, each with its own fields."""
    return cnt.union_content_types(Sources(spark, source_dir)["content_items"])


def user_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The physician dimension, saved as the user stage table."""
    return monthly_run(spark, source_dir).users()


def user_extract_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saves the physician dimension and returns the number of rows written."""
    run = monthly_run(spark, source_dir)
    run.users()
    rows = [r for r in run.ledger if r[0] == "users"][-1][2]
    return spark.createDataFrame([(rows,)], "rows bigint")


def content_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The content catalogue, saved as a stage table and written as a CSV report."""
    run = monthly_run(spark, source_dir)
    run.write_catalog_report()
    return run.catalog()


# ---------------------------------------------------------------- monthly stages
def campaign_base(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The base stage table of the period."""
    return _stage_job(spark, source_dir, period, "campaign_base", "base")


def campaign_links(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The link stage table of the period."""
    return _stage_job(spark, source_dir, period, "campaign_links", "links")


def resolve_messages(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The raw message stage table of the period."""
    return _stage_job(spark, source_dir, period, "messages_raw", "messages_raw")


def unresolved_transactions(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Transaction ids of the period the primary message store cannot fully answer."""
    run = _saving(spark, source_dir, period)
    ids = camp.transaction_ids(run.base())
    return _result_job(run, "unresolved_transactions", msg.unresolved_transactions(ids, run.sources["message_temp"]))


def keyed_scan(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Delivery events of the period's resolved messages, from both stores."""
    run = _saving(spark, source_dir, period)
    logs = dlv.period_logs(run.messages_raw(), run.sources["delivery_log"])
    return _result_job(run, "keyed_scan", logs.withColumn(PERIOD, F.lit(run.labels[0])))


def resolve_delivery_logs(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The delivery log stage table of the period."""
    return _stage_job(spark, source_dir, period, "delivery_logs", "delivery_logs")


def dedup_messages(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The deduplicated message stage table of the period."""
    return _stage_job(spark, source_dir, period, "messages", "messages")


def best_status(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The delivery status stage table of the period."""
    return _stage_job(spark, source_dir, period, "delivery_status", "status")


def last_click(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The click stage table of the period."""
    return _stage_job(spark, source_dir, period, "last_clicks", "clicks")


def delivery_join(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Recipients of the period before clicks."""
    from reachlens.plans import engagement as eng

    run = _saving(spark, source_dir, period)
    joined = eng.delivery_join(run.links(), run.messages(), run.status()).select(PERIOD, *eng.RECIPIENT_COLUMNS)
    return _result_job(run, "delivery_join", joined)


def recipient_clicks(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Last clicks made by recipients of the link."""
    from reachlens.plans import engagement as eng

    run = _saving(spark, source_dir, period)
    recipients = eng.delivery_join(run.links(), run.messages(), run.status()).select(
        PERIOD, F.col("shorturl_id").alias("short_url_id"), "uid"
    )
    kept = run.clicks().join(recipients, [PERIOD, "short_url_id", "uid"], "left_semi")
    return _result_job(run, "recipient_clicks", kept)


def publication_join(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The period's campaigns with the publication date of their content."""
    run = _saving(spark, source_dir, period)
    base = run.base().where(F.col("campaign_content_id") != 0)
    pub = run.publication()
    cond = (base["service_name"] == pub["__service"]) & (base["campaign_content_id"] == pub["__content_id"])
    joined = base.join(pub, cond, "inner").select(
        PERIOD, "campaign_id", "service_name", "campaign_content_id", "publication_date"
    )
    return _result_job(run, "publication_join", joined)


def engagement_fact(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The engagement fact of the period."""
    return _stage_job(spark, source_dir, period, "engagement_fact", "fact")


# ---------------------------------------------------------------- reports
def click_rate_summary(
    spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD, output_dir: str | None = None
) -> DataFrame:
    """Click rate by campaign, speciality, service, content and user type; written as a report."""
    run = _saving(spark, source_dir, period, output_dir=output_dir)
    saved = run.deliver("click_rate_summary", run.click_rate_summary())
    run.write_report("click_rate_summary", saved)
    return _drop_period(saved).orderBy(F.col("click_rate").desc(), *rep.CLICK_RATE_KEYS)


def speciality_age_report(
    spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD, output_dir: str | None = None
) -> DataFrame:
    """Engagement by service, content, speciality and content age; written as a report."""
    run = _saving(spark, source_dir, period, output_dir=output_dir)
    saved = run.deliver("speciality_age_report", run.speciality_age_report())
    run.write_report("speciality_age_report", saved)
    return _drop_period(saved).orderBy(*rep.AGE_KEYS)


def template_report(
    spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD, output_dir: str | None = None
) -> DataFrame:
    """Engagement by service, content, channel and template text; written compressed."""
    run = _saving(spark, source_dir, period, output_dir=output_dir)
    saved = run.deliver("template_report", run.template_report())
    run.write_report("template_report", saved, compression="gzip")
    return _drop_period(saved).orderBy(*rep.TEMPLATE_KEYS)


def click_rate_by_state(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The click-rate summary segmented by the recipient's state."""
    run = _saving(spark, source_dir, period)
    return _result_job(run, "click_rate_by_state", run.click_rate_summary("State"))


def campaign_click_rate(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Recipients, clickers and click rate per campaign of the period."""
    run = _saving(spark, source_dir, period)
    return _result_job(run, "campaign_click_rate", rep.campaign_click_rate(run.fact()))


def approx_campaign_recipients(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Approximate recipients and clickers per campaign of the period."""
    run = _saving(spark, source_dir, period)
    return _result_job(run, "approx_campaign_recipients", rep.approx_campaign_recipients(run.fact()))


def monthly_click_trend(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Sends and clicks per send month and service, year to date."""
    run = _saving(spark, source_dir, period)
    return _result_job(run, "monthly_click_trend", rep.monthly_click_trend(run.fact()))


def user_engagement_profile(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Messages, campaigns and clicks per recipient of the period."""
    run = _saving(spark, source_dir, period)
    return _result_job(run, "user_engagement_profile", rep.user_engagement_profile(run.fact()))


def late_click_share(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Share of the period's clicks that come more than 30 days after the send, per channel."""
    run = _saving(spark, source_dir, period)
    return _result_job(run, "late_click_share", rep.late_click_share(run.fact()))


def template_click_rate(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Recipients, clickers and click rate per channel and template of the target month."""
    run = _saving(spark, source_dir, period)
    return _result_job(run, "template_click_rate", rep.template_click_rate(run.fact()))


def campaign_content_uptake(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """How many recipients of each campaign began to use the promoted content after the send."""
    run = _saving(spark, source_dir, period)
    return _result_job(run, "campaign_content_uptake", aud.campaign_content_uptake(run.fact(), run.sources["user_activities"]))


def channel_switch_effect(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Click rates of SMS and WhatsApp among users reached on both in a month."""
    run = _saving(spark, source_dir, period)
    return _result_job(run, "channel_switch_effect", aud.channel_switch_effect(run.fact()))


def audience_coverage(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """How much of each speciality and state the month's campaigns reached, and which active users they missed."""
    run = _saving(spark, source_dir, period)
    return aud.audience_coverage(run.fact(), run.profile(), run.sources["user_activities"], run.periods[0])


def message_fatigue(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Click rate of the month's sends by the number of campaigns the user got in the 30 days before."""
    run = _saving(spark, source_dir, period)
    return _result_job(run, "message_fatigue", aud.message_fatigue(run.fact()))


def new_content_audience(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD, size: int = 100) -> DataFrame:
    """The physicians whose past use fits each item published in the month best, up to ``size`` an item."""
    s = Sources(spark, source_dir)
    tables = [s[name] for name in ("content_items", "content_tags", "user_activities", "physicians")]
    return aud.new_content_audience(*tables, Period.parse(period), size)


def delivery_funnel(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Messages by channel and best delivery status."""
    run = _saving(spark, source_dir, period)
    return _result_job(run, "delivery_funnel", rep.delivery_funnel(run.status(), run.base()))


def link_performance(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Recipients and clickers against all visits per campaign link."""
    run = _saving(spark, source_dir, period)
    return _result_job(run, "link_performance", rep.link_performance(run.links(), run.fact(), run.sources["url_visits"]))


def content_reach_by_speciality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active users per content type and user speciality."""
    s = Sources(spark, source_dir)
    acts = cnt.registered_activities(s["user_activities"])
    prof = usr.user_profile(s["physicians"], s["code_lookups"]).select(
        F.col("uid").alias("user_data_id"), "Speciality"
    )
    return acts.join(prof, "user_data_id", "left").groupBy("content_type", "Speciality").agg(
        F.countDistinct("user_data_id").alias("users"),
        F.count(F.lit(1)).alias("activities"),
        F.countDistinct("activity_page_id").alias("items"),
    )


def related_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every content item the ten items whose users overlap most with its own."""
    return related.related_content(Sources(spark, source_dir)["user_activities"])


def approx_content_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate reach and exact popularity per content item."""
    from reachlens.operators.approx import approx_distinct_counts

    acts = cnt.registered_activities(Sources(spark, source_dir)["user_activities"]).withColumnRenamed(
        "activity_page_id", "type_id"
    )
    return approx_distinct_counts(
        acts,
        ["content_type", "type_id"],
        {"approx_reach": F.col("user_data_id")},
        {"popularity": F.count(F.lit(1))},
    )


# ---------------------------------------------------------------- data quality
def campaign_rejects(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Year-to-date campaigns the base stage drops, with the reason; saved as a quarantine table."""
    run = _saving(spark, source_dir, period, "campaign_rejects")
    rejects = qa.campaign_rejects(run.sources["campaigns"], run.periods)
    return _stage_job_on(run, "campaign_rejects", lambda: rejects)


def campaign_report_trace(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Whether each campaign of the month reached the content reports and, if not, which stage lost it."""
    run = _saving(spark, source_dir, period)
    return qa.campaign_report_trace(
        run.sources["campaigns"], run.base(), run.links(), run.messages(), run.fact(), run.publication(), run.periods[0]
    )


def malformed_request_ids(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Campaigns whose request-id field is not JSON.  ``strict`` fails the run when any exists."""
    bad = qa.malformed_request_ids(Sources(spark, source_dir)["campaigns"])
    if strict:
        found = bad.limit(5).collect()
        if found:
            raise ValueError(f"malformed request-id fields, e.g. campaigns {[r.id for r in found]}")
    return bad


def unmatched_links(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Link entries that reach no campaign of the period or have no short url."""
    run = _saving(spark, source_dir, period)
    s = run.sources
    return _result_job(run, "unmatched_links", qa.unmatched_links(run.base(), s["link_dictionary"], s["short_urls"], run.periods))


# ---------------------------------------------------------------- incremental tables
def _state_dir(spark: SparkSession, source_dir: str, name: str, output_dir: str | None) -> str:
    root = output_dir or os.path.join(output_root(spark), Sources(spark, source_dir).fingerprint)
    return os.path.join(root, "incremental", name)


def _streamed(spark, source_dir, table, make, name, output_dir, max_files_per_trigger=None):
    from reachlens.sources.tables import stream_table
    from reachlens.streaming.keyed import stream_into

    root = _state_dir(spark, source_dir, name, output_dir)
    target = make(spark, os.path.join(root, "table"))
    events = stream_table(spark, source_dir, table, max_files_per_trigger)
    stream_into(target, events, os.path.join(root, "checkpoint"))
    # Every batch is committed once the run stops, so folding them into a
    # snapshot now keeps later reads to the snapshot plus new batches.
    target.compact()
    return target.current()


def streaming_last_click(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Latest local-time visit per short link and user, maintained from the visit stream."""
    from reachlens.streaming.keyed import last_click_table

    return _streamed(spark, source_dir, "url_visits", last_click_table, "last_click", output_dir)


def streaming_best_status(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Most advanced delivery status per message, maintained from the delivery event stream."""
    from reachlens.streaming.keyed import best_status_table

    return _streamed(spark, source_dir, "delivery_log", best_status_table, "best_status", output_dir)


def streaming_content_reach(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Content reach and popularity, maintained from the activity stream."""
    from reachlens.streaming.keyed import reach_table

    return _streamed(spark, source_dir, "user_activities", reach_table, "content_reach", output_dir)


def streaming_daily_link_visits(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Visits and visitors per link and local day, maintained from the visit stream."""
    from reachlens.streaming.keyed import daily_visits_table

    return _streamed(spark, source_dir, "url_visits", daily_visits_table, "daily_link_visits", output_dir)


def _two_loads(df: DataFrame, ts: str) -> tuple[DataFrame, DataFrame]:
    """Split a table into an earlier and a later load at the midpoint of ``ts``
    (rows with a null time go to the later load)."""
    bounds = df.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
    if bounds["lo"] is None:
        return df, df.limit(0)
    cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    first = F.col(ts) < ntz_literal(cut)
    return df.where(first), df.where(~first | F.col(ts).isNull())


def upsert_last_clicks(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merges the visit table into a stored last-click table in two loads, then
    replays the second load to show that a repeated merge changes nothing."""
    from reachlens.streaming.keyed import last_click_table

    table = last_click_table(spark, os.path.join(_state_dir(spark, source_dir, "upsert_last_clicks", output_dir), "table"))
    early, late = _two_loads(Sources(spark, source_dir)["url_visits"], "visited_at")
    table.merge(early, 0)
    table.merge(late, 1)
    table.merge(late, 1)
    return table.current().select("short_url_id", "uid", "last_visit")


def merge_delivery_status(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merges delivery events into a stored best-status table in two loads, then
    replays the first load to show that a repeated merge changes nothing."""
    from reachlens.streaming.keyed import best_status_table

    table = best_status_table(spark, os.path.join(_state_dir(spark, source_dir, "merge_delivery_status", output_dir), "table"))
    logs = Sources(spark, source_dir)["delivery_log"]
    primary = F.col("store").eqNullSafe("primary")
    table.merge(logs.where(primary), 0)
    table.merge(logs.where(~primary), 1)
    table.merge(logs.where(primary), 0)
    return table.current().select("temp_id", "status", "uid", "channel", "store")


def fallback_migration(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes both primary stores anew with all that only the fallback stores can answer, in a new folder
    within ``output_dir`` that later runs can read as their source; returns the copied rows."""
    s = Sources(spark, source_dir)
    out = os.path.join(_state_dir(spark, source_dir, "fallback_migration", output_dir), uuid.uuid4().hex)
    copied = []
    for name, choose, key in (("message_temp", mig.messages_to_copy, "id"), ("delivery_log", mig.events_to_copy, "temp_id")):
        write_table(choose(s[name]), os.path.join(out, "copied", name))
        rows = spark.read.schema(s[name].schema).parquet(os.path.join(out, "copied", name))
        write_table(mig.primary_store(s[name], rows), os.path.join(out, f"{name}.parquet"))
        copied.append(mig.copied_rows(name, rows, key))
    return copied[0].unionByName(copied[1])


# ---------------------------------------------------------------- whole runs
def click_rate_backfill(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, output_dir: str | None = None
) -> DataFrame:
    """The click-rate summary of every month of ``year`` in one job, each month
    written under its own period."""
    run = monthly_run(spark, source_dir, Period.months_of(year), output_dir, reports_only=True, save=())
    saved = run.deliver("click_rate_summary", run.click_rate_summary())
    run.write_report("click_rate_summary", saved)
    return saved


def speciality_age_backfill(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, output_dir: str | None = None
) -> DataFrame:
    """The speciality-by-content-age report of every month of ``year`` in one job."""
    run = monthly_run(spark, source_dir, Period.months_of(year), output_dir, reports_only=True, save=())
    saved = run.deliver("speciality_age_report", run.speciality_age_report())
    run.write_report("speciality_age_report", saved)
    return saved.select("Date", *rep.AGE_KEYS, *rep.MEASURES)


def monthly_reports(
    spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD, output_dir: str | None = None
) -> DataFrame:
    """The whole monthly run: stage tables, user dimension, content catalogue and
    the three reports; returns what was written, with row counts."""
    out = output_dir or os.path.join(output_root(spark), Sources(spark, source_dir).fingerprint, "monthly")
    return monthly_run(spark, source_dir, period, out).run_all()


def report_delivery(
    spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD, output_dir: str | None = None
) -> DataFrame:
    """Delivers the month's content reports and the catalogue into ``output_dir`` as CSV files under the
    names their readers expect, replacing those of an earlier delivery; returns what was delivered."""
    run = _saving(spark, source_dir, period, "engagement_fact")
    return run.deliver_reports(output_dir or os.path.join(run.out_dir, "delivered"))


def resume_from_stage_tables(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """A run stopped after its message stage, then resumed: the resumed run reuses
    the saved stage tables of the period and builds only the rest."""
    out = os.path.join(output_root(spark), Sources(spark, source_dir).fingerprint, "resume")
    first = monthly_run(spark, source_dir, period, out)
    first.messages_raw()
    resumed = monthly_run(spark, source_dir, period, out, resume=True)
    return resumed.run_all()


def fact_partition_write(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Runs the month before ``period`` and then ``period`` into one store
    partitioned by period: the fact and the three reports.  Each run replaces
    only its own periods.  Returns rows per saved table and period."""
    out = os.path.join(output_root(spark), Sources(spark, source_dir).fingerprint, "partitioned")
    p = Period.parse(period)
    previous = Period(p.year - 1, 12) if p.month == 1 else Period(p.year, p.month - 1)
    tables = ("engagement_fact", "click_rate_summary", "speciality_age_report", "template_report")
    for month in (previous, p):
        run = monthly_run(spark, source_dir, month, out, save=tables)
        run.fact()
        for report in tables[1:]:
            run._stage(report, getattr(run, report))
    parts = [
        latest_stage(spark, out, name).groupBy(PERIOD).count().select(F.lit(name).alias("table"), PERIOD, "count")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def report_csv_export(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Writes the template report as compressed headed CSV under its month-derived
    name and reads it back: quotes, commas, newlines and outer spaces survive."""
    from reachlens.sources.sinks import read_csv_report

    run = _saving(spark, source_dir, period)
    saved = run.deliver("template_report", run.template_report())
    (path,) = run.write_report("template_report", saved, compression="gzip")
    return read_csv_report(spark, path, saved.drop(PERIOD).schema)
