"""Clicks: the latest visit of each user on each campaign link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.time import local_time, time_of_day
from reachlens.plans.delivery import keyed_scan


def link_visits(url_visits: DataFrame, links: DataFrame) -> DataFrame:
    """Visits of the links listed in ``links.shorturl_id``, at any time."""
    return keyed_scan(url_visits, links, "shorturl_id", "short_url_id")


def last_click(url_visits: DataFrame, links: DataFrame) -> DataFrame:
    """Click stage table: per (short_url_id, uid) the latest visit in local time,
    as a date and an ``HH:mm:ss`` text.  A null uid forms its own group.

    Not tagged by period: a user's last visit of a link is the same whatever
    the reporting month, so a backfill computes it once for all months.
    """
    # Reduced to one row per link and user before links meet: one link may hold a large part of all visits.
    by_user = url_visits.groupBy("short_url_id", "uid").agg(F.max("visited_at").alias("__last"))
    latest = link_visits(by_user, links)
    shifted = local_time("__last")
    return latest.select(
        "short_url_id",
        "uid",
        F.to_date(shifted).alias("date"),
        time_of_day(shifted).alias("time"),
    )
