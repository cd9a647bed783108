"""Physical plans: built-in expressions only, no pair-producing joins, and
filters and projections that reach the Parquet scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reachlens.plans import content as cnt
from reachlens.plans import monthly
from reachlens.plans.messages import resolve_messages
from reachlens.plans.monthly import MonthlyRun
from reachlens.sources import Sources
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def run(spark, out_dir, monkeypatch):
    monkeypatch.setattr(monthly, "SHARED", ())  # nothing is saved in between: one plan shows the whole chain
    return MonthlyRun(Sources(spark, data_dir("sf0.01")), "2025-06", out_dir, save=())


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are planned when no side is small."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("report", ["click_rate_summary", "speciality_age_report", "template_report"])
def test_reports_plan_without_udfs_or_pair_joins(run, report):
    plan = _plan(getattr(run, report)())
    for op in FORBIDDEN:
        assert op not in plan, op


def test_texts_join_the_fact_after_the_clicks(spark, run, no_broadcast):
    fact = run.fact()
    plan = _plan(fact).splitlines()
    shuffle = next(k for k, line in enumerate(plan) if "Exchange hashpartitioning" in line and "uid#" in line and "shorturl_id#" in line)
    shuffled = next(line for line in plan[shuffle:] if "Project [" in line)
    assert "channel_name#" in shuffled and "template_content#" not in shuffled
    assert "template_content#" not in _plan(fact.select("uid", "user_clicked"))


def test_a_hot_transaction_is_spread_over_tasks(spark, no_broadcast):
    made_up = spark.range(20_000).select(
        F.lit("tx").alias("transaction_id"), "id", F.lit("2025-06-01 00:00:00").cast("timestamp_ntz").alias("created_at"),
        F.lit("primary").alias("store"),
    )
    ids = spark.createDataFrame([("2025-06", 1, "tx", 0), ("2025-06", 2, "none", 0)], "period string, campaign_id long, transaction_id string, pos int")
    resolved = resolve_messages(ids, made_up).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in resolved) == 20_000 and max(r["count"] for r in resolved) < 10_000


def test_campaign_window_reaches_the_scan(run):
    plan = _plan(run.base())
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "campaigns.parquet" in line)
    assert "GreaterThanOrEqual(final_datetime" in scan and "LessThan(final_datetime" in scan


def test_catalogue_scans_activities_once_and_prunes_columns(spark):
    s = Sources(spark, data_dir("sf0.01"))
    df = cnt.content_catalog(s["content_items"], s["code_lookups"], s["content_tags"], s["user_activities"])
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan" in line and "user_activities.parquet" in line]
    assert len(scans) == 1
    assert "activity_at" not in scans[0].split("ReadSchema:")[1]
    for op in FORBIDDEN:
        assert op not in plan


def test_visit_scan_reads_only_needed_columns(run):
    plan = _plan(run.clicks())
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "url_visits.parquet" in line)
    assert "struct<short_url_id:bigint,uid:bigint,visited_at:timestamp_ntz>" in scan
