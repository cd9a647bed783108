"""Properties of queries whose result no single SQL statement states:
approximate counts, backfills, incremental maintenance, resume, partitioned
storage and report round trips."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from reachlens import jobs
from reachlens.plans import sql
from reachlens.sources.schemas import SCHEMAS
from reachlens.sources.sinks import read_csv_report, write_csv_report
from reachlens.streaming.keyed import best_status_table, last_click_table
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


def test_approx_content_reach_bounds(spark):
    source = data_dir("sf0.01")
    exact = {(r.content_type, r.type_id): r for r in jobs.content_reach(spark, source).collect()}
    approx = {(r.content_type, r.type_id): r for r in jobs.approx_content_reach(spark, source).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert a.popularity == e.popularity
        if e.reach <= 100:
            assert a.approx_reach == e.reach
        assert abs(a.approx_reach - e.reach) <= 0.05 * e.reach


def test_approx_campaign_recipients_bounds(spark):
    source = data_dir("sf0.01")
    exact = {r.campaign_id: r for r in jobs.campaign_click_rate(spark, source).collect()}
    approx = {r.campaign_id: r for r in jobs.approx_campaign_recipients(spark, source).collect()}
    assert set(exact) == set(approx)
    for cid, e in exact.items():
        a = approx[cid]
        assert a.fact_rows == e.fact_rows
        for got, want in ((a.approx_recipients, e.recipients), (a.approx_clickers, e.clickers)):
            if want <= 100:
                assert got == want
            assert abs(got - want) <= 0.05 * want


@pytest.mark.parametrize("month", ["2025-03", "2025-06"])
def test_click_rate_backfill_equals_monthly_runs(spark, month):
    source = data_dir("sf0.01")
    cols = ["campaign_id", "Speciality", "service_name", "campaign_content_id", "usertype",
            "uid_count", "user_clicked_count", "click_rate"]
    year = jobs.click_rate_backfill(spark, source, 2025).where(F.col("period") == month)
    single = jobs.click_rate_summary(spark, source, month)
    assert sorted(rows_of(year, cols), key=str) == sorted(rows_of(single, cols), key=str)


def test_speciality_age_backfill_equals_monthly_run(spark):
    source = data_dir("sf0.01")
    cols = ["service_name", "campaign_content_id", "Speciality", "month_diff", "count_uid",
            "distinct_uid", "count_user_clicked", "unique_campaign_id", "Date"]
    year = jobs.speciality_age_backfill(spark, source, 2025).where(F.col("Date") == "01-06-2025")
    single = jobs.speciality_age_report(spark, source, "2025-06")
    assert sorted(rows_of(year, cols), key=str) == sorted(rows_of(single, cols), key=str)


def _split_into_files(spark, source, name, target_root, parts):
    """Copy one source table into ``parts`` files under ``<target_root>/<name>.parquet/``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(source, f"{name}.parquet"))
    staged = os.path.join(target_root, "staged")
    df.repartition(parts).write.mode("overwrite").parquet(staged)
    return sorted(f for f in os.listdir(staged) if f.endswith(".parquet")), staged


def test_streaming_restart_neither_loses_nor_double_counts(spark, out_dir, tmp_path):
    source = data_dir("sf0.01")
    files, staged = _split_into_files(spark, source, "url_visits", str(tmp_path), 4)
    live = tmp_path / "live"
    table_dir = live / "url_visits.parquet"
    table_dir.mkdir(parents=True)
    for f in files[:2]:
        os.link(os.path.join(staged, f), table_dir / f)
    jobs.streaming_last_click(spark, str(live), output_dir=out_dir)
    for f in files[2:]:
        os.link(os.path.join(staged, f), table_dir / f)
    jobs.streaming_last_click(spark, str(live), output_dir=out_dir)
    result = jobs.streaming_last_click(spark, str(live), output_dir=out_dir)
    assert_same_rows(result, source, sql.STREAMING_LAST_CLICK_SQL, columns=result.columns)


def test_streaming_daily_visits_updates_late_days(spark, out_dir, tmp_path):
    source = data_dir("sf0.01")
    visits = spark.read.schema(SCHEMAS["url_visits"]).parquet(os.path.join(source, "url_visits.parquet"))
    live = tmp_path / "live" / "url_visits.parquet"
    # Newest visits arrive first, the oldest ones last, so later batches
    # correct days already reported.
    cut = visits.agg(F.expr("percentile_approx(visited_at, 0.5)")).first()[0]
    visits.where(F.col("visited_at") >= F.lit(cut)).write.mode("append").parquet(str(live))
    first = jobs.streaming_daily_link_visits(spark, str(live.parent), output_dir=out_dir).count()
    visits.where(F.col("visited_at") < F.lit(cut)).write.mode("append").parquet(str(live))
    result = jobs.streaming_daily_link_visits(spark, str(live.parent), output_dir=out_dir)
    assert result.count() >= first
    assert_same_rows(result, source, sql.STREAMING_DAILY_LINK_VISITS_SQL, columns=result.columns)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_merges_do_not_depend_on_the_split(spark, tmp_path, parts):
    source = data_dir("odd")
    visits = spark.read.schema(SCHEMAS["url_visits"]).parquet(os.path.join(source, "url_visits.parquet"))
    logs = spark.read.schema(SCHEMAS["delivery_log"]).parquet(os.path.join(source, "delivery_log.parquet"))
    clicks = last_click_table(spark, str(tmp_path / "clicks"))
    status = best_status_table(spark, str(tmp_path / "status"))
    batch = F.pmod(F.xxhash64(*visits.columns), F.lit(parts))
    for i in range(parts):
        clicks.merge(visits.where(batch == i), i)
        clicks.merge(visits.where(batch == i), i)
    lb = F.pmod(F.xxhash64(*logs.columns), F.lit(parts))
    for i in reversed(range(parts)):
        status.merge(logs.where(lb == i), i)
    assert_same_rows(clicks.current(), source, sql.STREAMING_LAST_CLICK_SQL,
                     columns=["short_url_id", "uid", "last_visit", "visits"])
    assert_same_rows(status.current(), source, sql.STREAMING_BEST_STATUS_SQL,
                     columns=["temp_id", "status", "uid", "channel", "store", "events"])


def test_resume_reuses_saved_stages(spark):
    source = data_dir("sf0.01")
    ledger = {r.step: r for r in jobs.resume_from_stage_tables(spark, source).collect()}
    assert ledger["campaign_base"].reused and ledger["messages_raw"].reused
    assert not ledger["engagement_fact"].reused and ledger["engagement_fact"].rows > 0
    fresh = jobs.engagement_fact(spark, source).count()
    assert ledger["engagement_fact"].rows == fresh


def test_partitioned_store_keeps_other_periods(spark):
    source = data_dir("sf0.01")
    first = {(r.table, r.period): r["count"] for r in jobs.fact_partition_write(spark, source).collect()}
    again = {(r.table, r.period): r["count"] for r in jobs.fact_partition_write(spark, source).collect()}
    assert ("engagement_fact", "2025-05") in first and ("engagement_fact", "2025-06") in first
    assert first == again
    assert first[("engagement_fact", "2025-06")] == jobs.engagement_fact(spark, source).count()


def test_partitioned_store_holds_the_fact_and_reports_only(spark, out_dir, monkeypatch):
    monkeypatch.setattr(jobs, "output_root", lambda _: out_dir)
    jobs.fact_partition_write(spark, data_dir("sf0.01"))
    (stages,) = glob.glob(f"{out_dir}/*/partitioned/stages")
    assert set(os.listdir(stages)) == {"engagement_fact", "click_rate_summary", "speciality_age_report", "template_report"}


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up template texts with quotes, commas, newlines and outer spaces.
    rows = [(1, 'Say "hi", then\nleave '), (2, "  padded  "), (3, "a,b;c"), (4, None), (5, "ünïcödé\ttab")]
    df = spark.createDataFrame(rows, "id long, template_content string")
    path = str(tmp_path / "report")
    write_csv_report(df, path, compression="gzip", order_by=["id"])
    back = read_csv_report(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_report_csv_export_round_trip(spark):
    source = data_dir("sf0.01")
    back = jobs.report_csv_export(spark, source)
    cols = ["service_name", "campaign_content_id", "channel_name", "template_content", "count_uid",
            "distinct_uid", "count_user_clicked", "unique_campaign_id", "Date"]
    assert sorted(rows_of(back, cols), key=str) == sorted(rows_of(jobs.template_report(spark, source), cols), key=str)


def test_strict_request_id_validation_fails(spark):
    source = data_dir("sf0.01")
    assert jobs.malformed_request_ids(spark, source).count() > 0
    with pytest.raises(ValueError):
        jobs.malformed_request_ids(spark, source, strict=True)


def test_user_extract_count(spark):
    source = data_dir("sf0.01")
    assert jobs.user_extract_count(spark, source).first().rows == jobs.user_dimension(spark, source).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_invariants(spark, scale):
    source = data_dir(scale)
    reach = jobs.content_reach(spark, source)
    assert reach.where(F.col("reach") > F.col("popularity")).count() == 0
    age = jobs.speciality_age_report(spark, source)
    assert age.where(F.col("distinct_uid") > F.col("count_uid")).count() == 0
    tmpl = jobs.template_report(spark, source)
    total_age = age.agg(F.sum("count_uid")).first()[0] or 0
    total_tmpl = tmpl.agg(F.sum("count_uid")).first()[0] or 0
    assert total_age <= total_tmpl
    fact = jobs.engagement_fact(spark, source)
    recipients = jobs.delivery_join(spark, source)
    assert fact.count() == recipients.count()


def test_compaction_keeps_the_table(spark, tmp_path):
    source = data_dir("odd")
    visits = spark.read.schema(SCHEMAS["url_visits"]).parquet(os.path.join(source, "url_visits.parquet"))
    clicks = last_click_table(spark, str(tmp_path / "clicks"))
    batch = F.pmod(F.xxhash64(*visits.columns), F.lit(4))
    for i in range(3):
        clicks.merge(visits.where(batch == i), i)
    assert clicks.compact() == 2
    clicks.merge(visits.where(batch == 3), 3)
    clicks.merge(visits.where(batch == 1), 1)
    assert_same_rows(clicks.current(), source, sql.STREAMING_LAST_CLICK_SQL,
                     columns=["short_url_id", "uid", "last_visit", "visits"])
    assert clicks.compact() == 3
    assert_same_rows(clicks.current(), source, sql.STREAMING_LAST_CLICK_SQL,
                     columns=["short_url_id", "uid", "last_visit", "visits"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traced_rows_add_up_to_the_template_report(spark, scale):
    source = data_dir(scale)
    traced = jobs.campaign_report_trace(spark, source).agg(F.sum("report_rows")).first()[0]
    assert traced == jobs.template_report(spark, source).agg(F.sum("count_uid")).first()[0]


def test_coverage_counts_every_known_user(spark):
    source = data_dir("sf0.01")
    groups = jobs.audience_coverage(spark, source).collect()
    assert sum(r.physicians for r in groups) == jobs.user_profile(spark, source).count()
    assert all(r.clickers <= r.reached and r.reached + r.active_unreached <= r.physicians for r in groups)


def test_switching_channels_compares_the_same_users(spark):
    months = {}
    for r in jobs.channel_switch_effect(spark, data_dir("sf0.01")).collect():
        months.setdefault(r.send_month, []).append(r)
    assert months and all(len(rows) == 2 and rows[0].recipients == rows[1].recipients for rows in months.values())
