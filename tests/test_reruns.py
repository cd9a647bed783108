"""Running a period again: new data, no data, a stopped run, another year; and where results go."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reachlens import jobs
from reachlens.functions.ids import malformed_request_ids, transaction_id_list
from reachlens.operators.approx import approx_distinct_counts
from reachlens.period import Period
from reachlens.plans.monthly import MonthlyRun, latest_stage
from reachlens.sources import Sources
from reachlens.sources.sinks import write_csv_report
from reachlens.storage import checkpoint_folder
from reachlens.streaming.keyed import last_click_table
from tests.conftest import data_dir

MONTH = "2025-06"


def test_only_whole_json_counts(spark):
    # Made-up request-id fields.
    texts = ['"a","b"', "12 34", "null,5", '["a"] x', "1e3", '["a", 7]', "null"]
    rows = spark.createDataFrame([(t,) for t in texts], "final_request_id string")
    got = [(r[0], r[1]) for r in rows.select(transaction_id_list(), malformed_request_ids()).collect()]
    assert got == [([t], True) for t in texts[:4]] + [(["1000"], False), (["a", "7"], False), ([], False)]


def test_stream_reads_plain_paths_and_uris_alike(spark, tmp_path):
    source = data_dir("sf0.001")
    plain = jobs.streaming_last_click(spark, source, str(tmp_path / "plain"))
    uri = jobs.streaming_last_click(spark, f"file://{source}", str(tmp_path / "uri"))
    assert plain.count() == uri.count() > 0


def test_empty_rerun_clears_its_period_and_keeps_earlier_results(spark, out_dir):
    sources = Sources(spark, data_dir("sf0.001"))
    first = MonthlyRun(sources, MONTH, out_dir).base()
    before = first.count()
    none = sources.with_frames(campaigns=sources["campaigns"].limit(0))
    assert MonthlyRun(none, MONTH, out_dir).base().count() == 0
    assert latest_stage(spark, out_dir, "campaign_base").count() == 0
    assert first.count() == before > 0


def test_resume_continues_the_latest_run_only(spark, out_dir):
    sources = Sources(spark, data_dir("sf0.01"))
    old = MonthlyRun(sources, MONTH, out_dir).fact().count()
    half = sources.with_frames(message_temp=sources["message_temp"].where(F.xxhash64("transaction_id", "id") % 2 == 0))
    MonthlyRun(half, MONTH, out_dir).messages_raw()
    resumed = MonthlyRun(half, MONTH, out_dir, resume=True)
    new = resumed.fact().count()
    reused = {step: again for step, _, _, again in resumed.ledger}
    assert reused["messages_raw"] and not reused["engagement_fact"]
    assert new < old


def test_backfill_of_another_year_keeps_earlier_reports(spark, tmp_path):
    source, out = data_dir("sf0.001"), tmp_path / "out"
    jobs.click_rate_backfill(spark, source, 2025, str(out))
    files = set(out.glob("reports/**/*.csv"))
    jobs.click_rate_backfill(spark, source, 2024, str(out))
    assert files and files <= set(out.glob("reports/**/*.csv"))


def test_report_shows_missing_dates(spark, tmp_path):
    rows = spark.sql("select 1 as id, cast(null as date) as published, cast(null as string) as title")
    write_csv_report(rows, str(tmp_path / "report"), null_text="not found")
    text = "".join(p.read_text() for p in (tmp_path / "report").glob("*.csv"))
    assert text.split() == ["id,published,title", "1,not", "found,not", "found"]


def test_corrected_batch_reaches_a_compacted_table(spark, tmp_path):
    def visits(day: int):
        return spark.sql(f"select 1L as short_url_id, 2L as uid, timestamp_ntz'2025-06-0{day} 10:00:00' as visited_at")

    table = last_click_table(spark, str(tmp_path / "clicks"))
    table.merge(visits(5), 0)
    table.merge(visits(3), 1)
    table.compact()
    table.merge(visits(1), 0)
    assert table.current().first().last_visit.day == 3


def test_small_counts_are_exact_and_large_ones_close(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") < 100, "small").otherwise("large").alias("k"), "id")
    got = {r.k: r.n for r in approx_distinct_counts(rows, ["k"], {"n": F.col("id")}).collect()}
    assert got["small"] == 100 and abs(got["large"] / 59_900 - 1) < 0.05


def test_template_report_reads_no_profiles(spark, out_dir):
    run = MonthlyRun(Sources(spark, data_dir("sf0.001")), MONTH, out_dir, save=())
    assert "physicians" not in run.template_report()._jdf.queryExecution().toString()


def test_last_month():
    assert Period.before(dt.date(2026, 1, 2)) == Period(2025, 12)


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError):
        checkpoint_folder(session)


def test_events_without_a_store_are_merged(spark, tmp_path):
    events = [(1, 1, 5, "a", "primary"), (2, 1, 5, "a", "other"), (3, 1, 5, "a", None)]
    rows = spark.createDataFrame(events, "temp_id long, status int, uid long, channel string, store string")
    rows.write.parquet(f"{tmp_path}/delivery_log.parquet")
    merged = jobs.merge_delivery_status(spark, str(tmp_path), str(tmp_path / "out"))
    assert {r.temp_id for r in merged.collect()} == {1, 2, 3}


def test_saved_tables_are_compressed_with_zstandard(spark, tmp_path):
    from reachlens.sources.sinks import write_partitioned, write_table

    rows = spark.range(10).selectExpr("id", "'2025-06' AS period")
    assert write_partitioned(rows, f"{tmp_path}/by_period") == write_table(rows, f"{tmp_path}/whole") == 10
    files = [file.name for file in tmp_path.rglob("*.parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
