"""Delivering the reports of a month into a folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reachlens import jobs
from reachlens.period import Period
from reachlens.sources.schemas import TABLES, SCHEMAS
from reachlens.sources.sinks import publish_csv, read_csv_report
from tests.compare import rows_of
from tests.conftest import data_dir

NAMES = ["All_content_data_Current.csv.gz", "Content_template_analysis_June.csv", "Speciality_month_diff_campaign_June.csv"]


def visible(folder):
    return sorted(name for name in os.listdir(folder) if not name.startswith("."))


def test_reports_replace_the_earlier_delivery(spark, out_dir):
    source = data_dir("sf0.001")
    for _ in range(2):
        got = {r.report: (r.file_name, r.rows) for r in jobs.report_delivery(spark, source, "2025-06", out_dir).collect()}
        assert visible(out_dir) == NAMES
    ages, templates = jobs.speciality_age_report(spark, source, "2025-06"), jobs.template_report(spark, source, "2025-06")
    catalog = jobs.content_catalog(spark, source)
    assert got == {
        "speciality_age_report": (NAMES[2], ages.count()),
        "template_report": (NAMES[1], templates.count()),
        "content_catalog": (NAMES[0].removesuffix(".gz"), catalog.count()),
    }
    delivered = read_csv_report(spark, os.path.join(out_dir, NAMES[1]), templates.schema)
    assert rows_of(delivered, templates.columns) == rows_of(templates, templates.columns)  # in the report's order
    assert read_csv_report(spark, os.path.join(out_dir, NAMES[0]), "type_id long").count() == catalog.count()


def test_a_month_without_rows_gives_reports_with_headers(spark, tmp_path):
    for table in TABLES:
        spark.createDataFrame([], SCHEMAS[table]).write.parquet(str(tmp_path / "in" / f"{table}.parquet"))
    out = str(tmp_path / "out")
    got = jobs.report_delivery(spark, str(tmp_path / "in"), "last month", out).collect()
    assert [r.rows for r in got] == [0, 0, 0]
    month = f"{dt.date(2000, Period.parse('last month').month, 1):%B}"
    with open(os.path.join(out, f"Content_template_analysis_{month}.csv")) as file:
        assert file.read().strip().split(",")[:2] == ["service_name", "campaign_content_id"]


def test_only_months_are_accepted(spark, out_dir):
    for bad in ("2025-13", "June", "2025-6", "2025-06-01"):
        with pytest.raises(ValueError):
            jobs.report_delivery(spark, out_dir, bad, out_dir)
    assert visible(out_dir) == []


def test_published_file_keeps_order_and_other_files(spark, out_dir):
    with open(os.path.join(out_dir, "notes.txt"), "w") as file:
        file.write("kept")
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("n"), F.lit('a "quoted",\nsecond line').alias("text"))
    publish_csv(rows.repartition(6), out_dir, "numbers.csv", order_by=["n"])
    assert visible(out_dir) == ["notes.txt", "numbers.csv"]
    back = read_csv_report(spark, os.path.join(out_dir, "numbers.csv"), "n long, text string").collect()
    assert [r.n for r in back] == list(range(5000)) and {r.text for r in back} == {'a "quoted",\nsecond line'}
