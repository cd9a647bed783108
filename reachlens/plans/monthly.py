"""The monthly run: stage tables, the content catalogue and the reports.

A :class:`MonthlyRun` builds each stage table once, saves it partitioned by
period and reads it back, so later stages start from saved data and a lost
executor never recomputes the whole chain.  With ``resume=True`` a stage that
the stopped run already saved is reused instead of rebuilt, which
restarts a stopped run after its last saved stage.

Every run writes into folders of its own (``stages/<stage>/run=<id>``), so a
result returned earlier stays readable.  A log in the output folder tells which
run last wrote each stage and period: :func:`latest_stage` reads those, and a
resumed run continues the latest run of its periods, reusing only tables that
this one run built from each other.

A run may cover several periods at once (a backfill): each campaign is
tagged with every period whose window holds it and all joins, groupings and
rankings carry the tag.  With ``reports_only=True`` only the rows the
target-month reports can reach are kept: transactions of campaigns sent in
their period's month, together with every campaign of the window sharing
such a transaction, since those decide message ownership and status ties.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reachlens.period import Period
from reachlens.plans import PERIOD, as_periods
from reachlens.plans import campaigns as camp
from reachlens.plans import clicks as clk
from reachlens.plans import content as cnt
from reachlens.plans import delivery as dlv
from reachlens.plans import engagement as eng
from reachlens.plans import messages as msg
from reachlens.plans import reports as rep
from reachlens.plans import users as usr
from reachlens.sources.sinks import (
    MISSING_TEXT,
    publish_csv,
    write_csv_report,
    write_partitioned,
    write_table,
)
from reachlens.sources.tables import Sources

# ``first`` is the run that a resumed run continues, else the run itself.
LOG_SCHEMA = "stage string, run string, first string, periods array<string>, reports_only boolean, rows bigint"
# Stages that more than one later stage reads: saved even by runs that keep no stage tables.
SHARED = ("campaign_base", "campaign_links", "messages_raw")


# Reports that a month's delivery holds and the names their readers look for.
DELIVERED_FILES = {
    "speciality_age_report": "Speciality_month_diff_campaign_{month}.csv",
    "template_report": "Content_template_analysis_{month}.csv",
    "content_catalog": "All_content_data_Current.csv",
}


def run_log(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Which run saved which stage for which periods; None before the first run."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(out_dir, "log"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_stage(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A stage table with the rows that the latest run of each period saved."""
    saved = run_log(spark, out_dir).where(~F.col("reports_only") & (F.col("stage") == name))
    latest = saved.select("run", F.explode("periods").alias(PERIOD)).groupBy(PERIOD).agg(F.max("run").alias("run"))
    return spark.read.parquet(os.path.join(out_dir, "stages", name)).join(latest, ["run", PERIOD], "left_semi").drop("run")


def report_order(report: str) -> list | None:
    """Row order of a written report: by rate for the click-rate summary, by
    key for the grouped reports."""
    orders = {
        "click_rate_summary": lambda: [F.col("click_rate").desc(), *rep.CLICK_RATE_KEYS],
        "speciality_age_report": lambda: list(rep.AGE_KEYS),
        "template_report": lambda: list(rep.TEMPLATE_KEYS),
    }
    return orders[report]() if report in orders else None


class MonthlyRun:
    """Stage tables and reports of one or more reporting periods.

    ``save`` names the stage tables to save; ``None`` saves every stage.
    Stages not saved stay lazy and become part of the plan of whatever reads
    them, so a job that needs only a report plans the whole chain as one query.
    """

    def __init__(
        self,
        sources: Sources,
        periods: Period | str | Iterable[Period | str],
        out_dir: str,
        *,
        include_january: bool = False,
        resume: bool = False,
        reports_only: bool = False,
        registry=cnt.REGISTRY,
        save: Iterable[str] | None = None,
    ) -> None:
        self.sources = sources
        self.spark = sources.spark
        self.periods = as_periods(periods)
        self.labels = [p.label for p in self.periods]
        self.out_dir = out_dir
        self.include_january = include_january
        self.resume = resume
        self.reports_only = reports_only
        self.registry = registry
        self.save = None if save is None else set(save)
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
        self.first_run = self.run_id
        self._reusable: dict[str, str] = {}  # stage -> the run that saved it
        self.ledger: list[tuple[str, str, int, bool]] = []
        self._tables: dict[str, DataFrame] = {}
        if resume:
            self._continue_latest()

    # -- storage ----------------------------------------------------------
    def _own(self, *parts: str) -> str:
        """A path in the output folder that belongs to this run."""
        return os.path.join(self.out_dir, *parts, f"run={self.run_id}")

    def stage_path(self, name: str) -> str:
        kept = self.save is None or name in self.save
        return self._own(("reporting" if self.reports_only else "stages") if kept else "working", name)

    def _continue_latest(self) -> None:
        log = run_log(self.spark, self.out_dir)
        if log is None:
            return
        same = (F.array_sort("periods") == F.lit(sorted(self.labels))) & (F.col("reports_only") == self.reports_only)
        latest = log.where(same).agg(F.max(F.struct("run", "first")).alias("last")).first()["last"]
        if latest is not None:
            self.first_run = latest["first"]
            stages = log.where((F.col("first") == self.first_run) & (F.col("rows") > 0))  # an empty one has no files
            stages = stages.groupBy("stage").agg(F.max("run").alias("run"))
            self._reusable = {r.stage: r.run for r in stages.collect()}

    def _log(self, name: str, rows: int) -> None:
        row = [(name, self.run_id, self.first_run, self.labels, self.reports_only, rows)]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(self.out_dir, "log"))

    def _read_back(self, path: str, written: DataFrame) -> DataFrame:
        """A saved table read with the schema and column order it was written
        with (an empty table has no files to infer them from)."""
        return self.spark.read.schema(written.schema).parquet(path).select(*written.columns)

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        kept = self.save is None or name in self.save
        if not kept and name not in SHARED:
            # Read by one later stage: part of its plan, so its filters and columns reach the sources.
            table = build()
        elif name in self._reusable:
            table = self.spark.read.parquet(self.stage_path(name).replace(self.run_id, self._reusable[name]))
            self.ledger.append((name, ",".join(self.labels), -1, True))
        else:
            built = build()
            rows = write_partitioned(built, self.stage_path(name))
            self.ledger.append((name, ",".join(self.labels), rows, False))
            if kept:
                self._log(name, rows)
            table = self._read_back(self.stage_path(name), built)
        self._tables[name] = table
        return table

    def deliver(self, name: str, df: DataFrame) -> DataFrame:
        """Save a job's result partitioned by period and return the saved result.

        Results go to a folder of their own per run, so a later run of the same
        job never replaces files an earlier result is still read from.
        """
        path = self._own("results", name)
        rows = write_partitioned(df, path)
        self.ledger.append((name, ",".join(self.labels), rows, False))
        return self._read_back(path, df)

    # -- stage tables -----------------------------------------------------
    def base(self) -> DataFrame:
        s = self.sources
        return self._stage(
            "campaign_base",
            lambda: camp.campaign_base(
                s["campaigns"], s["code_lookups"], s["templates"], self.periods, self.include_january
            ),
        )

    def _ids(self) -> DataFrame:
        ids = camp.transaction_ids(self.base(), extra=["final_datetime"])
        if not self.reports_only:
            return ids.drop("final_datetime")
        in_month = ids.where(rep._period_bounds()).select(PERIOD, "transaction_id").distinct()
        return ids.join(in_month, [PERIOD, "transaction_id"], "left_semi").drop("final_datetime")

    def links(self) -> DataFrame:
        s = self.sources

        def build():
            base = self.base()
            if self.reports_only:
                base = base.where(rep._period_bounds())
            return camp.campaign_links(base, s["link_dictionary"], s["short_urls"], self.periods)

        return self._stage("campaign_links", build)

    def messages_raw(self) -> DataFrame:
        return self._stage(
            "messages_raw", lambda: msg.resolve_messages(self._ids(), self.sources["message_temp"])
        )

    def delivery_logs(self) -> DataFrame:
        return self._stage(
            "delivery_logs",
            lambda: dlv.resolve_delivery_logs(self.messages_raw(), self.sources["delivery_log"]),
        )

    def messages(self) -> DataFrame:
        return self._stage("messages", lambda: msg.dedup_messages(self.messages_raw()))

    def status(self) -> DataFrame:
        return self._stage("delivery_status", lambda: dlv.best_status(self.delivery_logs()))

    def clicks(self) -> DataFrame:
        def build():
            links = self.links()
            latest = clk.last_click(self.sources["url_visits"], links)
            per_period = links.select(PERIOD, F.col("shorturl_id").alias("short_url_id")).distinct()
            return latest.join(per_period, "short_url_id", "inner").select(
                PERIOD, "short_url_id", "uid", "date", "time"
            )

        return self._stage("last_clicks", build)

    def fact(self) -> DataFrame:
        return self._stage(
            "engagement_fact",
            lambda: eng.engagement_fact(self.links(), self.messages(), self.status(), self.clicks()),
        )

    # -- dimensions -------------------------------------------------------
    def profile(self) -> DataFrame:
        s = self.sources
        return usr.user_profile(s["physicians"], s["code_lookups"])

    def publication(self) -> DataFrame:
        return cnt.content_publication(self.sources["content_items"], self.registry)

    def users(self) -> DataFrame:
        if "users" not in self._tables:
            s = self.sources
            path = self._own("users")
            built = usr.user_dimension(s["physicians"], s["code_lookups"])
            rows = write_table(built, path)
            self.ledger.append(("users", "", rows, False))
            self._tables["users"] = self._read_back(path, built)
        return self._tables["users"]

    def catalog(self) -> DataFrame:
        if "content_catalog" not in self._tables:
            s = self.sources
            path = self._own("content_catalog")
            built = cnt.content_catalog(
                s["content_items"], s["code_lookups"], s["content_tags"], s["user_activities"], self.registry
            )
            rows = write_table(built, path)
            self.ledger.append(("content_catalog", "", rows, False))
            self._tables["content_catalog"] = self._read_back(path, built)
        return self._tables["content_catalog"]

    # -- reports ----------------------------------------------------------
    def click_rate_summary(self, segment: str = "Speciality") -> DataFrame:
        return rep.click_rate_summary(self.fact(), self.profile(), segment)

    def speciality_age_report(self) -> DataFrame:
        return rep.speciality_age_report(self.fact(), self.profile(), self.publication())

    def template_report(self) -> DataFrame:
        return rep.template_report(self.fact(), self.publication())

    def write_report(self, report: str, df: DataFrame, compression: str | None = None) -> list[str]:
        """Write the report as CSV; returns the folder of each period."""
        path = self._own("reports", report)
        write_csv_report(df, path, compression=compression, order_by=report_order(report), partition_by=PERIOD)
        self.ledger.append((report, ",".join(self.labels), -1, False))
        return [os.path.join(path, f"{PERIOD}={label}") for label in self.labels]

    def write_catalog_report(self, compression: str | None = None) -> str:
        path = self._own("reports", "content_catalog")
        write_csv_report(self.catalog(), path, compression=compression, null_text=MISSING_TEXT)
        self.ledger.append(("content_catalog_report", self.labels[-1], -1, False))
        return path

    def deliver_reports(self, folder: str) -> DataFrame:
        """Publish the month's three reports in ``folder`` under their fixed names, in place of those of
        an earlier delivery; the catalogue is compressed.  Returns report, file name and rows."""
        (period,) = self.periods
        delivered = []
        for report, name in DELIVERED_FILES.items():
            file_name = name.format(month=period.month_name)
            if report == "content_catalog":
                table = self.catalog()
                publish_csv(table, folder, file_name, "gzip", MISSING_TEXT, order_by=["type", "type_id"])
            else:
                table = self.deliver(report, getattr(self, report)()).drop(PERIOD)
                publish_csv(table, folder, file_name, order_by=report_order(report))
            delivered.append((report, file_name, table.count()))
        return self.spark.createDataFrame(delivered, "report string, file_name string, rows bigint")

    def run_all(self, compression: str | None = "gzip") -> DataFrame:
        """Every stage table, the catalogue and the three reports; returns the ledger."""
        self.users()
        self.catalog()
        self.write_catalog_report()
        self.fact()
        self.write_report("click_rate_summary", self.click_rate_summary(), compression)
        self.write_report("speciality_age_report", self.speciality_age_report(), compression)
        self.write_report("template_report", self.template_report(), compression)
        return self.ledger_frame()

    def ledger_frame(self) -> DataFrame:
        return self.spark.createDataFrame(
            self.ledger, "step string, periods string, rows bigint, reused boolean"
        ).withColumn("rows", F.when(F.col("rows") >= 0, F.col("rows")))
