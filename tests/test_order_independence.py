"""Results do not depend on the order or partitioning of the input rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reachlens.plans.monthly import MonthlyRun
from reachlens.sources.schemas import TABLES
from reachlens.sources.tables import Sources
from tests.compare import rows_of
from tests.conftest import data_dir


def _shuffled(spark, root, parts, seed):
    base = Sources(spark, root)
    frames = {
        t: base[t].repartition(parts).orderBy(F.rand(seed)).repartition(parts) for t in TABLES
    }
    return Sources(spark, frames=frames)


@pytest.mark.parametrize("parts,seed", [(7, 11)])
def test_stage_tables_and_reports_ignore_row_order(spark, out_dir, parts, seed):
    root = data_dir("odd")
    plain = MonthlyRun(Sources(spark, root), "2025-06", out_dir + "/plain", save=())
    mixed = MonthlyRun(_shuffled(spark, root, parts, seed), "2025-06", out_dir + "/mixed", save=())
    for name in ["status", "messages", "clicks", "fact"]:
        a, b = getattr(plain, name)(), getattr(mixed, name)()
        assert sorted(rows_of(a, a.columns), key=str) == sorted(rows_of(b, b.columns), key=str), name
    for name in ["click_rate_summary", "speciality_age_report", "template_report"]:
        a, b = getattr(plain, name)(), getattr(mixed, name)()
        assert sorted(rows_of(a, a.columns), key=str) == sorted(rows_of(b, b.columns), key=str), name
