"""Related content against a plain comparison of all pairs, on small made-up activities."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from reachlens.plans import related

TYPES = {2: "MedWiki", 13: "E-Pub", 7: "SPQs"}
AT = dt.datetime(2025, 6, 1)


def activities(spark, rows):
    kinds = "activity_service_type_id int, activity_page_id long, user_data_id long, activity_at timestamp_ntz"
    return spark.createDataFrame([(*row, AT) for row in rows], kinds)


def plain_related(rows, k):
    users = {}
    for kind, item, uid in rows:
        if kind in TYPES and uid:
            users.setdefault((TYPES[kind], item), set()).add(uid)
    out = set()
    for a, mine in users.items():
        found = [(-len(mine & other) / len(mine | other), -len(mine & other), b) for b, other in users.items() if b != a and mine & other]
        out |= {(*a, n, *b, -shared, -score) for n, (score, shared, b) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize("heavy_user_items", [0, 2, 5, 1000])
def test_related_content_equals_comparing_all_pairs(spark, heavy_user_items):
    rng = random.Random(heavy_user_items)
    rows = [(rng.choice([2, 2, 13, 7, 99]), rng.randrange(12), rng.choice([None, 0, *range(1, 30)])) for _ in range(150)]
    rows += [(kind, item, uid) for kind in (2, 13) for item in range(25) for uid in (100, 101) if uid == 100 or item % 3]
    rows += rows[:20]
    got = related.related_content(activities(spark, rows), k=4, heavy_user_items=heavy_user_items)
    assert {tuple(r) for r in got.collect()} == plain_related(rows, 4)


def test_a_user_of_very_many_items_does_not_make_all_pairs(spark):
    items = 3000
    rows = [(2, item, 1) for item in range(items)] + [(2, item, 2 + item % 40) for item in range(60)]
    pairs = related.candidate_pairs(related.item_users(activities(spark, rows)), k=3, heavy_user_items=50)
    assert pairs.count() <= 2 * items * 4
    assert related.related_content(activities(spark, []), k=3).count() == 0
