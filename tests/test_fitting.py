"""The best users of new items, scored block by block."""

from __future__ import annotations

import numpy as np
import pandas as pd

from reachlens.plans import fitting


def test_a_block_hands_on_only_the_best_users_of_each_item(monkeypatch):
    # Small steps, so that the best ones are put together many times.
    monkeypatch.setattr(fitting, "ITEM_CELLS", 90)
    monkeypatch.setattr(fitting, "SCORE_CELLS", 20)
    monkeypatch.setattr(fitting, "FOUND_AT_ONCE", 15)
    random = np.random.default_rng(5)
    tags_of = {item: set(random.integers(0, 12, 3).tolist()) for item in range(30)}
    new = set(range(8))
    uses = {(int(u), int(i)) for u, i in zip(random.integers(1, 200, 900), random.integers(0, 33, 900), strict=True)}
    tags = pd.DataFrame([(1, i, tag, i in new) for i, own in tags_of.items() for tag in own], columns=["kind", "item_id", "mesh_id", "new"])
    rows = pd.DataFrame([(u, 1, i) for u, i in uses], columns=["uid", "kind", "item_id"])
    found = fitting._best_of_block(4)(rows, tags)

    expected = []
    for item in new:
        scores = {}
        for user, other in uses:
            if (user, item) not in uses and tags_of.get(other, set()) & tags_of[item]:
                scores[user] = scores.get(user, 0) + 1
        best = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:4]
        expected += [(item, user, score) for user, score in best]
    assert sorted(found[["item_id", "uid", "score"]].itertuples(index=False, name=None)) == sorted(expected)
