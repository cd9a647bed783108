"""The users whose past use fits new content items best.

Scoring each user for each new item gives far more pairs than anyone asks for.  So users are cut into
blocks, and a task scores its own users and hands on only the best ones of each item.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of users, at least, and users of one block, at most.
BLOCKS, BLOCK_USERS = 32, 500_000
#: Cells of a task's table of used and new items, and of its table of users and new items.
ITEM_CELLS, SCORE_CELLS = 32_000_000, 1_000_000
#: Scores that a task gathers before it keeps the best ones of each item.
FOUND_AT_ONCE = 2_000_000

ITEM = ["kind", "item_id"]


def _lead(found: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The `size` best rows (item, score, user) of each item, as columns, and the places of each item's last one
    where it has so many.  Of equal scores, the lower user is better."""
    item, score, user = rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort((user, -score, item))]
    starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
    place = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(starts, append=rows.shape[1]))
    rows, place = rows[:, place < size], place[place < size]
    return rows, np.flatnonzero(place == size - 1)


def _best_of_block(size: int):
    """Function that returns the best users of one block for each new item, given their uses and the items' tags."""

    def choose(uses: pd.DataFrame, tags: pd.DataFrame) -> pd.DataFrame:
        items = tags[[*ITEM, "new"]].drop_duplicates(ITEM).reset_index(drop=True)
        tags = tags.merge(items[ITEM].assign(place=items.index), on=ITEM)
        uses = uses.merge(items[ITEM].assign(place=items.index), on=ITEM).sort_values(["uid", "place"])
        if uses.empty:
            return pd.DataFrame({"kind": [], "item_id": [], "uid": [], "score": []})
        used = uses["place"].to_numpy()
        uids, starts, counts = np.unique(uses["uid"].to_numpy(), return_index=True, return_counts=True)
        own = np.repeat(np.arange(len(uids)), counts) * len(items) + used  # sorted: what each user has used
        number = np.min_scalar_type(int(counts.max()))
        new = np.flatnonzero(items["new"])
        by_tag = [group.to_numpy() for _, group in tags.groupby("mesh_id")["place"]]

        best = []
        width = max(1, ITEM_CELLS // len(items))
        for columns in (new[i : i + width] for i in range(0, len(new), width)):
            column = np.full(len(items), -1)
            column[columns] = np.arange(len(columns))
            fits = np.zeros((len(items), len(columns)), number)
            for alike in by_tag:
                there = column[alike]
                fits[np.ix_(alike, there[there >= 0])] = 1
            # Users come in order, so a later one must beat the last of the best, not just equal it.
            bar = np.zeros(len(columns), number)
            found, gathered = [np.empty((3, 0), np.int64)], 0
            height = max(1, SCORE_CELLS // len(columns))
            for low in range(0, len(uids), height):
                users = low + np.argsort(-counts[low : low + height], kind="stable")
                scores = fits[used[starts[users]]]
                for nth in range(1, int(counts[users[0]])):
                    more = users[: np.count_nonzero(counts[users] > nth)]
                    scores[: len(more)] += fits[used[starts[more] + nth]]
                row, at = np.divmod(np.flatnonzero(scores > bar), len(columns))
                pair = users[row] * len(items) + columns[at]
                fresh = own[np.minimum(np.searchsorted(own, pair), len(own) - 1)] != pair
                found.append(np.stack([at, scores[row, at], users[row]]).astype(np.int64)[:, fresh])
                gathered += found[-1].shape[1]
                if gathered > FOUND_AT_ONCE:
                    rows, last = _lead(found, size)
                    bar[rows[0, last]] = rows[1, last]
                    found, gathered = [rows], 0
            at, score, user = _lead(found, size)[0]
            chosen = items.loc[columns[at], ITEM].reset_index(drop=True)
            best.append(chosen.assign(uid=uids[user], score=score))
        return pd.concat(best)

    return choose


def best_users(uses: DataFrame, tagged: DataFrame, new: DataFrame, users: int, size: int, kinds: list[str]) -> DataFrame:
    """content_type, item_id, uid and score of the users who used the most items that share a tag with an item of
    `new`, without those who used it: its `size` best ones, and some others.

    `uses` has content_type, item_id and uid, `tagged` content_type, item_id and mesh_id, without repeats, and `new`
    content_type and item_id; `users` is about how many users there are and `kinds` lists the content types.
    """

    def kind() -> Column:
        return F.array_position(F.lit(kinds), F.col("content_type")).cast("int").alias("kind")

    blocks = max(BLOCKS, -(-users // BLOCK_USERS))
    item = ["content_type", "item_id"]
    wanted = tagged.join(new.withColumn("new", F.lit(True)), item, "left")
    wanted = wanted.join(tagged.join(new, item, "left_semi").select("mesh_id").distinct(), "mesh_id", "left_semi")
    seen = wanted.join(uses.select(*item).distinct().withColumn("used", F.lit(True)), item, "left").where("new or used")
    tags = seen.select(kind(), "item_id", "mesh_id", F.coalesce("new", F.lit(False)).alias("new"))
    tags = tags.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(blocks, "block")
    block = F.pmod(F.xxhash64("uid"), F.lit(blocks)).cast("int").alias("block")
    dealt = uses.select(block, "uid", kind(), "item_id").repartition(blocks, "block").distinct()
    best = dealt.groupBy("block").cogroup(tags.groupBy("block")).applyInPandas(
        _best_of_block(size), "kind int, item_id long, uid long, score long"
    )
    return best.select(F.get(F.lit(kinds), F.col("kind") - 1).alias("content_type"), "item_id", "uid", "score")
