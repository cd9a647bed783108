"""Content items used by the same users: an exact top-k similarity join.

The similarity of two items is the number of users they share over the number of users of at least one
of them.  Pairs come from the lists of items of each user.  A user with very many items (a monitor, a
shared account) would make a pair of every two of them, so those lists are not paired.  Instead, items
are grouped by the heavy users they have.  Two items without any other shared user share exactly the
heavy users common to their groups, so the smaller of two such items is the more similar one: the few
smallest items of each group are the only ones that can be among the most similar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.plans.content import REGISTRY, registered_activities

#: Items listed for each item.
MOST_RELATED = 10
#: A user with more items than this counts as heavy: one such list would make half a million pairs.
HEAVY_USER_ITEMS = 1000

_ITEM = ["kind", "item"]


def item_users(activities: DataFrame, registry=REGISTRY) -> DataFrame:
    """Distinct (kind, item, uid): which users used which item at any time.  ``kind`` numbers the content
    types in the order of their labels, so that pairs of items travel as plain numbers."""
    labels = sorted(t.label for t in registry)
    kind = F.array_position(F.array(*[F.lit(label) for label in labels]), F.col("content_type")).cast("int")
    return registered_activities(activities, registry).select(
        kind.alias("kind"), F.col("activity_page_id").alias("item"), F.col("user_data_id").alias("uid")
    ).distinct()


def _as(df: DataFrame, side: str, *keep: str) -> DataFrame:
    """The item columns (and ``keep``) with ``side`` before their names."""
    return df.select(*[c if c not in (*_ITEM, *keep) else F.col(c).alias(f"{side}_{c}") for c in df.columns])


def _crowds(heavy: DataFrame) -> DataFrame:
    """For each item with heavy users: ``crowd``, equal for items with the same set of them.  Made of sums
    of two hashes of the users, so no set is ever gathered in one place."""
    sums = [F.sum(F.xxhash64(F.lit(seed), "uid").cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return heavy.groupBy(*_ITEM).agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), *sums).alias("crowd"))


def _shared_by_crowds(heavy: DataFrame, crowds: DataFrame) -> DataFrame:
    """Heavy users common to each two crowds that have any (a crowd with itself included)."""
    leaders = crowds.groupBy("crowd").agg(F.min(F.struct(*_ITEM)).alias("leader")).select("crowd", "leader.*")
    members = heavy.join(leaders, _ITEM).select("crowd", "uid")
    others = members.withColumnRenamed("crowd", "other_crowd")
    return members.join(others, "uid").groupBy("crowd", "other_crowd").agg(F.count(F.lit(1)).alias("common"))


def candidate_pairs(uses: DataFrame, k: int = MOST_RELATED, heavy_user_items: int = HEAVY_USER_ITEMS) -> DataFrame:
    """Pairs of items that hold each item's ``k`` most similar ones: both items with their number of
    users (``size``) and ``shared``, the users they have in common."""
    per_user = uses.groupBy("uid").agg(F.count(F.lit(1)).alias("items"))
    counted = uses.join(per_user, "uid")
    light = counted.where(F.col("items") <= heavy_user_items).drop("items")
    heavy = counted.where(F.col("items") > heavy_user_items).drop("items")
    crowds = _crowds(heavy)
    items = uses.groupBy(*_ITEM).agg(F.count(F.lit(1)).alias("size")).join(crowds, _ITEM, "left")

    ordered = F.struct("a_kind", "a_item") < F.struct("b_kind", "b_item")
    met = _as(light, "a").join(_as(light, "b"), "uid").where(ordered)
    met = met.groupBy("a_kind", "a_item", "b_kind", "b_item").agg(F.count(F.lit(1)).alias("light"))
    turned = met.select(
        F.col("b_kind").alias("a_kind"), F.col("b_item").alias("a_item"),
        F.col("a_kind").alias("b_kind"), F.col("a_item").alias("b_item"), "light",
    )

    common = _shared_by_crowds(heavy, crowds)
    # One more than k, since an item meets itself in its own crowd.
    smallest = Window.partitionBy("crowd").orderBy("size", *_ITEM)
    first = crowds.join(items.select(*_ITEM, "size"), _ITEM).withColumn("place", F.row_number().over(smallest))
    first = first.where(F.col("place") <= k + 1).select(F.col("crowd").alias("other_crowd"), *_ITEM)
    only_heavy = _as(crowds, "a").join(common, "crowd").join(_as(first, "b"), "other_crowd").where(
        (F.col("a_kind") != F.col("b_kind")) | (F.col("a_item") != F.col("b_item"))
    ).select("a_kind", "a_item", "b_kind", "b_item", F.lit(0).cast("bigint").alias("light"))

    pairs = met.union(turned).union(only_heavy).groupBy("a_kind", "a_item", "b_kind", "b_item").agg(F.sum("light").alias("light"))
    sized = pairs.join(_as(items, "a", "size"), ["a_kind", "a_item"]).join(
        _as(items, "b", "size").withColumnRenamed("crowd", "other_crowd"), ["b_kind", "b_item"]
    )
    shared = F.col("light") + F.coalesce("common", F.lit(0))
    return sized.join(common, ["crowd", "other_crowd"], "left").select(
        "a_kind", "a_item", "a_size", "b_kind", "b_item", "b_size", shared.alias("shared")
    )


def related_content(
    activities: DataFrame, k: int = MOST_RELATED, heavy_user_items: int = HEAVY_USER_ITEMS, registry=REGISTRY
) -> DataFrame:
    """For every content item the ``k`` items of highest similarity, ranked from 1; ties go to more shared
    users, then to the content type and id that sort first.  Items that share no user are not related."""
    pairs = candidate_pairs(item_users(activities, registry), k, heavy_user_items)
    union = F.col("a_size") + F.col("b_size") - F.col("shared")
    pairs = pairs.withColumn("similarity", F.col("shared") / union)
    best = Window.partitionBy("a_kind", "a_item").orderBy(F.desc("similarity"), F.desc("shared"), "b_kind", "b_item")
    top = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    labels = F.array(*[F.lit(label) for label in sorted(t.label for t in registry)])

    def label(kind: str) -> Column:
        return F.element_at(labels, F.col(kind))

    return top.select(
        label("a_kind").alias("content_type"),
        F.col("a_item").alias("type_id"),
        "rank",
        label("b_kind").alias("related_type"),
        F.col("b_item").alias("related_id"),
        F.col("shared").alias("shared_users"),
        "similarity",
    )
