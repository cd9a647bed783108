"""Exact Jaccard similarity join of documents as sets of word n-grams, split by set size.

Light sets are small enough to list the subsets that a similar set must share: two sets whose common
part has c members share the subset of those c members.  Heavy sets would have too many subsets.  They
are cut into segments by hash instead; similar sets differ in fewer places than there are segments, so
one segment at least is the same in both.  The size at which sets become heavy is where subsets start to
cost more than segments.

Equal sets count as one throughout.  Most have too few members in common with all others together to be
similar to any; a part of each set's members shows that, so the others' texts alone go further.  Sets that
share a subset or a segment with no other have no partner.
The rest enter inverted lists under their rarest members only, one of which any similar set must share.
Sets connected by those lists are compared: a passage that many documents quote is frequent, so it doesn't
bring them together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.components import components
from reachlens.llm.key_filter import with_possible_match
from reachlens.llm.shared_storage import saved
from reachlens.llm.textbytes import BASE, mix, shingle_sets

#: Segments beyond those that differences can touch: a few, and one more for every so many.  So many
#: segments need not be compared: the ones with fewest members, in which unrelated sets meet most often.
SPARE_SEGMENTS, SPARE_EVERY = 3, 4
#: A segment's list costs more than a subset's, since sets that only share a passage meet there too.
LIST_COST = 2
#: Sets of more members show only some of them: the percentage that a similar set may lack, and so many more.
SMALL_SET, SPARE_PERCENT = 60, 8
#: Documents of one cluster, and bytes of their texts, that a task compares; larger clusters are compared
#: block by block.
BLOCK_DOCS, BLOCK_BYTES = 4_000, 16_000_000
#: Keys a task gathers before it merges those that are equal.
KEYS_AT_ONCE = 2_000_000
#: Members of sets that a task hands on at once.
MEMBERS_AT_ONCE = 500_000


class Similarity:
    """Jaccard similarity of at least `percent` per cent, in whole numbers."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.limit = 1
        while self.subsets(self.limit + 1) <= LIST_COST * (self.segments(self.limit + 1) + SPARE_SEGMENTS):
            self.limit += 1

    def common(self, a: int, b: int) -> int:
        """The least number of common members of similar sets with a and b members."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def smallest(self, size: int) -> int:
        """The least size of a set similar to one with `size` members."""
        return -(-self.percent * size // 100)

    def spare(self, size: int) -> int:
        """How many members of a set may be missing from a similar set that is not larger."""
        return size - min(self.common(size, other) for other in range(self.smallest(size), size + 1))

    def subsets(self, size: int) -> int:
        return sum(comb(size, k) for k in range(self.spare(size) + 1))

    def segments(self, size: int) -> int:
        """One more than the differences between similar sets of up to `size` members."""
        return (100 - self.percent) * 2 * size // (100 + self.percent) + 1

    def band(self, size: int) -> tuple[int, int]:
        """Number and largest size of the band of heavy sets that `size` belongs to."""
        number, last = 0, 100 * (self.limit + 1) // self.percent
        while size > last:
            number, last = number + 1, 100 * (last + 1) // self.percent
        return number, last


def set_keys(members: np.ndarray, similar: Similarity) -> np.ndarray:
    """Keys of one set: similar sets have a key in common."""
    size, keys = len(members), []
    weights = mix(members)
    if size <= similar.limit:
        total = weights.sum()
        for missing in range(similar.spare(size) + 1):
            gone = [sum(weights[list(c)], start=np.uint64(0)) for c in combinations(range(size), missing)]
            keys.append(mix(total - np.array(gone, np.uint64) + np.uint64(size - missing)))
        bands = []
    else:
        bands = [similar.band(size)]
    # The larger set of a pair decides on the segments; a set may be the smaller one in the next band.
    number, last = bands[0] if bands else (-1, similar.limit)
    if size >= similar.smallest(last + 1):
        bands.append((number + 1, 100 * (last + 1) // similar.percent))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weights)])
    for number, last in bands:
        touched = similar.segments(last)
        count = touched + SPARE_SEGMENTS + touched // SPARE_EVERY
        # Members are sorted hashes, so equal ranges of hash values are consecutive members.
        edges = np.searchsorted(members, np.arange(1, count, dtype=np.uint64) * np.uint64((1 << 64) // count))
        edges = np.concatenate([[0], edges, [size]])
        # Segments up to some number of members are left out.  A segment that is equal in both sets has as many
        # members in both, so of those equal, only what the set with the higher number leaves out is lost.
        held = np.diff(edges)
        full = held >= np.sort(held)[count - touched]
        names = (np.arange(count, dtype=np.uint64) + np.uint64(1000 * number + 7)) * BASE
        keys.append(mix(sums[edges[1:]] - sums[edges[:-1]] + names)[full])
    return np.concatenate(keys)


def set_hash(members: np.ndarray) -> int:
    """One signed number for a whole set."""
    return int(mix(mix(members).sum(keepdims=True) + np.uint64(len(members))).view(np.int64)[0])


def _describe_sets(words: int):
    """Task that emits the size and the hash of each row's set; null for an empty one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(members), set_hash(members) if len(members) else None) for members in shingle_sets(batch.column(2), words)]
            sizes, hashes = zip(*sets, strict=True) if sets else ((), ())
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "text_key", "n_shingles", "set"])

    return run


def _keys_of_sets(words: int, similar: Similarity):
    """Task that emits (key, set).  Among its own sets it keeps the first one of each key, and ties the
    others to that one with a key of their own, so that a key that many sets share reaches the shuffle
    once per task."""

    def merge(keys: dict[int, np.ndarray]) -> pa.RecordBatch:
        owner = np.repeat(np.array(list(keys), np.int64), [len(k) for k in keys.values()])
        every = np.concatenate(list(keys.values())) if keys else np.empty(0, np.uint64)
        order = np.lexsort((owner, every))
        every, owner = every[order], owner[order]
        first = np.concatenate([[True], every[1:] != every[:-1]]) if len(every) else np.empty(0, bool)
        head = owner[np.flatnonzero(first)][np.cumsum(first) - 1] if len(every) else owner
        ties = np.unique(np.stack([head[~first], owner[~first]]), axis=1)
        ties = ties[:, ties[0] != ties[1]]
        tie = mix(ties[0].view(np.uint64) * BASE + np.uint64(1))
        heads = np.unique(ties[0])
        out = np.concatenate([every[first], tie, mix(heads.view(np.uint64) * BASE + np.uint64(1))])
        return pa.record_batch([out.view(np.int64), np.concatenate([owner[first], ties[1], heads])], ["key", "set"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, gathered = {}, 0
        for batch in batches:
            for members in shingle_sets(batch.column(0), words):
                if len(members) and (name := set_hash(members)) not in keys:
                    keys[name] = set_keys(members, similar)
                    gathered += len(keys[name])
                if gathered > KEYS_AT_ONCE:
                    yield merge(keys)
                    keys, gathered = {}, 0
        yield merge(keys)

    return run


def _shown_members(words: int, similar: Similarity):
    """Task that emits (member, set, surplus) for the members that each set shows.

    Large sets show those with small hashes, the same range for all.  One more row for each set has one more
    than the members that need not be shared, less those shown, as its surplus.  A member that several sets
    of the task share is emitted for two of them only and added to the surplus of the others.
    """
    limit = np.uint64((100 - similar.percent + SPARE_PERCENT) * ((1 << 64) // 100))

    def merge(shown: dict[int, tuple[np.ndarray, int]]) -> pa.RecordBatch:
        names = np.array(list(shown), np.int64)
        owner = np.repeat(np.arange(len(names)), [len(members) for members, _ in shown.values()])
        every = np.concatenate([members for members, _ in shown.values()] or [np.empty(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        same = every[1:] == every[:-1]
        between = np.concatenate([[False], same])[: len(every)] & np.concatenate([same, [False]])[: len(every)]
        surplus = np.array([spare for _, spare in shown.values()], np.int64) + np.bincount(owner[between], minlength=len(names))
        members = np.concatenate([every[~between], mix(names.view(np.uint64))]).view(np.int64)
        counts = np.concatenate([np.zeros(len(members) - len(names), np.int64), surplus])
        return pa.record_batch([members, np.concatenate([names[owner[~between]], names]), counts], ["member", "set", "surplus"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown, gathered = {}, 0
        for batch in batches:
            for members in shingle_sets(batch.column(0), words):
                size = len(members)
                if size and (name := set_hash(members)) not in shown:
                    least = similar.smallest(size)
                    in_range = int(np.searchsorted(members, limit))
                    needed = least if size <= SMALL_SET else in_range - (size - least)
                    # Sets that a small one may be similar to show all members too.
                    shown[name] = (members if least <= SMALL_SET else members[:in_range].copy(), 1 - needed)
                    gathered += len(shown[name][0])
                if gathered > KEYS_AT_ONCE:
                    yield merge(shown)
                    shown, gathered = {}, 0
        yield merge(shown)

    return run


def _sets_with_shared_members(texts: DataFrame, words: int, similar: Similarity) -> DataFrame:
    """`set` of each text that has as many members in common with others as a similar set would share."""
    shown = texts.mapInArrow(_shown_members(words, similar), "member long, set long, surplus long")
    holders = Window.partitionBy("member")
    shared = (F.min("set").over(holders) != F.max("set").over(holders)).cast("long")
    counts = shown.select("set", (F.col("surplus") + shared).alias("surplus")).where("surplus != 0")
    return counts.groupBy("set").agg(F.sum("surplus").alias("surplus")).where("surplus > 0").select("set")


def _set_members(words: int, similar: Similarity):
    """Task that emits each member of each set, with the number of members that a similar set must share."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            sizes = np.array([len(members) for members in sets])
            least = np.array([similar.smallest(int(size)) for size in sizes], np.int32)
            columns = [np.repeat(np.array(ids, np.int64), sizes), np.repeat(least, sizes), np.concatenate(sets).view(np.int64)]
            return pa.record_batch(columns, ["doc_id", "least", "member"])

        sets, ids, gathered = [], [], 0
        for batch in batches:
            for doc_id, members in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words), strict=True):
                sets.append(members)
                ids.append(doc_id)
                gathered += len(members)
                if gathered > MEMBERS_AT_ONCE:
                    yield rows()
                    sets, ids, gathered = [], [], 0
        if sets:
            yield rows()

    return run


def _rare_member_links(rows: DataFrame, words: int, similar: Similarity) -> DataFrame:
    """Links a, b that connect all sets which share one of their rarest members.

    A set with n members shares m or more of them with any similar set, so in one order of all members,
    here by how many sets have them, its first n - m + 1 include a shared one.  Members of a single set
    come first in that order and lead nowhere; they only use up places.
    """
    members = rows.mapInArrow(_set_members(words, similar), "doc_id long, least int, member long")
    often = F.count("*").over(Window.partitionBy("member"))
    shared = members.withColumn("often", often).where("often > 1").groupBy("doc_id", "least")
    ranked = shared.agg(F.sort_array(F.collect_set(F.struct("often", "member"))).alias("ranked"))
    shown = F.size("ranked") - F.col("least") + 1
    entries = ranked.where(shown > 0).select("doc_id", F.explode(F.slice("ranked", F.lit(1), shown)).alias("entry"))
    lists = saved(entries.select("doc_id", "entry.member"))
    first = lists.groupBy("member").agg(F.min("doc_id").alias("a"))
    return lists.join(first, "member").select("a", F.col("doc_id").alias("b")).where("a != b")


def similar_pairs(sets: list[np.ndarray], similar: Similarity) -> list[tuple[int, int]]:
    """Links between similar sets that connect the same sets as all such links together.

    Scans the sets by size.  Each set looks into the inverted lists of its rarest members, which it must
    share with any similar set, and verifies the sets found there that it is not connected with yet.
    """
    sizes = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    often = np.bincount(places)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(values))
    parts = np.split(rank[places], np.cumsum(sizes)[:-1])
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links: list[tuple[int, int]] = []
    lists: dict[int, list[int]] = {}
    mixed: set[int] = set()  # members whose lists hold sets that are not all connected
    rare = np.flatnonzero(often[np.argsort(often, kind="stable")] > 1)
    least_rank = int(rare[0]) if len(rare) else len(values)
    for x in np.argsort(sizes, kind="stable").tolist():
        part, size = np.sort(parts[x]), int(sizes[x])
        least = similar.smallest(size)
        shown = part[: size - least + 1]
        shown = shown[shown >= least_rank].tolist()  # a member of no other set leads nowhere
        tried = set()
        for member in shown:
            entries = lists.setdefault(member, [])
            if entries and member not in mixed and find(entries[0]) == find(x):
                continue
            for y in reversed(entries):
                if sizes[y] < least:
                    break
                if y in tried or find(y) == find(x):
                    continue
                tried.add(y)
                both = np.intersect1d(part, parts[y], assume_unique=True).size
                if 100 * both >= similar.percent * (size + int(sizes[y]) - both):
                    links.append((y, x))
                    root[find(x)] = find(y)
        for member in shown:
            entries = lists[member]
            if entries and find(entries[0]) != find(x):
                mixed.add(member)
            entries.append(x)
    return links


def _compare_clusters(words: int, similar: Similarity):
    """Task that ties each similar document of a cluster, or of two blocks of it, to the least one that
    links lead to.  Its rows come sorted by cluster and blocks."""

    def ties(ids: list[int], sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        names, place = np.unique(ids, return_inverse=True)
        root = np.arange(len(names))
        for a, b in similar_pairs(sets, similar):
            low, high = sorted((root[place[a]], root[place[b]]))
            root[root == high] = low
        later = np.flatnonzero(root != np.arange(len(names)))
        return zip(names[root[later]].tolist(), names[later].tolist(), strict=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []
        for batch in batches:
            found: list[tuple[int, int, bool]] = []
            places = zip(*(column.to_pylist() for column in batch.columns[:4]), batch.column(4).to_pylist(), strict=True)
            for (*place, blocks, doc_id), members in zip(places, shingle_sets(batch.column(5), words), strict=True):
                if place != group:
                    if len(ids) > 1:
                        found.extend((a, b, whole) for a, b in ties(ids, sets))
                    group, ids, sets = place, [], []
                whole = blocks == 1
                ids.append(doc_id)
                sets.append(members)
            yield _tie_rows(found)
        if len(ids) > 1:
            yield _tie_rows([(a, b, whole) for a, b in ties(ids, sets)])

    return run


def _tie_rows(found: list[tuple[int, int, bool]]) -> pa.RecordBatch:
    columns = zip(*found, strict=True) if found else ((), (), ())
    kinds = (pa.int64(), pa.int64(), pa.bool_())
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["a", "b", "whole"])


def _linked_sets(texts: DataFrame, words: int, similar: Similarity) -> DataFrame:
    """`node` and `component` for each doc_id of `texts` that links lead from to a smaller one.  Each text has a
    doc_id of its own here."""
    clusters = saved(components(_rare_member_links(texts.select("doc_id", "text"), words, similar)))
    members = clusters.join(texts.select(F.col("doc_id").alias("node"), F.octet_length("text").alias("bytes")), "node")
    # A large cluster is cut into blocks, and each pair of blocks is compared by itself.
    size = F.greatest(F.count("*") / BLOCK_DOCS, F.sum("bytes") / BLOCK_BYTES)
    blocks = members.groupBy("component").agg(F.ceil(size).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = clusters.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", "blocks", block.alias("block"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "component", "blocks", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    group = ["component", "low", "high"]
    grouped = texts.join(placed, "doc_id").select(*group, "blocks", "doc_id", "text").repartition(*group).sortWithinPartitions(*group)
    links = saved(grouped.mapInArrow(_compare_clusters(words, similar), "a long, b long, whole boolean"))
    found = links.where("whole").select(F.col("b").alias("node"), F.col("a").alias("component"))
    if links.where("not whole").isEmpty():
        return found
    # What the pairs of blocks found has yet to be put together.
    return found.union(components(links.where("not whole")).where("node != component"))


def similarity_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles (the size of its set) and component_id (the least doc_id that links lead to,
    its own if it has none) for each row of `docs`.

    Two documents are linked when their sets of `words`-grams have a Jaccard similarity of `percent` per
    cent or more.  Words are runs of characters other than white space, with A-Z as a-z.  A text with fewer
    words is one n-gram; texts without words, null texts and null ids are linked with nothing.  Rows that
    repeat a doc_id are judged by their own texts.
    """
    similar = Similarity(percent)
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    sets = saved(rows.mapInArrow(_describe_sets(words), "doc_id long, text_key long, n_shingles long, set long"))
    named = sets.where("doc_id is not null and set is not null")
    heads = named.groupBy("set").agg(F.min(F.struct("doc_id", "text_key")).alias("head")).select("set", "head.*")

    likely = _sets_with_shared_members(rows.where("doc_id is not null").select("text"), words, similar)
    candidates = saved(heads.join(likely, "set"))
    # Most texts have no partner; they stay out of the shuffle.
    wanted = with_possible_match(rows, candidates, "text_key").where("may_match")
    texts = saved(wanted.join(candidates, ["doc_id", "text_key"]).select("set", "text"))

    keys = texts.select("text").mapInArrow(_keys_of_sets(words, similar), "key long, set long")
    holders = Window.partitionBy("key")
    met = keys.select("set", (F.min("set").over(holders) != F.max("set").over(holders)).alias("met")).where("met")
    texts = saved(texts.join(met.select("set").distinct(), "set"))

    linked = _linked_sets(texts.withColumnRenamed("set", "doc_id"), words, similar).withColumnRenamed("node", "set")
    classes = heads.join(linked, "set", "left").select("set", "doc_id", F.coalesce("component", "set").alias("class"))
    least = classes.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(least, "class").select("set", "component_id")
    return sets.join(classes, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def linked_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`node` and `component` for each document that links lead from to one with a smaller doc_id; the
    component is the least doc_id so reached.  Rows are treated as by `similarity_classes`."""
    classes = similarity_classes(docs, words, percent).where("component_id != doc_id")
    return classes.select(F.col("doc_id").alias("node"), F.col("component_id").alias("component"))
