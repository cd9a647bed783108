"""Removal of lines that repeat or nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its word shingles.  Shingles are ordered by rarity; two similar lines share one of
the rarest few of each (the prefix), stand close enough to the start there for enough shingles to follow
(the position), and have similar sizes (the length).  Pairs that pass are verified on all shingles.

A boilerplate line with thousands of variants would give all pairs of them.  So each line is first
compared only with the earliest line of each of its prefix shingles, which settles nearly all variants;
the lines that remain are then compared with every earlier one.

Between steps a line is a hash of its text.  Only lines that are compared get a table of their shingles;
the steps derive them from the texts anew, which takes far less disk than all shingles of all lines.
All of it is Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.key_filter import with_possible_match
from reachlens.llm.shared_storage import saved

WORDS, PERCENT = 5, 80
#: White space within a line besides the blank.
OTHER_SPACE = "\t\v\f\r"
#: Bits of a shingle's hash that name the cell in which it is counted: enough cells for frequent shingles
#: to stand out, and a table of fixed size.
CELL_BITS = 12
#: A line with more copies is found by its hash before its shingles are listed, so that they list one copy.
MANY_COPIES = 100


def _text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def _filled(line: Column) -> Column:
    """Whether a line has more than white space.  Looks no further than to the first other character."""
    return F.ltrim(line, F.lit(" " + OTHER_SPACE)) != ""


def _plain(line: Column) -> Column:
    """A line as it is compared: in lower case, with single blanks.  Most lines have no others, which is
    quicker to see than to replace."""
    uneven = reduce(or_, (F.contains(line, F.lit(space)) for space in ("  ", *OTHER_SPACE)))
    return F.lower(F.trim(F.when(uneven, F.regexp_replace(line, r"\s+", " ")).otherwise(line)))


def _starts(words: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0)))


def _shingle(words: Column, start: Column) -> Column:
    return F.xxhash64(*(F.get(words, start + k) for k in range(WORDS)))


def line_shingles(line: Column) -> Column:
    """Hashes of the distinct shingles; a line with fewer words is one shingle."""

    def hashed(words: Column) -> Column:
        return F.transform(_starts(words), lambda i: _shingle(words, i))

    # Within an array of its own the line is split once, not once for each shingle.
    return F.array_distinct(F.flatten(F.transform(F.array(F.split(line, " ")), hashed)))


def _common(a: Column, b: Column) -> Column:
    """The least number of common shingles of similar lines with a and b shingles."""
    return F.ceil(PERCENT * (a + b) / (100 + PERCENT))


def _lines(texts: DataFrame, *others: str) -> DataFrame:
    """`line`, `at` (doc_id and line_no), `text` and the columns `others` for each line that isn't blank."""
    cut = texts.select("doc_id", *others, F.posexplode(_text_lines(F.col("text"))).alias("line_no", "text"))
    cut = cut.where(_filled(F.col("text"))).withColumn("text", _plain(F.col("text")))
    return cut.select(F.xxhash64("text").alias("line"), F.struct("doc_id", "line_no").alias("at"), "text", *others)


def _by_rarity(lines: DataFrame):
    """Function that sorts the shingles of a line, those in rarely used cells first.

    The order of a cell takes the place of its number in the hash, so that plain numbers sort by rarity
    and still name one shingle each.
    """
    cells = 1 << CELL_BITS
    # A row for each shingle is quicker than an array, and repeats within a line hardly change the order.
    words = lines.select(F.split("text", " ").alias("words"))
    starts = words.select("words", F.explode(_starts(F.col("words"))).alias("start"))
    cell = _shingle(F.col("words"), F.col("start")).bitwiseAND(cells - 1).alias("cell")
    counts = dict(starts.groupBy(cell).count().collect())
    order = {c: place for place, c in enumerate(sorted(range(cells), key=lambda c: counts.get(c, 0)))}
    leading = ",".join(str((order[c] - cells // 2) << (64 - CELL_BITS)) for c in range(cells))
    table = F.split(F.lit(leading), ",").cast("array<long>")

    def ranked(shingle: Column) -> Column:
        place = F.get(table, shingle.bitwiseAND(cells - 1).cast("int"))
        return place.bitwiseOR(F.shiftrightunsigned(shingle, CELL_BITS))

    return lambda shingles: F.sort_array(F.transform(shingles, ranked))


def _sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """`line`, `other` and the line's shingles for each row (doc_id, line, other) of `wanted`."""
    by_row = saved(wanted.groupBy("doc_id").agg(F.collect_set(F.struct("line", "other")).alias("wanted")))
    # Few texts hold lines that are compared; the others stay out of the shuffle.
    texts = with_possible_match(texts, by_row, "doc_id").where("may_match")
    lines = _lines(texts.join(by_row, "doc_id"), "wanted")
    pairs = F.explode(F.filter("wanted", lambda pair: pair["line"] == F.col("line"))).alias("pair")
    return lines.select("text", pairs).select("pair.line", "pair.other", line_shingles(F.col("text")).alias("shingles"))


def _similar(texts: DataFrame, later: DataFrame, earlier: DataFrame) -> DataFrame:
    """`line` of each posting in `later` that is similar to an earlier line among the postings `earlier`."""
    pairs = later.alias("x").join(earlier.alias("y"), F.col("x.token") == F.col("y.token"))
    x, y = F.col("x.size"), F.col("y.size")
    follow = F.least(x - F.col("x.place"), y - F.col("y.place"))  # shared shingles, at most
    pairs = pairs.where((F.col("y.at") < F.col("x.at")) & (follow >= _common(x, y)))
    named = [F.col("x.at.doc_id").alias("doc_id"), F.col("x.line").alias("line"), F.col("y.line").alias("other")]
    pairs = saved(pairs.select(*named, F.col("y.at.doc_id").alias("other_doc")).distinct())
    others = pairs.select(F.col("other_doc").alias("doc_id"), F.col("other").alias("line"), "other")
    both = _sets(texts, pairs.drop("other_doc")).join(_sets(texts, others).toDF("same", "other", "other_shingles"), "other")
    common = F.size(F.array_intersect("shingles", "other_shingles"))
    return both.where(common >= _common(F.size("shingles"), F.size("other_shingles"))).select("line").distinct()


def first_lines(docs: DataFrame) -> DataFrame:
    """doc_id and line_no (from 0) of each line that neither equals nor resembles an earlier one.

    Earlier is a smaller doc_id, or a smaller line_no in the same document.  Lines resemble each other
    from PERCENT per cent Jaccard similarity of their WORDS-word shingles on; case and white space don't
    count.  Blank lines are left out, and so are rows without doc_id.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    every = _lines(texts)
    lines = saved(every.groupBy("line").agg(F.min("at").alias("at"), F.count("*").alias("copies")))
    frequent = saved(lines.where(F.col("copies") > MANY_COPIES).select("line", F.col("at").alias("kept")))
    once = every.join(frequent, "line", "left").where(F.col("kept").isNull() | (F.col("kept") == F.col("at")))

    by_rarity, size = _by_rarity(once), F.size("shingles")
    prefix = F.slice(by_rarity("shingles"), F.lit(1), size - F.ceil(PERCENT * size / 100).cast("int") + 1)
    postings = once.select("line", line_shingles(F.col("text")).alias("shingles"))
    postings = postings.select("line", size.alias("size"), F.posexplode(prefix).alias("place", "token"))

    # Most shingles belong to one line.  The table of those that don't, and of their lines, is small.
    holders = Window.partitionBy("token")
    met = postings.withColumn("met", F.min("line").over(holders) != F.max("line").over(holders)).where("met").drop("met")
    shared = saved(saved(met.distinct()).join(lines.drop("copies"), "line"))
    heads = shared.groupBy("token").agg(F.min(F.struct("at", "line", "size", "place")).alias("head"))
    first = saved(_similar(texts, shared, heads.select("token", "head.*")))
    rest = saved(_similar(texts, shared.join(first, "line", "left_anti"), shared))
    return lines.join(first.union(rest), "line", "left_anti").select("at.doc_id", "at.line_no")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_removed and `text` without its repeated lines, for each row of `docs`.

    Blank lines stay, and so do all lines of a row without doc_id.  A null text counts as empty.
    """
    # Saved, so that Spark knows their size and need not shuffle all texts where they are few.
    firsts = saved(first_lines(docs).groupBy("doc_id").agg(F.collect_list("line_no").alias("firsts")))
    rows = docs.select("doc_id", _text_lines(F.col("text")).alias("lines")).join(firsts, "doc_id", "left")
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    blank = F.filter(places, lambda i: ~_filled(F.get("lines", i)))
    stay = F.when(F.col("doc_id").isNull(), places).otherwise(F.array_union(blank, F.coalesce("firsts", F.array().cast("array<int>"))))
    # Rows that repeat a doc_id may have fewer lines than the row whose line stays.
    stay = F.sort_array(F.array_intersect(stay, places))
    rows = rows.select("doc_id", "lines", stay.alias("stay"))
    return rows.select(
        "doc_id",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("stay")).alias("n_removed"),
        F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n").alias("text"),
    )
