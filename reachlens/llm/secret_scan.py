"""Secrets in texts: known forms by pattern, and random strings by character Markov models.

Two first-order Markov models give the probability of each character after the one before it: one of
random strings, learned from the values that passwords and keys are assigned in the corpus, one of
ordinary identifiers, learned from its long words.  A string whose log-likelihood ratio speaks for
randomness is reported besides the known forms.  Everything is a Spark SQL expression.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each kind of known secret: its pattern, the group whose length counts, and the least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: Quick tests that a text may hold a match which is long enough.
HINTS = {"assign": r"(?i:password|passwd|secret|token|api_?key)", "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}
#: Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: Documents that each model learns from: about so many, and fewer than twice as many.
SAMPLE_DOCS = 5_000
#: Log-likelihood ratio of a random string, in all and for each character.
LEAST_RATIO, LEAST_MEAN = 12.0, 0.7

FIRST, CHARS = 32, 95  # printable ASCII
KINDS = [*PATTERNS, "random"]


def match_spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Array of (start, kind, end) of the pattern's matches, in characters, whose group is long enough."""
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    pieces = F.filter(F.arrays_zip(between.alias("before"), matches.alias("match"), counted.alias("counted")), lambda p: p["match"].isNotNull())
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        found = F.when(F.length(piece["counted"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def _steps(word: Column) -> Column:
    """For each character of a word but the first: the cell of the pair it forms with the one before."""
    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c) - FIRST)
    return F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda i: F.get(codes, i - 1) * CHARS + F.get(codes, i))


def _sample(docs: DataFrame) -> DataFrame:
    """About SAMPLE_DOCS rows, chosen by a hash so that every task finds its own."""
    share = max(1, docs.count() // SAMPLE_DOCS)
    return docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(share)) == 0)


def markov_ratios(docs: DataFrame) -> list[float]:
    """For each pair of characters: log P(second after first) in random strings, less that in identifiers.

    Learned from a sample of the documents with assigned values and one of all documents.  Pairs never
    seen count as if all characters were alike.
    """
    text = F.coalesce("text", F.lit(""))
    assign, group, least = PATTERNS["assign"]
    values = _sample(docs.where(text.rlike(HINTS["assign"]))).select(F.explode(F.regexp_extract_all(text, F.lit(assign), F.lit(group))).alias("word"), F.lit(1).alias("random"))
    words = _sample(docs).select(
        F.explode(F.regexp_extract_all(text, F.lit(r"[A-Za-z_-]{6,}"), F.lit(0))).alias("word"), F.lit(0).alias("random")
    )
    pairs = values.union(words).where(F.length("word") >= least).select("random", F.explode(_steps(F.col("word"))).alias("cell"))
    counts = {(row.random, row.cell): row["count"] for row in pairs.groupBy("random", "cell").count().collect()}
    totals: dict[tuple[int, int], int] = {}
    for (random, cell), n in counts.items():
        totals[random, cell // CHARS] = totals.get((random, cell // CHARS), 0) + n

    def log_share(random: int, cell: int) -> float:
        return log((counts.get((random, cell), 0) + 0.5) / (totals.get((random, cell // CHARS), 0) + 32))

    return [log_share(1, cell) - log_share(0, cell) for cell in range(CHARS * CHARS)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and `spans`, an array of (start, kind, end) sorted by start, for each row of `docs`.

    `kind` counts KINDS from 0; start and end are in characters, the end exclusive.  Random strings that
    overlap a known form are left out.  Null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    known = [
        F.when(text.rlike(HINTS[kind]), match_spans(text, kind, *rule)).otherwise(none) for kind, rule in PATTERNS.items()
    ]
    ratios = F.split(F.lit(",".join(f"{r:.4g}" for r in markov_ratios(docs))), ",").cast("array<double>")

    def is_random(span: Column) -> Column:
        word = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        ratio = F.aggregate(_steps(word), F.lit(0.0), lambda s, cell: s + F.get(ratios, cell))
        return (ratio >= LEAST_RATIO) & (ratio >= LEAST_MEAN * F.length(word))

    rows = docs.select("doc_id", text.alias("text"), F.concat(*known).alias("known"))
    text = F.col("text")
    candidates = F.when(text.rlike(CANDIDATE), match_spans(text, "random", CANDIDATE)).otherwise(none)
    free = F.filter(candidates, lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    return rows.select("doc_id", F.sort_array(F.concat("known", F.filter(free, is_random))).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """doc_id, the number of each known form, base_sha256 (of the known spans as text) and `spans`, all
    spans as kind:start:end joined by commas."""
    names = F.array(*map(F.lit, KINDS))

    def as_text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return find_secrets(docs).select("doc_id", *map(count, KINDS), F.sha2(as_text(known), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
