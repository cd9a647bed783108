"""Language of web pages by Bayesian fusion of what the text, the markup and the address say.

Character trigrams of documents in known languages give the likelihood of a page's text.  The text alone
gives each page first probabilities; summed by host, by domain and over all pages they become priors,
each smoothed towards the next wider one, and they show how well a declared language and an address
suffix go with each language.  The product of all of these gives the final probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.llm.shared_storage import saved
from reachlens.llm.textbytes import cut_long_rows, row_blocks, utf8

#: Cells that trigram counts are hashed to.
CELLS = 1 << 14
#: Neighbouring trigrams overlap and pages quote other languages: text counts for less than it claims.
TEXT_WEIGHT = 0.1
#: Pages' worth of the wider prior that is mixed into a narrower one.
SMOOTHING = 5.0

HIDDEN = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>"
DECLARED = r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})"""

FOLD = np.arange(256, dtype=np.uint32)
FOLD[:65] = FOLD[91:97] = FOLD[123:128] = 32  # all but letters counts as a blank
FOLD[65:91] += 32


def _cells(data: np.ndarray) -> np.ndarray:
    text = FOLD[data]
    return ((text[:-2] * 65599 + text[1:-1]) * 65599 + text[2:]) * np.uint32(2654435769) >> np.uint32(18)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        data, starts = utf8(batch.column(1))
        for lang, a, b in zip(batch.column(0).to_pylist(), starts[:-1], starts[1:], strict=True):
            if b - a > 2:
                totals.setdefault(lang, np.zeros(CELLS, np.int64))
                totals[lang] += np.bincount(_cells(data[a:b]), minlength=CELLS)
    for lang, total in totals.items():
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * len(cells)), cells, total[cells]], ["lang", "cell", "n"])


def trigram_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each trigram cell in each, from all `docs` (lang, text)."""
    counts = docs.where("lang is not null").select("lang", "text").mapInArrow(_count, "lang string, cell long, n long")
    rows = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages), CELLS), 0.5)
    table[np.searchsorted(languages, rows["lang"]) if len(rows) else [], rows["cell"]] += rows["n"]
    return languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def _last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def _share(weight: Column, total: Column, wider: Column) -> Column:
    return (weight + SMOOTHING * wider) / (total + SMOOTHING)


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """page_id, lang, probability and text_lang (by text alone) for each row of `pages` (page_id, url, html).

    `docs` (lang, text) holds texts in known languages; without any, lang is null.  A page without text
    goes by its markup and address, a null url or html by the rest.  Each row is judged by itself, also where
    page_id is null or repeats.
    """
    languages, table = trigram_model(docs)
    if not languages:
        empty = F.lit(None).cast("string")
        return pages.select("page_id", empty.alias("lang"), F.lit(None).cast("double").alias("probability"), empty.alias("text_lang"))
    shared = pages.sparkSession.sparkContext.broadcast(table)

    def likelihood(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, starts = utf8(batch.column(4))
            out = np.zeros((len(batch), len(model)))
            pieces, owner = cut_long_rows(data, starts)
            for i, j in row_blocks(pieces):
                cells = _cells(np.append(data[pieces[i] : pieces[j]], np.uint8([32, 32])))
                sums = np.concatenate([np.zeros((len(model), 1)), np.cumsum(model[:, cells], axis=1, dtype=float)], axis=1)
                at = pieces[i : j + 1] - pieces[i]
                np.add.at(out, owner[i:j], (sums[:, at[1:]] - sums[:, at[:-1]]).T)
            out = TEXT_WEIGHT * (out - out.max(1, keepdims=True))
            values = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * len(model), out.ravel())
            yield pa.record_batch([*batch.columns[:4], values], ["page_id", "host", "suffix", "declared", "text"])

    host = F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))
    visible = F.regexp_replace(F.regexp_replace(F.coalesce("html", F.lit("")), HIDDEN, " "), r"&\w+;|\s+", " ")
    seen = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        host.alias("host"),
        _last_labels(host, 1).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), DECLARED, 1)).alias("declared"),
        visible.alias("visible"),
    ).mapInArrow(likelihood, "page_id long, host string, suffix string, declared string, text array<double>")
    total = F.aggregate("text", F.lit(0.0), lambda s, x: s + F.exp(x))
    rows = saved(seen.withColumn("total", total).withColumn("row", F.monotonically_increasing_id())).select(
        "row", "page_id", "host", _last_labels(F.col("host"), 2).alias("domain"), "suffix", "declared", "total",
        F.posexplode("text").alias("k", "text"),
    ).withColumn("p", F.exp("text") / F.col("total"))

    def summed(*keys: str) -> DataFrame:
        return rows.groupBy(*keys, "k").agg(F.sum("p").alias(f"{keys[0]}_p" if keys else "all_p"))

    overall = summed().withColumn("all_n", F.expr("sum(all_p) over ()"))
    domain = rows.groupBy("domain").agg((F.sum("p")).alias("domain_n"))
    hosts = rows.groupBy("host").agg((F.sum("p")).alias("host_n"))
    fused = rows.join(F.broadcast(overall), "k")
    for key, totals in (("domain", domain), ("host", hosts)):
        fused = fused.join(summed(key).join(totals, key), [key, "k"])
    for key in ("declared", "suffix"):
        kinds = rows.groupBy(key).agg((F.sum("p")).alias(f"{key}_n"))
        fused = fused.join(summed(key).join(kinds, key), [key, "k"])
    whole = F.col("all_p") / F.col("all_n")
    prior = _share(F.col("host_p"), F.col("host_n"), _share(F.col("domain_p"), F.col("domain_n"), whole))

    def agreement(key: str) -> Column:
        """How much likelier this value is in the language than in general."""
        return F.log(_share(F.col(f"{key}_p"), F.col(f"{key}_n"), whole) / whole)

    score = F.col("text") + F.log(prior) + agreement("declared") + agreement("suffix")
    best = fused.withColumn("score", score).groupBy("row", "page_id").agg(
        F.max(F.struct("score", "k")).alias("best"), F.max(F.struct("text", "k")).alias("by_text"), F.collect_list("score").alias("scores")
    )
    names = F.split(F.lit(",".join(languages)), ",")
    return best.select(
        "page_id",
        F.element_at(names, F.col("best.k") + 1).alias("lang"),
        (1 / F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("best.score")))).alias("probability"),
        F.element_at(names, F.col("by_text.k") + 1).alias("text_lang"),
    )
