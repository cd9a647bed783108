"""Telling rows apart by keys without moving them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table that stands for the keys; every task gets all of it, however many keys there are.
BITS = 1 << 25


def with_possible_match(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """`rows` with `may_match`: false only where no row of `keys` has the same value in `column`.

    A join after this one has to shuffle the rows with a possible match alone.  Hashes of the keys set
    bits in a table of limited size, so some rows without a match are taken for one; that join decides.
    """
    place = F.pmod(F.xxhash64(column), F.lit(BITS))
    word, bit = F.shiftright(place, 6).alias("bit_word"), place.bitwiseAND(63).cast("int")
    set_bits = keys.select(word, bit.alias("bit")).distinct().groupBy("bit_word")
    table = set_bits.agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    marked = rows.withColumn("bit_word", word).join(F.broadcast(table), "bit_word", "left")
    found = F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))
    return marked.select(*rows.columns, found.alias("may_match"))
