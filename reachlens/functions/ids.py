"""Parsing the transaction-id field of a campaign.

The field is meant to be a JSON list of transaction ids but arrives in many
shapes.  The lenient reading keeps every id it can: a list gives its elements,
a scalar gives itself, ``[]`` and ``null`` give none, empty text gives none and
text that is not JSON at all is taken as one id.  Ids are always strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _without_newlines(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), "\n", "")


# Follows the field's text in a list of two, to tell whether the text is one JSON value.
_LAST = "\\u0001end"


def _whole_json(text: Column) -> Column:
    """The text as JSON; null unless the whole of it is a single value (the
    parser alone would stop after the first value and ignore the rest)."""
    pair = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_LAST}"]'))), "$", "array<variant>"
    )
    return F.when((F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == "\x01end"), F.get(pair, F.lit(0)))


_STRING = r'"(?:[^"\\]|\\.)*"'
# The values of a flat JSON list as they are written: strings with their quotes, and all else.
_VALUES = _STRING + r'|[^\s,\[\]"]+'
# Numbers with a larger exponent stay as they are written.
_MOST_ZEROS = 1000


def decimal_digits(number: Column) -> Column:
    """A JSON number, given as text, in plain digits: no exponent and no zeros after the last decimal.
    Works on the text alone, so no digit is lost however long the number is."""
    whole = F.regexp_extract(number, r"^-?(\d+)", 1)
    digits = F.concat(whole, F.regexp_extract(number, r"\.(\d+)", 1))
    exponent = F.regexp_extract(number, r"[eE]([+-]?\d+)$", 1)
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    point = F.length(whole) + shift
    digits = F.concat(F.repeat(F.lit("0"), 1 - point), digits, F.repeat(F.lit("0"), point - F.length(digits)))
    point = F.greatest(point, F.lit(1))
    before = F.regexp_replace(F.substring(digits, F.lit(1), point), r"^0+(?=\d)", "")
    after = F.regexp_replace(F.substring(digits, point + 1, F.length(digits)), "0+$", "")
    value = F.concat(before, F.when(after != "", F.concat(F.lit("."), after)).otherwise(""))
    sign = F.when(number.startswith("-") & (value != "0"), "-").otherwise("")
    return F.when(F.abs(shift) <= _MOST_ZEROS, F.concat(sign, value)).otherwise(number)


def _id_text(value: Column, written: Column) -> Column:
    """An id as text, from its value and the way it is written."""
    return F.when(written.rlike(r"^-?\d"), decimal_digits(written)).otherwise(F.variant_get(value, "$", "string"))


def transaction_id_list(col: Column | str = "final_request_id") -> Column:
    """``array<string>`` of the transaction ids in a request-id field."""
    text = _without_newlines(col)
    doc = _whole_json(text)
    items = F.try_variant_get(doc, "$", "array<variant>")
    written = F.regexp_extract_all(text, F.lit(_VALUES), F.lit(0))
    flat = items.isNotNull() & ~F.regexp_replace(text, _STRING, "").rlike(r"\[.*[\[{]")
    return (
        F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
        .when(doc.isNull(), F.array(text))
        .when(flat, F.transform(items, lambda value, k: _id_text(value, F.get(written, k))))
        .when(items.isNotNull(), F.transform(items, lambda value: F.variant_get(value, "$", "string")))
        .when(F.is_variant_null(doc), F.array().cast("array<string>"))
        .otherwise(F.array(_id_text(doc, F.get(written, F.lit(0)))))
    )


def malformed_request_ids(col: Column | str = "final_request_id") -> Column:
    """True when a non-null field is empty or not valid JSON once newlines are removed."""
    text = _without_newlines(col)
    return text.isNotNull() & _whole_json(text).isNull()
