"""String cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white space: tabs, newlines, no-break
# and ideographic spaces.  Spark's trim() removes only the ASCII space.
_LEADING_SPACE = r"(?U)^\s+"
_TRAILING_SPACE = r"(?U)\s+$"


def strip_unicode_space(col: Column | str) -> Column:
    """Remove all leading and trailing white space of any kind; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, _LEADING_SPACE, ""), _TRAILING_SPACE, "")


def strip_final_suffix(col: Column | str, suffix: str = "_final") -> Column:
    """Remove one trailing ``suffix`` (case-sensitive, no trimming).

    ``\\z`` anchors at the very end of the text, so a suffix followed by a
    newline is kept, unlike with ``$``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _quote(suffix) + r"\z", "")


def truncate_text(col: Column | str, length: int = 200) -> Column:
    """First ``length`` characters (code points); empty text for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(F.coalesce(c, F.lit("")), 1, length)


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)
