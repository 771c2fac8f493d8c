"""Text and field helpers for tab-separated event records.

Records are addressed by zero-based field position, the way the feed defines
them. All helpers return Columns, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Anchors: \z is the true end of input (``$`` would also match before a final \r or \n).
_TRAILING_CR = "\\r\\z"
_INTEGER = "^[+-]?[0-9]+\\z"


def col_of(c: str | Column) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(c: str | Column) -> Column:
    """Drop exactly one trailing carriage return, if there is one."""
    return F.regexp_replace(col_of(c), _TRAILING_CR, "")


def split_fields(c: str | Column) -> Column:
    """Split on every tab, keeping empty fields, trailing ones included."""
    return F.split(col_of(c), TAB, -1)


def field(fields: str | Column, index: int) -> Column:
    """Field ``index`` (zero-based) or null when the record is shorter."""
    return F.get(col_of(fields), index)


def int_field(c: str | Column) -> Column:
    """A strict 32-bit integer: ``[+-]?[0-9]+`` that fits, else null (' 1' and '1.5' are null)."""
    c = col_of(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def long_field(c: str | Column) -> Column:
    """A strict 64-bit integer, else null."""
    c = col_of(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def double_field(c: str | Column) -> Column:
    """A double as the JVM parses it, or null when the text is not a number."""
    return col_of(c).try_cast("double")


def is_finite(c: str | Column) -> Column:
    """Not null, not NaN and not infinite."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def trimmed_arity_is(fields: str | Column, n: int) -> Column:
    """True when the record has exactly ``n`` fields once trailing empty fields are removed.

    Equivalent to splitting the line with trailing empties discarded and comparing
    the length, without a second regex pass: field ``n-1`` must be non-empty and
    every field after it empty.
    """
    fields = col_of(fields)
    size = F.size(fields)
    extra = F.array_join(F.slice(fields, n + 1, F.greatest(size - n, F.lit(0))), "")
    return ((size >= n) & (F.coalesce(F.get(fields, n - 1), F.lit("")) != "")
            & ((size == n) | (extra == "")))


def url_basename(c: str | Column) -> Column:
    """Text after the last '/', the whole text if it has none, '' if it ends in '/'."""
    return F.substring_index(col_of(c), "/", -1)
