"""Java's text form of doubles, as the band-summary tuple files carry it.

Java writes the shortest decimal digits that read back as the same double,
plainly with at least one decimal for magnitudes in [1e-3, 1e7) and as
``d.dddE<exp>`` otherwise ('3.17E69', '1.0E-4'), with 'Infinity' and 'NaN'.
Some Java runtimes print more digits than needed, so the text is built from
Python's ``repr``, which gives exactly the shortest round-trip digits. It runs
as a vectorised pandas UDF over the summary, which has a few rows per country.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def java_text(x: float | None) -> str | None:
    """Java's text of one double (None stays None)."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    r = repr(abs(x))
    if "e" in r:
        mant, e = r.split("e")
        exp = int(e)
        digits = mant.replace(".", "")
    else:
        whole, frac = r.split(".")
        if whole != "0":
            exp = len(whole) - 1
            digits = whole + frac
        else:
            exp = -(len(frac) - len(frac.lstrip("0")) + 1)
            digits = frac.lstrip("0")
    digits = digits.lstrip("0").rstrip("0") or "0"
    sign = "-" if x < 0 else ""
    if -3 <= exp <= 6:
        if exp >= 0:
            return sign + digits[: exp + 1].ljust(exp + 1, "0") + "." + (digits[exp + 1:] or "0")
        return sign + "0." + "0" * (-exp - 1) + digits
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)


def _java_texts(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else java_text(float(v)))


def java_double_text(c: str | Column) -> Column:
    """The Java text of a double column (nulls stay null)."""
    x = col_of(c).cast("double")
    udf = F.pandas_udf(_java_texts, "string")
    return F.when(x.isNotNull(), udf(x))
