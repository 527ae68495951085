"""Numeric parsing, binning and formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number, optionally signed and surrounded by blanks.
NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(x) -> Column:
    """Keep finite doubles; NaN and infinities become null."""
    v = _col(x)
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def to_double(s) -> Column:
    """Numeric text -> double; ``NaN``, infinities, null and other text -> null.

    The pattern check keeps out forms only the JVM accepts (``1.5d``, hex floats).
    """
    text = _col(s).cast("string")
    return finite_or_null(F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))


def bin_right_closed(x, edges: Sequence[float]) -> Column:
    """Index of the right-closed bin ``(edges[i], edges[i+1]]`` holding ``x``; null outside."""
    v = _col(x)
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (v > F.lit(float(lo))) & (v <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def plain_decimal(x) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form.

    Whole values keep ``.0``; null stays null.
    """
    s = _col(x).cast("double").cast("string")
    # Exponent form is a digit, a point, digits and the exponent: move the point in the text.
    sign, exponent = F.regexp_extract(s, "^-", 0), F.regexp_extract(s, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(s, "E.*$|[-.]", ""), "(?<=.)0+$", "")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, exponent + 1, "0")
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    return F.when(exponent < 0, small).when(exponent >= 0, large).otherwise(s)
