"""Scalar expressions with the exact semantics the models need.

* ``trim_spaces`` removes only U+0020 from both ends; tabs stay.
* ``blank_to_null`` turns a value that is empty after trimming into NULL.
* ``round_whole`` rounds a decimal half away from zero before the integer cast
  (a plain cast would truncate 2.50 to 2).
* ``whole_days_between`` counts whole 24-hour periods, truncated toward zero,
  unlike ``datediff``, which counts midnights.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Remove spaces (U+0020 only) from both ends."""
    return F.trim(_c(col))


def blank_to_null(col: Column | str) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_c(col)), F.lit(""))


def is_blank(col: Column | str) -> Column:
    """TRUE when NULL or empty after removing spaces; never NULL itself."""
    return F.coalesce(F.trim(_c(col)) == F.lit(""), F.lit(True))


def round_whole(col: Column | str, to: str = "int") -> Column:
    """Round half away from zero to a whole number and cast to ``to``.

    Under ANSI mode a value outside the target type raises instead of
    wrapping, which is the behaviour a staging load wants.
    """
    return F.round(_c(col), 0).cast(to)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", _c(start), _c(end))


def int_div(num: Column | str, den: Column | str) -> Column:
    """Integer quotient truncated toward zero; NULL when the divisor is 0 or NULL."""
    n, d = _c(num), _c(den)
    return F.when(d != 0, F.call_function("div", n.cast("bigint"), d.cast("bigint")))
