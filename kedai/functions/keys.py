"""Hashed surrogate keys.

A key is the lower-case hex MD5 of the fields' text joined by ``-``. A NULL
field hashes as a fixed sentinel text, so a key is never NULL and two rows
differing only in which field is NULL still get different keys. The sentinel
and the joining rule must stay exactly as they are: keys written by earlier
runs and by other tools that follow the same convention must keep matching.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL field inside a surrogate key.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def _as_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(NULL_SENTINEL))


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 surrogate key over one or more columns.

    Integers print as plain digits, dates as ``yyyy-MM-dd`` and strings as they
    are, so case and spaces matter. Timestamps should be formatted by the
    caller (see ``time_text``) to fix their text.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    return F.md5(F.concat_ws("-", *[_as_text(c) for c in cols]))


def time_text(col: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text, for use inside a key."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def surrogate_key_sql(*exprs: str) -> str:
    """The same key as ``surrogate_key``, as Spark SQL text over column expressions."""
    if not exprs:
        raise ValueError("surrogate_key_sql needs at least one expression")
    parts = ", ".join(f"coalesce(CAST({e} AS STRING), '{NULL_SENTINEL}')" for e in exprs)
    return f"md5(concat_ws('-', {parts}))"
