"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text a source writes for a missing value.
MISSING_TEXT = "\\N"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def full_name(forename: str | Column, surname: str | Column) -> Column:
    """Forename, one space, surname, exactly as given; NULL when either part is NULL."""
    return F.concat(_c(forename), F.lit(" "), _c(surname))


def race_timestamp(date: str | Column, time: str | Column) -> Column:
    """The race start: ``date`` and a ``HH:mm:ss`` clock time read in UTC.

    A NULL or malformed time (``\\N``, ``TBC``) gives NULL instead of failing.
    """
    text = F.concat(_c(date).cast("string"), F.lit(" "), _c(time), F.lit("+00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def clock_to_ms(text: str | Column) -> Column:
    """A lap or session time ``m:ss.SSS`` (one or more minute digits) as milliseconds.

    Any other text, the empty string, ``\\N``, NULL and times beyond a 32-bit number give NULL.
    """
    t = _c(text)
    pattern = r"\A(\d+):(\d{2})\.(\d{3})\z"
    minutes, seconds, millis = (F.regexp_extract(t, pattern, part).try_cast("decimal(38,0)") for part in (1, 2, 3))
    total = minutes * 60000 + seconds * 1000 + millis
    return F.when(t.rlike(pattern), total.try_cast("int"))


def ms_to_clock(ms: str | Column) -> Column:
    """Milliseconds written as ``m:ss.SSS``: whole minutes unpadded, two-digit seconds,
    three-digit milliseconds."""
    m = _c(ms).cast("long")
    return F.concat(
        F.floor(m / 60000).cast("string"), F.lit(":"),
        F.lpad(F.floor((m % 60000) / 1000).cast("string"), 2, "0"), F.lit("."),
        F.lpad((m % 1000).cast("string"), 3, "0"),
    )


def is_placeholder(text: str | Column) -> Column:
    """True for the missing-value marker ``\\N`` or the empty string."""
    return _c(text).isin(MISSING_TEXT, "")


def age_in_years(born: str | Column, on: str | Column) -> Column:
    """Completed years between two dates. A birthday counts once reached; 29 February
    is reached on 1 March in other years. NULL if either date is NULL."""
    b, d = _c(born), _c(on)
    not_yet = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def decade_of(year: str | Column) -> Column:
    """The decade a season belongs to, e.g. 1987 -> 1980."""
    return (F.floor(_c(year) / 10) * 10).cast("int")
