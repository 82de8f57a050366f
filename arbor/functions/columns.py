"""Scalar column expressions: defaults, time parsing, null tokens, lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arbor.schemas import DEFAULT_TIME_SQL, NULL_TOKENS

# ISO-8601 date-time text: date, 'T' or blank, time with optional seconds and
# fraction, optional 'Z' or numeric offset.  Group 1 is the date and group 2 the
# wall-clock time.
ISO_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2})?)"
    r"(?:(?<=:[0-9]{2}:[0-9]{2})[.][0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
)
# Month-first date with hours and minutes, e.g. 01/10/2018 08:00.
US_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def default_time() -> Column:
    """The sentinel time of nodes that have none."""
    return F.expr(DEFAULT_TIME_SQL)


def is_default_time(col: Column) -> Column:
    return col == default_time()


def null_tokens(col: Column) -> Column:
    """Turn CSV null-like tokens into NULL; everything else is kept byte for byte."""
    return F.when(~col.isin(*NULL_TOKENS) | col.isNull(), col)


def iso_wall_clock(col: Column) -> Column:
    """Parse ISO-8601 text to TIMESTAMP_NTZ, dropping fraction and offset.

    The wall clock is kept: ``2018-01-10T23:30:00-0500`` becomes
    ``2018-01-10 23:30:00``.  Impossible dates give NULL.
    """
    date = F.regexp_extract(col, ISO_TIME_PATTERN, 1)
    clock = F.regexp_extract(col, ISO_TIME_PATTERN, 2)
    return F.when(
        col.rlike(ISO_TIME_PATTERN),
        F.concat(date, F.lit(" "), clock).try_cast("timestamp_ntz"),
    )


def post_time(col: Column) -> Column:
    """Parse a post-metadata time: ISO-8601 text or month-first ``MM/dd/yyyy HH:mm``."""
    us = F.concat(
        F.regexp_extract(col, US_TIME_PATTERN, 3), F.lit("-"),
        F.regexp_extract(col, US_TIME_PATTERN, 1), F.lit("-"),
        F.regexp_extract(col, US_TIME_PATTERN, 2), F.lit(" "),
        F.regexp_extract(col, US_TIME_PATTERN, 4), F.lit(":00"),
    ).try_cast("timestamp_ntz")
    return F.coalesce(iso_wall_clock(col), F.when(col.rlike(US_TIME_PATTERN), us))


def byte_length(col: Column) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(col)


def char_length(col: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col)


def has_suffix(col: Column, suffix: str) -> Column:
    """Case-sensitive file name ending test."""
    return col.endswith(suffix)


def exact_avg4(total: Column, n: Column) -> Column:
    """total / n rounded half up to four places, as DECIMAL(24,4); NULL when n is 0.

    Integer arithmetic keeps the rounding exact: floor((20000*total + n) / (2n))
    is the average in units of 1e-4, rounded half up, for non-negative inputs.
    """
    big_total = total.cast("decimal(38,0)")
    big_n = n.cast("decimal(38,0)")
    units = F.call_function("div", big_total * F.lit(20000) + big_n, big_n * F.lit(2))
    value = units.cast("decimal(38,0)") * F.lit(0.0001).cast("decimal(4,4)")
    return F.when(n > 0, value.cast("decimal(24,4)"))
