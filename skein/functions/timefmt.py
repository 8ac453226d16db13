"""Time parsing and labels pinned to UTC, whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse a wall-clock string that is known to be UTC into a TIMESTAMP."""
    return F.to_timestamp(F.concat(_col(text), F.lit(" +0000")), pattern + " Z")


def utc_wall(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant as TIMESTAMP_NTZ (formatting it needs no zone)."""
    return F.convert_timezone(None, F.lit("UTC"), _col(ts))


def utc_label(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant in UTC; fractions of a second are cut off by the pattern."""
    return F.date_format(utc_wall(ts), pattern)


def minute_label(ts: Column | str) -> Column:
    """24-hour ``HH:mm`` label of an instant in UTC."""
    return utc_label(ts, "HH:mm")
