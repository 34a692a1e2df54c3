"""Zone-less time parsing and whole-day differences.

Cleaned dates are stored as text in one of two forms: the export's
``YYYY-MM-DD HH:MM:SS`` and the normalised ``YYYYMMDD HHMMSS`` (punctuation
deleted).  Both become ``TIMESTAMP_NTZ``; any other text, and text that names
no real calendar time, becomes null.  The session time zone never applies:
the compact form is rewritten to ISO text and cast with ``try_cast``, and
differences are taken by subtracting the two timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
COMPACT_PATTERN = r"^\d{8} \d{6}\z"
SECONDS_PER_DAY = 86_400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso(col: Column | str) -> Column:
    """Parse only the export form 'YYYY-MM-DD HH:MM:SS'; else null."""
    c = _c(col)
    return F.when(c.rlike(ISO_PATTERN), c.try_cast("timestamp_ntz"))


def parse_timestamp(col: Column | str) -> Column:
    """Parse the export form or the cleaned compact form; else null."""
    c = _c(col)
    date = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    time = F.concat_ws(":", F.substring(c, 10, 2), F.substring(c, 12, 2), F.substring(c, 14, 2))
    return F.when(c.rlike(COMPACT_PATTERN), F.concat_ws(" ", date, time).try_cast("timestamp_ntz")).otherwise(parse_iso(c))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps)."""
    return (_c(end) - _c(start)).cast("interval second").cast("long")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed 24-hour periods from ``start`` to ``end``, rounded down.

    5 days 23:59:59 gives 5 and one hour backwards gives -1; null when
    either side is null.
    """
    return F.floor(elapsed_seconds(start, end) / F.lit(SECONDS_PER_DAY)).cast("long")


def delivery_time_days(purchased: Column | str, delivered: Column | str) -> Column:
    """Days from purchase to delivery over the stored date texts."""
    return elapsed_days(parse_timestamp(purchased), parse_timestamp(delivered))


def month_text(ts: Column | str) -> Column:
    """Calendar month of a timestamp as 'YYYY-MM'."""
    return F.date_format(_c(ts), "yyyy-MM")
