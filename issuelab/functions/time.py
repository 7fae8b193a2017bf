"""Time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days_between(start_text, end_ts) -> Column:
    """Whole 24-hour periods from an ISO-8601 text to a timestamp, truncated toward zero.

    Text without a zone is read in the session zone (UTC); unparsable text gives NULL.
    """
    s = start_text if isinstance(start_text, Column) else F.col(start_text)
    e = end_ts if isinstance(end_ts, Column) else F.col(end_ts)
    return F.timestamp_diff("DAY", F.try_to_timestamp(s), e)


def utc(text: str) -> dt.datetime:
    """An ISO date or time read as a UTC instant (independent of the session zone)."""
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def date_range_filter(ts, start: str | None, end: str | None) -> Column:
    """Inclusive UTC date range on a timestamp, written as timestamp bounds so the scan can prune."""
    c = ts if isinstance(ts, Column) else F.col(ts)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(utc(start)))
    if end is not None:
        cond = cond & (c < F.lit(utc(end) + dt.timedelta(days=1)))
    return cond
