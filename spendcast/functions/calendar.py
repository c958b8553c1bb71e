"""Month, epoch-second and time-bucket helpers for TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bucket scale maps 2009-11-30 to 0 and 2011-11-29 to 1.
BUCKET_DIGITS = 5
BUCKET_ORIGIN = 12596
BUCKET_SPAN = 630


def shift_month(month: str, offset: int) -> str:
    """Add `offset` months to a yyyy-MM month."""
    year, month_index = divmod(_month_number(month) + offset, 12)
    return f"{year:04d}-{month_index + 1:02d}"


def month_range(start: str, end: str) -> list[str]:
    """Return all yyyy-MM months from `start` to `end`, inclusive."""
    return [
        shift_month(start, offset)
        for offset in range(_month_number(end) - _month_number(start) + 1)
    ]


def _month_number(month: str) -> int:
    start = datetime.strptime(month, "%Y-%m")
    return start.year * 12 + start.month - 1


def month_start(month: str) -> Column:
    """Return midnight on the first day of a yyyy-MM month as a literal, which allows predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{shift_month(month, 0)}-01 00:00:00'")


def month_starts_array(months: Sequence[str]) -> Column:
    """Build an array of `(year_month, start)` structs, used to explode a row into one row per month."""
    return F.array(
        *(
            F.struct(
                F.lit(month).alias("year_month"), month_start(month).alias("start")
            )
            for month in months
        )
    )


def before_month(month: str, time: str = "order_date") -> Column:
    """Return a predicate matching timestamps strictly before the start of `month`."""
    return F.col(time) < month_start(month)


def in_month(month: str, time: str = "order_date") -> Column:
    """Return a predicate matching timestamps from the start of `month` (inclusive) to the next month (exclusive)."""
    return (F.col(time) >= month_start(month)) & before_month(
        shift_month(month, 1), time
    )


def first_of_month(time: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month. Cheaper to compute and group by than a yyyy-MM string."""
    return F.trunc(F.to_date(time), "month")


def year_month(time: Column | str, shift: int = 0) -> Column:
    """Format a timestamp as yyyy-MM after adding `shift` months."""
    day = F.to_date(time)
    return F.date_format(F.add_months(day, shift) if shift else day, "yyyy-MM")


def epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp, interpreted as UTC, to Unix epoch seconds, rounded down."""
    days = F.unix_date(F.to_date(time)).cast("bigint")
    return days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def time_bucket(seconds: Column, width_seconds: int | None = None) -> Column:
    """Bucket epoch seconds by their leading digits, or into fixed-width intervals if `width_seconds` is given.

    Leading-digit buckets span 100,000 seconds from September 2001 onward and are narrower before that.
    """
    if width_seconds is not None:
        return F.floor(seconds / width_seconds)
    return F.substring(seconds.cast("string"), 1, BUCKET_DIGITS).cast("int")


def scaled_bucket(bucket: Column) -> Column:
    """Scale a leading-digit bucket so the two years ending November 2011 map to [0, 1], without clipping."""
    return (bucket - BUCKET_ORIGIN) / BUCKET_SPAN
