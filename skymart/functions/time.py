"""Calendar and duration helpers over zone-less timestamps read as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in values that a missed lookup produces instead of nulls.
EPOCH_DATE = "1970-01-01"
EPOCH_TIMESTAMP = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def departure_date(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def year_month(d: Column | str) -> Column:
    """An integer such as 201609 for a date or timestamp."""
    c = _col(d)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def epoch_minute(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to a zone-less timestamp, from its calendar fields.

    Built from date, hour and minute fields, so the session time zone (and its
    daylight-saving shifts) never enters the arithmetic.
    """
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit(EPOCH_DATE).cast("date")).cast("bigint")
    return days * 1440 + F.hour(c) * 60 + F.minute(c)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, free of the session time zone."""
    seconds = F.extract(F.lit("SECOND"), _col(ts))
    return epoch_minute(ts) * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed number of minute boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the minute first, so 10:00:50 -> 10:16:10 is 16
    minutes.  Null when either end is null.
    """
    return (epoch_minute(end) - epoch_minute(start)).cast("bigint")


def epoch_date() -> Column:
    return F.lit(EPOCH_DATE).cast("date")


def epoch_timestamp() -> Column:
    return F.lit(EPOCH_TIMESTAMP).cast("timestamp_ntz")
