"""Time-zone independent time helpers.

All report days and hours are UTC.  They are computed from the epoch
microseconds of a timestamp, so the session time zone never changes them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def floor_micros(ts, width_micros: int) -> Column:
    """Start of the ``width_micros`` wide window (aligned to the epoch) holding ``ts``."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(m / F.lit(width_micros)).cast("long") * F.lit(width_micros))


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_micros(ts, MICROS_PER_HOUR)


def bucket_of(ts, width_micros: int) -> Column:
    """Integer bucket number of ``ts`` for windows of ``width_micros``."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(width_micros)).cast("long")


def seconds_between(later, earlier) -> Column:
    """Exact seconds from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later``, rounded down (negative when ``later`` is earlier)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("long")


def add_seconds(ts, seconds) -> Column:
    """``ts`` plus a number of seconds (column or literal)."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + (s * MICROS_PER_SECOND).cast("long"))


def utc_clock(ts) -> Column:
    """``HH:mm:ss.SSS`` of ``ts`` in UTC."""
    m = F.unix_micros(_col(ts))
    ms_of_day = F.pmod(F.floor(m / 1000), F.lit(86_400_000))
    return F.format_string(
        "%02d:%02d:%02d.%03d",
        (ms_of_day / 3_600_000).cast("int"),
        F.pmod((ms_of_day / 60_000).cast("long"), F.lit(60)).cast("int"),
        F.pmod((ms_of_day / 1_000).cast("long"), F.lit(60)).cast("int"),
        F.pmod(ms_of_day, F.lit(1000)).cast("int"),
    )
