"""Time parsing, local clock and hour rounding.

Conventions: timestamps are UTC instants in a UTC session (see
``tarmac.session.configure``). The local wall clock (Europe/Paris by default)
is derived on demand with ``from_utc_timestamp``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO local date-time: date, 'T' or 't', hours and minutes, optional seconds
# and fraction. Anything else (junk such as 'TBA', zones, padding) is rejected.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\z"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_iso_utc(col: Column) -> Column:
    """Parse ISO date-time text read as UTC; anything else becomes NULL.

    Spark parses a lower-case 't' separator as NULL, hence the upper-casing.
    """
    return F.when(col.rlike(ISO_DATE_TIME), F.upper(col).try_cast("timestamp"))


def parse_iso_date(col: Column) -> Column:
    """Parse 'YYYY-MM-DD' text into a DATE; anything else becomes NULL."""
    return F.when(col.rlike(ISO_DATE), col.try_cast("date"))


def utc_instant(value: dt.datetime) -> Column:
    """A timestamp literal for a naive UTC datetime, whatever the session zone."""
    return F.make_timestamp(
        F.lit(value.year),
        F.lit(value.month),
        F.lit(value.day),
        F.lit(value.hour),
        F.lit(value.minute),
        F.lit(value.second + value.microsecond / 1e6).cast("decimal(8,6)"),
        F.lit("UTC"),
    )


def local_clock(ts: Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant, as a zone-less timestamp value."""
    return F.from_utc_timestamp(ts, tz)


def delay_micros(actual: Column, scheduled: Column) -> Column:
    """actual - scheduled in whole microseconds (NULL if either is NULL)."""
    return F.unix_micros(actual) - F.unix_micros(scheduled)


def delay_minutes(actual: Column, scheduled: Column) -> Column:
    """actual - scheduled in fractional minutes."""
    return delay_micros(actual, scheduled) / F.lit(float(MICROS_PER_MINUTE))


def round_to_hour_local_half_even(ts: Column, tz: str) -> Column:
    """Round an instant to the nearest hour; an exact half hour goes to the even
    hour of the local clock in ``tz`` (valid for whole-hour offsets).

    Works on epoch microseconds, so a clock change never makes the result
    ambiguous or missing.
    """
    micros = F.unix_micros(ts)
    rest = F.pmod(micros, F.lit(MICROS_PER_HOUR))
    half = F.lit(MICROS_PER_HOUR // 2)
    odd_local_hour = F.hour(local_clock(ts, tz)) % 2 == 1
    up = (rest > half) | ((rest == half) & odd_local_hour)
    rounded = micros - rest + F.when(up, F.lit(MICROS_PER_HOUR)).otherwise(F.lit(0))
    return F.timestamp_micros(rounded)
