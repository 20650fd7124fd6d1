"""Day, hour and window parts of instants, computed in UTC.

The parts are integer arithmetic on epoch values, so they do not depend on
the session time zone and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# Last millisecond of the year 9999, beyond which there are no dates.
LAST_MS = 253_402_300_799_999
US_PER_SECOND = 1_000_000
US_PER_DAY = 86_400_000_000


def _day_number(epoch: Column, unit_per_day: int) -> Column:
    return ((epoch - F.pmod(epoch, F.lit(unit_per_day))) / F.lit(unit_per_day)).cast("int")


def _hour_text(epoch: Column, unit_per_hour: int, unit_per_day: int) -> Column:
    hour = (F.pmod(epoch, F.lit(unit_per_day)) / F.lit(unit_per_hour)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def epoch_ms_date(ms: Column) -> Column:
    """UTC date of an epoch-millisecond instant."""
    return F.date_from_unix_date(_day_number(ms, MS_PER_DAY))


def epoch_ms_hour(ms: Column) -> Column:
    """Two-digit UTC hour ('00'..'23') of an epoch-millisecond instant."""
    return _hour_text(ms, MS_PER_HOUR, MS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """UTC date of a timestamp."""
    return F.date_from_unix_date(_day_number(F.unix_micros(ts), US_PER_DAY))


def utc_hour(ts: Column) -> Column:
    """Two-digit UTC hour ('00'..'23') of a timestamp."""
    return _hour_text(F.unix_micros(ts), 3600 * US_PER_SECOND, US_PER_DAY)


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` that holds ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * US_PER_SECOND)))


def parse_utc_time(text: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' as a UTC instant; anything else gives null."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def report_bound(text: str) -> Column:
    """A report range bound: 'yyyy-MM-dd HH:mm:ss' in UTC, with '_' read as a space."""
    if text is None or not str(text).strip():
        raise ValueError("a report range bound must not be empty")
    return parse_utc_time(F.lit(str(text).replace("_", " ")))
