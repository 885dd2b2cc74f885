"""UTC calendar and clock texts of timestamps, independent of the session time zone.

`date_format` renders in the session time zone, so these helpers work from
`unix_micros`, which is an absolute count, and only format whole dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadrecon.functions.text import col_of

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def _micros_of_day(ts: Column | str) -> Column:
    return F.pmod(F.unix_micros(col_of(ts)), F.lit(MICROS_PER_DAY))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_clock(ts: Column | str, sep: str = ":") -> Column:
    """UTC time of day as HH<sep>mm<sep>ss."""
    secs = F.floor(_micros_of_day(ts) / F.lit(MICROS_PER_SECOND))
    return F.concat_ws(sep, _two(F.floor(secs / 3600)), _two(F.floor(secs / 60) % 60), _two(secs % 60))


def utc_text(ts: Column | str, date_pattern: str, sep: str, clock_sep: str = ":") -> Column:
    """UTC date in `date_pattern`, then `sep`, then the clock."""
    return F.concat(F.date_format(utc_date(ts), date_pattern), F.lit(sep), utc_clock(ts, clock_sep))


def utc_iso(ts: Column | str) -> Column:
    """ISO 8601 without zone: yyyy-MM-ddTHH:mm:ss, plus .ffffff unless the microseconds are zero."""
    micros = F.pmod(F.unix_micros(col_of(ts)), F.lit(MICROS_PER_SECOND))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(utc_text(ts, "yyyy-MM-dd", "T"), frac)


def utc_stamp(ts: Column | str) -> Column:
    """yyyyMMdd_HHmmss in UTC, as used in report file names."""
    return utc_text(ts, "yyyyMMdd", "_", "")


def whole_units_between(start: Column | str, end: Column | str, unit_micros: int) -> Column:
    """floor((end - start) / unit), in whole units rounded down (negative when end < start)."""
    diff = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return F.floor(diff / F.lit(unit_micros)).cast("bigint")
