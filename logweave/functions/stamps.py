"""Reading the 17-digit ``yyyyMMddHHmmssSSS`` stamp of a log line.

The logging library behind these files wrote stamps that a lenient parser read
back, so out-of-range fields roll over instead of failing: 30 February is
2 March, hour 24 is midnight of the next day, month 00 is December of the year
before.  Spark's datetime parsers reject such stamps, so the timestamp is built
arithmetically: 1 January of the year, plus ``month - 1`` months, plus
``day - 1`` days and the time of day, with no time zone involved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field(stamp: Column, pos: int, length: int) -> Column:
    return F.substring(stamp, pos, length).try_cast("int")


def log_timestamp(stamp: Column) -> Column:
    """TIMESTAMP_NTZ of a stamp, with lenient rollover of every field.

    NULL only when ``stamp`` is not 17 digits; the session time zone is never
    consulted.
    """
    year, month, day = _field(stamp, 1, 4), _field(stamp, 5, 2), _field(stamp, 7, 2)
    hour, minute = _field(stamp, 9, 2), _field(stamp, 11, 2)
    second, milli = _field(stamp, 13, 2), _field(stamp, 15, 3)
    month_start = F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1)
    offset_ms = (
        ((day - 1) * 86400 + hour * 3600 + minute * 60 + second).cast("bigint") * 1000
        + milli
    )
    ts = F.timestamp_add("MILLISECOND", offset_ms, month_start.cast("timestamp_ntz"))
    return F.when(stamp.rlike(r"\A\d{17}\z"), ts)


def log_date(stamp: Column) -> Column:
    """The calendar day of :func:`log_timestamp`, after rollover."""
    return log_timestamp(stamp).cast("date")


def stamp_out_of_range(stamp: Column) -> Column:
    """True when a field of the stamp needs rollover.

    That is a month outside 01-12, a day of 00 or past the month's length, an
    hour above 23, or a minute or second above 59.
    """
    year, month, day = _field(stamp, 1, 4), _field(stamp, 5, 2), _field(stamp, 7, 2)
    hour, minute, second = _field(stamp, 9, 2), _field(stamp, 11, 2), _field(stamp, 13, 2)
    month_ok = month.between(1, 12)
    month_len = F.dayofmonth(F.last_day(F.make_date(year, F.when(month_ok, month).otherwise(1), F.lit(1))))
    return (
        ~month_ok
        | (day == 0)
        | (month_ok & (day > month_len))
        | (hour > 23)
        | (minute > 59)
        | (second > 59)
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ wall-clock value.

    Built from the date and the time-of-day fields, which are zone-free for
    TIMESTAMP_NTZ; ``timestamp_diff`` is not, as it applies the session zone's
    daylight-saving shifts.
    """
    day_us = F.unix_date(F.to_date(ts)).cast("bigint") * 86_400_000_000
    clock_us = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000
    second_us = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return day_us + clock_us + second_us


def micros_between(earlier: Column, later: Column) -> Column:
    """``later - earlier`` in microseconds, for TIMESTAMP_NTZ values, zone-free."""
    return epoch_micros(later) - epoch_micros(earlier)


def ntz_to_instant(ts: Column) -> Column:
    """A wall-clock TIMESTAMP_NTZ as the TIMESTAMP instant with that UTC wall clock.

    Watermarks need TIMESTAMP event times; going through epoch microseconds
    keeps the conversion independent of the session time zone.
    """
    return F.timestamp_micros(epoch_micros(ts))


def instant_to_ntz(ts: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
