"""Time parsing for provider exports: UTC epoch seconds from text, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch-second bounds of the accepted time range: 1970-01-01 00:00 and 2099-12-31 00:00 UTC,
# both inclusive.
MIN_EPOCH = 0
MAX_EPOCH = 4102358400

# Cell texts that mean "no time given" (compared after trimming, ignoring case).
MISSING_MARKERS = ("", "n/a", "na", "null", "nan", "none")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_zone(fmt: str) -> bool:
    """Whether a Spark datetime pattern reads a zone or offset itself."""
    stripped = fmt.replace("'T'", "")
    return any(ch in stripped for ch in "XxZzOV")


def is_missing_time(text) -> Column:
    """True for a null cell or a marker such as n/a, NA, NULL, NaN or None."""
    t = F.lower(F.trim(_col(text)))
    return t.isNull() | t.isin(*MISSING_MARKERS)


def parse_epoch_seconds(text, fmt: str) -> Column:
    """Whole UTC epoch seconds (truncated) of a time text, or null when it does not parse.

    Text without a zone is taken as UTC, whether or not the format has one: a fixed '+0000'
    offset is appended and parsed with it, so the result does not depend on the session time zone. Text with an offset is
    converted to UTC.
    """
    t = F.trim(_col(text))
    if has_zone(fmt):
        zoned = t.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
        ts = F.try_to_timestamp(F.when(zoned, t).otherwise(F.concat(t, F.lit("+0000"))), F.lit(fmt))
    else:
        ts = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.unix_seconds(ts)


def combine_date_time(date, time) -> Column:
    """Join separate date and time texts with one space, ready for `parse_epoch_seconds`."""
    return F.concat_ws(" ", _col(date), _col(time))


def in_epoch_range(ts) -> Column:
    return _col(ts).between(MIN_EPOCH, MAX_EPOCH)


def utc_weekday(ts) -> Column:
    """Weekday of UTC epoch seconds with Monday = 0 ... Sunday = 6."""
    days = F.floor(_col(ts) / 86400)
    # 1970-01-01 was a Thursday (weekday 3).
    return ((days + 3) % 7).cast("int")


def utc_hour(ts) -> Column:
    return (F.pmod(_col(ts), F.lit(86400)) / 3600).cast("int")


def utc_day(ts) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(_col(ts) / 86400).cast("int"))
