"""Number parsing and the tariff rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions.times import utc_hour, utc_weekday


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Digits with an optional sign, decimal point and exponent; the cast alone also takes NaN or 12d.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(text, decimal: str = ".", thousands: str | None = None) -> Column:
    """A number written with the given decimal mark and optional thousands separator.

    Empty or unparsable text gives null.
    """
    t = F.trim(_col(text))
    if thousands:
        t = F.replace(t, F.lit(thousands), F.lit(""))
    if decimal != ".":
        t = F.replace(t, F.lit(decimal), F.lit("."))
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


# Weekdays (Monday = 0) on which the high tariff applies: Monday to Saturday.
HIGH_TARIFF_DAYS = (0, 1, 2, 3, 4, 5)
# High tariff runs from 07:00 up to, but not including, 23:00 UTC.
HIGH_TARIFF_START_HOUR = 7
HIGH_TARIFF_END_HOUR = 23


def classify_tariff(ts, days=HIGH_TARIFF_DAYS, start_hour: int = HIGH_TARIFF_START_HOUR,
                    end_hour: int = HIGH_TARIFF_END_HOUR) -> Column:
    """Tariff 1 on the listed weekdays from start_hour up to end_hour, else tariff 2."""
    hour = utc_hour(ts)
    high = utc_weekday(ts).isin(*days) & (hour >= start_hour) & (hour < end_hour)
    return F.when(high, F.lit(1)).otherwise(F.lit(2))
