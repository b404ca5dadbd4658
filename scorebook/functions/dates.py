"""Date parsing and formatting used by the reports and the posting job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of sale dates and report dates: two-digit day, English month, two-digit year.
SALE_DATE_PATTERN = "dd-MMM-yy"
SALE_DATE_SHAPE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_date(tdate: Column | str = "tdate") -> Column:
    """Parse ``dd-MMM-yy`` text (month in any letter case, year 20yy) to a date.

    Anything else gives NULL: one-digit days, surrounding spaces, other layouts
    and impossible dates such as 31-Feb.
    """
    c = _col(tdate)
    return F.when(c.rlike(SALE_DATE_SHAPE), F.try_to_date(c, SALE_DATE_PATTERN))


def report_date(date: Column | str) -> Column:
    """Format a date the way the reports print it, e.g. ``18-Apr-08``."""
    return F.date_format(_col(date), SALE_DATE_PATTERN)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The UTC month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
