"""Parsing of the report date columns.

Dates are published as ``MM/dd/yyyy hh:mm:ss a``. Only that exact form counts: NULL, empty,
unpadded (``1/8/2020 ...``) and ISO text give NULL, under ANSI mode or not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The published date format, and the same format as a pattern: two-digit month 01-12, day,
# four-digit year, 12-hour clock hour 01-12, minutes and seconds 00-59, AM or PM.
REPORT_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"
REPORT_DATE_SHAPE = r"^(0[1-9]|1[0-2])/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_date(c: Column | str) -> Column:
    """Calendar date of a published date string, or NULL when it is not in the exact form.

    Once the text has the published shape, its year, month and day are rearranged into an
    ISO date and cast, which checks the day against the month (and leap years) without a
    pattern-based parser per row; the time of day never changes the date.
    """
    c = _col(c)
    iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 4, 2))
    return F.when(c.rlike(REPORT_DATE_SHAPE), iso.try_cast("date"))


def report_year(c: Column | str) -> Column:
    return F.year(report_date(c))


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")
