"""Date expressions.

Vendor dates are text of a four-digit year, a month and a day joined by '-',
with one or two digits for month and day ('2021-3-5' and '2021-03-05' are the
same day). Anything else, including impossible days such as 2021-02-30, does
not read as a date.
"""

from pyspark.sql import Column, functions as F

YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_ymd(text: Column) -> Column:
    """The date written in ``text``, or null when it is not a real calendar date."""
    return F.when(text.rlike(YMD_TEXT), F.try_to_date(text, "yyyy-M-d"))


def is_bad_date_text(text: Column) -> Column:
    """True for a date field that is present, not blank and not a readable date."""
    return text.isNotNull() & (text != F.lit("")) & parse_ymd(text).isNull()


def month_ends(start: Column, end: Column) -> Column:
    """Array of month-end dates for the range ``start``..``end``.

    The first element is the end of ``start``'s month. A later month m is kept
    while the first day of the month before m, plus 32 days, is on or before
    ``end``; the walk stops at the first month that fails. So the last month end
    may lie after ``end``, and an ``end`` on days 1 to 4 of a month may drop that
    month. An empty array when ``start > end``; null when either bound is null.
    """
    first = F.trunc(start, "month")
    months = F.sequence(first, F.add_months(F.trunc(end, "month"), 1), F.expr("INTERVAL 1 MONTH"))
    kept = F.filter(months, lambda m: (m == first) | (F.date_add(F.add_months(m, -1), 32) <= end))
    return F.when(start > end, F.array().cast("array<date>")).otherwise(F.transform(kept, F.last_day))


def wall_clock(value) -> Column:
    """A run time (datetime or ``'YYYY-MM-DD HH:MM:SS'`` text) as a timestamp without time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def as_date(value) -> Column:
    """A date parameter (date or ``'YYYY-MM-DD'`` text) as a date literal."""
    return F.lit(str(value)).cast("date")


def in_range(col: str, start, end) -> Column:
    """Whether the date ``col`` lies from ``start`` to ``end``; a bound of None is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= as_date(start))
    if end is not None:
        cond = cond & (F.col(col) <= as_date(end))
    return cond
