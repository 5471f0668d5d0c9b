"""Date expressions: encoded checkout months, text months, fiscal calendar and MTD windows."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.text import col_of, strip

# Formats tried, in order, when a month is held as text.
MONTH_TEXT_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy", "MMMM yyyy", "MMM yyyy")


def decode_checkout_month(c: Column | str) -> Column:
    """Decode a stored checkout month whose *day* field carries the month.

    2025-01-04 means April 2025; a day above 12 cannot be a month and gives
    NULL.  The stored month field is ignored.  Apply once: decoding an already
    decoded month is a different operation.
    """
    c = col_of(c)
    day = F.dayofmonth(c)
    return F.when(day <= 12, F.make_date(F.year(c), F.least(day, F.lit(12)), F.lit(1)))


def parse_month_text(c: Column | str, formats: tuple[str, ...] = MONTH_TEXT_FORMATS) -> Column:
    """First day of the month of a date held as text; the first format reading the whole text wins.

    Month names are English in any case; two-digit years are not guessed.
    Text no format reads gives NULL.
    """
    text = strip(c)
    parsed = F.coalesce(*[F.try_to_date(text, f) for f in formats])
    return F.trunc(parsed, "month")


def fiscal_year_end(c: Column | str, start_month: int = 4) -> Column:
    """Calendar year in which the fiscal year containing the date ends."""
    c = col_of(c)
    return F.year(c) + F.when(F.month(c) >= start_month, 1).otherwise(0)


def fiscal_quarter_number(c: Column | str, start_month: int = 4) -> Column:
    """1 to 4, counting three-month blocks from the fiscal start month."""
    return (F.floor(F.pmod(F.month(col_of(c)) - start_month, F.lit(12)) / 3) + 1).cast("int")


def period_label(c: Column | str) -> Column:
    """Calendar period ``yyyy-MM``."""
    return F.date_format(col_of(c), "yyyy-MM")


def fy_label(c: Column | str, start_month: int = 4) -> Column:
    """``FY`` and the last two digits of the fiscal year's ending year (2025-04-01 is FY26)."""
    year = fiscal_year_end(c, start_month)
    return F.concat(F.lit("FY"), F.lpad(F.pmod(year, F.lit(100)).cast("string"), 2, "0"))


def fy_quarter_label(c: Column | str, start_month: int = 4) -> Column:
    """``Q1FY26`` style quarter label (April to June 2025 is Q1FY26)."""
    return F.concat(F.lit("Q"), fiscal_quarter_number(c, start_month).cast("string"), fy_label(c, start_month))


def quarter_label_keys(c: Column | str) -> tuple[Column, Column]:
    """(fiscal year, quarter) integers of a ``Q<n>FY<yy>`` label; 0 and 0 when NULL or malformed."""
    c = col_of(c)
    pattern = r"^Q([1-4])FY([0-9]{2})$"
    ok = F.coalesce(c.rlike(pattern), F.lit(False))
    fy = F.when(ok, F.regexp_extract(c, pattern, 2).cast("int")).otherwise(F.lit(0))
    q = F.when(ok, F.regexp_extract(c, pattern, 1).cast("int")).otherwise(F.lit(0))
    return fy, q


def fiscal_year_start(as_of: dt.date, start_month: int = 4) -> dt.date:
    """First day of the fiscal year containing ``as_of``."""
    year = as_of.year if as_of.month >= start_month else as_of.year - 1
    return dt.date(year, start_month, 1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic with the day clamped to the target month's end."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def mtd_windows(as_of: dt.date, n: int = 6) -> list[tuple[int, dt.date, dt.date, str]]:
    """The last ``n`` month-to-date windows, newest first: (index, start, end, label).

    Window ``i`` ends on ``as_of`` minus ``i`` months, the day clamped to that
    month's end, and starts on that month's first day.  The label keeps
    ``as_of``'s day even when clamped (``31-Feb-24``), as the collections view shows it.
    """
    out = []
    for i in range(n):
        end = add_months(as_of, -i)
        label = f"{as_of.day:02d}-{calendar.month_abbr[end.month]}-{end.year % 100:02d}"
        out.append((i, month_start(end), end, label))
    return out
