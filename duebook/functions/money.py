"""Reading money typed into spreadsheets as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.text import col_of, strip, strip_common

MONEY_TYPE = "decimal(18,2)"
# Wide enough for any amount a ledger holds, with room for the digits that
# decide half-even rounding.
_PARSE_TYPE = "decimal(38,18)"


def parse_number(c: Column | str, *, strip_commas: bool = True) -> Column:
    """Text as an exact decimal, or NULL when it is not a finite number.

    Surrounding white space is removed; with ``strip_commas`` thousands
    separators (including Indian grouping, ``1,23,456.50``) are dropped first,
    otherwise text containing a comma does not read.  Sheet errors such as
    ``#N/A``, ``-``, ``nan``, ``inf`` and empty text give NULL.  (Spark's cast
    also skips ASCII control characters around a number.)
    """
    c = col_of(c)

    def read(text: Column) -> Column:
        if strip_commas:
            text = F.replace(text, F.lit(","), F.lit(""))
        return text.try_cast(_PARSE_TYPE)

    # Stripping the usual padding is cheap; only text that does not read after
    # it is stripped of every kind of Unicode space and read again.  When the
    # first read succeeds its ends are not white space, so both agree.
    return F.coalesce(read(strip_common(c)), read(strip(c)))


def round_money(d: Column) -> Column:
    """Half-even to two places; NULL when it does not fit DECIMAL(18,2)."""
    return F.bround(d, 2).try_cast(MONEY_TYPE)


def money(c: Column | str, *, strip_commas: bool = True) -> Column:
    """Money column as DECIMAL(18,2): half-even to 2 places, unreadable or NULL as 0."""
    return F.coalesce(round_money(parse_number(c, strip_commas=strip_commas)), F.lit(0).cast(MONEY_TYPE))


def is_unreadable_money(c: Column | str) -> Column:
    """Non-NULL text that, commas removed and stripped, is not a finite number."""
    c = col_of(c)
    return c.isNotNull() & parse_number(c).isNull()


def zero() -> Column:
    return F.lit(0).cast(MONEY_TYPE)


def sum_money(c: Column | str) -> Column:
    """Sum that is 0 over no rows and stays DECIMAL(18,2)."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(MONEY_TYPE)
