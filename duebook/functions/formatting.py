"""Display expressions: unit scaling and Indian-style money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.text import col_of
from duebook.settings import UNIT_DIVISORS

RUPEE = "₹"
EM_DASH = "—"


def scale_money(c: Column | str, divisor: int) -> Column:
    """Amount in a display unit, half-even to two places on the exact decimal value."""
    return F.bround(col_of(c) / F.lit(divisor), 2).cast("decimal(18,2)")


def divide_unrounded(c: Column | str, divisor: int) -> Column:
    """Amount divided into a display unit without rounding, as a double for export."""
    return (col_of(c).cast("double") / F.lit(float(divisor))).cast("double")


def indian_grouping(digits: Column) -> Column:
    """Insert commas into an integer text: last three digits, then groups of two."""
    return F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")


def format_unit(c: Column | str, divisor: int, suffix: str) -> Column:
    """``₹1.23 Cr``: value over the divisor, half-even to 2 places, thousands commas."""
    c = col_of(c)
    text = F.concat(F.lit(RUPEE), F.format_number(scale_money(c, divisor), 2), F.lit(" " + suffix))
    return F.when(c.isNull(), F.lit(EM_DASH)).otherwise(text)


def format_rupees(c: Column | str) -> Column:
    """``₹1,23,45,678``: whole rupees, half-even, Indian grouping; the sign follows the rupee sign."""
    c = col_of(c)
    whole = F.bround(c, 0).cast("decimal(38,0)").cast("string")
    return F.when(c.isNull(), F.lit(EM_DASH)).otherwise(F.concat(F.lit(RUPEE), indian_grouping(whole)))


def format_money(c: Column | str, unit: str) -> Column:
    """Money as display text in ``unit``: ``Cr`` and ``L`` with two decimals, rupees with Indian grouping."""
    if unit == RUPEE:
        return format_rupees(c)
    return format_unit(c, UNIT_DIVISORS[unit], unit)


def format_percent(c: Column | str, decimals: int = 1) -> Column:
    """``12.3%``: half-even to ``decimals`` places; NULL gives an em dash."""
    c = col_of(c)
    text = F.format_string(f"%.{decimals}f%%", F.bround(c.cast("double"), decimals))
    return F.when(c.isNull(), F.lit(EM_DASH)).otherwise(text)


def format_count(c: Column | str) -> Column:
    """``1,234``: the whole part (truncated) with thousands separators; NULL gives an em dash."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(EM_DASH)).otherwise(F.format_number(c.cast("long"), 0))


# Words of column names that are not shown in title case.
_ABBREVIATIONS = {"id": "ID", "tds": "TDS"}


def column_label(name: str, labels: dict[str, str] | None = None) -> str:
    """Display header of a column: its entry in ``labels``, else the name's words in title case."""
    words = name.split("_")
    return (labels or {}).get(name) or " ".join(_ABBREVIATIONS.get(word, word.title()) for word in words)
