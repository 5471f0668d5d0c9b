"""Text cleaning expressions: stripping ids, labels and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Unicode treats as white space (Python's str.isspace set):
# ASCII blanks and controls, the information separators, NEL, no-break space,
# Ogham space, the General Punctuation spaces, line/paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0 "
    "           "
    "    　"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; NULL stays NULL, inner text is kept."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


# The padding that typed text usually carries: ASCII blanks and the no-break space.
COMMON_PADDING = " \t\n\x0b\x0c\r\xa0"


def strip_common(c: Column | str) -> Column:
    """Remove only the usual padding (a few characters, so much cheaper than ``strip``)."""
    return F.btrim(col_of(c), F.lit(COMMON_PADDING))


def strip_lower(c: Column | str) -> Column:
    """Stripped and lower-cased text, the lookup key of the recoding maps."""
    return F.lower(strip(c))


def is_padded(c: Column | str) -> Column:
    """True when the text differs from its stripped form (NULL gives false)."""
    c = col_of(c)
    return F.coalesce(c != strip(c), F.lit(False))
