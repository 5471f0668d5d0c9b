"""Label recoding: products, ageing buckets, statuses and their display order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.text import col_of, strip, strip_lower
from duebook.settings import UNKNOWN_BUCKET


def lookup(key: Column, mapping: Mapping[str, str] | Iterable[tuple[str, str]]) -> Column:
    """Value of ``key`` in a literal map; NULL when absent or when the key is NULL."""
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    if not pairs:
        return F.lit(None).cast("string")
    literal = F.create_map(*[F.lit(x) for kv in pairs for x in kv])
    return F.try_element_at(literal, key)


def recode_sub_category(c: Column | str, mapping) -> Column:
    """Product of a raw non-stay sub_category (stripped, lower-cased); NULL when it does not map."""
    return lookup(strip_lower(c), mapping)


def recode_non_stay_ageing(c: Column | str, mapping) -> Column:
    """Bucket label of a raw non-stay ageing value (stripped, lower-cased); NULL when unknown."""
    return lookup(strip_lower(c), mapping)


def stay_bucket(c: Column | str, labels: tuple[str, ...]) -> Column:
    """Stripped stay ageing label when it is one of ``labels`` exactly, else ``N/A``."""
    s = strip(c)
    return F.when(s.isin(list(labels)), s).otherwise(F.lit(UNKNOWN_BUCKET))


def known_stay_bucket(c: Column | str, labels: tuple[str, ...]) -> Column:
    """Stripped stay ageing label when known, else NULL."""
    s = strip(c)
    return F.when(s.isin(list(labels)), s)


def rank_in(c: Column | str, order: tuple[str, ...], missing: int = 99) -> Column:
    """1-based position of the value in ``order``; ``missing`` when absent or NULL."""
    pos = F.array_position(F.array(*[F.lit(x) for x in order]), col_of(c)).cast("int")
    return F.when(F.coalesce(pos, F.lit(0)) > 0, pos).otherwise(F.lit(missing))


def is_active(status: Column | str, excluded: tuple[str, ...]) -> Column:
    """Booking still owed: status NULL or not exactly an excluded status (case and spaces count)."""
    s = col_of(status)
    return s.isNull() | ~s.isin(list(excluded))
