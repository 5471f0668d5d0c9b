"""Grouped sums that also pick a text value (a client name) without sorting every row.

Spark's hash aggregation cannot hold a text minimum in its buffer, so
``groupBy(k).agg(sum(x), min(name))`` becomes a sort-based aggregation that
sorts every input row.  Here the names join the grouping keys first: the
measures are hash-aggregated per (keys, name), which collapses the rows
map-side, and the names are reduced afterwards over that small intermediate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTIAL = {
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.count(c),
    "count_if": lambda c: F.count_if(c),
    "max": lambda c: F.max(c),
    "min": lambda c: F.min(c),
}
_MERGE = {
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.sum(c),
    "count_if": lambda c: F.sum(c),
    "max": lambda c: F.max(c),
    "min": lambda c: F.min(c),
}


def aggregate_with_text(
    df: DataFrame,
    keys: Sequence[str | Column],
    measures: Mapping[str, tuple[str, Column]],
    texts: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Group by ``keys``: each measure is (kind, column) with kind sum, count, count_if, max or min;
    each text is (``min`` or ``max``, column), NULLs ignored.

    Sums keep Spark's widened decimal type; callers cast the results.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    staged = df.select(
        *key_cols,
        *[col.alias(f"_t_{name}") for name, (_, col) in texts.items()],
        *[col.alias(f"_m_{name}") for name, (_, col) in measures.items()],
    )
    key_names = [c for c in staged.columns[: len(key_cols)]]
    text_keys = [f"_t_{name}" for name in texts]
    partial = staged.groupBy(*key_names, *text_keys).agg(
        *[_PARTIAL[kind](F.col(f"_m_{name}")).alias(f"_m_{name}") for name, (kind, _) in measures.items()]
    )
    final = partial.groupBy(*key_names).agg(
        *[_MERGE[kind](F.col(f"_m_{name}")).alias(name) for name, (kind, _) in measures.items()],
        *[(F.min if how == "min" else F.max)(F.col(f"_t_{name}")).alias(name) for name, (how, _) in texts.items()],
    )
    return final
