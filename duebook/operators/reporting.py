"""Export-ready report tables: every value as display text, headers as people read them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.formatting import EM_DASH, column_label, format_count, format_money, format_percent


def format_report(
    df: DataFrame,
    *,
    unit: str = "Cr",
    money: Sequence[str] = (),
    percent: Sequence[str] = (),
    counts: Sequence[str] = (),
    labels: dict[str, str] | None = None,
) -> DataFrame:
    """Render a report for export: money in ``unit``, percentages, counts, NULL as an em dash.

    Other columns become text unchanged.  Headers come from the label map, or
    the column name in title case.  One projection, so it costs nothing beyond
    the report itself.
    """
    cols = []
    for name in df.columns:
        if name in money:
            expr = format_money(name, unit)
        elif name in percent:
            expr = format_percent(name)
        elif name in counts:
            expr = format_count(name)
        else:
            expr = F.coalesce(F.col(name).cast("string"), F.lit(EM_DASH))
        cols.append(expr.alias(column_label(name, labels)))
    return df.select(*cols)
