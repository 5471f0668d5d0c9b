"""The master stay ledger: consolidated ids, blocked bookings removed, fiscal periods added."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import fiscal_year_end, fiscal_quarter_number, fy_label, fy_quarter_label, period_label
from duebook.functions.money import money, sum_money
from duebook.functions.recode import is_active
from duebook.operators.clients import consolidate_ids
from duebook.settings import ReceivablesSettings

MASTER_COLUMNS = (
    "booking_id", "corp_id", "category", "checkout", "period", "fy", "fy_quarter",
    "outstanding", "tds", "grand_total", "amount_received",
)


def exclude_booking_ids(stay: DataFrame, blocked: DataFrame) -> DataFrame:
    """Drop rows whose booking_id equals a blocked id exactly; NULL ids are never blocked."""
    ids = blocked.select(F.col("booking_id").alias("_blocked")).filter(F.col("_blocked").isNotNull())
    return stay.join(ids, stay["booking_id"] == ids["_blocked"], "left_anti")


def with_fiscal_columns(df: DataFrame, date_col: str, start_month: int) -> DataFrame:
    """Add ``period`` (yyyy-MM), ``fy`` (FY26) and ``fy_quarter`` (Q1FY26) of a date; NULL dates give NULL."""
    return df.withColumns(
        {
            "period": period_label(date_col),
            "fy": fy_label(date_col, start_month),
            "fy_quarter": fy_quarter_label(date_col, start_month),
        }
    )


def build_master_ledger(stay: DataFrame, aliases: DataFrame, blocked: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Master ledger rows with every source column kept, ids consolidated and money read.

    Blocked bookings are removed first, client ids are normalised and mapped
    one alias hop, the four report measures become exact decimals, and the
    fiscal period columns of checkout are added.  A missing ``category``
    column means every booking is in the default segment.
    """
    df = exclude_booking_ids(stay, blocked)
    if "category" not in df.columns:
        df = df.withColumn("category", F.lit(settings.default_segment))
    df = consolidate_ids(df, aliases).drop("aliased")
    df = df.withColumns({m: money(m) for m in ("outstanding", "tds", "grand_total", "amount_received")})
    return with_fiscal_columns(df, "checkout", settings.fiscal_start_month)


def apply_ledger_filters(
    master: DataFrame,
    start: dt.date,
    end: dt.date,
    *,
    categories: Sequence[str] = (),
    locations: Sequence[str] = (),
    statuses: Sequence[str] = (),
    clients: Sequence[str] = (),
) -> DataFrame:
    """Inclusive checkout range AND each non-empty list; an empty list applies no test."""
    cond = F.col("checkout").between(F.lit(start), F.lit(end))
    for column, values in (("category", categories), ("location", locations), ("status", statuses), ("corp_id", clients)):
        if values:
            cond = cond & F.col(column).isin(list(values))
    return master.filter(F.coalesce(cond, F.lit(False)))


def fiscal_quarter_outstanding(stay: DataFrame, aliases: DataFrame, blocked: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Active outstanding, TDS, bookings and consolidated clients per fiscal quarter and segment.

    Rows are first summed per (quarter, segment, raw client id), so the alias
    lookup that consolidates ids runs over distinct ids, not over ledger rows;
    a client holding a large share of bookings adds one row per quarter there.
    """
    start = settings.fiscal_start_month
    rows = exclude_booking_ids(stay, blocked).filter(is_active("status", settings.excluded_statuses))
    if "category" not in rows.columns:
        rows = rows.withColumn("category", F.lit(settings.default_segment))
    per_raw = rows.groupBy(
        fy_quarter_label("checkout", start).alias("fy_quarter"),
        fy_label("checkout", start).alias("fy"),
        "category",
        F.col("corp_id").alias("raw_id"),
        (F.pmod(fiscal_year_end("checkout", start), F.lit(100)) * 10 + fiscal_quarter_number("checkout", start))
        .cast("int")
        .alias("quarter_order"),
    ).agg(
        F.sum(money("outstanding")).alias("_o"),
        F.sum(money("tds")).alias("_t"),
        F.count(F.lit(1)).alias("_n"),
    )
    consolidated = consolidate_ids(per_raw, aliases, id_col="raw_id", out_col="client_id")
    return consolidated.groupBy("fy_quarter", "fy", "category").agg(
        sum_money("_o").alias("outstanding"),
        sum_money("_t").alias("tds"),
        F.sum("_n").cast("long").alias("bookings"),
        F.count_distinct("client_id").alias("clients"),
        F.max("quarter_order").alias("quarter_order"),
    )
