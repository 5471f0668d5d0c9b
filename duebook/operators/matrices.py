"""Wide client matrices (by month, by ageing bucket) and the figures shown above them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import add_months, month_start
from duebook.functions.formatting import scale_money
from duebook.functions.money import sum_money, zero
from duebook.operators.outstanding import attach_on_account
from duebook.settings import UNKNOWN_BUCKET, ReceivablesSettings, bucket_columns


def matrix_months(settings: ReceivablesSettings) -> list[dt.date]:
    """The months of the default month matrix: the last ``matrix_months`` months up to the report month."""
    last = month_start(settings.as_of)
    return [add_months(last, -i) for i in reversed(range(settings.matrix_months))]


def month_column(month: dt.date) -> str:
    return f"m_{month.year:04d}_{month.month:02d}"


def client_month_matrix(client_month: DataFrame, balances: DataFrame, months: list[dt.date]) -> DataFrame:
    """Client x month matrix of outstanding for ``months``, zero-filled, with total, on-account and net.

    Columns are fixed by ``months`` (conditional sums, not a data-driven pivot),
    so the schema is stable.  Rows are the clients with a row in one of those
    months; the name is the client's smallest over all its months.
    """
    cols = [month_column(m) for m in months]
    in_range = F.col("co_month").isin([F.lit(m) for m in months])
    # The input is already one row per client and month, so one aggregation suffices.
    wide = client_month.groupBy("corp_id").agg(
        F.min("corporate_name").alias("corporate_name"),
        F.max(in_range).alias("_in"),
        *[sum_money(F.when(F.col("co_month") == F.lit(m), F.col("outstanding_billed"))).alias(c) for m, c in zip(months, cols)],
    ).filter(F.col("_in"))
    total = sum(F.col(c) for c in cols) if cols else zero()
    wide = wide.withColumn("total", total.cast("decimal(18,2)"))
    wide = attach_on_account(wide, balances, "stay")
    return wide.select(
        "corp_id",
        F.coalesce(F.col("corporate_name"), F.lit("")).alias("corporate_name"),
        *cols,
        "total",
        "on_account",
        (F.col("total") - F.col("on_account")).cast("decimal(18,2)").alias("net"),
    )


def client_ageing_matrix(client_ageing: DataFrame, balances: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Client x bucket matrix: a column for each bucket in label order, ``n_a`` last, total, on-account and net.

    Every bucket column always exists, so the schema does not depend on the data.
    """
    labels = list(settings.stay_ageing_labels) + [UNKNOWN_BUCKET]
    cols = [*bucket_columns(settings.stay_ageing_labels), "n_a"]
    wide = client_ageing.groupBy("corp_id").agg(
        F.min("corporate_name").alias("corporate_name"),
        *[sum_money(F.when(F.col("ageing_bucket") == lab, F.col("outstanding_billed"))).alias(c) for lab, c in zip(labels, cols, strict=True)],
    )
    wide = wide.withColumn("total", sum(F.col(c) for c in cols).cast("decimal(18,2)"))
    wide = attach_on_account(wide, balances, "stay")
    return wide.select(
        "corp_id",
        F.coalesce(F.col("corporate_name"), F.lit("")).alias("corporate_name"),
        *cols,
        "total",
        "on_account",
        (F.col("total") - F.col("on_account")).cast("decimal(18,2)").alias("net"),
    )


def non_stay_ageing_matrix(non_stay_ageing: DataFrame, balances: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Per product, a client x bucket matrix with total, non-stay on-account balance and net."""
    labels = list(settings.non_stay_ageing_labels)
    cols = bucket_columns(settings.non_stay_ageing_labels)
    wide = non_stay_ageing.groupBy("sub_category", "corp_id").agg(
        F.min("corporate_name").alias("corporate_name"),
        *[sum_money(F.when(F.col("ageing_bucket") == lab, F.col("outstanding_billed"))).alias(c) for lab, c in zip(labels, cols, strict=True)],
    )
    wide = wide.withColumn("total", sum(F.col(c) for c in cols).cast("decimal(18,2)"))
    wide = attach_on_account(wide, balances, "non_stay")
    return wide.select(
        "sub_category",
        "corp_id",
        F.coalesce(F.col("corporate_name"), F.lit("")).alias("corporate_name"),
        *cols,
        "total",
        "on_account",
        (F.col("total") - F.col("on_account")).cast("decimal(18,2)").alias("net"),
    )


def month_trend(matrix: DataFrame, months: list[dt.date]) -> DataFrame:
    """The month matrix as a long series: one row per client and month, zero where it has no row."""
    pairs = ", ".join(f"DATE'{m.isoformat()}', {month_column(m)}" for m in months)
    return matrix.selectExpr("corp_id", f"stack({len(months)}, {pairs}) as (co_month, outstanding)").select(
        "corp_id", "co_month", F.col("outstanding").cast("decimal(18,2)")
    )


def ageing_kpis(stay_matrix: DataFrame, non_stay_matrix: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Headline figures per matrix scope: total, on-account, net, overdue beyond 90 days, its share, clients.

    The stay scope always has a row; non-stay products have one when present.
    """

    def figures(labels: tuple[str, ...]) -> list:
        overdue = sum(F.col(c) for c in bucket_columns(labels)[settings.overdue_from_bucket - 1 :])
        return [
            sum_money("total").alias("total"),
            sum_money("on_account").alias("on_account"),
            sum_money(overdue).alias("overdue_90"),
            F.count(F.lit(1)).alias("clients"),
        ]

    stay = stay_matrix.agg(*figures(settings.stay_ageing_labels)).withColumn("scope", F.lit("stay"))
    products = non_stay_matrix.groupBy(F.col("sub_category").alias("scope")).agg(*figures(settings.non_stay_ageing_labels))
    both = stay.unionByName(products)
    pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        F.col("overdue_90").cast("double") * 100.0 / F.col("total").cast("double")
    )
    return both.select(
        "scope",
        "total",
        "on_account",
        (F.col("total") - F.col("on_account")).cast("decimal(18,2)").alias("net"),
        "overdue_90",
        pct.alias("overdue_pct"),
        F.col("clients").cast("long"),
    )


def month_matrix_kpis(client_month: DataFrame, balances: DataFrame, months: DataFrame) -> DataFrame:
    """One row: filtered total, all stay on-account balances, all-time total, client and month counts.

    ``months`` is a one-column (``co_month``) table of the selected months.
    Both inputs are folded in a single aggregation over their tagged union.
    """
    chosen = months.select(F.col("co_month").alias("_m"), F.lit(True).alias("_sel"))
    # The month selection is a handful of calendar months.
    cm = client_month.join(F.broadcast(chosen), client_month["co_month"] == chosen["_m"], "left").select(
        F.lit("m").alias("_src"), "corp_id", "co_month", "outstanding_billed",
        F.coalesce(F.col("_sel"), F.lit(False)).alias("_sel"), zero().alias("_oa"),
    )
    oa = balances.filter(F.col("ledger") == "stay").select(
        F.lit("o").alias("_src"), "corp_id", F.lit(None).cast("date").alias("co_month"), zero().alias("outstanding_billed"),
        F.lit(False).alias("_sel"), F.col("on_account").alias("_oa"),
    )
    sel = F.col("_sel")
    return cm.unionByName(oa).agg(
        sum_money(F.when(sel, F.col("outstanding_billed"))).alias("total_filtered"),
        sum_money("_oa").alias("on_account"),
        sum_money(F.when(F.col("_src") == "m", F.col("outstanding_billed"))).alias("all_time_total"),
        F.count_distinct(F.when(sel, F.struct("corp_id"))).alias("clients"),
        F.count_distinct(F.when(sel, F.col("co_month"))).alias("months"),
    )


def scaled_matrix(matrix: DataFrame, columns: list[str], divisor: int) -> DataFrame:
    """Matrix amounts in a display unit, half-even to two places."""
    return matrix.withColumns({c: scale_money(c, divisor) for c in columns})
