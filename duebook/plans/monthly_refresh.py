"""Refreshing the client summaries by computing only the checkout months that changed.

A month's rows are known by their number and a sum of fingerprints, which
changes with any value and any repeat.  Sums per client, month and bucket are
stored by month; both summaries are added up from them, and months that did not
change keep the files they have.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.fingerprint import row_fingerprint
from duebook.functions.recode import stay_bucket
from duebook.operators import outstanding as out
from duebook.operators.aggregation import aggregate_with_text
from duebook.operators.clients import with_canonical_names
from duebook.settings import DEFAULT_SETTINGS, ReceivablesSettings
from duebook.sources.snapshot import SnapshotStore
from duebook.sources.versioned import utc_now

MONTHS_SCHEMA = "co_month date, rows bigint, print string, folder string, recomputed boolean"


def _month_prints(extract: DataFrame, settings: ReceivablesSettings) -> dict:
    """Number and fingerprint of each elapsed checkout month's rows, of any status."""
    rows = out.stay_rows(extract.withColumn("_print", row_fingerprint(extract.columns))).filter(out.elapsed_month(settings))
    sums = [F.sum(F.col(f"_print.{h}").cast("decimal(20,0)")).cast("string") for h in ("h1", "h2")]
    # One row for each calendar month.
    found = rows.groupBy("co_month").agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(" ", *sums).alias("print")).collect()
    return {r["co_month"]: (r["rows"], r["print"]) for r in found}


def _summary(parts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Outstanding per client and ``key`` from the stored sums, with canonical names."""
    sums = aggregate_with_text(
        parts, ["corp_id", key], {"outstanding_billed": ("sum", F.col("outstanding"))}, {"corporate_name": ("min", F.col("corporate_name"))}
    ).withColumn("outstanding_billed", out.money_out("outstanding_billed"))
    return with_canonical_names(sums, dimension).select("corp_id", key, "outstanding_billed", "corporate_name")


def refresh_months(store: SnapshotStore, extract: DataFrame, dimension: DataFrame, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Bring the tables ``client_month`` and ``client_ageing`` of ``store`` up to date with a stay extract.

    Returns one row per elapsed checkout month: its rows, its outstanding, and
    whether it was computed anew.  Both tables become visible together, with
    the list of months that the next refresh compares with.
    """
    spark = extract.sparkSession
    before = store.read("months")
    known = {r["co_month"]: r for r in before.collect()} if before is not None else {}
    started = utc_now()
    prints = _month_prints(extract, settings)
    changed = [m for m, (rows, found) in prints.items() if m not in known or (known[m]["rows"], known[m]["print"]) != (rows, found)]
    folder = f"{store.root}/parts/{started:%Y%m%dT%H%M%S%f}"
    if changed:
        rows = out.stay_rows(extract, "outstanding").filter(out.active(settings) & F.col("co_month").isin([F.lit(m) for m in changed]))
        parts = aggregate_with_text(
            rows.withColumn("ageing_bucket", stay_bucket("ageing", settings.stay_ageing_labels)),
            ["corp_id", "co_month", "ageing_bucket"],
            {"outstanding": ("sum", F.col("outstanding"))}, {"corporate_name": ("min", F.col("corporate_name"))},
        ).withColumn("outstanding", out.money_out("outstanding"))
        parts.repartition("co_month", "corp_id").write.parquet(folder)
    months = [(m, rows, found, folder if m in changed else known[m]["folder"], m in changed) for m, (rows, found) in prints.items()]
    stored = [
        spark.read.parquet(place).filter(F.col("co_month").isin([F.lit(m) for m, _, _, at, _ in months if at == place]))
        for place in sorted({at for _, _, _, at, _ in months})
    ]
    none = "corp_id string, co_month date, ageing_bucket string, outstanding decimal(18,2), corporate_name string"
    parts = reduce(DataFrame.unionByName, stored) if stored else spark.createDataFrame([], none)
    entries = store.publish({
        "months": spark.createDataFrame(months, MONTHS_SCHEMA),
        "client_month": _summary(parts, dimension, "co_month"),
        "client_ageing": _summary(parts, dimension, "ageing_bucket"),
    }, started)
    tables = store.read_entries(entries)
    sums = tables["client_month"].groupBy("co_month").agg(F.sum("outstanding_billed").alias("outstanding"))
    return tables["months"].join(sums, "co_month", "left").select(
        "co_month", "rows", out.money_out("outstanding").alias("outstanding"), "recomputed"
    )
