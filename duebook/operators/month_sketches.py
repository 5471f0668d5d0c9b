"""Small monthly summaries that answer for any range of months without the ledger.

A month keeps its exact total, a theta sketch of its clients and a quantile
sketch of their balances.  Sketches of several months merge into that of the
range, and their size has a limit however many clients there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Up to 4,096 clients are counted exactly; beyond, the count is within about 3%.
CLIENT_ENTRIES = 12
# A quantile's rank is off by about 0.3% of all balances.
BALANCE_ENTRIES = 1000


def month_summaries(client_month: DataFrame) -> DataFrame:
    """One row per month of a summary by client and month; a NULL id is one client."""
    client = F.coalesce(F.concat(F.lit("="), "corp_id"), F.lit("-"))
    paise = (F.col("outstanding_billed") * 100).cast("bigint")
    return client_month.groupBy(F.col("co_month").alias("month")).agg(
        F.sum("outstanding_billed").cast("decimal(28,2)").alias("total"),
        F.kll_sketch_agg_bigint(paise, F.lit(BALANCE_ENTRIES)).alias("balances"),
        F.theta_sketch_agg(client, CLIENT_ENTRIES).alias("clients"),
    )


def range_profiles(summaries: DataFrame) -> DataFrame:
    """Total, clients, median and 75th percentile of balances for every range between two summarised months.

    For each first month, the following ones are merged one after another, so
    a range costs one more merge than the range before it.
    """
    months = [r["month"] for r in summaries.select("month").collect()]  # one for each calendar month
    starts = F.filter(F.array(*[F.lit(m) for m in months]).cast("array<date>"), lambda m: m <= F.col("month"))
    each = summaries.withColumn("from_month", F.explode(starts))
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = each.select(
        "from_month", F.col("month").alias("to_month"), F.sum("total").over(so_far).cast("decimal(18,2)").alias("total"),
        F.theta_union_agg("clients", CLIENT_ENTRIES).over(so_far).alias("clients"),
        F.kll_merge_agg_bigint("balances").over(so_far).alias("balances"),
    )

    def quantile(q: float):
        return (F.kll_sketch_get_quantile_bigint("balances", F.lit(q)).cast("decimal(20,0)") / 100).cast("decimal(18,2)")

    return merged.select(
        "from_month", "to_month", "total", F.theta_sketch_estimate("clients").cast("long").alias("clients"),
        quantile(0.5).alias("p50"), quantile(0.75).alias("p75"),
    )
