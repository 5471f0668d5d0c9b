"""What is owed: summaries of the stay and non-stay ledgers per client, month, bucket and segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import decode_checkout_month, month_start
from duebook.functions.money import money, sum_money, zero
from duebook.functions.recode import is_active, known_stay_bucket, stay_bucket
from duebook.functions.text import strip
from duebook.operators.aggregation import aggregate_with_text
from duebook.operators.clients import with_canonical_names
from duebook.settings import ReceivablesSettings


def active(settings: ReceivablesSettings, status: str = "status") -> Column:
    return is_active(status, settings.excluded_statuses)


def money_out(c: str | Column) -> Column:
    """A summed money column back to DECIMAL(18,2), 0 when nothing was summed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0)).cast("decimal(18,2)")


def elapsed_month(settings: ReceivablesSettings, month: str = "co_month") -> Column:
    """Known month not after the report month."""
    return F.col(month).isNotNull() & (F.col(month) <= F.lit(month_start(settings.as_of)))


def stay_rows(stay: DataFrame, *money_cols: str, cleaned: bool = False) -> DataFrame:
    """Stay ledger with stripped ``corp_id``, the decoded month and the given money columns read.

    A money column the extract lacks reads as 0; without ``co_month`` every month is unknown.
    A ``cleaned`` ledger has all this already and is taken as it is.
    """
    if cleaned:
        return stay
    month = decode_checkout_month("co_month") if "co_month" in stay.columns else F.lit(None).cast("date")
    amounts = {m: money(m) if m in stay.columns else zero() for m in money_cols}
    return stay.withColumns({"corp_id": strip("corp_id"), "co_month": month, **amounts})


def client_month_outstanding(
    stay: DataFrame, dimension: DataFrame, settings: ReceivablesSettings, cleaned: bool = False
) -> DataFrame:
    """Outstanding of active bookings per client and elapsed checkout month, with canonical names."""
    rows = stay_rows(stay, "outstanding", cleaned=cleaned).filter(active(settings) & elapsed_month(settings))
    summary = aggregate_with_text(
        rows, ["corp_id", "co_month"],
        {"outstanding_billed": ("sum", F.col("outstanding"))},
        {"corporate_name": ("min", F.col("corporate_name"))},
    ).withColumn("outstanding_billed", money_out("outstanding_billed"))
    return with_canonical_names(summary, dimension).select("corp_id", "co_month", "outstanding_billed", "corporate_name")


def client_ageing_outstanding(
    stay: DataFrame, dimension: DataFrame, settings: ReceivablesSettings, cleaned: bool = False
) -> DataFrame:
    """Outstanding of active bookings per client and ageing bucket (unknown labels as N/A), with canonical names."""
    rows = stay_rows(stay, "outstanding", cleaned=cleaned).filter(active(settings) & elapsed_month(settings))
    rows = rows.withColumn("ageing_bucket", stay_bucket("ageing", settings.stay_ageing_labels))
    summary = aggregate_with_text(
        rows, ["corp_id", "ageing_bucket"],
        {"outstanding_billed": ("sum", F.col("outstanding"))},
        {"corporate_name": ("min", F.col("corporate_name"))},
    ).withColumn("outstanding_billed", money_out("outstanding_billed"))
    return with_canonical_names(summary, dimension).select(
        "corp_id", "ageing_bucket", "outstanding_billed", "corporate_name"
    )


def non_stay_ageing_outstanding(non_stay_clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Non-stay outstanding per client, product and known bucket, with canonical names."""
    summary = aggregate_with_text(
        non_stay_clean.filter(F.col("ageing_bucket").isNotNull()),
        ["corp_id", "sub_category", "ageing_bucket"],
        {"outstanding_billed": ("sum", F.col("outstanding"))},
        {"corporate_name": ("min", F.col("corporate_name"))},
    ).withColumn("outstanding_billed", money_out("outstanding_billed"))
    return with_canonical_names(summary, dimension).select(
        "corp_id", "sub_category", "ageing_bucket", "outstanding_billed", "corporate_name"
    )


def on_account_balances(on_account: DataFrame) -> DataFrame:
    """Sum of non-NULL unallocated payments per ledger and stripped client id (NULL ids one group)."""
    return (
        on_account.filter(F.col("amount").isNotNull())
        .groupBy("ledger", "corp_id")
        .agg(sum_money("amount").alias("on_account"))
    )


def attach_on_account(df: DataFrame, balances: DataFrame, ledger: str, id_col: str = "corp_id") -> DataFrame:
    """Add the client's whole on-account balance of one ledger (0 if none) to a client-grain table.

    NULL ids match the NULL-id balance.  A client's balance repeats in each of
    its rows, so net amounts cannot be added across segments or products.
    """
    side = balances.filter(F.col("ledger") == ledger).select(
        F.col("corp_id").alias("_oa_id"), F.col("on_account").alias("_oa")
    )
    joined = df.join(side, df[id_col].eqNullSafe(side["_oa_id"]), "left")
    return joined.withColumn("on_account", F.coalesce(F.col("_oa"), zero())).drop("_oa_id", "_oa")


def segment_totals(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Per raw category (NULL included): all rows, active rows, active outstanding and TDS.

    The result has one row per distinct category, so everything built on it
    (segment splits, flow figures) reads the ledger once.
    """
    rows = stay_rows(stay, "outstanding", "tds")
    if "category" not in stay.columns:
        rows = rows.withColumn("category", F.lit(settings.default_segment))
    act = active(settings)
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(act).alias("active_bookings"),
        sum_money(F.when(act, F.col("outstanding"))).alias("billed"),
        sum_money(F.when(act, F.col("tds"))).alias("tds"),
    )


def outstanding_flow(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Headline figures overall (scope ``all``) and per segment present.

    outstanding = billed + TDS; the unbilled, ready-to-bill, future and pending
    checkout figures are not tracked by the ledger and are 0.
    """
    per_cat = segment_totals(stay, settings)
    segment = F.when(F.col("category").isin(list(settings.segments)), F.col("category"))
    counted = per_cat.select(F.explode(F.array_compact(F.array(F.lit("all"), segment))).alias("scope"), "billed", "tds")
    # An empty ledger still has its overall figures.
    nothing = stay.sparkSession.range(1).select(F.lit("all").alias("scope"), zero().alias("billed"), zero().alias("tds"))
    totals = counted.unionByName(nothing).groupBy("scope").agg(sum_money("billed").alias("billed"), sum_money("tds").alias("tds"))
    return totals.select(
        "scope",
        (F.col("billed") + F.col("tds")).cast("decimal(18,2)").alias("outstanding"),
        "billed",
        "tds",
        zero().alias("unbilled"),
        zero().alias("ready_to_bill"),
        zero().alias("future_co"),
        zero().alias("pending_co"),
    )


# The six edges of the outstanding flow diagram: source, target and the figure carried.
FLOW_EDGES: tuple[tuple[str, str, str], ...] = (
    ("Outstanding", "Billed", "billed"),
    ("Outstanding", "Unbilled", "unbilled"),
    ("Outstanding", "TDS", "tds"),
    ("Unbilled", "Ready to Bill", "ready_to_bill"),
    ("Unbilled", "Future CO", "future_co"),
    ("Unbilled", "Pending CO", "pending_co"),
)


def outstanding_flow_edges(flow: DataFrame) -> DataFrame:
    """Six edges per scope: the amount, its weight floored at 0, and its share of outstanding."""
    edges = F.array(
        *[F.struct(F.lit(s).alias("source"), F.lit(t).alias("target"), F.col(c).alias("amount")) for s, t, c in FLOW_EDGES]
    )
    long = flow.select("scope", "outstanding", F.inline(edges))
    share = F.when(F.col("outstanding") == 0, F.lit(0.0)).otherwise(
        F.col("amount").cast("double") * 100.0 / F.col("outstanding").cast("double")
    )
    return long.select(
        "scope",
        "source",
        "target",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.greatest(F.col("amount"), zero()).cast("decimal(18,2)").alias("weight"),
        share.alias("share_pct"),
    )


def split_segments(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """One row per segment (all always present): bookings, active bookings and active outstanding."""
    per_cat = segment_totals(stay, settings)
    spark = stay.sparkSession
    segments = spark.createDataFrame([(s, i) for i, s in enumerate(settings.segments)], "segment string, _order int")
    joined = segments.join(per_cat, segments["segment"] == per_cat["category"], "left")
    return joined.select(
        "segment",
        F.coalesce(F.col("bookings"), F.lit(0)).cast("long").alias("bookings"),
        F.coalesce(F.col("active_bookings"), F.lit(0)).cast("long").alias("active_bookings"),
        F.coalesce(F.col("billed"), zero()).alias("outstanding"),
    )


def account_summary(
    stay: DataFrame, dimension: DataFrame, balances: DataFrame, settings: ReceivablesSettings, cleaned: bool = False
) -> DataFrame:
    """Per client and segment: active outstanding, TDS, bookings, on-account balance and net.

    Rows without a segment are left out; a ledger without a category column
    puts every booking in the default segment.
    """
    rows = stay_rows(stay, "outstanding", "tds", cleaned=cleaned)
    if "category" not in stay.columns:
        rows = rows.withColumn("category", F.lit(settings.default_segment))
    rows = rows.filter(active(settings) & F.col("category").isNotNull())
    summary = aggregate_with_text(
        rows, ["corp_id", "category"],
        {
            "outstanding": ("sum", F.col("outstanding")),
            "tds": ("sum", F.col("tds")),
            "bookings": ("count", F.col("booking_id")),
        },
        {"corporate_name": ("min", F.col("corporate_name"))},
    ).withColumns({"outstanding": money_out("outstanding"), "tds": money_out("tds"), "bookings": F.col("bookings").cast("long")})
    summary = with_canonical_names(attach_on_account(summary, balances, "stay"), dimension)
    return summary.select(
        "corp_id", "category", "corporate_name", "outstanding", "tds", "bookings", "on_account",
        (F.col("outstanding") - F.col("on_account")).cast("decimal(18,2)").alias("net_os"),
    )


def client_kpis(stay: DataFrame, settings: ReceivablesSettings, cleaned: bool = False) -> DataFrame:
    """Deep-dive headline of every client at once, over active rows; names from the ledger only."""
    measures = ("outstanding", "tds", "grand_total", "amount_received", "write_off")
    rows = stay_rows(stay, *measures, cleaned=cleaned).withColumn("_active", active(settings))
    summary = aggregate_with_text(
        rows, ["corp_id"],
        {"active_bookings": ("count_if", F.col("_active")), **{m: ("sum", F.when(F.col("_active"), F.col(m))) for m in measures}},
        {"corporate_name": ("min", F.when(F.col("_active"), F.col("corporate_name")))},
    ).withColumns({"active_bookings": F.col("active_bookings").cast("long"), **{m: money_out(m) for m in measures}})
    return summary.select(
        "corp_id",
        F.coalesce(F.col("corporate_name"), F.col("corp_id"), F.lit("")).alias("corporate_name"),
        "active_bookings",
        *measures,
    )


def client_metric_summary(stay: DataFrame) -> DataFrame:
    """Client table over all rows (no status filter) by id, name and segment."""
    rows = stay_rows(stay, "outstanding", "grand_total", "amount_received", "tds").filter(
        F.col("corporate_name").isNotNull() & F.col("category").isNotNull()
    )
    return rows.groupBy("corp_id", "corporate_name", "category").agg(
        sum_money("outstanding").alias("outstanding"),
        sum_money("grand_total").alias("grand_total"),
        sum_money("amount_received").alias("amount_received"),
        sum_money("tds").alias("tds"),
        F.count("booking_id").alias("bookings"),
    )


def client_ageing_profile(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Every client's active outstanding in each of the ten buckets, zero-filled, in bucket order.

    One pass computes ten conditional sums per client; ``stack`` then turns
    them into ten rows, so no client-by-bucket cross product is built.
    """
    labels = settings.stay_ageing_labels
    rows = stay_rows(stay, "outstanding").withColumn("_bucket", known_stay_bucket("ageing", labels))
    act = active(settings)
    sums = rows.groupBy("corp_id").agg(
        *[sum_money(F.when(act & (F.col("_bucket") == lab), F.col("outstanding"))).alias(f"_b{i}") for i, lab in enumerate(labels)]
    )
    stack_args = ", ".join(f"'{lab}', {i + 1}, _b{i}" for i, lab in enumerate(labels))
    return sums.selectExpr(
        "corp_id", f"stack({len(labels)}, {stack_args}) as (ageing_bucket, bucket_rank, outstanding)"
    ).select("corp_id", "ageing_bucket", F.col("bucket_rank").cast("int"), F.col("outstanding").cast("decimal(18,2)"))


def client_month_profile(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Active outstanding per client and known month, future months included, with a calendar rank."""
    rows = stay_rows(stay, "outstanding").filter(active(settings) & F.col("co_month").isNotNull())
    summary = rows.groupBy("corp_id", "co_month").agg(sum_money("outstanding").alias("outstanding"))
    # Partitioned by client over already aggregated months: a few hundred rows per client at most.
    w = Window.partitionBy("corp_id").orderBy("co_month")
    return summary.select("corp_id", "co_month", F.row_number().over(w).alias("month_rank"), "outstanding")


def segment_month_outstanding(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Active outstanding and client count per segment and elapsed month."""
    rows = stay_rows(stay, "outstanding").filter(
        active(settings) & elapsed_month(settings) & F.col("category").isin(list(settings.segments))
    )
    # NULL ids count as one client: count distinct over a struct, which is never NULL itself.
    return rows.groupBy(F.col("category").alias("segment"), "co_month").agg(
        sum_money("outstanding").alias("outstanding"),
        F.count_distinct(F.struct("corp_id")).alias("clients"),
    )


def client_net_position(
    stay: DataFrame, non_stay_clean: DataFrame, balances: DataFrame, dimension: DataFrame, settings: ReceivablesSettings
) -> DataFrame:
    """Each client's stay and non-stay outstanding, both on-account balances and the overall net.

    The four parts are unioned as tagged client-grain partial sums and folded in
    one aggregation, instead of a chain of full outer joins.
    """
    stay_part = stay_rows(stay, "outstanding").filter(active(settings)).select(
        "corp_id", F.col("corporate_name").alias("_stay_name"), F.lit(None).cast("string").alias("_ns_name"),
        F.col("outstanding").alias("_so"), zero().alias("_nso"), zero().alias("_soa"), zero().alias("_nsoa"),
    )
    ns_part = non_stay_clean.select(
        "corp_id", F.lit(None).cast("string").alias("_stay_name"), F.col("corporate_name").alias("_ns_name"),
        zero().alias("_so"), F.col("outstanding").alias("_nso"), zero().alias("_soa"), zero().alias("_nsoa"),
    )
    oa = balances.select(
        "corp_id", F.lit(None).cast("string").alias("_stay_name"), F.lit(None).cast("string").alias("_ns_name"),
        zero().alias("_so"), zero().alias("_nso"),
        F.when(F.col("ledger") == "stay", F.col("on_account")).otherwise(zero()).alias("_soa"),
        F.when(F.col("ledger") == "non_stay", F.col("on_account")).otherwise(zero()).alias("_nsoa"),
    )
    parts = ("stay_outstanding", "non_stay_outstanding", "stay_on_account", "non_stay_on_account")
    folded = aggregate_with_text(
        stay_part.unionByName(ns_part).unionByName(oa), ["corp_id"],
        {name: ("sum", F.col(col)) for name, col in zip(parts, ("_so", "_nso", "_soa", "_nsoa"))},
        {"_stay_name": ("min", F.col("_stay_name")), "_ns_name": ("min", F.col("_ns_name"))},
    ).withColumns({name: money_out(name) for name in parts})
    folded = folded.withColumn("corporate_name", F.coalesce("_stay_name", "_ns_name"))
    named = with_canonical_names(folded, dimension)
    net = F.col("stay_outstanding") + F.col("non_stay_outstanding") - F.col("stay_on_account") - F.col("non_stay_on_account")
    return named.select(
        "corp_id", "corporate_name", "stay_outstanding", "non_stay_outstanding", "stay_on_account",
        "non_stay_on_account", net.cast("decimal(18,2)").alias("net"),
    )


def non_stay_kpis(non_stay_clean: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Outstanding, TDS and transactions overall (scope ``all``, always present) and per product."""
    per_product = non_stay_clean.groupBy("sub_category").agg(
        sum_money("outstanding").alias("outstanding"), sum_money("tds").alias("tds"), F.count(F.lit(1)).alias("transactions")
    )
    overall = per_product.agg(
        sum_money("outstanding").alias("outstanding"),
        sum_money("tds").alias("tds"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("long").alias("transactions"),
    ).withColumn("scope", F.lit("all"))
    return overall.unionByName(per_product.withColumnRenamed("sub_category", "scope")).select(
        "scope", "outstanding", "tds", "transactions"
    )


def non_stay_account_summary(non_stay_clean: DataFrame, dimension: DataFrame, balances: DataFrame) -> DataFrame:
    """Per product and client: outstanding, TDS, transactions, non-stay on-account balance and net."""
    summary = aggregate_with_text(
        non_stay_clean, ["sub_category", "corp_id"],
        {"outstanding": ("sum", F.col("outstanding")), "tds": ("sum", F.col("tds")), "transactions": ("count", F.lit(1))},
        {"corporate_name": ("min", F.col("corporate_name"))},
    ).withColumns({"outstanding": money_out("outstanding"), "tds": money_out("tds"), "transactions": F.col("transactions").cast("long")})
    summary = with_canonical_names(attach_on_account(summary, balances, "non_stay"), dimension)
    return summary.select(
        "sub_category", "corp_id", "corporate_name", "outstanding", "tds", "transactions", "on_account",
        (F.col("outstanding") - F.col("on_account")).cast("decimal(18,2)").alias("net_os"),
    )
