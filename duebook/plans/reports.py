"""Receivables reports over the raw extracts: outstanding, ageing, collections and client views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.dates import add_months, fiscal_year_start, month_start

from duebook.functions.formatting import format_rupees, format_unit
from duebook.functions.money import sum_money
from duebook.functions.recode import rank_in
from duebook.functions.text import strip
from duebook.operators import audits as au
from duebook.operators import clients as cl
from duebook.operators import collections as co
from duebook.operators import ledgers as lg
from duebook.operators import matrices as mx
from duebook.operators import outstanding as out
from duebook.operators.ranking import global_position, top_n_per_group
from duebook.operators.reporting import format_report
from duebook.settings import DEFAULT_SETTINGS, NON_STAY_PRODUCTS, UNIT_DIVISORS, UNKNOWN_BUCKET, ReceivablesSettings, bucket_columns
from duebook.sources.workspace import checkpoint_root
from duebook.sources.tables import ReceivablesSource


class _Inputs:
    """Lazily built, cleaned inputs shared by the reports of one call."""

    def __init__(self, spark: SparkSession, source_dir: str, settings: ReceivablesSettings):
        self.src = ReceivablesSource(spark, source_dir)
        self.settings = settings

    def stay(self) -> DataFrame:
        return self.src.stay_ledger()

    def non_stay(self) -> DataFrame:
        return lg.clean_non_stay_ledger(self.src.non_stay_ledger(), self.settings)

    def dimension(self) -> DataFrame:
        return cl.client_dimension(self.src.client_list())

    def balances(self) -> DataFrame:
        return out.on_account_balances(lg.on_account_rows(self.src.stay_on_account(), self.src.non_stay_on_account()))

    def receipts(self) -> DataFrame:
        return lg.clean_receipts(self.src.stay_receipts(), self.src.non_stay_receipts())

    def client_month(self) -> DataFrame:
        return out.client_month_outstanding(self.stay(), self.dimension(), self.settings)

    def client_ageing(self) -> DataFrame:
        return out.client_ageing_outstanding(self.stay(), self.dimension(), self.settings)

    def non_stay_ageing(self) -> DataFrame:
        return out.non_stay_ageing_outstanding(self.non_stay(), self.dimension())

    def month_matrix(self) -> DataFrame:
        return mx.client_month_matrix(self.client_month(), self.balances(), mx.matrix_months(self.settings))

    def ageing_matrix(self) -> DataFrame:
        return mx.client_ageing_matrix(self.client_ageing(), self.balances(), self.settings)

    def non_stay_matrix(self) -> DataFrame:
        return mx.non_stay_ageing_matrix(self.non_stay_ageing(), self.balances(), self.settings)


# --- Outstanding -----------------------------------------------------------------------------


def client_month_outstanding(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Outstanding of active stay bookings per client and elapsed checkout month, canonical names."""
    return _Inputs(spark, source_dir, settings).client_month()


def client_ageing_outstanding(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Outstanding of active stay bookings per client and ageing bucket (unknown labels as N/A)."""
    return _Inputs(spark, source_dir, settings).client_ageing()


def non_stay_ageing_outstanding(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Non-stay outstanding per client, product and recoded ageing bucket."""
    return _Inputs(spark, source_dir, settings).non_stay_ageing()


def on_account_balances(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Unallocated payments per client for each ledger."""
    return _Inputs(spark, source_dir, settings).balances()


def outstanding_flow(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Headline outstanding figures of active stay bookings, overall and per segment."""
    return out.outstanding_flow(_Inputs(spark, source_dir, settings).stay(), settings)


def outstanding_flow_edges(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The six edges of the outstanding flow diagram per scope."""
    return out.outstanding_flow_edges(out.outstanding_flow(_Inputs(spark, source_dir, settings).stay(), settings))


def split_segments(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Bookings, active bookings and active outstanding per segment."""
    return out.split_segments(_Inputs(spark, source_dir, settings).stay(), settings)


def account_summary(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per client and segment: active outstanding, TDS, bookings, on-account balance and net."""
    i = _Inputs(spark, source_dir, settings)
    return out.account_summary(i.stay(), i.dimension(), i.balances(), settings)


def non_stay_kpis(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Non-stay outstanding, TDS and transactions overall and per product."""
    return out.non_stay_kpis(_Inputs(spark, source_dir, settings).non_stay(), settings)


def non_stay_account_summary(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per product and client: non-stay outstanding, TDS, transactions, on-account balance and net."""
    i = _Inputs(spark, source_dir, settings)
    return out.non_stay_account_summary(i.non_stay(), i.dimension(), i.balances())


def client_kpis(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Deep-dive headline for every stay client at once."""
    return out.client_kpis(_Inputs(spark, source_dir, settings).stay(), settings)


def client_ageing_profile(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every stay client's active outstanding in the ten buckets, zero-filled."""
    return out.client_ageing_profile(_Inputs(spark, source_dir, settings).stay(), settings)


def client_month_profile(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every stay client's active outstanding per known checkout month, in calendar order."""
    return out.client_month_profile(_Inputs(spark, source_dir, settings).stay(), settings)


def client_metric_summary(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, metric: str = "outstanding"
) -> DataFrame:
    """Client table over all stay rows by id, name and segment, ranked by ``metric`` (largest first)."""
    summary = out.client_metric_summary(_Inputs(spark, source_dir, settings).stay())
    order = [F.col(metric).desc(), F.col("corp_id").asc_nulls_first(), F.col("corporate_name").asc_nulls_first(), F.col("category").asc_nulls_first()]
    return global_position(summary, order)


def segment_month_outstanding(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Active stay outstanding and clients per segment and elapsed checkout month."""
    return out.segment_month_outstanding(_Inputs(spark, source_dir, settings).stay(), settings)


def client_net_position(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each client's stay and non-stay outstanding, both on-account balances and the overall net."""
    i = _Inputs(spark, source_dir, settings)
    return out.client_net_position(i.stay(), i.non_stay(), i.balances(), i.dimension(), settings)


# --- Matrices ---------------------------------------------------------------------------------


def client_month_matrix(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Client x checkout-month matrix for the months up to the report month, with total, on-account, net."""
    return _Inputs(spark, source_dir, settings).month_matrix()


def client_month_trend(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each matrix client's monthly outstanding as a six-month series."""
    i = _Inputs(spark, source_dir, settings)
    return mx.month_trend(i.month_matrix(), mx.matrix_months(settings))


def client_ageing_matrix(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Client x ageing-bucket matrix with N/A, total, on-account balance and net."""
    return _Inputs(spark, source_dir, settings).ageing_matrix()


def non_stay_ageing_matrix(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per product, a client x bucket matrix with total, non-stay on-account balance and net."""
    return _Inputs(spark, source_dir, settings).non_stay_matrix()


def ageing_kpis(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Headline figures of the stay and per-product ageing matrices."""
    i = _Inputs(spark, source_dir, settings)
    return mx.ageing_kpis(i.ageing_matrix(), i.non_stay_matrix(), settings)


def latest_months(client_month: DataFrame, n: int) -> DataFrame:
    """The ``n`` latest distinct months present (all when fewer): a calendar-bounded, tiny table."""
    return client_month.select("co_month").distinct().orderBy(F.desc("co_month")).limit(n)


def month_matrix_kpis(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Headline figures of the client x month view over the six latest months present."""
    i = _Inputs(spark, source_dir, settings)
    cm = i.client_month()
    return mx.month_matrix_kpis(cm, i.balances(), latest_months(cm, settings.matrix_months))


def scale_money_units(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Client ageing matrix total, on-account and net in the display unit, rounded half-even."""
    m = _Inputs(spark, source_dir, settings).ageing_matrix()
    return mx.scaled_matrix(m, ["total", "on_account", "net"], settings.divisor).select("corp_id", "total", "on_account", "net")


def exposure_cells(matrix: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Every numeric matrix cell, scaled to the display unit, as (corp_id, column_name, value)."""
    cols = [c for c in matrix.columns if c.startswith("m_")] + ["total", "on_account", "net"]
    scaled = mx.scaled_matrix(matrix, cols, settings.divisor)
    pairs = ", ".join(f"'{c}', {c}" for c in cols)
    return scaled.selectExpr("corp_id", f"stack({len(cols)}, {pairs}) as (column_name, value)")


def _materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the stored copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _tier(value, p50, p75):
    return (
        F.when(value <= 0, F.lit("none"))
        .when(value > p75, F.lit("high"))
        .when(value > p50, F.lit("mid"))
        .otherwise(F.lit("plain"))
    )


def exact_quantiles(values: DataFrame, column: str, qs: list[float]) -> list[float | None]:
    """Linearly interpolated quantiles (position q * (n - 1)), exact, without one task holding every value.

    Values are ranked by a parallel sort; only the (at most two per quantile)
    values at the needed ranks are brought back.  Equal values are ordered by
    a hash of their row, so that a frequent value is spread over several tasks.
    """
    keyed = values.select(F.col(column).cast("double").alias("_v"), F.xxhash64(*values.columns).alias("_tie"))
    ranked = global_position(keyed, [F.col("_v").asc(), F.col("_tie").asc()])
    n = ranked.count()
    if n == 0:
        return [None for _ in qs]
    wanted = {}
    for q in qs:
        pos = q * (n - 1)
        lo = int(pos)
        wanted[q] = (pos, lo, min(lo + 1, n - 1))
    ranks = sorted({r + 1 for _, lo, hi in wanted.values() for r in (lo, hi)})
    picked = {r["position"]: r["_v"] for r in ranked.filter(F.col("position").isin(ranks)).collect()}
    out = []
    for q in qs:
        pos, lo, hi = wanted[q]
        a, b = picked[lo + 1], picked[hi + 1]
        out.append(a + (b - a) * (pos - lo))
    return out


def exposure_tiers(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Grade every client x month matrix cell against exact median and 75th percentile of client totals."""
    matrix = _Inputs(spark, source_dir, settings).month_matrix()
    # Materialised once: the thresholds and the graded cells both read it.
    cells = _materialise(exposure_cells(matrix, settings))
    totals = cells.filter(F.col("column_name") == "total")
    p50, p75 = exact_quantiles(totals, "value", [0.5, 0.75])
    v = F.col("value").cast("double")
    return cells.select("corp_id", "column_name", "value", _tier(v, F.lit(p50), F.lit(p75)).alias("tier"))


def approx_exposure_tiers(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, accuracy: int = 10_000
) -> DataFrame:
    """As exposure_tiers, with thresholds from a mergeable quantile sketch (for very many clients)."""
    matrix = _Inputs(spark, source_dir, settings).month_matrix()
    cells = _materialise(exposure_cells(matrix, settings))
    sketch = cells.filter(F.col("column_name") == "total").agg(
        F.percentile_approx(F.col("value").cast("double"), [0.5, 0.75], accuracy).alias("_p")
    )
    # The sketch is merged across tasks; only its two thresholds come back.
    p = sketch.collect()[0]["_p"] or [None, None]
    v = F.col("value").cast("double")
    return cells.select("corp_id", "column_name", "value", _tier(v, F.lit(p[0]), F.lit(p[1])).alias("tier"))


def format_money_columns(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Account-summary outstanding as display text in crore, lakh and whole rupees."""
    summary = account_summary(spark, source_dir, settings)
    return summary.select(
        "corp_id",
        "category",
        format_unit("outstanding", UNIT_DIVISORS["Cr"], "Cr").alias("cr_text"),
        format_unit("outstanding", UNIT_DIVISORS["L"], "L").alias("l_text"),
        format_rupees("outstanding").alias("rupee_text"),
    )


def account_summary_display(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The account summary as an export-ready text table in the display unit."""
    return format_report(
        account_summary(spark, source_dir, settings),
        unit=settings.unit,
        money=("outstanding", "tds", "on_account", "net_os"),
        counts=("bookings",),
    )


# --- Ranking and selection --------------------------------------------------------------------


def sort_by_measure(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, column: str = "d365_plus"
) -> DataFrame:
    """Client ageing matrix ranked by ``column`` (the total when no such column), largest first."""
    m = _Inputs(spark, source_dir, settings).ageing_matrix()
    chosen = column if column in m.columns else "total"
    ranked = m.select("corp_id", F.col(chosen).alias("sort_value"))
    return global_position(ranked, [F.col("sort_value").desc_nulls_last(), F.col("corp_id").asc_nulls_first()])


def top_clients_by_ageing(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ``top_n`` clients by ageing total with their bucket split, for stay and each non-stay product."""
    i = _Inputs(spark, source_dir, settings)
    stay_cols = [*bucket_columns(settings.stay_ageing_labels), "n_a"]
    ns_cols = bucket_columns(settings.non_stay_ageing_labels)
    order = [F.col("total").desc(), F.col("corp_id").asc_nulls_first()]
    stay = top_n_per_group(i.ageing_matrix().withColumn("scope", F.lit("stay")), ["scope"], order, settings.top_n)
    ns = top_n_per_group(i.non_stay_matrix().withColumnRenamed("sub_category", "scope"), ["scope"], order, settings.top_n)

    def longer(df: DataFrame, cols: list[str]) -> DataFrame:
        pairs = ", ".join(f"'{c}', {c}" for c in cols)
        return df.selectExpr("scope", "corp_id", "CAST(rank AS INT) AS rank", f"stack({len(cols)}, {pairs}) as (bucket, amount)")

    return longer(stay, stay_cols).unionByName(longer(ns, ns_cols))


def distinct_filter_values(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sorted distinct client ids, locations and statuses offered as filters."""
    return global_position(au.distinct_filter_values(_Inputs(spark, source_dir, settings).stay()), [F.col("value").asc()], within=["field"])


def client_directory(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct clients across the stay and non-stay ageing summaries, with display name and label."""
    i = _Inputs(spark, source_dir, settings)
    stay = i.client_ageing().select("corp_id", "corporate_name", F.lit(0).alias("_src"))
    ns = i.non_stay_ageing().select("corp_id", "corporate_name", F.lit(1).alias("_src"))
    both = stay.unionByName(ns).filter(F.col("corp_id").isNotNull())
    names = both.groupBy("corp_id").agg(
        F.min(F.when(F.col("_src") == 0, F.col("corporate_name"))).alias("_s"),
        F.min(F.when(F.col("_src") == 1, F.col("corporate_name"))).alias("_n"),
    )
    named = names.select("corp_id", F.coalesce("_s", "_n", "corp_id").alias("corporate_name")).withColumn(
        "label", F.concat_ws(" — ", "corp_id", "corporate_name")
    )
    return global_position(named, [F.col("corp_id").asc()])


def filter_month_preset(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Months each preset selects (3m, 6m, fy, all) among the months present in the month summary."""
    months = _Inputs(spark, source_dir, settings).client_month().select("co_month").distinct()
    # Distinct calendar months: a small table whatever the ledger size.
    ranked = months.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("co_month"))))
    fy_start = F.lit(fiscal_year_start(settings.as_of, settings.fiscal_start_month))
    fy_count = F.count_if(F.col("co_month") >= fy_start).over(Window.partitionBy(F.lit(1)))
    ranked = ranked.withColumn("_fy_n", fy_count)
    presets = F.array(
        F.struct(F.lit("3m").alias("preset"), (F.col("_r") <= 3).alias("_keep")),
        F.struct(F.lit("6m").alias("preset"), (F.col("_r") <= 6).alias("_keep")),
        F.struct(
            F.lit("fy").alias("preset"),
            F.when(F.col("_fy_n") > 0, F.col("co_month") >= fy_start).otherwise(F.col("_r") <= 6).alias("_keep"),
        ),
        F.struct(F.lit("all").alias("preset"), F.lit(True).alias("_keep")),
    )
    return ranked.select("co_month", F.inline(presets)).filter("_keep").select("preset", "co_month")


def filter_client_month(
    spark: SparkSession,
    source_dir: str,
    settings: ReceivablesSettings = DEFAULT_SETTINGS,
    months: tuple | None = None,
    clients: tuple[str, ...] = (),
) -> DataFrame:
    """Client-month summary restricted to chosen months and clients; empty choices restrict nothing.

    By default the three months up to the report month are chosen.
    """
    if months is None:
        last = month_start(settings.as_of)
        months = tuple(add_months(last, -k) for k in (2, 1, 0))
    df = _Inputs(spark, source_dir, settings).client_month()
    if months:
        df = df.filter(F.col("co_month").isin([F.lit(m) for m in months]))
    if clients:
        df = df.filter(F.col("corp_id").isin(list(clients)))
    return df


def filter_non_stay_ageing(
    spark: SparkSession,
    source_dir: str,
    settings: ReceivablesSettings = DEFAULT_SETTINGS,
    products: tuple[str, ...] = ("Flight", "Bus / Train"),
    clients: tuple[str, ...] = (),
) -> DataFrame:
    """Non-stay ageing summary restricted to chosen products and clients; empty choices restrict nothing."""
    df = _Inputs(spark, source_dir, settings).non_stay_ageing()
    if products:
        df = df.filter(F.col("sub_category").isin(list(products)))
    if clients:
        df = df.filter(F.col("corp_id").isin(list(clients)))
    return df


def ageing_in_report_order(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stay and non-stay ageing summaries as one list: sections and buckets in declared order, clients by id."""
    i = _Inputs(spark, source_dir, settings)
    columns = ["section", "corp_id", "ageing_bucket", "outstanding_billed"]
    stay = i.client_ageing().withColumn("section", F.lit("Stay")).select(*columns)
    rows = stay.unionByName(i.non_stay_ageing().withColumn("section", F.col("sub_category")).select(*columns))
    buckets = rank_in("ageing_bucket", settings.stay_ageing_labels, 99)
    product_buckets = rank_in("ageing_bucket", settings.non_stay_ageing_labels, 99)
    order = [
        rank_in("section", ("Stay", *NON_STAY_PRODUCTS), 99).asc(),
        F.col("corp_id").asc_nulls_first(),
        F.when(F.col("section") == "Stay", buckets).otherwise(product_buckets).asc(),
        F.col("ageing_bucket").asc(),
    ]
    return global_position(rows, order, kind="bigint")


def collections_by_bank(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Unallocated receipts per bank reference and month, both ledgers side by side."""
    src = ReceivablesSource(spark, source_dir)

    def payments(df: DataFrame, ledger: str, amount: str) -> DataFrame:
        return df.select(
            strip("bank_ref").alias("bank_ref"),
            F.trunc("received_on", "month").alias("month"),
            F.lit(ledger).alias("ledger"),
            F.coalesce(F.col(amount), F.lit(0)).alias("amount"),
        )

    rows = payments(src.stay_on_account(), "stay", "amount_received").unionByName(
        payments(src.non_stay_on_account(), "non_stay", "amount")
    )
    each = [F.when(F.col("ledger") == ledger, F.col("amount")).otherwise(0) for ledger in ("stay", "non_stay")]
    return rows.groupBy("bank_ref", "month").agg(
        F.count("*").alias("payments"),
        F.sum(each[0]).cast("decimal(18,2)").alias("stay_amount"),
        F.sum(each[1]).cast("decimal(18,2)").alias("non_stay_amount"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
    )


def filter_ageing_buckets(
    spark: SparkSession,
    source_dir: str,
    settings: ReceivablesSettings = DEFAULT_SETTINGS,
    buckets: tuple[str, ...] = ("91-120 Days", "365+ Days"),
    clients: tuple[str, ...] = (),
) -> DataFrame:
    """Client ageing summary restricted to chosen buckets (N/A always passes) and clients."""
    df = _Inputs(spark, source_dir, settings).client_ageing()
    if buckets:
        df = df.filter(F.col("ageing_bucket").isin(list(buckets) + [UNKNOWN_BUCKET]))
    if clients:
        df = df.filter(F.col("corp_id").isin(list(clients)))
    return df


# --- Collections ------------------------------------------------------------------------------


def mtd_collections(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Receipts per ledger and client in each of the last month-to-date windows."""
    i = _Inputs(spark, source_dir, settings)
    return co.mtd_collections(i.receipts(), i.dimension(), settings)


def collections_mtd_report(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Month-to-date collections per client, stay and non-stay combined, with canonical names."""
    i = _Inputs(spark, source_dir, settings)
    return co.collections_report(i.receipts(), i.dimension(), settings)


def tracked_client_summary(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Collections of the tracked clients, plus one Total row for everyone else."""
    return co.tracked_client_summary(collections_mtd_report(spark, source_dir, settings), settings)


# --- Approximate figures for very many clients ------------------------------------------------


def approx_distinct_clients_per_month(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, log_entries: int = 14
) -> DataFrame:
    """Distinct clients with active bookings per elapsed checkout month, from mergeable theta sketches.

    A sketch keeps up to 2**``log_entries`` hashed ids, so smaller counts are exact.
    """
    rows = out.stay_rows(_Inputs(spark, source_dir, settings).stay()).filter(
        out.active(settings) & out.elapsed_month(settings)
    )
    clients = F.theta_sketch_estimate(F.theta_sketch_agg("corp_id", log_entries))
    return rows.groupBy("co_month").agg(clients.cast("long").alias("clients"))


def approx_outstanding_quantiles(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th percentile of per-client active outstanding, overall and per segment, from mergeable sketches."""
    rows = out.stay_rows(_Inputs(spark, source_dir, settings).stay(), "outstanding").filter(out.active(settings))
    per_scope = rows.select(
        "corp_id",
        "outstanding",
        F.explode(
            F.array_compact(
                F.array(F.lit("all"), F.when(F.col("category").isin(list(settings.segments)), F.col("category")))
            )
        ).alias("scope"),
    )
    per_client = per_scope.groupBy("scope", "corp_id").agg(sum_money("outstanding").alias("_sum"))
    q = per_client.groupBy("scope").agg(
        F.count(F.lit(1)).alias("clients"),
        F.percentile_approx("_sum", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "scope", F.col("clients").cast("long"), F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
    )
