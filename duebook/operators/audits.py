"""Audits of the raw extracts: label recoding, id normalisation, decoding, quality and duplicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import decode_checkout_month, fiscal_year_start, parse_month_text
from duebook.functions.fingerprint import row_fingerprint
from duebook.functions.ids import normalize_client_id
from duebook.functions.money import is_unreadable_money, money, sum_money
from duebook.functions.recode import is_active, lookup, rank_in, stay_bucket
from duebook.functions.text import is_padded, strip, strip_lower
from duebook.operators.clients import alias_pointers, client_dimension
from duebook.operators.master import with_fiscal_columns
from duebook.settings import KNOWN_STATUSES, STAY_MONEY_COLUMNS, UNKNOWN_BUCKET, ReceivablesSettings


def count_by(df: DataFrame, *cols) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


def stay_ageing_audit(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Per raw ageing value: the bucket it pools into (``N/A`` when unknown) and its rank."""
    order = tuple(settings.stay_ageing_labels) + (UNKNOWN_BUCKET,)
    counts = count_by(stay.select(F.col("ageing").alias("raw_value")), "raw_value")
    bucket = stay_bucket("raw_value", settings.stay_ageing_labels)
    return counts.select(
        "raw_value",
        bucket.alias("bucket"),
        F.when(bucket == UNKNOWN_BUCKET, F.lit(99)).otherwise(rank_in(bucket, order)).cast("int").alias("bucket_rank"),
        "rows",
    )


def sub_category_audit(non_stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Per raw product value: its lookup key, the product it maps to, and whether its rows are dropped."""
    counts = count_by(non_stay.select(F.col("sub_category").alias("raw_value")), "raw_value")
    key = strip_lower("raw_value")
    product = lookup(key, settings.sub_category_map)
    return counts.select("raw_value", key.alias("key_text"), product.alias("product"), product.isNull().alias("dropped"), "rows")


def non_stay_ageing_audit(non_stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Per raw non-stay ageing value (rows whose product maps): its key and bucket label."""
    kept = non_stay.filter(lookup(strip_lower("sub_category"), settings.sub_category_map).isNotNull())
    counts = count_by(kept.select(F.col("ageing_submission").alias("raw_value")), "raw_value")
    key = strip_lower("raw_value")
    return counts.select("raw_value", key.alias("key_text"), lookup(key, settings.non_stay_ageing_map).alias("bucket"), "rows")


def checkout_month_audit(stay: DataFrame) -> DataFrame:
    """Per stored co_month value: the month it decodes to, and its row count."""
    counts = count_by(stay.select(F.col("co_month").alias("co_month_raw")), "co_month_raw")
    return counts.select("co_month_raw", decode_checkout_month("co_month_raw").alias("month"), "rows")


def month_text_audit(stay: DataFrame, column: str = "payment_date_1") -> DataFrame:
    """Per distinct text value of a month-like column: the first-of-month date it reads as."""
    counts = count_by(stay.select(F.col(column).alias("raw_text")), "raw_text")
    return counts.select("raw_text", parse_month_text("raw_text").alias("month"), "rows")


def fiscal_calendar_audit(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Per distinct checkout date: period, fiscal year and fiscal quarter."""
    counts = count_by(stay.select("checkout"), "checkout")
    return with_fiscal_columns(counts, "checkout", settings.fiscal_start_month).select(
        "checkout", "period", "fy", "fy_quarter", "rows"
    )


def client_id_variants(stay: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per distinct raw id (ledger ids and both alias columns): its normalised id and how many raw ids share it."""
    raw = (
        stay.select(F.col("corp_id").alias("raw_id"))
        .unionByName(aliases.select(F.col("alias_id").alias("raw_id")))
        .unionByName(aliases.select(F.col("corp_id").alias("raw_id")))
        .filter(F.col("raw_id").isNotNull())
        .distinct()
        .withColumn("norm_id", normalize_client_id("raw_id"))
    )
    variants = raw.groupBy("norm_id").agg(F.count(F.lit(1)).alias("variants"))
    return raw.join(variants, "norm_id").select("raw_id", "norm_id", "variants")


def consolidation_report(stay: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per distinct raw ledger id: its consolidated id (normalised, one alias hop) and row count.

    Rows are counted per raw id first, so the alias lookup runs on distinct ids only.
    """
    counts = count_by(stay.select(F.col("corp_id").alias("raw_id")).filter(F.col("raw_id").isNotNull()), "raw_id")
    pointers = alias_pointers(aliases).select(F.col("alias_id").alias("_alias"), F.col("target_raw").alias("_target"))
    normed = counts.withColumn("_norm", normalize_client_id("raw_id"))
    joined = normed.join(pointers, normed["_norm"] == pointers["_alias"], "left")
    return joined.select(
        "raw_id",
        F.coalesce(F.col("_target"), F.col("_norm")).alias("consolidated_id"),
        F.col("_target").isNotNull().alias("aliased"),
        "rows",
    )


def canonical_name_report(stay: DataFrame, client_list: DataFrame) -> DataFrame:
    """Per distinct (stripped id, ledger name): the canonical name shown and whether the id is listed."""
    pairs = count_by(stay.select(strip("corp_id").alias("corp_id"), "corporate_name"), "corp_id", "corporate_name")
    dim = client_dimension(client_list).select(F.col("client_id").alias("_cid"), F.col("client_name").alias("_cname"))
    joined = pairs.join(dim, pairs["corp_id"] == dim["_cid"], "left")
    return joined.select(
        "corp_id",
        "corporate_name",
        F.coalesce(F.col("_cname"), F.col("corporate_name")).alias("canonical_name"),
        F.col("_cid").isNotNull().alias("listed"),
        "rows",
    )


def distinct_filter_values(stay: DataFrame) -> DataFrame:
    """Distinct non-NULL client ids (stripped), locations and statuses as (field, value)."""
    fields = stay.select(
        F.inline(
            F.array(
                F.struct(F.lit("client").alias("field"), strip("corp_id").alias("value")),
                F.struct(F.lit("location").alias("field"), F.col("location").alias("value")),
                F.struct(F.lit("status").alias("field"), F.col("status").alias("value")),
            )
        )
    )
    return fields.filter(F.col("value").isNotNull()).distinct()


def ledger_quality(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Counts of dirty values per check and column, in one pass; checks that find nothing count 0."""
    checks: list[tuple[str, str, object]] = []
    for m in STAY_MONEY_COLUMNS:
        checks.append(("money_null", m, F.col(m).isNull()))
        checks.append(("money_unreadable", m, is_unreadable_money(m)))
    for c in ("corp_id", "booking_id"):
        checks.append(("id_null", c, F.col(c).isNull()))
        checks.append(("id_padded", c, is_padded(c)))
    checks.append(("status_unknown", "status", F.col("status").isNotNull() & ~F.col("status").isin(list(KNOWN_STATUSES))))
    checks.append(("ageing_unknown", "ageing", ~F.coalesce(strip("ageing").isin(list(settings.stay_ageing_labels)), F.lit(False))))
    checks.append(("co_month_undecodable", "co_month", decode_checkout_month("co_month").isNull()))
    counts = stay.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
    pairs = ", ".join(f"'{name}', '{column}', _c{i}" for i, (name, column, _) in enumerate(checks))
    long = counts.selectExpr(f"stack({len(checks)}, {pairs}) as (check_name, column_name, rows)")
    # Exact repeats: rows minus distinct rows, with rows compared by a 128-bit fingerprint of all columns.
    repeats = (
        stay.select(row_fingerprint(stay.columns).alias("_fp"))
        .groupBy("_fp")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("rows"))
        .select(F.lit("repeated_row").alias("check_name"), F.lit("*").alias("column_name"), "rows")
    )
    return long.unionByName(repeats).select("check_name", "column_name", F.col("rows").cast("long"))


def duplicate_bookings(stay: DataFrame) -> DataFrame:
    """Bookings (stripped id) with two or more rows: repeats, versions, update span and status change.

    Rows are first reduced to (booking, row fingerprint) counts, so the
    shuffle carries 16-byte fingerprints instead of whole rows.
    """
    per_row = (
        stay.filter(F.col("booking_id").isNotNull())
        .select(
            strip("booking_id").alias("booking_id"),
            row_fingerprint(stay.columns).alias("_fp"),
            "updated_at",
            "status",
        )
        # Rows with one fingerprint are identical, so status can be a grouping key.
        .groupBy("booking_id", "_fp", "status")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("updated_at").alias("_first"),
            F.max("updated_at").alias("_last"),
        )
    )
    grouped = per_row.groupBy("booking_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("_first").alias("first_updated_at"),
        F.max("_last").alias("last_updated_at"),
        (F.count_distinct("status") + F.max(F.col("status").isNull().cast("int"))).alias("_statuses"),
    )
    return grouped.filter(F.col("rows") >= 2).select(
        "booking_id",
        F.col("rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
        "first_updated_at",
        "last_updated_at",
        (F.col("_statuses") > 1).alias("status_changed"),
    )


def booking_detail(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Active bookings behind every client's balance, with invoice, property, dates, ageing and money."""
    rows = stay.filter(is_active("status", settings.excluded_statuses))
    return rows.select(
        strip("corp_id").alias("corp_id"),
        "booking_id", "status", "invoice_no", "property_name", "location", "checkin", "checkout",
        decode_checkout_month("co_month").alias("co_month"),
        "ageing",
        money("grand_total").alias("grand_total"),
        money("amount_received").alias("amount_received"),
        money("tds").alias("tds"),
        money("outstanding").alias("outstanding"),
        "remarks",
    )


def payment_status(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Days from checkout to the report date and Reconciled when received covers the share of grand total."""
    received, grand = money("amount_received"), money("grand_total")
    share = F.lit(str(settings.reconciled_share)).cast("decimal(5,4)")
    return stay.select(
        "booking_id",
        "checkout",
        F.datediff(F.lit(settings.as_of), F.col("checkout")).cast("int").alias("age_days"),
        F.when(received >= share * grand, F.lit("Reconciled")).otherwise(F.lit("Pending")).alias("derived_recon"),
    )


def date_presets(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """The four checkout-range presets ending on the report date, with the bookings each keeps."""
    as_of = settings.as_of
    starts = {
        "fy": fiscal_year_start(as_of, settings.fiscal_start_month),
        "6m": as_of - dt.timedelta(days=183),
        "3m": as_of - dt.timedelta(days=91),
    }
    d = F.col("checkout")
    agg = stay.agg(
        F.min(d).alias("_earliest"),
        *[F.count_if(d.between(F.lit(s), F.lit(as_of))).alias(f"_n_{k}") for k, s in starts.items()],
        F.count_if(d <= F.lit(as_of)).alias("_n_all"),
    )
    all_start = F.coalesce(F.col("_earliest"), F.lit(dt.date(2020, 4, 1)))
    # "all" counts from the earliest checkout, i.e. every checkout up to the report date.
    all_count = F.when(F.col("_earliest").isNull(), F.lit(0)).otherwise(F.col("_n_all"))
    rows = F.array(
        *[F.struct(F.lit(k).alias("preset"), F.lit(s).alias("range_start"), F.col(f"_n_{k}").alias("bookings")) for k, s in starts.items()],
        F.struct(F.lit("all").alias("preset"), all_start.alias("range_start"), all_count.alias("bookings")),
    )
    return agg.select(F.inline(rows)).select(
        "preset", "range_start", F.lit(as_of).alias("range_end"), F.col("bookings").cast("long")
    )


# Upper bound in days of each stay ageing bucket, youngest first; the last bucket has none.
STAY_BUCKET_DAYS: tuple[int, ...] = (15, 30, 45, 60, 90, 120, 150, 180, 365)


def bucket_from_days(days, labels: tuple[str, ...], bounds: tuple[int, ...] = STAY_BUCKET_DAYS):
    """The ageing label whose range holds ``days``; ``Not Due`` before checkout, NULL when unknown."""
    if len(labels) != len(bounds) + 1:
        raise ValueError(f"{len(labels)} ageing labels need {len(labels) - 1} bounds, not {len(bounds)}")
    expr = F.when(days.isNull(), F.lit(None).cast("string")).when(days < 0, F.lit("Not Due"))
    for bound, label in zip(bounds, labels[:-1], strict=True):
        expr = expr.when(days <= bound, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def ageing_label_check(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Stored ageing label of active bookings against the bucket implied by days since checkout.

    One row per (stored bucket, bucket from dates) pair with its bookings and
    outstanding; off-diagonal rows are labels that went stale or were typed wrong.
    """
    days = F.datediff(F.lit(settings.as_of), F.col("checkout"))
    rows = stay.filter(is_active("status", settings.excluded_statuses)).select(
        stay_bucket("ageing", settings.stay_ageing_labels).alias("stored_bucket"),
        F.coalesce(bucket_from_days(days, settings.stay_ageing_labels), F.lit("Unknown")).alias("date_bucket"),
        money("outstanding").alias("outstanding"),
    )
    return rows.groupBy("stored_bucket", "date_bucket").agg(
        F.count(F.lit(1)).alias("bookings"), sum_money("outstanding").alias("outstanding")
    ).withColumn("agrees", F.col("stored_bucket") == F.col("date_bucket"))


def receipt_entry_lag(receipts: DataFrame) -> DataFrame:
    """How long after the receipt date receipts were entered, per ledger and receipt month.

    Counts per lag band (same day to 3 days, 4 to 30, 31 to 90, over 90, entered
    before the receipt date) and the longest lag; the bands size how late a
    receipt may still arrive in the streaming totals.
    """
    lag = F.datediff(F.to_date("entered_at"), F.col("receipt_date"))
    rows = receipts.select("ledger", F.trunc("receipt_date", "month").alias("month"), lag.alias("lag"))
    return rows.groupBy("ledger", "month").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(F.col("lag") < 0).alias("entered_early"),
        F.count_if(F.col("lag").between(0, 3)).alias("lag_0_3"),
        F.count_if(F.col("lag").between(4, 30)).alias("lag_4_30"),
        F.count_if(F.col("lag").between(31, 90)).alias("lag_31_90"),
        F.count_if(F.col("lag") > 90).alias("lag_over_90"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )
