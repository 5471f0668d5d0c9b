"""Audits and reference views of the raw extracts: recoding, ids, months, duplicates, detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt

from duebook.functions.dates import add_months, fiscal_year_start, quarter_label_keys
from duebook.functions.ids import normalize_client_id as norm
from duebook.functions.money import money, sum_money
from duebook.functions.recode import is_active
from duebook.operators.ledgers import clean_receipts
from duebook.operators import audits as au
from duebook.operators import clients as cl
from duebook.operators import master as ms
from duebook.operators.ranking import global_position
from duebook.settings import DEFAULT_SETTINGS, ReceivablesSettings
from duebook.sources.tables import ReceivablesSource


def bucket_unknown_ageing(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stay ageing labels: which raw values are known buckets and which pool into N/A."""
    return au.stay_ageing_audit(ReceivablesSource(spark, source_dir).stay_ledger(), settings)


def recode_sub_category(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How raw non-stay product values map to the five products, and which are dropped."""
    return au.sub_category_audit(ReceivablesSource(spark, source_dir).non_stay_ledger(), settings)


def recode_ageing_label(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How raw non-stay ageing values map to the ten bucket labels."""
    return au.non_stay_ageing_audit(ReceivablesSource(spark, source_dir).non_stay_ledger(), settings)


def decode_checkout_month(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stored checkout-month dates and the months they decode to."""
    return au.checkout_month_audit(ReceivablesSource(spark, source_dir).stay_ledger())


def parse_checkout_month(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Month values held as text (the first payment date) read into first-of-month dates."""
    return au.month_text_audit(ReceivablesSource(spark, source_dir).stay_ledger(), "payment_date_1")


def fiscal_calendar(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Period, fiscal year and fiscal quarter of each checkout date."""
    return au.fiscal_calendar_audit(ReceivablesSource(spark, source_dir).stay_ledger(), settings)


def sort_chronologically(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Order keys for period and fiscal-quarter labels, missing or malformed ones in defined places."""
    cal = au.fiscal_calendar_audit(ReceivablesSource(spark, source_dir).stay_ledger(), settings)
    pairs = cal.select("period", "fy_quarter").distinct()
    fy, q = quarter_label_keys("fy_quarter")
    keyed = pairs.select(
        "period", "fy_quarter", F.coalesce(F.col("period"), F.lit("0000-00")).alias("period_key"),
        fy.alias("quarter_fy"), q.alias("quarter_no"),
    )
    return global_position(keyed, [F.col("quarter_fy").asc(), F.col("quarter_no").asc(), F.col("period_key").asc()])


def normalize_client_id(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Normalised client ids and which raw spellings collapse together."""
    src = ReceivablesSource(spark, source_dir)
    return au.client_id_variants(src.stay_ledger(), src.client_aliases())


def consolidate_client_ids(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each raw ledger client id and its consolidated id (normalised, one alias hop)."""
    src = ReceivablesSource(spark, source_dir)
    return au.consolidation_report(src.stay_ledger(), src.client_aliases())


def resolve_alias_chains(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Alias chains followed to their final canonical ids, cycles resolved to their smallest id."""
    return cl.resolve_alias_chains(ReceivablesSource(spark, source_dir).client_aliases())


def consolidated_client_outstanding(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Active stay outstanding per fully resolved client (normalised ids, alias chains followed).

    The ledger is first reduced to one row per raw id, so only distinct ids
    meet the alias table; then the partial sums fold into resolved clients.
    """
    src = ReceivablesSource(spark, source_dir)
    per_raw = (
        src.stay_ledger()
        .filter(is_active("status", settings.excluded_statuses))
        .groupBy(F.col("corp_id").alias("raw_id"))
        .agg(sum_money(money("outstanding")).alias("_o"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_norm", norm("raw_id"))
    )
    chains = cl.resolve_alias_chains(src.client_aliases()).select(F.col("alias_id").alias("_a"), F.col("canonical_id").alias("_c"))
    joined = per_raw.join(chains, per_raw["_norm"] == chains["_a"], "left")
    resolved = joined.withColumn("client_id", F.coalesce(F.col("_c"), F.col("_norm")))
    return resolved.groupBy("client_id").agg(
        sum_money("_o").alias("outstanding"),
        F.sum("_n").cast("long").alias("bookings"),
        F.count("raw_id").alias("raw_ids"),
    )


def dedupe_client_dimension(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The client-name lookup: one canonical name per stripped client id."""
    return cl.client_dimension(ReceivablesSource(spark, source_dir).client_list())


def apply_canonical_names(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How each ledger client name is replaced by the canonical name."""
    src = ReceivablesSource(spark, source_dir)
    return au.canonical_name_report(src.stay_ledger(), src.client_list())


def duplicate_booking_report(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Bookings appearing more than once, as exact repeats or differing versions."""
    return au.duplicate_bookings(ReceivablesSource(spark, source_dir).stay_ledger())


def booking_detail(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Active bookings behind every client's balance."""
    return au.booking_detail(ReceivablesSource(spark, source_dir).stay_ledger(), settings)


def derive_payment_status(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Days since checkout and a reconciled-or-pending status for every stay booking."""
    return au.payment_status(ReceivablesSource(spark, source_dir).stay_ledger(), settings)


def filter_date_preset(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The four date-range presets and the bookings each keeps."""
    return au.date_presets(ReceivablesSource(spark, source_dir).stay_ledger(), settings)


# --- Master ledger ----------------------------------------------------------------------------


def _master(spark: SparkSession, source_dir: str, settings: ReceivablesSettings) -> DataFrame:
    src = ReceivablesSource(spark, source_dir)
    return ms.build_master_ledger(src.stay_ledger(), src.client_aliases(), src.blocked_bookings(), settings)


def build_master_ledger(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The master stay ledger: consolidated ids, coerced money, blocked bookings removed, fiscal columns."""
    return _master(spark, source_dir, settings).select(*ms.MASTER_COLUMNS)


def apply_ledger_filters(
    spark: SparkSession,
    source_dir: str,
    settings: ReceivablesSettings = DEFAULT_SETTINGS,
    *,
    start=None,
    end=None,
    categories: tuple[str, ...] = ("MICE", "Selected Accounts"),
    locations: tuple[str, ...] = (),
    statuses: tuple[str, ...] = (),
    clients: tuple[str, ...] = (),
) -> DataFrame:
    """Master ledger filtered by an inclusive checkout range (default: the last full fiscal year) and lists."""
    if start is None or end is None:
        this_fy = fiscal_year_start(settings.as_of, settings.fiscal_start_month)
        start = start or add_months(this_fy, -12)
        end = end or this_fy - dt.timedelta(days=1)
    filtered = ms.apply_ledger_filters(
        _master(spark, source_dir, settings), start, end,
        categories=categories, locations=locations, statuses=statuses, clients=clients,
    )
    return filtered.select(*ms.MASTER_COLUMNS)


def exclude_booking_ids(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The stay ledger without blocked bookings."""
    src = ReceivablesSource(spark, source_dir)
    return ms.exclude_booking_ids(src.stay_ledger(), src.blocked_bookings()).select(
        "booking_id", "corp_id", "status", "updated_at"
    )


def fiscal_quarter_outstanding(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Active outstanding, TDS, bookings and clients per fiscal quarter of checkout and segment."""
    src = ReceivablesSource(spark, source_dir)
    return ms.fiscal_quarter_outstanding(src.stay_ledger(), src.client_aliases(), src.blocked_bookings(), settings)


def ageing_label_check(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stored ageing labels of active stay bookings against the bucket implied by their checkout date."""
    return au.ageing_label_check(ReceivablesSource(spark, source_dir).stay_ledger(), settings)


def receipt_entry_lag(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Days between receipt date and entry, in bands, per ledger and receipt month."""
    src = ReceivablesSource(spark, source_dir)
    return au.receipt_entry_lag(clean_receipts(src.stay_receipts(), src.non_stay_receipts()))
