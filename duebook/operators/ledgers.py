"""Cleaning the raw ledgers: headers, ids, labels, encoded months and money."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import decode_checkout_month
from duebook.functions.money import money
from duebook.functions.recode import recode_non_stay_ageing, recode_sub_category
from duebook.functions.text import strip
from duebook.settings import NON_STAY_MONEY_COLUMNS, STAY_MONEY_COLUMNS, ReceivablesSettings

# Canonical stay ledger columns, in extract order.
STAY_COLUMNS: tuple[str, ...] = (
    "booking_id", "corp_id", "corporate_name", "entity_name", "status", "category", "invoice_no", "location",
    "property_name", "occupancy", "guest_name", "room", "checkin", "checkout", "rns", "base_amount",
    "retention_base_amount", "sgst", "cgst", "inclusion_igst", "convenience_fee", "convenience_fee_sgst",
    "convenience_fee_cgst", "convenience_fee_igst", "discount", "grand_total", "consol_manual_invoice",
    "cn_reason", "cn_no", "cn_amount", "effective_total", "amount_received", "tds", "commission", "write_off",
    "outstanding", "remarks", "payment_ref_1", "payment_ref_2", "payment_date_1", "payment_date_2", "bank",
    "invoice_creation_date", "invoice_submission_date", "credit_days", "ageing", "co_month", "payment_recon",
    "updated_at",
)

# Sheet headers (stripped, lower-cased) that do not follow the "words joined by
# underscores" rule, with the column each one means.
HEADER_ALIASES: dict[str, str] = {
    "invoice no.": "invoice_no",
    "inclusion/igst": "inclusion_igst",
    "consol./manual invoice": "consol_manual_invoice",
    "payment ref\nnumber part1": "payment_ref_1",
    "payment ref \nnumber part2": "payment_ref_2",
    "payment recd datepart1": "payment_date_1",
    "payment recd datepart2": "payment_date_2",
}

_WORD_GAP = re.compile(r"\s+")


def canonical_header(raw: str, known: tuple[str, ...] = STAY_COLUMNS) -> str:
    """Canonical name of a raw sheet header; unknown headers come back stripped.

    The header is stripped and lower-cased, then looked up among the irregular
    aliases; otherwise its words joined by underscores must name a known column
    (``Corp ID`` is ``corp_id``, ``write off`` is ``write_off``).
    """
    key = raw.strip().lower()
    if key in HEADER_ALIASES:
        return HEADER_ALIASES[key]
    joined = _WORD_GAP.sub("_", key)
    return joined if joined in known else raw.strip()


def header_mapping(columns: list[str], known: tuple[str, ...] = STAY_COLUMNS) -> list[tuple[str, str]]:
    """(raw header, canonical name) per column; two headers mapping to one name is an error."""
    pairs = [(c, canonical_header(c, known)) for c in columns]
    seen: dict[str, str] = {}
    for raw, name in pairs:
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {raw!r} both map to column {name!r}")
        seen[name] = raw
    return pairs


def normalize_headers(df: DataFrame, known: tuple[str, ...] = STAY_COLUMNS) -> DataFrame:
    """Rename raw sheet headers to canonical names (``toDF`` copes with dots and line breaks)."""
    return df.toDF(*[name for _, name in header_mapping(df.columns, known)])


def clean_stay_ledger(raw: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """The cleaned stay ledger: every row kept, repeats included.

    Ids and ageing labels are stripped of surrounding Unicode white space, the
    encoded checkout month is decoded (its day carries the month), and the
    eighteen money columns become exact DECIMAL(18,2) with commas removed and
    unreadable values as 0.  Other columns pass through unchanged; a missing
    ``category`` column is filled with the default segment.
    """
    df = normalize_headers(raw)
    if "category" not in df.columns:
        df = df.withColumn("category", F.lit(settings.default_segment))
    changes = {
        "booking_id": strip("booking_id"),
        "corp_id": strip("corp_id"),
        "ageing": strip("ageing"),
        "co_month": decode_checkout_month("co_month"),
    }
    changes.update({m: money(m) for m in STAY_MONEY_COLUMNS if m in df.columns})
    return df.withColumns({k: v for k, v in changes.items() if k in df.columns})


def clean_non_stay_ledger(raw: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """The cleaned non-stay ledger: products and ageing buckets recoded, unmapped products dropped.

    Money is read after stripping white space; this ledger's extract never
    uses thousands separators, so text containing a comma reads as 0.
    Rows whose bucket does not map stay, with a NULL bucket.
    """
    df = raw.withColumnsRenamed({"corporate_id": "corp_id", "client_name": "corporate_name"})
    changes = {
        "corp_id": strip("corp_id"),
        "sub_category": recode_sub_category("sub_category", settings.sub_category_map),
        "ageing_bucket": recode_non_stay_ageing("ageing_submission", settings.non_stay_ageing_map),
    }
    changes.update({m: money(m, strip_commas=False) for m in NON_STAY_MONEY_COLUMNS if m in df.columns})
    return df.withColumns(changes).filter(F.col("sub_category").isNotNull())


def clean_receipts(stay_receipts: DataFrame, non_stay_receipts: DataFrame) -> DataFrame:
    """Both receipt logs in one table tagged by ledger; ids stripped, amounts and repeats kept."""

    def tag(df: DataFrame, ledger: str, date_col: str) -> DataFrame:
        return df.select(
            F.lit(ledger).alias("ledger"),
            strip("corporate_id").alias("corp_id"),
            F.col("corporate_name"),
            F.col(date_col).alias("receipt_date"),
            F.col("amount").cast("decimal(18,2)").alias("amount"),
            F.col("entered_at"),
        )

    return tag(stay_receipts, "stay", "date").unionByName(tag(non_stay_receipts, "non_stay", "receipt_date"))


def on_account_rows(stay_on_account: DataFrame, non_stay_on_account: DataFrame) -> DataFrame:
    """Unallocated payments of both ledgers as (ledger, corp_id stripped, amount)."""
    stay = stay_on_account.select(
        F.lit("stay").alias("ledger"), strip("client_id").alias("corp_id"), F.col("amount_received").alias("amount")
    )
    non_stay = non_stay_on_account.select(
        F.lit("non_stay").alias("ledger"), strip("corporate_id").alias("corp_id"), F.col("amount").alias("amount")
    )
    return stay.unionByName(non_stay)


def header_audit(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its raw header and the canonical name it maps to."""
    pairs = header_mapping(df.columns)
    return df.sparkSession.createDataFrame(pairs, "raw_header string, canonical_name string")
