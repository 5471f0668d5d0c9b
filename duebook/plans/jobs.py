"""Jobs that publish data: cleaned ledgers, quality report, CSV reports, snapshots and the bookings table.

Each job writes under the shared folder named by ``spark.checkpoint.dir``
(or under an explicit ``output`` path), makes the result visible only once it
is complete, and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.formatting import divide_unrounded
from duebook.functions.money import sum_money
from duebook.operators import audits as au
from duebook.operators import bookings as bk
from duebook.operators import clients as cl
from duebook.operators import ledgers as lg
from duebook.operators import matrices as mx
from duebook.operators import month_sketches as sk
from duebook.operators import outstanding as out
from duebook.plans import reports as rp
from duebook.settings import DEFAULT_SETTINGS, STAY_MONEY_COLUMNS, UNIT_DIVISORS, ReceivablesSettings
from duebook.sources.files import read_csv_report, write_csv_report
from duebook.sources.keyed import KeyedTable
from duebook.sources.snapshot import SnapshotStore
from duebook.sources.tables import ReceivablesSource
from duebook.sources.versioned import VersionedTable, utc_now
from duebook.sources.workspace import fresh_run_path, source_key, workspace

STAY_CLEAN_COLUMNS = (
    "booking_id", "corp_id", "corporate_name", "status", "category", "checkout", "co_month", "ageing",
    *STAY_MONEY_COLUMNS, "updated_at",
)
NON_STAY_CLEAN_COLUMNS = (
    "corp_id", "corporate_name", "sub_category", "ageing_bucket", "travel_date", "base_amount", "convenience_fee",
    "cgst", "sgst", "igst", "grand_total", "cn_amount", "effective_total", "amount_received", "tds", "commission",
    "outstanding",
)
RECEIPT_COLUMNS = ("ledger", "corp_id", "corporate_name", "receipt_date", "amount", "entered_at")


def _table(spark: SparkSession, source_dir: str, name: str, output: str | None) -> VersionedTable:
    return VersionedTable(spark, output or workspace(spark, "tables", source_key(source_dir), name))


def _publish(table: VersionedTable, df: DataFrame, note: str) -> DataFrame:
    """Replace the table's content by ``df`` as a new version, numbered by the publish time."""
    record = table.write(df, table.time_version(), note=note)
    return table.spark.read.parquet(record["path"])


# --- Ingest -----------------------------------------------------------------------------------


def cleaned_stay_ledger(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The stay ledger cleaned (headers, ids, labels, months, money), every row kept."""
    return lg.clean_stay_ledger(ReceivablesSource(spark, source_dir).stay_ledger(), settings)


def ingest_stay_ledger(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, output: str | None = None
) -> DataFrame:
    """Clean the raw hotel-booking extract and publish it as the cleaned stay ledger table."""
    table = _table(spark, source_dir, "stay_ledger_clean", output)
    written = _publish(table, cleaned_stay_ledger(spark, source_dir, settings), "ingest_stay_ledger")
    return written.select(*STAY_CLEAN_COLUMNS)


def ingest_non_stay_ledger(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, output: str | None = None
) -> DataFrame:
    """Clean the raw non-stay extract (products and buckets recoded) and publish it."""
    clean = lg.clean_non_stay_ledger(ReceivablesSource(spark, source_dir).non_stay_ledger(), settings)
    table = _table(spark, source_dir, "non_stay_ledger_clean", output)
    return _publish(table, clean.select(*NON_STAY_CLEAN_COLUMNS), "ingest_non_stay_ledger")


def ingest_receipts(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, output: str | None = None
) -> DataFrame:
    """Publish both receipt logs as one cleaned receipts table tagged by ledger."""
    src = ReceivablesSource(spark, source_dir)
    clean = lg.clean_receipts(src.stay_receipts(), src.non_stay_receipts())
    table = _table(spark, source_dir, "receipts_clean", output)
    return _publish(table, clean.select(*RECEIPT_COLUMNS), "ingest_receipts")


def ledger_quality_report(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, output: str | None = None
) -> DataFrame:
    """Count dirty values of the raw stay ledger per check and column, and publish the counts."""
    report = au.ledger_quality(ReceivablesSource(spark, source_dir).stay_ledger(), settings)
    table = _table(spark, source_dir, "ledger_quality", output)
    return _publish(table, report, "ledger_quality_report")


# --- CSV reports ------------------------------------------------------------------------------


def export_ageing_report_csv(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, output: str | None = None
) -> DataFrame:
    """Write the client ageing summary as CSV in the display unit (unrounded) and read it back."""
    summary = rp.client_ageing_outstanding(spark, source_dir, settings)
    report = summary.select(
        "corp_id", "corporate_name", "ageing_bucket",
        divide_unrounded("outstanding_billed", UNIT_DIVISORS[settings.unit]).alias("outstanding_billed"),
    )
    path = write_csv_report(report, output or fresh_run_path(spark, "reports", "client_ageing"))
    return read_csv_report(
        spark, path, "corp_id string, corporate_name string, ageing_bucket string, outstanding_billed double"
    )


def export_month_matrix_csv(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, output: str | None = None
) -> DataFrame:
    """Write client x month outstanding for the latest months present as CSV in the display unit."""
    cm = rp.client_month_outstanding(spark, source_dir, settings)
    months = rp.latest_months(cm, settings.matrix_months)
    # At most matrix_months calendar months.
    chosen = cm.join(F.broadcast(months), "co_month", "left_semi")
    report = chosen.select(
        "corp_id", "corporate_name", "co_month",
        divide_unrounded("outstanding_billed", UNIT_DIVISORS[settings.unit]).alias("outstanding_billed"),
    )
    path = write_csv_report(report, output or fresh_run_path(spark, "reports", "client_month"))
    return read_csv_report(spark, path, "corp_id string, corporate_name string, co_month date, outstanding_billed double")


# --- Snapshots --------------------------------------------------------------------------------

SNAPSHOT_TABLES = (
    "stay_ledger_clean", "client_month", "client_ageing", "non_stay_ledger_clean", "non_stay_ageing",
    "stay_on_account", "non_stay_on_account",
)


def snapshot_store(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, root: str | None = None
) -> SnapshotStore:
    """Snapshots of one source and one choice of settings; those made for another report date are never served."""
    base = root or workspace(spark, "snapshots", source_key(source_dir))
    return SnapshotStore(spark, f"{base}/{settings.as_of:%Y-%m-%d}-{source_key(repr(settings))}")


def snapshot_tables(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings
) -> dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]]:
    """The seven tables of a receivables snapshot.

    Each raw ledger is read and cleaned once; the summaries are made from the
    cleaned ledgers as stored, so they always agree with them.
    """
    src = ReceivablesSource(spark, source_dir)
    dimension = cl.client_dimension(src.client_list())
    balances = out.on_account_balances(lg.on_account_rows(src.stay_on_account(), src.non_stay_on_account()))
    non_stay = lg.clean_non_stay_ledger(src.non_stay_ledger(), settings)
    return {
        "stay_ledger_clean": cleaned_stay_ledger(spark, source_dir, settings).select(*STAY_CLEAN_COLUMNS),
        "client_month": lambda stored: out.client_month_outstanding(stored["stay_ledger_clean"], dimension, settings, cleaned=True),
        "client_ageing": lambda stored: out.client_ageing_outstanding(stored["stay_ledger_clean"], dimension, settings, cleaned=True),
        "non_stay_ledger_clean": non_stay.select(*NON_STAY_CLEAN_COLUMNS),
        "non_stay_ageing": lambda stored: out.non_stay_ageing_outstanding(stored["non_stay_ledger_clean"], dimension),
        "stay_on_account": balances.filter(F.col("ledger") == "stay").select("corp_id", "on_account"),
        "non_stay_on_account": balances.filter(F.col("ledger") == "non_stay").select("corp_id", "on_account"),
    }


def refresh_receivables_snapshot(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, root: str | None = None
) -> DataFrame:
    """Rebuild all seven snapshot tables as one new version; the manifest is written last."""
    store = snapshot_store(spark, source_dir, settings, root)
    entries = store.publish(snapshot_tables(spark, source_dir, settings), utc_now())
    rows = [(e["table_name"], e["row_count"], e["refreshed_at"]) for e in entries]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, refreshed_at timestamp_ntz")


def report_pack(stored: dict[str, DataFrame], dimension: DataFrame, settings: ReceivablesSettings) -> dict[str, DataFrame]:
    """The dashboard's client reports, from the stored tables of one snapshot."""
    stay, non_stay = stored["stay_ledger_clean"], stored["non_stay_ledger_clean"]
    balances = stored["stay_on_account"].withColumn("ledger", F.lit("stay")).unionByName(
        stored["non_stay_on_account"].withColumn("ledger", F.lit("non_stay"))
    )
    return {
        "account_summary": out.account_summary(stay, dimension, balances, settings, cleaned=True),
        "client_kpis": out.client_kpis(stay, settings, cleaned=True),
        "client_month_matrix": mx.client_month_matrix(stored["client_month"], balances, mx.matrix_months(settings)),
        "client_ageing_matrix": mx.client_ageing_matrix(stored["client_ageing"], balances, settings),
        "non_stay_account_summary": out.non_stay_account_summary(non_stay, dimension, balances),
        "non_stay_ageing_matrix": mx.non_stay_ageing_matrix(stored["non_stay_ageing"], balances, settings),
    }


def report_pack_store(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, root: str | None = None
) -> SnapshotStore:
    return SnapshotStore(spark, f"{snapshot_store(spark, source_dir, settings, root).root}/report-packs")


def publish_report_pack(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, root: str | None = None
) -> DataFrame:
    """Refresh the snapshot, then publish six client reports made from it; return rows and outstanding of each.

    The reports read the files of the snapshot just written, not the newest
    one, so a refresh by someone else meanwhile changes nothing.  The pack has
    a manifest of its own: readers see the previous pack or the whole new one.
    """
    refreshed_at = utc_now()
    store = snapshot_store(spark, source_dir, settings, root)
    snapshot = store.publish(snapshot_tables(spark, source_dir, settings), refreshed_at)
    dimension = cl.client_dimension(ReceivablesSource(spark, source_dir).client_list())
    packs = report_pack_store(spark, source_dir, settings, root)
    entries = packs.publish(report_pack(store.read_entries(snapshot), dimension, settings), refreshed_at)
    totals = []
    for name, report in packs.read_entries(entries).items():
        amount = "outstanding" if "outstanding" in report.columns else "total"
        totals.append(report.agg(F.count(F.lit(1)).alias("row_count"), sum_money(amount).alias("outstanding")).withColumn("report", F.lit(name)))
    return reduce(DataFrame.unionByName, totals).select("report", "row_count", "outstanding")


def serve_snapshot_table(
    spark: SparkSession,
    source_dir: str,
    settings: ReceivablesSettings = DEFAULT_SETTINGS,
    table: str = "client_ageing",
    root: str | None = None,
) -> DataFrame:
    """A table of the newest complete snapshot, refreshing first when no snapshot is complete."""
    if table not in SNAPSHOT_TABLES:
        raise ValueError(f"unknown snapshot table {table!r}; expected one of {SNAPSHOT_TABLES}")
    store = snapshot_store(spark, source_dir, settings, root)
    if not store.latest_manifest():
        refresh_receivables_snapshot(spark, source_dir, settings, root)
    return store.read(table)


def snapshot_manifest(
    spark: SparkSession,
    source_dir: str,
    settings: ReceivablesSettings = DEFAULT_SETTINGS,
    now: dt.datetime | None = None,
    root: str | None = None,
    refresh_if_missing: bool = True,
) -> DataFrame:
    """The newest snapshot's tables: row counts (checked against the stored tables), refresh time, age, completeness."""
    store = snapshot_store(spark, source_dir, settings, root)
    entries = store.latest_manifest()
    if not entries and refresh_if_missing:
        refresh_receivables_snapshot(spark, source_dir, settings, root)
        entries = store.latest_manifest()
    now = now or utc_now()

    def stored_count(entry: dict) -> int | None:
        try:
            return spark.read.parquet(entry["path"]).count()
        except Exception:
            return None

    # Counting reads only Parquet footers; the seven counts run concurrently.
    with ThreadPoolExecutor(max_workers=max(1, len(entries))) as pool:
        stored = list(pool.map(stored_count, entries))
    names = {e["table_name"] for e in entries}
    readable = {e["table_name"] for e, n in zip(entries, stored) if n is not None}
    rows = [(e["table_name"], n if n is not None else e["row_count"], e["refreshed_at"]) for e, n in zip(entries, stored)]
    complete = set(SNAPSHOT_TABLES) <= names and set(SNAPSHOT_TABLES) <= readable
    out_rows = [
        (name, count, ts, int((now - ts).total_seconds() // 60), complete) for name, count, ts in rows
    ]
    return spark.createDataFrame(
        out_rows, "table_name string, row_count bigint, refreshed_at timestamp_ntz, age_minutes bigint, complete boolean"
    )


def month_range_profile(
    spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS, output: str | None = None
) -> DataFrame:
    """Total, clients and typical balance for any range of checkout months, from stored monthly summaries."""
    summaries = sk.month_summaries(rp.client_month_outstanding(spark, source_dir, settings))
    table = _table(spark, source_dir, "month_summaries", output)
    return sk.range_profiles(_publish(table, summaries, "month_range_profile"))


# --- Bookings table ---------------------------------------------------------------------------


def bookings_table(spark: SparkSession, source_dir: str, output: str | None = None) -> KeyedTable:
    """The one table of bookings, which extracts and the change stream both merge into."""
    root = output or workspace(spark, "tables", source_key(source_dir), "bookings")
    return KeyedTable(spark, root, bk.TABLE_SCHEMA, ["booking_id"], bk.combine_bookings)


def upsert_stay_bookings(
    spark: SparkSession,
    source_dir: str,
    settings: ReceivablesSettings = DEFAULT_SETTINGS,
    output: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Merge the stay extract into the bookings table and return the latest version per booking.

    With ``batches`` > 1 the extract is merged in that many parts (split by a
    hash of the row), each committed on its own, as when extracts arrive over
    time.  A stop between parts loses nothing: a rerun merges the same rows
    again, which changes nothing that is already there.
    """
    table = bookings_table(spark, source_dir, output)
    extract = ReceivablesSource(spark, source_dir).stay_ledger()
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in extract.columns]), F.lit(batches))
    for i in range(batches):
        table.merge(bk.booking_rows(extract.filter(part == i) if batches > 1 else extract))
    return bk.latest_bookings(table.read())
