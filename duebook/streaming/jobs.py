"""Streaming receivables jobs: monthly receipts, running on-account balances and the bookings table.

Each job reads the extracts as file streams, keeps its progress in a
checkpoint under the shared checkpoint folder, and merges every micro-batch
into a table with one row per key.  The stream itself keeps no state: a batch
brings partial sums or new versions, and the table combines them with what it
holds.  A batch that is replayed after a stop is recognised by its number, or
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import sum_money, zero
from duebook.functions.text import strip
from duebook.operators import bookings as bk
from duebook.plans.jobs import bookings_table
from duebook.settings import DEFAULT_SETTINGS, ReceivablesSettings
from duebook.sources.keyed import KeyedTable
from duebook.sources.tables import ReceivablesSource
from duebook.sources.workspace import source_key, workspace

MONTHLY_SCHEMA = "ledger string, corp_id string, month date, amount decimal(18,2), receipts bigint"
BALANCE_SCHEMA = "ledger string, corp_id string, on_account decimal(18,2)"
MONTHLY_KEYS = ("ledger", "corp_id", "month")
BALANCE_KEYS = ("ledger", "corp_id")


def _add_up(keys: tuple[str, ...], *sums: str):
    """Combine partial sums of the same key."""

    def combine(rows: DataFrame) -> DataFrame:
        types = dict(rows.dtypes)
        return rows.groupBy(*keys).agg(*[F.sum(c).cast(types[c]).alias(c) for c in sums])

    return combine


def receipts_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, MONTHLY_SCHEMA, MONTHLY_KEYS, _add_up(MONTHLY_KEYS, "amount", "receipts"))


def balances_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, BALANCE_SCHEMA, BALANCE_KEYS, _add_up(BALANCE_KEYS, "on_account"))


def _stream(spark: SparkSession, source: ReceivablesSource, name: str, files_per_batch: int | None) -> DataFrame:
    return source.stream(name, files_per_batch)


def _locations(spark: SparkSession, source_dir: str, job: str, root: str | None) -> tuple[str, str]:
    base = root or workspace(spark, "streams", source_key(source_dir), job)
    return f"{base}/checkpoint", f"{base}/table"


def _run(query_builder, checkpoint: str, timeout_s: float | None) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    ended = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() or True
    if not ended:
        query.stop()
        raise TimeoutError(f"the stream has more input than it could read in {timeout_s} s; run it again to go on")
    if query.exception() is not None:
        raise query.exception()


def receipt_rows(stay_receipts: DataFrame, non_stay_receipts: DataFrame) -> DataFrame:
    """Receipts of both logs side by side."""
    return stay_receipts.select(
        F.lit("stay").alias("ledger"), "corporate_id", F.col("date").alias("receipt_date"), "amount"
    ).unionByName(
        non_stay_receipts.select(F.lit("non_stay").alias("ledger"), "corporate_id", "receipt_date", "amount")
    )


def monthly_totals(receipts: DataFrame) -> DataFrame:
    """Receipt totals per ledger, client and month of the receipt date (NULL ids left out; NULL amounts count 0).

    A receipt counts in its own month however late it is entered.
    """
    return (
        receipts.filter(F.col("corporate_id").isNotNull())
        .groupBy("ledger", strip("corporate_id").alias("corp_id"), F.trunc("receipt_date", "month").alias("month"))
        .agg(
            sum_money(F.coalesce(F.col("amount"), zero())).alias("amount"),
            F.count(F.lit(1)).alias("receipts"),
        )
    )


def stream_receipts_monthly(
    spark: SparkSession,
    source_dir: str,
    settings: ReceivablesSettings = DEFAULT_SETTINGS,
    root: str | None = None,
    files_per_batch: int | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Bring the monthly receipts table up to date with every receipt available, and return it."""
    src = ReceivablesSource(spark, source_dir)
    checkpoint, table_path = _locations(spark, source_dir, "receipts_monthly", root)
    table = receipts_table(spark, table_path)
    receipts = receipt_rows(
        _stream(spark, src, "stay_receipts", files_per_batch), _stream(spark, src, "non_stay_receipts", files_per_batch)
    )
    merge = lambda batch, number: table.merge(monthly_totals(batch), number)
    _run(receipts.writeStream.foreachBatch(merge), checkpoint, timeout_s)
    return table.read()


def payment_rows(stay_on_account: DataFrame, non_stay_on_account: DataFrame) -> DataFrame:
    """Unallocated payments of both ledgers side by side, client ids stripped."""
    return stay_on_account.select(
        F.lit("stay").alias("ledger"), strip("client_id").alias("corp_id"), F.col("amount_received").alias("amount")
    ).unionByName(
        non_stay_on_account.select(F.lit("non_stay").alias("ledger"), strip("corporate_id").alias("corp_id"), "amount")
    )


def balance_sums(payments: DataFrame) -> DataFrame:
    """Sums per ledger and client over the amounts that are known."""
    return payments.filter(F.col("amount").isNotNull()).groupBy("ledger", "corp_id").agg(sum_money("amount").alias("on_account"))


def stream_on_account_balances(
    spark: SparkSession,
    source_dir: str,
    settings: ReceivablesSettings = DEFAULT_SETTINGS,
    root: str | None = None,
    files_per_batch: int | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Bring the running on-account balances up to date with every payment available, and return them."""
    src = ReceivablesSource(spark, source_dir)
    checkpoint, table_path = _locations(spark, source_dir, "on_account_balances", root)
    table = balances_table(spark, table_path)
    payments = payment_rows(
        _stream(spark, src, "stay_on_account", files_per_batch), _stream(spark, src, "non_stay_on_account", files_per_batch)
    )
    merge = lambda batch, number: table.merge(balance_sums(batch), number)
    _run(payments.writeStream.foreachBatch(merge), checkpoint, timeout_s)
    return table.read()


def stream_ledger_upsert(
    spark: SparkSession,
    source_dir: str,
    settings: ReceivablesSettings = DEFAULT_SETTINGS,
    root: str | None = None,
    files_per_batch: int | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Merge the stay extract into the bookings table as a change stream; return the latest version per booking.

    This is the table that whole extracts are merged into as well.  A version
    that arrives after a newer one never replaces it, and replaying rows
    changes nothing.
    """
    src = ReceivablesSource(spark, source_dir)
    checkpoint, table_path = _locations(spark, source_dir, "bookings", root)
    table = bookings_table(spark, source_dir, table_path if root else None)
    stream = _stream(spark, src, "stay_ledger", files_per_batch)
    merge = lambda batch, number: table.merge(bk.booking_rows(batch))
    _run(stream.writeStream.foreachBatch(merge), checkpoint, timeout_s)
    return bk.latest_bookings(table.read())
