"""Client accounts and their history: payments against bookings, statements, reconciliations and month-end balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import add_months, month_start
from duebook.functions.money import money
from duebook.functions.recode import is_active
from duebook.functions.text import strip
from duebook.operators import accounts as ac
from duebook.operators import clients as cl
from duebook.operators import history as hi
from duebook.operators import ledgers as lg
from duebook.operators import outstanding as out
from duebook.operators.bookings import current_bookings
from duebook.settings import DEFAULT_SETTINGS, UNKNOWN_BUCKET, ReceivablesSettings
from duebook.sources.tables import ReceivablesSource


def _bookings(source: ReceivablesSource) -> DataFrame:
    return current_bookings(source.stay_ledger(), checkout=F.col("checkout"))


def _balances(source: ReceivablesSource) -> DataFrame:
    return out.on_account_balances(lg.on_account_rows(source.stay_on_account(), source.non_stay_on_account()))


def _receipts(source: ReceivablesSource) -> DataFrame:
    return lg.clean_receipts(source.stay_receipts(), source.non_stay_receipts())


def apply_on_account_payments(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each open booking, what the client's unallocated payments cover of it, and what stays due."""
    source = ReceivablesSource(spark, source_dir)
    return ac.apply_payments(_bookings(source), _balances(source), settings)


def client_statement(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every client's charges and receipts in date order with the running balance."""
    source = ReceivablesSource(spark, source_dir)
    non_stay = lg.clean_non_stay_ledger(source.non_stay_ledger(), settings)
    return ac.client_statement(_bookings(source), non_stay, _receipts(source), settings)


def reconcile_client_receipts(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ledger and client, logged receipts against allocated money and balances on account."""
    source = ReceivablesSource(spark, source_dir)
    non_stay = lg.clean_non_stay_ledger(source.non_stay_ledger(), settings)
    return ac.reconcile_receipts(current_bookings(source.stay_ledger()), non_stay, _receipts(source), _balances(source))


def overdue_by_credit_terms(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per client, outstanding past its credit days, not yet due, and not yet invoiced."""
    return ac.overdue_by_credit_terms(ReceivablesSource(spark, source_dir).stay_ledger(), settings)


def check_booking_balances(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Bookings whose outstanding disagrees with their own amounts."""
    return ac.check_balances(ReceivablesSource(spark, source_dir).stay_ledger(), settings)


def collections_forecast(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Expected payments of open bookings by client and week, from how long each client usually takes."""
    text = F.col("payment_date_1")
    paid_on = F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(text, "dd/MM/yyyy"))
    stay = ReceivablesSource(spark, source_dir).stay_ledger()
    return ac.collections_forecast(current_bookings(stay, checkout=F.col("checkout"), paid_on=paid_on), settings)


def outstanding_movement(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Opening balance, changes and closing balance of stay outstanding for every month."""
    return hi.outstanding_movement(ReceivablesSource(spark, source_dir).stay_ledger(), settings)


def ageing_history(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stay outstanding by age as it stood at every month's end."""
    return hi.ageing_history(ReceivablesSource(spark, source_dir).stay_ledger(), settings)


def assign_missing_client_ids(spark: SparkSession, source_dir: str, settings: ReceivablesSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Names whose rows lack a client id, with the one client that goes by that name elsewhere."""
    source = ReceivablesSource(spark, source_dir)
    name = ac.comparable_name("corporate_name").alias("name")
    stay = source.stay_ledger().filter(is_active("status", settings.excluded_statuses))
    non_stay = lg.clean_non_stay_ledger(source.non_stay_ledger(), settings)
    rows = (
        stay.select(F.lit("stay").alias("source"), strip("corp_id").alias("corp_id"), name, money("outstanding").alias("amount"))
        .unionByName(non_stay.select(F.lit("non_stay").alias("source"), "corp_id", name, F.col("outstanding").alias("amount")))
        .unionByName(_receipts(source).select(F.concat("ledger", F.lit("_receipts")).alias("source"), "corp_id", name, "amount"))
    )
    listed = source.client_list().select(strip("client_id").alias("corp_id"), ac.comparable_name("client_name").alias("name"))
    chains = cl.resolve_alias_chains(source.client_aliases()).select("alias_id", "canonical_id")
    return ac.assign_missing_ids(rows, listed, chains)


def selected_clients_kpis(
    spark: SparkSession,
    source_dir: str,
    settings: ReceivablesSettings = DEFAULT_SETTINGS,
    clients: tuple[str, ...] = ("1001", "1002", "1003"),
    months: tuple[dt.date, ...] | None = None,
    buckets: tuple[str, ...] = ("91-120 Days", "365+ Days"),
) -> DataFrame:
    """Headline figures of the month, stay ageing and product views for chosen clients; empty choices restrict nothing.

    By default the three months up to the report month are chosen.
    """
    source = ReceivablesSource(spark, source_dir)
    dimension = cl.client_dimension(source.client_list())
    if months is None:
        months = tuple(add_months(month_start(settings.as_of), -k) for k in (2, 1, 0))
    by_month = out.client_month_outstanding(source.stay_ledger(), dimension, settings)
    if months:
        by_month = by_month.filter(F.col("co_month").isin([F.lit(m) for m in months]))
    by_age = out.client_ageing_outstanding(source.stay_ledger(), dimension, settings)
    if buckets:
        by_age = by_age.filter(F.col("ageing_bucket").isin([*buckets, UNKNOWN_BUCKET]))
    products = out.non_stay_ageing_outstanding(lg.clean_non_stay_ledger(source.non_stay_ledger(), settings), dimension)

    def view(rows: DataFrame, name, ledger: str) -> DataFrame:
        return rows.select(name.alias("view"), F.lit(ledger).alias("ledger"), "corp_id", "outstanding_billed")

    views = (
        view(by_month, F.lit("month"), "stay")
        .unionByName(view(by_age, F.lit("stay"), "stay"))
        .unionByName(view(products, F.col("sub_category"), "non_stay"))
    )
    return ac.selected_clients_kpis(views, _balances(source), clients)
