"""Client accounts: payments set against bookings, statements, and receipts reconciled with what they paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.ids import normalize_client_id
from duebook.functions.money import money, parse_number, sum_money, zero
from duebook.functions.recode import is_active
from duebook.functions.text import WHITESPACE, strip
from duebook.operators.running import running_total
from duebook.settings import ReceivablesSettings

MONEY = "decimal(18,2)"


def is_open(settings: ReceivablesSettings) -> Column:
    """A booking that is not cancelled and still has money outstanding."""
    return is_active("status", settings.excluded_statuses) & (F.col("outstanding") > 0)


def apply_payments(bookings: DataFrame, balances: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Pay each client's open bookings from its unallocated stay payments, oldest checkout first.

    ``bookings`` has one row per booking with ``checkout``.  A client's balance
    enters its running debt as a first, negative amount, so what stays due on a
    booking is the part of it that lifts the sum above 0.  Clients with no id
    are not paid for, and balances of 0 or less pay nothing.
    """
    debts = bookings.filter(is_open(settings)).select(
        "booking_id", "corp_id", "checkout", "outstanding", F.lit(1).alias("_turn"), F.col("outstanding").alias("_amount")
    )
    money_in = balances.filter((F.col("ledger") == "stay") & (F.col("on_account") > 0) & F.col("corp_id").isNotNull()).select(
        F.lit(None).cast("string").alias("booking_id"), "corp_id", F.lit(None).cast("date").alias("checkout"),
        zero().alias("outstanding"), F.lit(0).alias("_turn"), (-F.col("on_account")).cast(MONEY).alias("_amount"),
    )
    order = [F.col("_turn").asc(), F.col("checkout").asc_nulls_last(), F.col("booking_id").asc()]
    summed = running_total(debts.unionByName(money_in), "_amount", within=["corp_id"], order=order, name="_due")
    remaining = F.least(F.col("outstanding"), F.greatest(F.col("_due"), zero())).cast(MONEY)
    return summed.filter(F.col("_turn") == 1).select(
        "booking_id", "corp_id", "checkout", "outstanding",
        (F.col("outstanding") - remaining).cast(MONEY).alias("applied"), remaining.alias("remaining"),
    )


def client_statement(bookings: DataFrame, non_stay_clean: DataFrame, receipts: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Every charge and receipt of each client and ledger in date order, with the balance after it.

    A charge is what was received for it plus what is outstanding; a receipt
    counts negative.  Charges come before receipts of the same day.
    """

    def entries(rows: DataFrame, ledger: Column, date: str, kind: str, reference: Column, amount: Column) -> DataFrame:
        return rows.select(
            ledger.alias("ledger"), "corp_id", F.col(date).alias("entry_date"), F.lit(kind).alias("kind"),
            reference.alias("reference"), F.coalesce(amount, F.lit(0)).cast(MONEY).alias("amount"),
        )

    charged = F.col("amount_received") + F.col("outstanding")
    none = F.lit(None).cast("string")
    stay = bookings.filter(is_active("status", settings.excluded_statuses))
    rows = (
        entries(stay, F.lit("stay"), "checkout", "charge", F.col("booking_id"), charged)
        .unionByName(entries(non_stay_clean, F.lit("non_stay"), "travel_date", "charge", none, charged))
        .unionByName(entries(receipts, F.col("ledger"), "receipt_date", "receipt", none, -F.col("amount")))
    )
    order = [F.col("entry_date").asc_nulls_first(), F.col("kind"), F.col("reference").asc_nulls_first(), F.col("amount")]
    return running_total(rows, "amount", within=["ledger", "corp_id"], order=order, name="balance").withColumn(
        "balance", F.col("balance").cast(MONEY)
    )


def reconcile_receipts(bookings: DataFrame, non_stay_clean: DataFrame, receipts: DataFrame, balances: DataFrame) -> DataFrame:
    """Per ledger and client: money in the receipt log, money allocated to bookings, and money still on account.

    The three are summed side by side over one union, so a client in any of them has a row.
    """
    names = ("receipts", "allocated", "on_account")

    def part(rows: DataFrame, ledger: Column, name: str, amount: str) -> DataFrame:
        return rows.select(ledger.alias("ledger"), "corp_id", *[(F.col(amount) if n == name else zero()).alias(n) for n in names])

    rows = (
        part(receipts, F.col("ledger"), "receipts", "amount")
        .unionByName(part(bookings, F.lit("stay"), "allocated", "amount_received"))
        .unionByName(part(non_stay_clean, F.lit("non_stay"), "allocated", "amount_received"))
        .unionByName(part(balances, F.col("ledger"), "on_account", "on_account"))
    )
    sums = rows.groupBy("ledger", "corp_id").agg(*[sum_money(n).alias(n) for n in names])
    difference = F.col("receipts") - F.col("allocated") - F.col("on_account")
    return sums.withColumn("difference", difference.cast(MONEY))


def overdue_by_credit_terms(stay: DataFrame, settings: ReceivablesSettings, default_days: int = 30) -> DataFrame:
    """Per client, active outstanding that is past its credit days, not yet due, or not yet invoiced to the client."""
    due = F.date_add("invoice_submission_date", F.coalesce(F.col("credit_days"), F.lit(default_days)))
    rows = stay.filter(is_active("status", settings.excluded_statuses)).select(
        strip("corp_id").alias("corp_id"), due.alias("due"), money("outstanding").alias("outstanding")
    )
    late = F.col("due") < F.lit(settings.as_of)
    return rows.groupBy("corp_id").agg(
        sum_money(F.when(F.col("due").isNull(), F.col("outstanding"))).alias("not_submitted"),
        sum_money(F.when(~late, F.col("outstanding"))).alias("not_due"),
        sum_money(F.when(late, F.col("outstanding"))).alias("overdue"),
        F.min(F.when(late & (F.col("outstanding") > 0), F.col("due"))).alias("oldest_due"),
    )


# Amounts that make up what should be outstanding: the first less all the others.
BALANCE_PARTS = ("grand_total", "cn_amount", "amount_received", "tds", "write_off")


def check_balances(stay: DataFrame, settings: ReceivablesSettings, tolerance: int = 3) -> DataFrame:
    """Active rows whose outstanding differs from what their own amounts imply by more than ``tolerance`` rupees.

    ``unreadable`` names the amounts that are missing or no numbers, and so count 0.
    """
    columns = (*BALANCE_PARTS, "outstanding")
    rows = stay.filter(is_active("status", settings.excluded_statuses)).select(
        strip("booking_id").alias("booking_id"),
        strip("corp_id").alias("corp_id"),
        *[money(c).alias(c) for c in columns],
        F.concat_ws(", ", *[F.when(parse_number(c).isNull(), F.lit(c)) for c in columns]).alias("unreadable"),
    )
    implied = F.col(BALANCE_PARTS[0])
    for part in BALANCE_PARTS[1:]:
        implied = implied - F.col(part)
    rows = rows.withColumn("implied", implied.cast(MONEY)).withColumn(
        "difference", (F.col("implied") - F.col("outstanding")).cast(MONEY)
    )
    return rows.filter(F.abs("difference") > tolerance).select(
        "booking_id", "corp_id", "outstanding", "implied", "difference", "unreadable"
    )


def _lower_median(counts: DataFrame, value: str, within: list[str]) -> DataFrame:
    """The lower middle value of each group, from counts (``n``) of each value; as exact as sorting all rows."""
    before = Window.partitionBy(*within).orderBy(value)
    everything = Window.partitionBy(*within)
    placed = counts.withColumn("_to", F.sum("n").over(before)).withColumn("_all", F.sum("n").over(everything))
    return placed.filter(F.col("_to") >= F.ceil(F.col("_all") / 2)).groupBy(*within).agg(F.min(value).alias(value))


def collections_forecast(bookings: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """When open bookings should be paid if each client takes as long as it usually does, by week.

    ``bookings`` has ``checkout`` and ``paid_on``.  A client without paid
    bookings takes as long as the middle one of all.  What should have been
    paid before the report date, or has no checkout, stands under no week.
    """
    days = F.datediff("paid_on", "checkout")
    paid = bookings.filter((F.col("amount_received") > 0) & days.isNotNull())
    # One row for each client and number of days, however many bookings there are.
    counts = paid.groupBy("corp_id", days.alias("usual_days")).agg(F.count(F.lit(1)).alias("n"))
    own = _lower_median(counts, "usual_days", ["corp_id"])
    overall = counts.groupBy("usual_days").agg(F.sum("n").alias("n")).withColumn("_all_clients", F.lit(1))
    typical = _lower_median(overall, "usual_days", ["_all_clients"]).select(F.col("usual_days").alias("_typical"), "_all_clients")
    due = bookings.filter(is_open(settings)).groupBy("corp_id", "checkout").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("outstanding").alias("outstanding")
    ).withColumn("_all_clients", F.lit(1))
    own = own.withColumnRenamed("corp_id", "_id")
    joined = due.join(own, due["corp_id"].eqNullSafe(own["_id"]), "left").join(F.broadcast(typical), "_all_clients", "left")
    joined = joined.withColumn("usual_days", F.coalesce("usual_days", "_typical"))
    expected = F.date_add("checkout", F.col("usual_days"))
    week = F.when(expected >= F.lit(settings.as_of), F.trunc(expected, "week"))
    return joined.groupBy("corp_id", week.alias("week"), "usual_days").agg(
        F.sum("bookings").cast("long").alias("bookings"), F.sum("outstanding").cast(MONEY).alias("outstanding")
    ).select("corp_id", "week", "usual_days", "bookings", "outstanding")


def comparable_name(name: str) -> Column:
    """A client name in lower case, without surrounding and with single inner white space; NULL when nothing is left."""
    spaced = F.regexp_replace(F.lower(strip(name)), f"[{WHITESPACE}]+", " ")
    return F.when(spaced != "", spaced)


def assign_missing_ids(rows: DataFrame, listed: DataFrame, chains: DataFrame) -> DataFrame:
    """For names whose rows lack a client id, the clients that go by that name elsewhere.

    ``rows`` has source, corp_id, name and amount; ``listed`` has corp_id and
    name; ``chains`` leads alias_id to canonical_id.  Names are summed before
    they are looked up, so a frequent name is looked up once.
    """
    known = rows.select("corp_id", "name").unionByName(listed.select("corp_id", "name"))
    known = known.filter((F.col("corp_id") != "") & F.col("name").isNotNull()).distinct()
    known = known.withColumn("_id", normalize_client_id("corp_id"))
    known = known.join(chains, known["_id"] == chains["alias_id"], "left")
    resolved = F.coalesce("canonical_id", "_id")
    clients = known.groupBy(F.col("name").alias("_name")).agg(
        F.count_distinct(resolved).alias("candidates"), F.min(resolved).alias("_client")
    )
    lacking = rows.filter(F.coalesce(F.col("corp_id") == "", F.lit(True))).groupBy("source", "name").agg(
        F.count(F.lit(1)).alias("rows"), sum_money("amount").alias("amount")
    )
    joined = lacking.join(clients, F.col("name") == F.col("_name"), "left")
    return joined.select(
        "source", "name", "rows", "amount", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_client")).alias("client_id"),
    )


def selected_clients_kpis(views: DataFrame, balances: DataFrame, clients: tuple[str, ...]) -> DataFrame:
    """Total, on-account money and number of clients of each view, for a choice of clients (empty: all).

    ``views`` has view, ledger, corp_id and outstanding_billed.  Balances count
    for clients with rows in a view; the ``month`` view counts those of all
    chosen clients.
    """
    if clients:
        views = views.filter(F.col("corp_id").isin(list(clients)))
        balances = balances.filter(F.col("corp_id").isin(list(clients)))
    each = views.groupBy("view", "ledger", "corp_id").agg(F.sum("outstanding_billed").alias("_total"))
    money_in = balances.select(F.col("ledger").alias("_ledger"), F.col("corp_id").alias("_id"), "on_account")
    same = (each["ledger"] == money_in["_ledger"]) & each["corp_id"].eqNullSafe(money_in["_id"])
    found = each.join(money_in, same, "left").groupBy("view").agg(
        sum_money("_total").alias("total"), sum_money("on_account").alias("_present"), F.count(F.lit(1)).alias("clients")
    )
    chosen = balances.filter(F.col("ledger") == "stay").agg(sum_money("on_account").alias("_chosen"))
    on_account = F.when(F.col("view") == "month", F.col("_chosen")).otherwise(F.col("_present"))
    return found.withColumn("_one", F.lit(1)).join(F.broadcast(chosen.withColumn("_one", F.lit(1))), "_one").select(
        "view", "total", on_account.alias("on_account"), "clients"
    )
