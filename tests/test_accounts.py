"""Client accounts and month-end history, with figures worked out by hand.  All bookings and payments are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from duebook.operators import accounts as ac
from duebook.operators.bookings import current_bookings
from duebook.operators.running import running_total

BOOKING = "booking_id string, corp_id string, status string, checkout date, amount_received decimal(18,2), outstanding decimal(18,2)"
BALANCE = "ledger string, corp_id string, on_account decimal(18,2)"


def day(n, month=1):
    return dt.date(2026, month, n)


def test_running_total_splits_a_large_group(spark):
    rows = [("big", k // 3, 1) for k in range(20_000)] + [("small", k, 2) for k in range(5)] + [(None, 1, 3), (None, 2, None)]
    df = spark.createDataFrame(rows, "g string, o int, n int").repartition(6)
    summed = running_total(df, "n", within=["g"], order=[F.col("o")], name="total")
    got = {}
    for g, o, _, total in summed.collect():
        got.setdefault(g, []).append((o, total))
    assert [t for _, t in sorted(got["big"])] == list(range(1, 20_001))
    assert [t for _, t in sorted(got["small"])] == [2, 4, 6, 8, 10]
    assert sorted(got[None]) == [(1, 3), (2, 3)]
    # Spark joins small partitions again; without that, no task holds the whole group.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        summed = running_total(df, "n", within=["g"], order=[F.col("o")], name="total")
        sizes = [r["count"] for r in summed.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 15_000 and summed.agg(F.max("total")).first()[0] == 20_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_names_lead_to_one_client_or_none(spark):
    rows = spark.createDataFrame(
        [("stay", None, "acme", D(5)), ("stay", "", "acme", D(6)), ("stay", "7", "acme", D(1)), ("stay", "007", "acme", D(1)), ("stay", None, None, D(2)),
         ("non_stay", None, "twin", D(3)), ("non_stay", "8", "twin", None), ("non_stay", None, "nobody", None)],
        "source string, corp_id string, name string, amount decimal(18,2)",
    )
    listed = spark.createDataFrame([("9", "twin")], "corp_id string, name string")
    chains = spark.createDataFrame([("7", "70")], "alias_id string, canonical_id string")
    got = {(r["source"], r["name"]): (r["rows"], r["amount"], r["candidates"], r["client_id"]) for r in ac.assign_missing_ids(rows, listed, chains).collect()}
    assert got == {("stay", "acme"): (2, 11, 1, "70"), ("stay", None): (1, 2, 0, None), ("non_stay", "twin"): (1, 3, 2, None), ("non_stay", "nobody"): (1, 0, 0, None)}


def test_selected_clients_count_balances_by_view(spark):
    views = spark.createDataFrame(
        [("month", "stay", "1", D(5)), ("month", "stay", "1", D(5)), ("stay", "stay", "1", D(7)), ("Cab", "non_stay", "2", D(1)), ("Cab", "non_stay", "3", D(1))],
        "view string, ledger string, corp_id string, outstanding_billed decimal(18,2)",
    )
    balances = spark.createDataFrame([("stay", "1", D(10)), ("stay", "2", D(20)), ("stay", "3", D(40)), ("non_stay", "2", D(80))], BALANCE)
    got = {r.view: (r.total, r.on_account, r.clients) for r in ac.selected_clients_kpis(views, balances, ("1", "2")).collect()}
    assert got == {"month": (10, 30, 1), "stay": (7, 10, 1), "Cab": (1, 80, 1)}
    everyone = {r.view: (r.total, r.on_account, r.clients) for r in ac.selected_clients_kpis(views, balances, ()).collect()}
    assert everyone == {"month": (10, 70, 1), "stay": (7, 10, 1), "Cab": (2, 80, 2)}


@pytest.fixture(scope="module")
def versions(spark):
    schema = "booking_id string, corp_id string, status string, checkout date, amount_received string, outstanding string, updated_at timestamp_ntz"
    at = lambda month, n: dt.datetime(2026, month, n)
    rows = [
        ("A", "1", None, day(1), "0", "100", at(1, 5)), ("A", "1", None, day(1), "60", "40", at(3, 5)), (" A", "1", None, day(1), "0", "70", at(3, 1)),
        ("B", "1", None, day(20), "0", "10", at(1, 9)), ("B", "1", "Cancelled", day(20), "0", "10", at(3, 9)),
        ("C", "1", None, None, "0", "5", at(3, 2)),
    ]
    return spark.createDataFrame(rows + rows[:2], schema)


def test_details_of_tied_versions_are_the_latest_known(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [("A", "1", None, None, "0", "1", at, day(3)), ("A", "1", None, day(2), "0", "1", at, None)]
    schema = "booking_id string, corp_id string, status string, checkout date, amount_received string, outstanding string, updated_at timestamp_ntz, paid date"
    row = current_bookings(spark.createDataFrame(rows, schema), checkout=F.col("checkout"), paid=F.col("paid")).first()
    assert (row.checkout, row.paid) == (day(2), day(3))
