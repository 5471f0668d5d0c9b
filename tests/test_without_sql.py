"""Reports whose result cannot be stated exactly in SQL, checked against brute-force computations."""

import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from duebook.plans import jobs, reports
from duebook.streaming import jobs as streams


def test_approx_distinct_clients_within_tolerance(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    approx = {r.co_month: r.clients for r in reports.approx_distinct_clients_per_month(spark, source).collect()}
    exact = {
        r.co_month: r.n
        for r in reports.client_month_outstanding(spark, source)
        .filter(F.col("corp_id").isNotNull())
        .groupBy("co_month")
        .agg(F.count_distinct("corp_id").alias("n"))
        .collect()
    }
    months_with_nulls_only = set(approx) - set(exact)
    assert set(exact) <= set(approx)
    for m, n in exact.items():
        if n < 100:
            assert approx[m] == n
        else:
            assert abs(approx[m] - n) <= 0.05 * n
    assert all(approx[m] == 0 for m in months_with_nulls_only)


def _rank_ok(values, got, q):
    s = sorted(values)
    n = len(s)
    target = q * (n - 1)
    tol = max(1.0, 0.01 * n)
    return any(v == got and abs(i - target) <= tol for i, v in enumerate(s))


def test_approx_quantiles_are_values_at_near_ranks(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    got = {r.scope: r for r in reports.approx_outstanding_quantiles(spark, source).collect()}
    summary = reports.client_kpis(spark, source).filter("active_bookings > 0").select("corp_id", "outstanding").collect()
    all_sums = [r.outstanding for r in summary if r.outstanding is not None]
    assert got["all"].clients == len(summary)
    assert _rank_ok(all_sums, got["all"].p50, 0.5)
    assert _rank_ok(all_sums, got["all"].p90, 0.9)
    assert set(got) <= {"all", "Corporates", "MICE", "Selected Accounts"}


def test_approx_tiers_agree_with_exact_tiers_outside_the_bands(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    exact = {(r.corp_id, r.column_name): (r.value, r.tier) for r in reports.exposure_tiers(spark, source).collect()}
    approx = {(r.corp_id, r.column_name): (r.value, r.tier) for r in reports.approx_exposure_tiers(spark, source).collect()}
    assert exact.keys() == approx.keys()
    totals = sorted(float(v) for (_, c), (v, _) in exact.items() if c == "total")
    n = len(totals)
    bands = []
    for q in (0.5, 0.75):
        lo = totals[max(0, int((q - 0.01) * (n - 1)))]
        hi = totals[min(n - 1, int((q + 0.01) * (n - 1)) + 1)]
        bands.append((lo, hi))
    for key, (value, tier) in exact.items():
        assert approx[key][0] == value
        if not any(lo <= float(value) <= hi for lo, hi in bands):
            assert approx[key][1] == tier


def test_money_text_in_three_units(spark):
    from duebook.functions.formatting import format_rupees, format_unit

    expected = {
        None: ("—", "—", "—"),
        "12345678.50": ("₹1.23 Cr", "₹123.46 L", "₹1,23,45,678"),
        "-250000.00": ("₹-0.02 Cr", "₹-2.50 L", "₹-2,50,000"),
        "99.49": ("₹0.00 Cr", "₹0.00 L", "₹99"),
    }
    df = spark.createDataFrame([(v and Decimal(v),) for v in expected], "x decimal(18,2)")
    rows = df.select(format_unit("x", 10**7, "Cr"), format_unit("x", 10**5, "L"), format_rupees("x")).collect()
    assert [tuple(r) for r in rows] == list(expected.values())


def test_snapshot_counts_equal_the_reports(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    counts = {r.table_name: r.row_count for r in jobs.refresh_receivables_snapshot(spark, source, root=f"{scratch}/s").collect()}
    assert counts["client_month"] == reports.client_month_outstanding(spark, source).count()
    assert counts["client_ageing"] == reports.client_ageing_outstanding(spark, source).count()
    assert counts["non_stay_ageing"] == reports.non_stay_ageing_outstanding(spark, source).count()
    balances = reports.on_account_balances(spark, source)
    assert counts["stay_on_account"] == balances.filter("ledger = 'stay'").count()
    assert counts["non_stay_on_account"] == balances.filter("ledger = 'non_stay'").count()
    assert counts["stay_ledger_clean"] == spark.read.parquet(f"{source}/stay_ledger.parquet").count()


def test_stream_upsert_ignores_older_versions_arriving_late(spark, data_dir, scratch):
    source = f"{scratch}/src"
    os.makedirs(f"{source}/stay_ledger.parquet")
    ledger = spark.read.parquet(f"{data_dir}/sf0.001/stay_ledger.parquet")
    newest_first = ledger.orderBy(F.desc("updated_at"))
    half = ledger.count() // 2
    # Newer versions arrive in the first file, older ones in a later file.
    newest_first.limit(half).write.parquet(f"{scratch}/first")
    newest_first.subtract(newest_first.limit(half)).write.parquet(f"{scratch}/second")
    root = f"{scratch}/stream"
    for i, part in enumerate(("first", "second")):
        for f in sorted(os.listdir(f"{scratch}/{part}")):
            if f.endswith(".parquet"):
                shutil.copy(f"{scratch}/{part}/{f}", f"{source}/stay_ledger.parquet/{i}-{f}")
        streamed = streams.stream_ledger_upsert(spark, source, root=root)
    batch = jobs.upsert_stay_bookings(spark, f"{data_dir}/sf0.001", output=f"{scratch}/batch")
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())
