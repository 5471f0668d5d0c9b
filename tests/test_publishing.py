"""Snapshots, the bookings table, CSV input and output, and restartable streams."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from duebook.operators import bookings as bk
from duebook.plans import jobs
from duebook.sources.files import read_client_list_csv
from duebook.sources.keyed import KeyedTable
from duebook.streaming import jobs as streams


def test_snapshot_refresh_and_serve(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    root = f"{scratch}/snap"
    manifest = jobs.refresh_receivables_snapshot(spark, source, root=root).collect()
    assert sorted(r.table_name for r in manifest) == sorted(jobs.SNAPSHOT_TABLES)
    assert len({r.refreshed_at for r in manifest}) == 1
    served = jobs.serve_snapshot_table(spark, source, table="client_ageing", root=root)
    counts = {r.table_name: r.row_count for r in manifest}
    assert served.count() == counts["client_ageing"]
    report = jobs.snapshot_manifest(spark, source, root=root, now=manifest[0].refreshed_at + dt.timedelta(minutes=90, seconds=5)).collect()
    assert {r.table_name: (r.row_count, r.age_minutes, r.complete) for r in report} == {
        name: (counts[name], 90, True) for name in jobs.SNAPSHOT_TABLES
    }


def test_failed_refresh_keeps_previous_snapshot(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    root = f"{scratch}/snap"
    first = jobs.refresh_receivables_snapshot(spark, source, root=root).collect()
    store = jobs.snapshot_store(spark, source, root=root)
    tables = jobs.snapshot_tables(spark, source, jobs.DEFAULT_SETTINGS)
    # A table whose computation fails part-way through the refresh.
    summarise = tables["client_ageing"]
    tables["client_ageing"] = lambda stored: summarise(stored).withColumn("boom", F.assert_true(F.lit(False)))
    with pytest.raises(Exception):
        store.publish(tables, dt.datetime(2030, 1, 1))
    latest = store.latest_manifest()
    assert {e["refreshed_at"] for e in latest} == {first[0].refreshed_at}
    assert sorted(e["row_count"] for e in latest) == sorted(r.row_count for r in first)
    assert store.read("client_ageing").count() == {r.table_name: r.row_count for r in first}["client_ageing"]


def test_no_snapshot_means_no_manifest_rows(spark, data_dir, scratch):
    report = jobs.snapshot_manifest(spark, f"{data_dir}/sf0.001", root=f"{scratch}/none", refresh_if_missing=False)
    assert report.count() == 0


def test_upsert_is_order_free_and_idempotent(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    whole = jobs.upsert_stay_bookings(spark, source, output=f"{scratch}/a")
    parts = jobs.upsert_stay_bookings(spark, source, output=f"{scratch}/b", batches=3)
    again = jobs.upsert_stay_bookings(spark, source, output=f"{scratch}/b", batches=3)
    a, b, c = (sorted(tuple(r) for r in df.collect()) for df in (whole, parts, again))
    assert a == b == c
    assert len(a) == len({r[0] for r in a})


def test_older_version_never_replaces_newer(spark, scratch):
    schema = "booking_id string, corp_id string, status string, amount_received string, outstanding string, updated_at timestamp_ntz"
    newer = spark.createDataFrame([("BK1", "7", "Confirmed", "100", "0", dt.datetime(2026, 2, 1))], schema)
    older = spark.createDataFrame([(" BK1", "7", "Confirmed", "0", "100", dt.datetime(2026, 1, 1))], schema)
    table = jobs.bookings_table(spark, "", f"{scratch}/bookings")
    table.merge(bk.booking_rows(newer))
    table.merge(bk.booking_rows(older))
    row = bk.latest_bookings(table.read()).first()
    assert (row.booking_id, str(row.amount_received), row.versions) == ("BK1", "100.00", 2)


def test_client_list_csv_keeps_text_and_file_order(spark, scratch):
    folder = f"{scratch}/clients"
    os.makedirs(folder)
    # Made-up client rows: quoted commas, quotes, a line break, padding and an empty field.
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as fh:
        fh.write('client_id,client_name\n007," Acme, Inc "\n 12 ,"Say ""hi"""\n13,"two\nlines"\n14,\n')
    with open(f"{folder}/b.csv", "w", encoding="utf-8") as fh:
        fh.write("client_id,client_name\n15,Last\n")
    got = [tuple(r) for r in read_client_list_csv(spark, folder).orderBy("row_seq").collect()]
    assert got == [
        ("007", " Acme, Inc ", 1), (" 12 ", 'Say "hi"', 2), ("13", "two\nlines", 3), ("14", None, 4), ("15", "Last", 5),
    ]


def test_csv_report_round_trip(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    back = jobs.export_ageing_report_csv(spark, source, output=f"{scratch}/ageing_csv")
    direct = jobs.rp.client_ageing_outstanding(spark, source)
    key = lambda t: tuple("" if v is None else str(v) for v in t)
    want = sorted(((r.corp_id, r.corporate_name, r.ageing_bucket, float(r.outstanding_billed) / 1e7) for r in direct.collect()), key=key)
    got = sorted(((r.corp_id, r.corporate_name, r.ageing_bucket, r.outstanding_billed) for r in back.collect()), key=key)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-12 for g, w in zip(got, want))


def _copy_receipts(data_dir, folder):
    os.makedirs(folder)
    for t in ("stay_receipts", "non_stay_receipts"):
        shutil.copytree(f"{data_dir}/sf0.001/{t}.parquet", f"{folder}/{t}.parquet") if os.path.isdir(
            f"{data_dir}/sf0.001/{t}.parquet"
        ) else (os.makedirs(f"{folder}/{t}.parquet"), shutil.copy(f"{data_dir}/sf0.001/{t}.parquet", f"{folder}/{t}.parquet/part-0.parquet"))


def test_stream_restart_counts_every_receipt_once(spark, data_dir, scratch):
    source = f"{scratch}/src"
    _copy_receipts(data_dir, source)
    root = f"{scratch}/stream"
    first = streams.stream_receipts_monthly(spark, source, root=root)
    n1 = {(r.ledger, r.corp_id, r.month): (r.amount, r.receipts) for r in first.collect()}
    # The same receipts arrive again as a new file (double entry): every row counts again.
    shutil.copy(f"{source}/stay_receipts.parquet/part-0.parquet", f"{source}/stay_receipts.parquet/part-1.parquet")
    second = streams.stream_receipts_monthly(spark, source, root=root)
    rerun = streams.stream_receipts_monthly(spark, source, root=root)
    n2 = {(r.ledger, r.corp_id, r.month): (r.amount, r.receipts) for r in second.collect()}
    n3 = {(r.ledger, r.corp_id, r.month): (r.amount, r.receipts) for r in rerun.collect()}
    assert n2 == n3
    for key, (amount, receipts) in n2.items():
        if key[0] == "stay":
            assert (amount, receipts) == (n1[key][0] * 2, n1[key][1] * 2)
        else:
            assert (amount, receipts) == n1[key]


def test_extracts_and_stream_share_one_table_of_bookings(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    streamed = streams.stream_ledger_upsert(spark, source, root=scratch)
    merged = jobs.upsert_stay_bookings(spark, source, output=f"{scratch}/table")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, merged.collect()))
    stored = jobs.bookings_table(spark, source, f"{scratch}/table").read()
    assert stored.count() == stored.select("booking_id").distinct().count()


def totals(spark, root, buckets=8):
    def add_up(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    return KeyedTable(spark, root, "k string, n bigint", ["k"], add_up, buckets)


def test_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    table = totals(spark, scratch)
    first = spark.createDataFrame([(str(k), k) for k in range(100)] + [(None, 7)], "k string, n bigint")
    assert table.merge(first) == 8
    before = table._head()[1]
    assert table.merge(spark.createDataFrame([("5", 10)], "k string, n bigint")) == 1
    after = table._head()[1]
    assert sum(before[b] != after[b] for b in before) == 1
    assert {r.k: r.n for r in table.read().collect()} == {**{str(k): k for k in range(100)}, "5": 15, None: 7}


def test_batch_counts_once_when_a_merge_stops_before_its_commit(spark, scratch, monkeypatch):
    table = totals(spark, scratch)
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    table.merge(batch, 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(KeyedTable, "_commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(batch, 1)
    assert {r.k: r.n for r in table.read().collect()} == {"a": 1, "b": 2}
    for _ in range(2):  # the batch is tried again, and once more after its commit
        table.merge(batch, 1)
        assert {r.k: r.n for r in table.read().collect()} == {"a": 2, "b": 4}
    table.merge(batch.limit(0), 2)
    assert table.read().count() == 2


@pytest.mark.parametrize(("job", "names"), [
    (streams.stream_receipts_monthly, ("stay_receipts", "non_stay_receipts")),
    (streams.stream_on_account_balances, ("stay_on_account", "non_stay_on_account")),
])
def test_stream_stopped_between_write_and_commit_counts_once(spark, data_dir, scratch, monkeypatch, job, names):
    source = f"{scratch}/src"
    for name in names:
        os.makedirs(f"{source}/{name}.parquet")
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", f"{source}/{name}.parquet/part-0.parquet")
    want = sorted(map(repr, job(spark, source, root=f"{scratch}/whole").collect()))
    with monkeypatch.context() as stopped:
        stopped.setattr(KeyedTable, "_commit", lambda *a: 1 / 0)
        with pytest.raises(Exception):
            job(spark, source, root=f"{scratch}/stopped")
    assert sorted(map(repr, job(spark, source, root=f"{scratch}/stopped").collect())) == want


def test_report_pack_equals_reports_from_extracts(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    totals = {r.report: r for r in jobs.publish_report_pack(spark, source, root=scratch).collect()}
    store = jobs.report_pack_store(spark, source, root=scratch)
    for name in ("account_summary", "client_kpis", "client_month_matrix", "client_ageing_matrix", "non_stay_account_summary", "non_stay_ageing_matrix"):
        stored, direct = store.read(name), getattr(jobs.rp, name)(spark, source)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, direct.collect()))
        assert totals[name].row_count == stored.count()


def test_report_pack_ignores_later_refreshes_and_survives_failure(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    store = jobs.snapshot_store(spark, source, root=scratch)
    entries = store.publish(jobs.snapshot_tables(spark, source, jobs.DEFAULT_SETTINGS), dt.datetime(2026, 1, 1))
    pinned = store.read_entries(entries)
    dimension = jobs.cl.client_dimension(jobs.ReceivablesSource(spark, source).client_list())
    reports = jobs.report_pack(pinned, dimension, jobs.DEFAULT_SETTINGS)
    want = reports["client_kpis"].count()
    # Another refresh, of an empty ledger, ends in between.
    emptied = jobs.snapshot_tables(spark, source, jobs.DEFAULT_SETTINGS)
    emptied["stay_ledger_clean"] = emptied["stay_ledger_clean"].limit(0)
    store.publish(emptied, dt.datetime(2026, 1, 2))
    packs = jobs.report_pack_store(spark, source, root=scratch)
    packs.publish(reports, dt.datetime(2026, 1, 1))
    assert packs.read("client_kpis").count() == want > 0
    reports["client_month_matrix"] = reports["client_month_matrix"].withColumn("boom", F.assert_true(F.lit(False)))
    with pytest.raises(Exception):
        packs.publish(reports, dt.datetime(2026, 1, 3))
    assert {e["refreshed_at"] for e in packs.latest_manifest()} == {dt.datetime(2026, 1, 1)}


def test_refresh_cleans_the_stay_ledger_once(spark, data_dir, scratch):
    tables = jobs.snapshot_tables(spark, f"{data_dir}/sf0.001", jobs.DEFAULT_SETTINGS)
    reading = [name for name, df in tables.items() if not callable(df) and any("/stay_ledger.parquet" in f for f in df.inputFiles())]
    assert reading == ["stay_ledger_clean"]
