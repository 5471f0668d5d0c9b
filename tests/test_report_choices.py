"""Reports under other labels, and small reports worked out by hand."""

import dataclasses
import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from duebook.operators.audits import bucket_from_days
from duebook.plans import reports


def _total(df):
    return sum(row["total"] for row in df.select("total").collect())


def test_labels_without_matching_bounds_are_refused(spark):
    from pyspark.sql import functions as F

    with pytest.raises(ValueError, match="need 1 bounds"):
        bucket_from_days(F.lit(3), ("young", "old"))


def test_collections_by_bank(spark, scratch):
    day = dt.date(2026, 3, 9)
    stay = [("a", Decimal("10.00"), day, " R1 "), ("a", None, day, "R1"), (None, Decimal("5.00"), None, "R1")]
    non_stay = [("b", Decimal("2.50"), day.replace(day=1), "R1"), ("b", None, day, "R2")]
    money = "decimal(18,2)"
    spark.createDataFrame(stay, f"client_id string, amount_received {money}, received_on date, bank_ref string").write.parquet(
        f"{scratch}/stay_on_account.parquet"
    )
    spark.createDataFrame(non_stay, f"corporate_id string, amount {money}, received_on date, bank_ref string").write.parquet(
        f"{scratch}/non_stay_on_account.parquet"
    )
    march = dt.date(2026, 3, 1)
    rows = {tuple(r) for r in reports.collections_by_bank(spark, scratch).collect()}
    assert rows == {
        ("R1", march, 3, Decimal("10.00"), Decimal("2.50"), Decimal("12.50")),
        ("R1", None, 1, Decimal("5.00"), Decimal("0.00"), Decimal("5.00")),
        ("R2", march, 1, Decimal("0.00"), Decimal("0.00"), Decimal("0.00")),
    }


def test_stream_that_runs_out_of_time_is_an_error(spark, data_dir, scratch):
    from duebook.streaming import jobs as streams

    with pytest.raises(TimeoutError):
        streams.stream_receipts_monthly(spark, f"{data_dir}/sf0.01", root=scratch, timeout_s=0.01)


def test_quotes_survive_a_csv_report(spark, scratch):
    from duebook.sources.files import read_csv_report, write_csv_report

    rows = [('Hotel "Sea\\View", Goa',), ("plain",)]
    path = write_csv_report(spark.createDataFrame(rows, "name string"), f"{scratch}/report")
    assert sorted(tuple(r) for r in read_csv_report(spark, path, "name string").collect()) == sorted(rows)
    text = "".join(p.read_text() for p in Path(path).glob("*.csv"))
    assert '"Hotel ""Sea\\View"", Goa"' in text
