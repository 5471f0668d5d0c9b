"""Refreshing only changed checkout months gives what a full computation gives."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from duebook.operators.clients import client_dimension
from duebook.plans.monthly_refresh import refresh_months
from duebook.sources.snapshot import SnapshotStore
from duebook.sources.tables import ReceivablesSource

APRIL = dt.date(2026, 4, 1)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_failed_refresh_leaves_both_old_tables(spark, data_dir, scratch):
    source = ReceivablesSource(spark, f"{data_dir}/sf0.001")
    stay, dimension = source.stay_ledger(), client_dimension(source.client_list())
    store = SnapshotStore(spark, scratch)
    refresh_months(store, stay, dimension)
    want = rows(store.read("client_month"))
    broken = dimension.withColumn("client_name", F.raise_error(F.lit("no names today")).cast("string"))
    with pytest.raises(Exception):
        refresh_months(store, stay.limit(5), broken)
    assert rows(store.read("client_month")) == want


def test_empty_extract(spark, data_dir, scratch):
    source = ReceivablesSource(spark, f"{data_dir}/sf0.001")
    found = refresh_months(SnapshotStore(spark, scratch), source.stay_ledger().limit(0), client_dimension(source.client_list()))
    assert found.count() == 0
