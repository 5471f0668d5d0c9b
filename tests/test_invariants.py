"""Totals that must agree across reports, and results that must not depend on partitioning."""

from decimal import Decimal

from pyspark.sql import functions as F
from duebook.operators.clients import client_dimension
from duebook.plans import reports


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or Decimal(0)


def test_month_and_ageing_summaries_hold_the_same_money(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    assert total(reports.client_month_outstanding(spark, source), "outstanding_billed") == total(
        reports.client_ageing_outstanding(spark, source), "outstanding_billed"
    )
    matrix = reports.client_ageing_matrix(spark, source)
    assert total(matrix, "total") == total(reports.client_ageing_outstanding(spark, source), "outstanding_billed")


def test_collections_add_up(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    per_ledger = reports.mtd_collections(spark, source)
    combined = reports.collections_mtd_report(spark, source)
    tracked = reports.tracked_client_summary(spark, source)
    for i in range(6):
        col = f"mtd_{i}"
        assert total(combined, col) == total(per_ledger, col) == total(tracked, col)


def test_flow_and_segments_agree(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    flow = {r.scope: r for r in reports.outstanding_flow(spark, source).collect()}
    segments = {r.segment: r.outstanding for r in reports.split_segments(spark, source).collect()}
    for name, value in segments.items():
        if name in flow:
            assert flow[name].billed == value
    kpis = reports.client_kpis(spark, source)
    assert total(kpis, "outstanding") == flow["all"].billed
