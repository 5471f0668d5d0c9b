"""Every report with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from duebook.plans import reference_sql, reference_sql_names
from tests.compare import diff_report, duckdb_rows
from tests.queries import report

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, data_dir, name):
    source = f"{data_dir}/sf0.01"
    df = report(name)(spark, source)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(reference_sql(name), source)
    assert diff_report(df.columns, got, cols, want) == ""


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    """The copy with nulls, repeated rows and repeated keys."""
    source = f"{data_dir}/odd"
    df = report(name)(spark, source)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(reference_sql(name), source)
    assert diff_report(df.columns, got, cols, want) == ""
