"""Physical plans: everything runs as JVM expressions, filters and column pruning reach the scans."""

import contextlib
import inspect
import io

import pytest

from duebook.plans import audits, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


LAZY_REPORTS = [
    (name, fn)
    for module in (reports, audits)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    # these materialise intermediate results while planning
    and name not in {"exposure_tiers", "approx_exposure_tiers", "approx_distinct_clients_per_month",
                     "resolve_alias_chains", "consolidated_client_outstanding"}
]


@pytest.mark.parametrize("name,fn", LAZY_REPORTS, ids=[n for n, _ in LAZY_REPORTS])
def test_no_python_evaluation(spark, data_dir, name, fn):
    text = plan_text(fn(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, f"{name} evaluates Python: {node}"


def test_status_filter_and_pruning_reach_the_scan(spark, data_dir):
    text = plan_text(reports.client_ageing_outstanding(spark, f"{data_dir}/sf0.001"))
    scan = text[text.index("(1) Scan parquet"):]
    scan = scan[: scan.index("\n\n")]
    assert "PushedFilters: [Or(IsNull(status),Not(EqualTo(status,Cancelled)))]" in scan
    read_schema = scan[scan.index("ReadSchema:"):]
    for col in ("corp_id", "status", "outstanding", "ageing", "co_month"):
        assert col in read_schema
    for col in ("remarks", "guest_name", "payment_ref_1", "base_amount"):
        assert col not in read_schema


def test_raw_ledger_rows_are_hash_aggregated(spark, data_dir):
    """Text minimums are taken only after rows collapse, so no sort runs over raw scan output."""
    text = plan_text(reports.client_month_outstanding(spark, f"{data_dir}/sf0.001"))
    header = text[: text.index("\n\n")]
    lines = [line for line in header.splitlines() if "Scan parquet" in line or "Aggregate" in line]
    stay_scan = next(i for i, line in enumerate(lines) if "Scan parquet" in line)
    assert "HashAggregate" in lines[stay_scan - 1]


@pytest.mark.parametrize("fn", [reports.outstanding_flow, reports.outstanding_flow_edges])
def test_flow_figures_read_the_ledger_once(spark, data_dir, fn):
    plan = plan_text(fn(spark, f"{data_dir}/sf0.001"))
    assert plan.count("\nLocation: ") == 1


def test_quantiles_are_exact_when_most_values_are_equal(spark):
    totals = [(k, 0.0 if k < 90 else float(k)) for k in range(100)]
    values = spark.createDataFrame(totals, "corp_id int, value double")
    assert reports.exact_quantiles(values, "value", [0.5, 0.9, 0.95]) == pytest.approx([0.0, 9.0, 94.05])
