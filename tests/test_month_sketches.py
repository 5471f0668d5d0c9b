"""Ranges of months answered from sketches, against exact figures."""

import datetime as dt
from decimal import Decimal as D

import pytest

from duebook.operators import month_sketches as sk
from duebook.plans import jobs, reports


def check_ranges(found, rows):
    """Totals exact, clients within 5% (exact below 100), quantiles within 1% of the rank, or one place."""
    months = sorted({m for _, m, _ in rows})
    assert sorted((r.from_month, r.to_month) for r in found) == [(a, b) for a in months for b in months if a <= b]
    for r in found:
        inside = [(c, x) for c, m, x in rows if r.from_month <= m <= r.to_month]
        values, clients = sorted(x for _, x in inside), len({c for c, _ in inside})
        assert r.total == sum(values)
        assert abs(r.clients - clients) <= (0 if clients < 100 else round(0.05 * clients))
        for q, value in ((0.5, r.p50), (0.75, r.p75)):
            ranks = [k for k, x in enumerate(values) if x == value]
            assert ranks, value
            assert min(abs(k - q * (len(values) - 1)) for k in ranks) <= max(1, 0.01 * len(values))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_of_the_ledger(spark, data_dir, scratch, folder):
    source = f"{data_dir}/{folder}"
    rows = [(r.corp_id, r.co_month, r.outstanding_billed) for r in reports.client_month_outstanding(spark, source).collect()]
    check_ranges(jobs.month_range_profile(spark, source, output=scratch).collect(), rows)


def test_ranges_of_many_clients(spark):
    rows = [(f"{k % 9000 if k else None}", dt.date(2026, 1 + k % 3, 1), D(k * 7919 % 100_003) / 100 - 50) for k in range(27_000)]
    client_month = spark.createDataFrame(rows, "corp_id string, co_month date, outstanding_billed decimal(18,2)")
    summaries = sk.month_summaries(client_month)
    assert max(len(r.clients) + len(r.balances) for r in summaries.collect()) < 100_000
    check_ranges(sk.range_profiles(summaries).collect(), rows)
