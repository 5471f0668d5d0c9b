"""Distributed positions, top-k and quantiles against plain Python."""

import random

from pyspark.sql import functions as F

from duebook.operators.ranking import global_position, top_n_per_group
from duebook.plans.reports import exact_quantiles


def test_global_position_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 50), rng.choice(["a", "b", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v int, g string").repartition(13)
    got = global_position(df, [F.col("v").desc(), F.col("id").asc()]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.position, r.id) for r in got) == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_global_position_within_groups(spark):
    rows = [(i, i % 3 if i % 7 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, g int").repartition(5)
    got = {(r.g, r.id): r.position for r in global_position(df, [F.col("id").desc()], within=["g"]).collect()}
    for g in {r[1] for r in rows}:
        ids = sorted((r[0] for r in rows if r[1] == g), reverse=True)
        assert [got[(g, i)] for i in ids] == list(range(1, len(ids) + 1))


def test_top_n_per_group(spark):
    rows = [(g, i, (i * 37) % 101) for g in ("x", "y") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    got = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 15).collect()
    for g in ("x", "y"):
        want = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:15]
        assert sorted((r.rank, r.id) for r in got if r.g == g) == [(i + 1, r[1]) for i, r in enumerate(want)]


def test_exact_quantiles_interpolate(spark):
    values = [float(v) for v in [5, 1, 9, 3, 7, 11, 2]]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    s = sorted(values)

    def q(p):
        pos = p * (len(s) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (s[hi] - s[lo]) * (pos - lo)

    assert exact_quantiles(df, "x", [0.5, 0.75, 0.1]) == [q(0.5), q(0.75), q(0.1)]
