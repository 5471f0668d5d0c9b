"""Edge cases the extracts do not contain: missing columns, NULL keys, sheet headers."""

import datetime as dt
from duebook.operators import master as ms

SCHEMA = "booking_id string, corp_id string, status string, outstanding string, tds string"


def test_blocklist_matches_text_exactly_and_never_blocks_null(spark):
    stay = spark.createDataFrame(
        [("BK1", "1", None, "1", "0"), (" BK1", "1", None, "1", "0"), ("bk1", "1", None, "1", "0"), (None, "2", None, "1", "0")], SCHEMA
    )
    blocked = spark.createDataFrame([("BK1",)], "booking_id string")
    kept = sorted((r.booking_id or "") for r in ms.exclude_booking_ids(stay, blocked).collect())
    assert kept == ["", " BK1", "bk1"]
    empty = spark.createDataFrame([], "booking_id string")
    assert ms.exclude_booking_ids(stay, empty).count() == 4


def test_non_stay_filter_by_product_and_client(spark, data_dir):
    from duebook.plans import reports

    source = f"{data_dir}/sf0.001"
    everything = reports.non_stay_ageing_outstanding(spark, source)
    assert reports.filter_non_stay_ageing(spark, source, products=()).count() == everything.count()
    some = everything.filter("corp_id IS NOT NULL").select("corp_id").first().corp_id
    got = reports.filter_non_stay_ageing(spark, source, products=("Flight", "Cab"), clients=(some,)).collect()
    want = everything.filter(f"sub_category IN ('Flight', 'Cab') AND corp_id = '{some}'").collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in want)
