"""Column expressions on single values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duebook.functions.dates import (
    add_months,
    decode_checkout_month,
    fiscal_year_start,
    fy_label,
    fy_quarter_label,
    mtd_windows,
    parse_month_text,
    quarter_label_keys,
)
from duebook.functions.formatting import format_rupees, format_unit, scale_money
from duebook.functions.money import money
from duebook.functions.recode import recode_sub_category
from duebook.functions.text import WHITESPACE, strip


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_whitespace_set_is_unicode_white_space():
    assert set(WHITESPACE) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


def test_strip_removes_unicode_space_only_at_the_ends(spark):
    got = one_col(spark, [" a b ", "\t\n x ", "　y ", None, "   "], strip)
    assert got == ["a b", "x", "y", None, ""]


def test_stay_money_reads_sheet_text(spark):
    values = ["1,23,456.50", "1e3", "#N/A", "nan", "", None, " 1,235 ", "2.675", "2.665", "-", "#VALUE!", "-12.345", "inf"]
    got = one_col(spark, values, money)
    assert got == [
        Decimal("123456.50"), Decimal("1000.00"), 0, 0, 0, 0, Decimal("1235.00"),
        Decimal("2.68"), Decimal("2.66"), 0, 0, Decimal("-12.34"), 0,
    ]


def test_non_stay_money_does_not_drop_commas(spark):
    got = one_col(spark, ["1,200", " 1200 ", "1e2"], lambda c: money(c, strip_commas=False))
    assert got == [Decimal("0.00"), Decimal("1200.00"), Decimal("100.00")]


def test_decode_checkout_month(spark):
    days = [dt.date(2025, 1, 4), dt.date(2025, 1, 13), dt.date(2025, 7, 1), dt.date(2024, 1, 12), None]
    got = one_col(spark, days, decode_checkout_month, "date")
    assert got == [dt.date(2025, 4, 1), None, dt.date(2025, 1, 1), dt.date(2024, 12, 1), None]


def test_parse_month_text(spark):
    values = ["2025-01-04", "04/01/2026", "13/01/2026", "April 2025", "apr 2025", "SEPTEMBER 2024", "#N/A", "", None, "Apr-25", "4/1/26"]
    got = one_col(spark, values, parse_month_text)
    assert got == [
        dt.date(2025, 1, 1), dt.date(2026, 4, 1), dt.date(2026, 1, 1), dt.date(2025, 4, 1), dt.date(2025, 4, 1),
        dt.date(2024, 9, 1), None, None, None, None, None,
    ]


def test_fiscal_labels(spark):
    days = [dt.date(2025, 3, 31), dt.date(2025, 4, 1), dt.date(1999, 4, 1), dt.date(2026, 1, 15), dt.date(2025, 12, 31), None]
    assert one_col(spark, days, fy_label, "date") == ["FY25", "FY26", "FY00", "FY26", "FY26", None]
    assert one_col(spark, days, fy_quarter_label, "date") == ["Q4FY25", "Q1FY26", "Q1FY00", "Q4FY26", "Q3FY26", None]


def test_quarter_label_keys(spark):
    df = spark.createDataFrame([("Q1FY26",), ("Q4FY00",), ("Q5FY26",), ("garbage",), (None,)], "x string")
    fy, q = quarter_label_keys("x")
    assert [tuple(r) for r in df.select(fy, q).collect()] == [(26, 1), (0, 4), (0, 0), (0, 0), (0, 0)]


def test_mtd_windows_clamp_and_leap_year():
    w = mtd_windows(dt.date(2024, 3, 31))
    assert w[0][1:3] == (dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    assert w[1][1:] == (dt.date(2024, 2, 1), dt.date(2024, 2, 29), "31-Feb-24")
    assert w[5][1] == dt.date(2023, 10, 1)
    assert add_months(dt.date(2023, 3, 31), -1) == dt.date(2023, 2, 28)
    assert fiscal_year_start(dt.date(2026, 5, 15)) == dt.date(2026, 4, 1)
    assert fiscal_year_start(dt.date(2026, 3, 31)) == dt.date(2025, 4, 1)


@pytest.mark.parametrize(
    "value, cr, lakh, rupees",
    [
        ("12345678", "₹1.23 Cr", "₹123.46 L", "₹1,23,45,678"),
        ("2.5", "₹0.00 Cr", "₹0.00 L", "₹2"),
        ("-1000", "₹0.00 Cr", "₹-0.01 L", "₹-1,000"),
        ("123456789012.34", "₹12,345.68 Cr", "₹1,234,567.89 L", "₹1,23,45,67,89,012"),
        (None, "—", "—", "—"),
    ],
)
def test_money_text(spark, value, cr, lakh, rupees):
    df = spark.createDataFrame([(Decimal(value) if value else None,)], "x decimal(18,2)")
    row = df.select(format_unit("x", 10**7, "Cr"), format_unit("x", 10**5, "L"), format_rupees("x")).first()
    assert tuple(row) == (cr, lakh, rupees)


def test_rupees_use_indian_grouping(spark):
    expected = {
        0: "₹0",
        7: "₹7",
        999: "₹999",
        1000: "₹1,000",
        -1000: "₹-1,000",
        99999: "₹99,999",
        100000: "₹1,00,000",
        1234567: "₹12,34,567",
        -98765432: "₹-9,87,65,432",
        10**15 + 3: "₹1,00,00,00,00,00,00,003",
    }
    df = spark.createDataFrame([(Decimal(n),) for n in expected], "x decimal(18,2)")
    assert [r[0] for r in df.select(format_rupees("x")).collect()] == list(expected.values())


def test_scale_money_rounds_half_even_on_exact_decimals(spark):
    df = spark.createDataFrame([(Decimal("26750000.00"),), (Decimal("26650000.00"),), (Decimal("-26650000.00"),)], "x decimal(18,2)")
    got = [r[0] for r in df.select(scale_money("x", 10**7)).collect()]
    assert got == [Decimal("2.68"), Decimal("2.66"), Decimal("-2.66")]


def test_format_report(spark):
    from duebook.operators.reporting import format_report

    rows = [("7", Decimal("12345678.00"), 12.25, 1234.9, None), ("8", None, None, None, "x")]
    df = spark.createDataFrame(rows, "corp_id string, outstanding decimal(18,2), share_pct double, bookings double, net_os string")
    out = format_report(df, unit="Cr", money=("outstanding",), percent=("share_pct",), counts=("bookings",))
    assert out.columns == ["Corp ID", "Outstanding", "Share Pct", "Bookings", "Net Os"]
    assert [tuple(r) for r in out.collect()] == [
        ("7", "₹1.23 Cr", "12.2%", "1,234", "—"),
        ("8", "—", "—", "—", "x"),
    ]


def test_row_fingerprint_tells_null_positions_apart(spark):
    from duebook.functions.fingerprint import row_fingerprint

    rows = [("a", None, 1), (None, "a", 1), ("a", None, 1), ("a", "", 1), ("a", None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z int")
    fps = [tuple(r[0]) for r in df.select(row_fingerprint(df.columns)).collect()]
    assert fps[0] == fps[2]
    assert len({fps[i] for i in (0, 1, 3, 4, 5)}) == 5


def test_row_fingerprint_many_columns(spark):
    from duebook.functions.fingerprint import row_fingerprint

    names = [f"c{i}" for i in range(130)]
    a = [None if i % 3 == 0 else "v" for i in range(130)]
    b = list(a)
    b[125], b[126] = b[126], b[125]  # swaps a NULL with a value beyond the first mask word
    df = spark.createDataFrame([tuple(a), tuple(b)], ", ".join(f"{n} string" for n in names))
    fps = [tuple(r[0]) for r in df.select(row_fingerprint(names)).collect()]
    assert fps[0] != fps[1]
