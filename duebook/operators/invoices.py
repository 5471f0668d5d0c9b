"""Invoice arithmetic: amounts derived from a nightly rate and the standard tax and deduction rates."""

from __future__ import annotations

import dataclasses
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class InvoiceRates:
    """SGST and CGST on the base, TDS and commission on the grand total."""

    sgst: Decimal = Decimal("0.06")
    cgst: Decimal = Decimal("0.06")
    tds: Decimal = Decimal("0.02")
    commission: Decimal = Decimal("0.05")


def _r2(c: Column) -> Column:
    return F.bround(c, 2).cast("decimal(18,2)")


def _rate(x: Decimal) -> Column:
    return F.lit(str(x)).cast("decimal(9,6)")


def derive_invoice_amounts(inputs: DataFrame, rates: InvoiceRates = InvoiceRates()) -> DataFrame:
    """Invoice amounts per booking from ``rate``, ``nights``, ``discount`` and ``amount_received``.

    All steps round half-even to 2 places on exact decimals: base = rate x
    nights; SGST and CGST on the base; grand (and effective) total = base +
    taxes - discount; TDS and commission on the grand total; outstanding =
    grand - received - TDS, negative when over-paid.
    """
    base = _r2(F.col("rate") * F.col("nights"))
    df = inputs.withColumn("base", base)
    df = df.withColumns({"sgst": _r2(F.col("base") * _rate(rates.sgst)), "cgst": _r2(F.col("base") * _rate(rates.cgst))})
    df = df.withColumn("grand_total", _r2(F.col("base") + F.col("sgst") + F.col("cgst") - F.col("discount")))
    df = df.withColumns(
        {
            "effective_total": F.col("grand_total"),
            "tds": _r2(F.col("grand_total") * _rate(rates.tds)),
            "commission": _r2(F.col("grand_total") * _rate(rates.commission)),
        }
    )
    df = df.withColumn("outstanding", _r2(F.col("grand_total") - F.col("amount_received") - F.col("tds")))
    return df.select(
        "booking_id", F.col("rate").cast("decimal(18,2)"), F.col("nights").cast("int"), "base", "sgst", "cgst",
        "grand_total", "effective_total", "tds", "commission", "outstanding",
    )
