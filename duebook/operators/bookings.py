"""Bookings and their versions: extracts repeat a booking whenever it changes.

The version kept is the one with the greatest ``updated_at``; ties go to the
greatest status, then client id, then received and outstanding text (NULL
lowest).  Taking the greatest of several versions gives the same one in any
order, so extracts can be merged in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.fingerprint import row_fingerprint
from duebook.functions.money import money
from duebook.functions.text import strip

VERSION = ("updated_at", "status", "corp_id", "amount_received", "outstanding")
TABLE_SCHEMA = (
    "booking_id string, updated_at timestamp_ntz, status string, corp_id string, amount_received string, "
    "outstanding string, seen array<struct<h1:bigint,h2:bigint>>"
)


def _versions(extract: DataFrame, *more: Column) -> DataFrame:
    """Rows that have a booking id, with the columns that order versions."""
    texts = [F.col(c).cast("string").alias(c) if c in ("amount_received", "outstanding") else F.col(c) for c in VERSION]
    return extract.filter(F.col("booking_id").isNotNull()).select(strip("booking_id").alias("booking_id"), *texts, *more)


def booking_rows(extract: DataFrame) -> DataFrame:
    """An extract's rows as the bookings table holds them; ``seen`` has a fingerprint of the whole row."""
    return _versions(extract, F.array(row_fingerprint(extract.columns)).alias("seen"))


def combine_bookings(rows: DataFrame) -> DataFrame:
    """One row per booking: the kept version, and the fingerprints of all distinct rows seen."""
    kept = rows.groupBy("booking_id").agg(
        F.max(F.struct(*VERSION)).alias("v"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("seen")))).alias("seen")
    )
    return kept.select("booking_id", "v.*", "seen")


def _as_reported(version: str) -> list[Column]:
    return [
        strip(f"{version}corp_id").alias("corp_id"),
        F.col(f"{version}status").alias("status"),
        money(f"{version}amount_received").alias("amount_received"),
        money(f"{version}outstanding").alias("outstanding"),
        F.col(f"{version}updated_at").alias("updated_at"),
    ]


def latest_bookings(table: DataFrame) -> DataFrame:
    """The bookings table with ids stripped, money read, and the number of distinct versions."""
    return table.select("booking_id", *_as_reported(""), F.size("seen").cast("long").alias("versions"))


def current_bookings(extract: DataFrame, by: tuple[str, ...] = (), **details: Column) -> DataFrame:
    """One row per booking of an extract, and per value of the columns ``by``: the kept version with some ``details``.

    Where several rows tie for a version, each detail is the greatest known value among them.
    """
    named = [value.alias(name) for name, value in details.items()]
    rows = _versions(extract, *[F.col(c) for c in by], *named)
    kept = rows.groupBy("booking_id", *by).agg(
        F.max(F.struct(*VERSION)).alias("v"), *[F.max(F.struct(*VERSION, name)).alias(f"_{name}") for name in details]
    )
    return kept.select("booking_id", *by, *_as_reported("v."), *[F.col(f"_{name}.{name}") for name in details])
