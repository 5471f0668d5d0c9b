"""Reading whole ledger tables from the operational database in parallel."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

# JDBC driver class for each database, chosen from the connection URL's prefix.
JDBC_DRIVERS: dict[str, str] = {
    "jdbc:postgresql:": "org.postgresql.Driver",
    "jdbc:mysql:": "com.mysql.cj.jdbc.Driver",
    "jdbc:derby:": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
}


def driver_for(url: str) -> str:
    for prefix, driver in JDBC_DRIVERS.items():
        if url.startswith(prefix):
            return driver
    raise ValueError(f"no JDBC driver known for URL {url.split('?')[0]!r}")


def _whole(bound, rounded) -> str:
    """A partition bound as text; numbers must be whole, dates and times stay as they are."""
    return str(rounded(bound)) if isinstance(bound, (int, float, Decimal)) else str(bound)


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table, unchanged, in ``num_partitions`` parallel range queries.

    The bounds of ``partition_column`` (numeric, date or timestamp) are read
    first; Spark then issues one ``WHERE`` range per partition, the first one
    also taking NULLs and the last one everything above, so each row is read
    exactly once whatever the number of partitions.  Without a partition column
    the table is read by one query.
    """
    options = {"url": url, "driver": driver_for(url), "fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None or num_partitions <= 1:
        return spark.read.format("jdbc").options(**options, dbtable=table).load()
    bounds = (
        spark.read.format("jdbc")
        .options(**options, query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
        .load()
        .collect()[0]
    )
    if bounds["lo"] is None:
        return spark.read.format("jdbc").options(**options, dbtable=table).load()
    return (
        spark.read.format("jdbc")
        .options(
            **options,
            dbtable=table,
            partitionColumn=partition_column,
            lowerBound=_whole(bounds["lo"], math.floor),
            upperBound=_whole(bounds["hi"], math.ceil),
            numPartitions=str(num_partitions),
        )
        .load()
    )
