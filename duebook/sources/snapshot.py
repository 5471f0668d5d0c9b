"""Published receivables snapshots: a set of tables that readers see all at once or not at all.

A refresh writes every table into a new snapshot folder and only then writes
the snapshot's manifest (table names, row counts, refresh time).  Readers take
the newest snapshot with a manifest, so a refresh that is running or that
failed never shows a partial or mixed set of tables, and the previous snapshot
stays readable throughout.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.sources.versioned import write_counted

# Commit records keep timestamps to the microsecond.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"  # reads 1 to 6 fraction digits
MANIFEST_SCHEMA = "snapshot_id string, table_name string, path string, row_count long, refreshed_at timestamp_ntz"


class SnapshotStore:
    """Snapshots kept under ``root``: ``<root>/<snapshot_id>/<table>`` plus ``<root>/_manifests``."""

    def __init__(self, spark: SparkSession, root: str, parallelism: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parallelism = parallelism

    @property
    def manifests_path(self) -> str:
        return f"{self.root}/_manifests"

    def manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.option("timestampNTZFormat", TIMESTAMP_FORMAT).schema(MANIFEST_SCHEMA + ", m string").json(self.manifests_path)
        except AnalysisException:
            return None

    def latest_manifest(self) -> list[dict]:
        """Manifest rows of the newest complete snapshot (empty when there is none)."""
        manifests = self.manifests()
        if manifests is None:
            return []
        newest = manifests.groupBy("snapshot_id").agg(F.max("refreshed_at").alias("t")).orderBy(
            F.desc("t"), F.desc("snapshot_id")
        ).limit(1).collect()
        if not newest:
            return []
        sid = newest[0]["snapshot_id"]
        rows = manifests.filter(F.col("snapshot_id") == sid).drop("m").collect()
        return [r.asDict() for r in rows]

    def publish(
        self, tables: Mapping[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]], refreshed_at: dt.datetime
    ) -> list[dict]:
        """Write all tables into a new snapshot, then its manifest; returns the manifest rows.

        A table given as a function is made from the snapshot's other tables,
        as stored, once those are written.
        """
        sid = f"{refreshed_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

        def write(item: tuple[str, DataFrame]) -> dict:
            name, df = item
            path = f"{self.root}/{sid}/{name}"
            count = write_counted(df, path)
            return {"snapshot_id": sid, "table_name": name, "path": path, "row_count": count, "refreshed_at": refreshed_at}

        # Tables of one round are independent: submit their jobs together so the
        # scheduler can overlap them.  Any failure aborts before the manifest.
        given = {name: df for name, df in tables.items() if not callable(df)}
        with ThreadPoolExecutor(max_workers=max(1, min(self.parallelism, len(tables)))) as pool:
            entries = list(pool.map(write, given.items()))
            stored = self.read_entries(entries)
            entries += pool.map(write, [(name, make(stored)) for name, make in tables.items() if callable(make)])
        (
            self.spark.createDataFrame(entries, MANIFEST_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .json(f"{self.manifests_path}/m={sid}")
        )
        return entries

    def read_entries(self, entries: list[dict]) -> dict[str, DataFrame]:
        """The tables that manifest rows name; they stay the same whatever is published later."""
        return {e["table_name"]: self.spark.read.parquet(e["path"]) for e in entries}

    def read(self, table_name: str) -> DataFrame | None:
        for entry in self.latest_manifest():
            if entry["table_name"] == table_name:
                return self.spark.read.parquet(entry["path"])
        return None
