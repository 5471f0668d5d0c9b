"""Tables with one row per key, updated in place by merging.

Rows are dealt to hash buckets.  A merge reads and rewrites only the buckets
that its rows touch, into a new folder, and then commits a list of where each
bucket now lies.  Readers follow the newest list, so they see a merge whole or
not at all, and a job stopped before its commit has changed nothing.  One
writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version long, bucket int, path string"


class KeyedTable:
    """The table at ``root``; ``combine`` turns several rows of a key, stored and new, into one."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame], buckets: int = 64
    ):
        """``buckets`` should grow with the table, so that one bucket fits a task; it may change between merges of an empty table only."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.combine = combine
        self.buckets = buckets

    def _commits(self) -> list[str]:
        """Folders of complete commits, newest first.  Only names are listed, however many merges there were."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        found = sorted((s.getPath().toString() for s in files.listStatus(folder)), reverse=True)
        return [path for path in found if files.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"))]

    def _head(self) -> tuple[int, dict[int, str]]:
        """The newest version and the folder of each bucket; version -1 before the first merge."""
        commits = self._commits()
        if not commits:
            return -1, {}
        rows = self.spark.read.schema(COMMIT_SCHEMA).json(commits[0]).collect()  # one row for each bucket
        return rows[0]["version"], {r["bucket"]: r["path"] for r in rows if r["path"]}

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The current rows."""
        return self._read(list(self._head()[1].values()))

    def bucket(self) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets))

    def merge(self, rows: DataFrame, version: int | None = None) -> int:
        """Merge ``rows`` (the table's columns) and return how many buckets were rewritten.

        With ``version``, the number of a batch, a batch that was merged before is skipped.
        """
        last, places = self._head()
        if version is not None and version <= last:
            return 0
        version = last + 1 if version is None else version
        touched = [r[0] for r in rows.select(self.bucket()).distinct().collect()]  # at most one number for each bucket
        if touched:
            stored = self._read([places[b] for b in touched if b in places])
            # Dealt by key into as many parts as there are buckets, a task holds one bucket and writes one file.
            dealt = stored.unionByName(rows.select(*stored.columns)).repartition(self.buckets, *self.keys)
            path = f"{self.root}/data/{version:012d}-{uuid.uuid4().hex}"
            self.combine(dealt).withColumn("bucket", self.bucket()).write.partitionBy("bucket").parquet(path)
            places |= {b: f"{path}/bucket={b}" for b in touched}
        self._commit(version, places)
        return len(touched)

    def _commit(self, version: int, places: dict[int, str]) -> None:
        listed = [(version, b, path) for b, path in sorted(places.items())] or [(version, None, None)]
        folder = f"{self.root}/_commits/{version:012d}-{uuid.uuid4().hex}"
        self.spark.createDataFrame(listed, COMMIT_SCHEMA).coalesce(1).write.json(folder)
