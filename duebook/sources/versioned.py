"""Tables that change by whole versions, made visible by a commit record written last.

Each write goes to a new folder; a small JSON commit record naming that folder
is written only after the data is complete.  Readers take the newest committed
version, so a job stopped half-way (or an executor lost mid-write) never shows a
partial table, and no existing file is ever overwritten or removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Commit records keep timestamps to the microsecond.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"  # reads 1 to 6 fraction digits
COMMIT_SCHEMA = "version long, path string, rows long, committed_at timestamp_ntz, note string"


def write_counted(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as Parquet to a new ``path`` and return the number of rows written.

    The count is observed while writing, so no second pass reads the data back.
    """
    observation = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observation.get["rows"])


def utc_now() -> dt.datetime:
    """Current UTC time as a naive timestamp (stored as TIMESTAMP_NTZ)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class VersionedTable:
    """A table at ``root`` whose current state is the newest committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.option("timestampNTZFormat", TIMESTAMP_FORMAT).schema(COMMIT_SCHEMA + ", c string").json(self.commits_path)
        except AnalysisException:
            return None

    def latest(self) -> dict | None:
        """The newest commit record (version, path, rows, committed_at), or None."""
        commits = self.commits()
        if commits is None:
            return None
        row = commits.orderBy(F.desc("version"), F.desc("committed_at")).select(
            "version", "path", "rows", "committed_at", "note"
        ).limit(1).collect()
        return row[0].asDict() if row else None

    def read(self, schema: str | None = None) -> DataFrame | None:
        """The current table, or None when nothing has been committed."""
        head = self.latest()
        if head is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(head["path"])

    def write(self, df: DataFrame, version: int, note: str = "", partition_by: tuple[str, ...] = ()) -> dict:
        """Write ``df`` as ``version`` into a new folder, then commit it."""
        path = f"{self.root}/data/{version:012d}-{uuid.uuid4().hex}"
        rows = write_counted(df, path, partition_by)
        record = {"version": version, "path": path, "rows": rows, "committed_at": utc_now(), "note": note}
        (
            self.spark.createDataFrame([record], COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .json(f"{self.commits_path}/c={version:012d}-{uuid.uuid4().hex}")
        )
        return record

    @staticmethod
    def time_version() -> int:
        """A version number from the current time (microseconds), for tables replaced whole.

        Increases with time, so no commit log has to be read before writing.
        """
        now = utc_now()
        return int((now - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
