"""Access to the raw receivables extracts kept as Parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAY_LEDGER = "stay_ledger"
NON_STAY_LEDGER = "non_stay_ledger"
STAY_RECEIPTS = "stay_receipts"
NON_STAY_RECEIPTS = "non_stay_receipts"
STAY_ON_ACCOUNT = "stay_on_account"
NON_STAY_ON_ACCOUNT = "non_stay_on_account"
CLIENT_LIST = "client_list"
CLIENT_ALIASES = "client_aliases"
BLOCKED_BOOKINGS = "blocked_bookings"


class ReceivablesSource:
    """The raw extracts under ``root``: one ``<name>.parquet`` file or folder per table.

    Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """The table as a file stream, with its schema taken from the stored files.

        ``files_per_batch`` caps the files per micro-batch; by default each
        trigger takes every file that has arrived.

        A table stored as a folder is streamed directly; a table stored as a
        single file is streamed from its folder, filtered to that file name
        (file streams need a directory).
        """
        path = self.path(name)
        batch = self.spark.read.parquet(path)
        files = batch.inputFiles()
        reader = self.spark.readStream.schema(batch.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet"):
            return reader.option("pathGlobFilter", f"{name}.parquet").parquet(self.root)
        return reader.parquet(path)

    def stay_ledger(self) -> DataFrame:
        return self.table(STAY_LEDGER)

    def non_stay_ledger(self) -> DataFrame:
        return self.table(NON_STAY_LEDGER)

    def stay_receipts(self) -> DataFrame:
        return self.table(STAY_RECEIPTS)

    def non_stay_receipts(self) -> DataFrame:
        return self.table(NON_STAY_RECEIPTS)

    def stay_on_account(self) -> DataFrame:
        return self.table(STAY_ON_ACCOUNT)

    def non_stay_on_account(self) -> DataFrame:
        return self.table(NON_STAY_ON_ACCOUNT)

    def client_list(self) -> DataFrame:
        return self.table(CLIENT_LIST)

    def client_aliases(self) -> DataFrame:
        return self.table(CLIENT_ALIASES)

    def blocked_bookings(self) -> DataFrame:
        return self.table(BLOCKED_BOOKINGS)
