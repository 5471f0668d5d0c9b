"""Client list CSV input and CSV report output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.ranking import position_in_files

CLIENT_LIST_CSV_SCHEMA = "client_id string, client_name string"


def read_client_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the client list CSV with every column as text, numbering rows in file order.

    Fields may be quoted and hold commas, quotes or line breaks, so each file is
    read whole (multi-line CSV files are not split).  Surrounding white space is
    kept and an empty field gives NULL; ``007`` stays ``007``.  ``row_seq`` is
    the row's position in the file (files taken in path order), from 1.
    """
    df = (
        spark.read.schema(CLIENT_LIST_CSV_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    numbered = position_in_files(df.withColumn("_file", F.col("_metadata.file_path")), "_file")
    return numbered.select("client_id", "client_name", F.col("position").cast("bigint").alias("row_seq"))


def write_csv_report(df: DataFrame, path: str) -> str:
    """Write a report as a UTF-8 CSV folder with one header line per part file."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV report folder back with its header and the given column types."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
