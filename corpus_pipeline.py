"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode a corpus.

Every stage takes ``(spark, docs, source)`` and returns a DataFrame, which is
written and read again before the next stage, so that a lost executor or a
failed run costs one stage at most.  All stages but the last return documents
with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.fingerprint import null_masks
from duebook.llm import benchmark_leaks, jobs, near_duplicates, quality_rules, source_mix
from duebook.sources.workspace import fresh_run_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that pass the standing quality policy."""
    flagged = quality_rules.learn_flagged_words(docs, jobs.table(spark, source, "labels"))
    ledger = quality_rules.rule_ledger(docs.select(F.struct("*").alias("document"), "text"), flagged_words=flagged)
    return ledger.filter(quality_rules.passes(quality_rules.POLICY)).select("document.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Of each near-duplicate class, the document with the smallest id, or any if none has an id.

    Rows are told apart by a hash of all their columns, so texts without an id,
    or different texts under one id, are judged like all others.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    row = F.shiftrightunsigned(F.xxhash64(*null_masks(columns), *columns), 1)
    classes = near_duplicates.near_duplicates(docs.select(row.alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    ids = docs.select(row.alias("row"), F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    kept = classes.distinct().join(ids.distinct(), "row").groupBy("class_id").agg(first.alias("first")).select("first.row")
    found = docs.select(F.struct("*").alias("document"), row.alias("row")).join(kept, "row", "left_semi")
    return found.dropDuplicates(["row"]).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    scanned = benchmark_leaks.find_leaks(
        docs.select(F.struct("*").alias("document"), "text"), jobs.table(spark, source, "benchmark")
    )
    return scanned.filter("leaks.n_hit = 0").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents of a mix of all sources; one used several times appears as often."""
    return source_mix.mixed_documents(docs, source_mix.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Writes the documents as token files and describes what the files hold."""
    return jobs.encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Applies all stages to the documents below ``source`` and returns what the last one returns."""
    docs = jobs.table(spark, source, "documents")
    for name, stage in STAGES:
        path = fresh_run_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
