"""Runnable corpus jobs: each reads the tables it needs below a folder and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import (
    benchmark_leaks,
    collocations,
    html_text,
    language_score,
    merkle_manifest,
    near_duplicates,
    quality_rules,
    repeated_passages,
    secret_scan,
    source_mix,
    subwords,
    token_counts,
    token_files,
    url_rules,
)
from duebook.llm.url_rules import ALLOW, BLOCK, UrlRule
from duebook.sources.workspace import fresh_run_path

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def judge_urls(spark: SparkSession, source: str) -> DataFrame:
    """Every page's URL judged as allowed or blocked, with the rule that decided."""
    pages = table(spark, source, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).drop("url")


def judge_quality(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality measurements and whether the standing policy keeps it."""
    docs = table(spark, source, "documents").select("doc_id", "text")
    flagged = quality_rules.learn_flagged_words(docs, table(spark, source, "labels"))
    ledger = quality_rules.rule_ledger(docs, flagged_words=flagged)
    base = quality_rules.passes(quality_rules.BASE_POLICY)
    return ledger.select(
        "*", (~base).alias("base_failed"), (base & quality_rules.passes(quality_rules.POLICY)).alias("kept")
    )


def extract_pages(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_text(table(spark, source, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def find_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and of which items."""
    docs = table(spark, source, "documents").select("doc_id", "text")
    return benchmark_leaks.find_leaks(docs, table(spark, source, "benchmark")).select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes the token ids of ``docs`` to files, reads them back, and describes what they hold.

    ``tokenizer`` is the path of a tokenizer file; by default the 50k byte-level
    vocabulary in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    path = fresh_run_path(spark, "token-files")
    token_files.write_token_files(docs, path, subwords.read_vocabulary(tokenizer))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def encode_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place and checksum in the corpus's token files."""
    return encode_documents(table(spark, source, "documents"))


def mix_sources(spark: SparkSession, source: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    docs = table(spark, source, "documents").select("doc_id", "source", "text")
    return source_mix.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def find_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(table(spark, source, "documents"))


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """How much of every document repeats passages of earlier documents, and a checksum of the rest."""
    found = repeated_passages.remove_repeats(table(spark, source, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def count_tokens(spark: SparkSession, source: str) -> DataFrame:
    """How many tokens of a 32k unigram vocabulary every document has."""
    docs = table(spark, source, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, token_counts.read_pieces())


def score_language(spark: SparkSession, source: str) -> DataFrame:
    """Every document's log-probability under models learnt from six sevenths of the corpus."""
    ranks = subwords.read_vocabulary(name="byte_bpe_50k.tiktoken")
    return language_score.score_documents(table(spark, source, "documents"), ranks)


def verify_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Build the corpus's Merkle manifest and prove every document against it, after changing one in seven on purpose.

    A change adds 1 to the document's ``n_chars``, so exactly the changed
    documents should fail; one without ``n_chars`` stays as it was.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = table(spark, source, "documents").select(*fields)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    changed = [F.col(f) + 1 if f == "n_chars" else F.col(f) for f in fields]
    leaves = docs.select(
        "doc_id",
        F.col("lang").alias("group"),
        F.col("doc_id").alias("position"),
        merkle_manifest.field_digest([F.col(f) for f in fields]).alias("digest"),
        F.when(chosen, merkle_manifest.field_digest(changed)).alias("changed"),
    )
    placed, nodes, top, root = merkle_manifest.write_manifest(leaves, fresh_run_path(spark, "merkle-manifest"))
    starts = placed.select(
        F.struct("doc_id", "digest").alias("leaf_id"), "node", F.coalesce("changed", "digest").alias("folded")
    )

    def text(digest: Column) -> Column:
        return F.lower(F.hex(digest))

    expected = F.lit(root).cast("binary")
    return merkle_manifest.prove(starts, nodes, top).select(
        "leaf_id.doc_id",
        text(F.col("leaf_id.digest")).alias("leaf"),
        text(F.col("subroot")).alias("subroot"),
        text(expected).alias("root"),
        F.sha2(text(F.col("proof")).cast("binary"), 256).alias("proof_sha256"),
        text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == expected).alias("verified"),
    )


def find_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Each language's 2,000 phrases whose words most exceed chance together."""
    return collocations.find_collocations(table(spark, source, "documents"), fresh_run_path(spark, "collocations"))


def find_secrets(spark: SparkSession, source: str) -> DataFrame:
    """The credentials in every document: how many each pattern finds, and the places of all."""
    found = secret_scan.find_secrets(table(spark, source, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != secret_scan.LEARNT)
    return found.select(
        "doc_id",
        *[count(kind) for kind in (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)],
        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
