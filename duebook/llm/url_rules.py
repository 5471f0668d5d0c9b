"""Judging URLs by a list of host and path rules, and by rules mined from the URLs that the list judges.

Listed rules decide first.  For every other URL, association rules are mined
with FP-growth: each judged URL is a set of tokens plus its verdict, and a
token combination that goes with one verdict often and surely enough becomes
a rule.  Mined rules are matched through an inverted index from token to rule.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_VERDICT = "verdict="


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters lower-cased; else empty."""
    raw = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(raw, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``struct(rule, verdict)`` of the longest listed rule that fits, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The tokens of a URL, one at most for each of its parts, so that no URL has more than eight.

    Parts: top domain, site, subdomain, the first two path segments, file
    extension, first query key, and scheme.  Digits are replaced by ``0``, so
    that running numbers do not make each URL a token set of its own.
    """
    labels = F.reverse(F.split(host, r"\."))
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    parts = {
        "top": F.get(labels, F.lit(0)),
        "site": F.get(labels, F.lit(1)),
        "sub": F.get(labels, F.lit(2)),
        "dir1": F.get(segments, F.lit(0)),
        "dir2": F.get(segments, F.lit(1)),
        "ext": F.regexp_extract(path, r"\.([A-Za-z]+)$", 1),
        "key": F.regexp_extract(url, r"\?([^=&#]+)", 1),
        "scheme": F.regexp_extract(url, r"^([A-Za-z]+)://", 1),
    }
    named = [
        F.when(value != "", F.concat(F.lit(name + "="), F.regexp_replace(value, r"\d+", "0")))
        for name, value in parts.items()
    ]
    return F.array_sort(F.array_compact(F.array(*named)))


def mine_rules(judged: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that foretell a verdict.

    ``judged`` has ``tokens`` (array) and ``verdict``.  Equal rows count
    once: a page copied a thousand times is one example.  Returns ``tokens``,
    ``verdict``, ``confidence`` and ``support``.  A combination is left out if
    a part of it foretells the same verdict as surely.  As a URL has at most
    eight tokens, there are fewer than ``512 / min_support`` rules, whatever
    the number of URLs.
    """
    baskets = judged.distinct().select(
        F.array_append("tokens", F.concat(F.lit(_VERDICT), F.col("verdict"))).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    says = F.col("consequent")[0]
    rules = model.associationRules.filter(says.startswith(_VERDICT)).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring(says, len(_VERDICT) + 1, 1_000).alias("verdict"),
        "confidence",
        "support",
    )
    parts = F.transform(F.col("tokens"), lambda gone: F.filter(F.col("tokens"), lambda t: t != gone))
    longer = rules.filter(F.size("tokens") > 1).select("tokens", "verdict", "confidence", F.explode(parts).alias("part"))
    shorter = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("part_confidence"))
    needless = (
        longer.join(shorter, ["part", "verdict"])
        .filter(F.col("part_confidence") >= F.col("confidence"))
        .select("tokens", "verdict")
    )
    return rules.join(needless, ["tokens", "verdict"], "left_anti")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest mined rule for each distinct ``tokens``: ``tokens``, ``mined_rule``, ``mined_verdict``.

    The rules are turned into an inverted index from token to rule; a rule
    fits when as many of its tokens are found as it has.  Ties go to the rule
    with more support, then to the first by text.  Sets that no rule fits
    are left out.
    """
    index = rules.select(
        F.explode("tokens").alias("token"),
        F.struct(
            "confidence", "support", F.array_join("tokens", " ").alias("text"), "verdict", F.size("tokens").alias("n")
        ).alias("rule"),
    )
    hits = (
        token_sets.select("tokens", F.explode("tokens").alias("token"))
        .join(F.broadcast(index), "token")  # bounded by the number of rules, see mine_rules
        .groupBy("tokens", "rule")
        .agg(F.count("*").alias("found"))
        .filter(F.col("found") == F.col("rule.n"))
    )
    return hits.groupBy("tokens").agg(F.max("rule").alias("rule")).select(
        "tokens", F.col("rule.text").alias("mined_rule"), F.col("rule.verdict").alias("mined_verdict")
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    min_support: float = 0.01,
    min_confidence: float = 0.8,
    otherwise: str = ALLOW,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.

    ``rule`` is the listed rule that decided, else NULL; then ``mined_rule``
    is the mined one, and if that is NULL too the verdict is ``otherwise``.
    A NULL ``url`` and one without ``://`` have an empty host and path.
    Repeated rows are each returned.  Columns of ``pages`` with the names of
    returned ones are replaced.
    """
    own = ["host", "path", "rule", "verdict", "mined_rule", "mined_verdict", "tokens", "listed"]
    parsed = pages.drop(*own).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    parsed = parsed.withColumns({
        "listed": listed_rule(F.col("host"), F.col("path"), rules),
        "tokens": F.coalesce(url_tokens(F.col("url"), F.col("host"), F.col("path")), F.array().cast("array<string>")),
    })
    mined = mine_rules(
        parsed.filter("listed IS NOT NULL").select("tokens", F.col("listed.verdict").alias("verdict")),
        min_support,
        min_confidence,
    )
    unlisted = parsed.filter("listed IS NULL").select("tokens").distinct()
    matched = match_rules(unlisted, mined)
    kept = [c for c in parsed.columns if c not in own]
    undecided = F.col("listed").isNull()
    return parsed.join(matched, "tokens", "left").select(
        *kept,
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined_verdict", F.lit(otherwise)).alias("verdict"),
        F.when(undecided, F.col("mined_rule")).alias("mined_rule"),
    )
