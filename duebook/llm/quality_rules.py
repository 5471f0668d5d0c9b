"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule, so a policy (a choice of rules) can be
applied, changed and compared later without reading any text again.

All work is done with built-in column functions.  A word is a run of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.sources.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8
# Insults that mark abusive text, whatever the labels at hand teach.
FLAGGED_WORDS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
# A word is learnt from labels when this many toxic texts have it, and this many for each clean one.
MIN_TOXIC_TEXTS, TOXIC_PER_CLEAN = 4, 4
# One in so many of all toxic texts must have it too.  So chance words do not pile up as labels grow, and
# there are at most this many times as many words as a toxic text has on average.
TOXIC_TEXTS_PER_WORD = 100


@dataclass(frozen=True)
class Rule:
    """A named test over the measurements; a document fails when ``fails`` (SQL) is true."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document that fails any of them is rejected."""

    name: str
    rules: tuple[str, ...]


MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoed_words",
    "n_exclamations",
    "n_flagged_words",
)
# A rule's place in this list is its bit: append new rules, never reorder.
RULES = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule("repeated_lines", "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("exclamations", "10 * n_exclamations > 3 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
    Rule("echoed_words", "10 * n_echoed_words > 3 * n_words"),
    Rule("flagged_words", "n_flagged_words >= 2 AND 1000 * n_flagged_words > n_words"),
)
BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_words"))
POLICY = Policy("web-1", tuple(rule.name for rule in RULES))


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _covered_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs more than once."""

    def in_order(entries: Column) -> Column:
        last = F.size(entries) - 1
        # Equal hashes are neighbours in the sorted array.
        repeated = F.filter(
            entries,
            lambda x, i: ((i > 0) & (F.get(entries, i - 1)["h"] == x["h"]))
            | ((i < last) & (F.get(entries, i + 1)["h"] == x["h"])),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, at: F.struct(
                (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"), at.alias("last")
            ),
            lambda acc: acc["n"],
        )

    return _bind(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), in_order)


def _bare_words(text: Column) -> Column:
    """The lower-cased words of a text without punctuation."""
    return F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")


def learn_flagged_words(docs: DataFrame, labels: DataFrame) -> tuple[str, ...]:
    """``FLAGGED_WORDS`` and every word that marks toxic texts, in any language.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some of
    them.  All labelled documents are counted.  Copies count as one text, so that one text
    copied often does not flag its words; it is toxic when any copy is.
    """
    checkpoint_root(docs.sparkSession)
    # Labels grow with the documents, so they are dealt out, not broadcast.  Copies are told by
    # ids and hashes first; then only the distinct words of each text are dealt out.
    toxic = labels.select("doc_id", "toxic").filter("toxic IS NOT NULL").hint("shuffle_hash")
    hashed = docs.select("doc_id", F.xxhash64("text").alias("hash")).join(toxic, "doc_id")
    firsts = hashed.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    distinct = F.array_join(F.array_distinct(_bare_words(F.col("text"))), " ")
    texts = docs.select("doc_id", distinct.alias("words")).join(firsts.hint("shuffle_hash"), "doc_id")
    # Each text also has the empty word once, which so counts the texts.
    entries = F.array_prepend(F.array_remove(F.split("words", " "), ""), F.lit(""))
    counts = texts.select("toxic", F.explode(entries).alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("n_toxic"), F.count_if(F.col("toxic") != 1).alias("n_clean")
    )
    counts = counts.filter(F.col("n_toxic") >= MIN_TOXIC_TEXTS).checkpoint()
    all_texts = counts.filter("word = ''").first()
    if all_texts is None:
        return FLAGGED_WORDS
    marking = counts.filter(
        (F.col("word") != "")
        & (F.col("n_toxic") * TOXIC_TEXTS_PER_WORD >= all_texts["n_toxic"])
        & (F.col("n_toxic") >= TOXIC_PER_CLEAN * F.col("n_clean"))
    )
    return tuple(sorted({*FLAGGED_WORDS, *(row["word"] for row in marking.select("word").collect())}))


def measure(docs: DataFrame, text: str = "text", flagged_words: Sequence[str] = FLAGGED_WORDS) -> DataFrame:
    """``docs`` without its text, with the measurements every rule draws on.

    A NULL text counts as empty.  ``flagged_words`` are in lower case and match
    in any case.  Measured columns replace columns of the same name.  Texts are
    read whole, and every step is linear in the text or a sort within it.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    others = [c for c in docs.columns if c != text and not c.startswith("_measured") and c not in MEASUREMENTS]
    split = docs.select(
        *others,
        body.alias("_measured_text"),
        words.alias("_measured_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)).alias("_measured_lines"),
    )
    # Counts are taken as early as possible, so that arrays are not carried from step to step.
    marks = F.regexp_replace("_measured_text", r"[^#*$%&|<>!]+", "")
    hashed = split.select(
        *others,
        F.transform("_measured_words", lambda w: F.xxhash64(w)).alias("_measured_hashes"),
        F.size("_measured_words").alias("n_words"),
        F.char_length(F.array_join("_measured_words", "")).alias("word_chars"),
        marks.alias("_measured_marks"),
        F.size("_measured_lines").alias("n_lines"),
        (F.size("_measured_lines") - F.size(F.array_distinct("_measured_lines"))).alias("n_dup_lines"),
        F.size(F.filter(_bare_words(F.col("_measured_text")), lambda w: w.isin(*flagged_words))).alias("n_flagged_words"),
    )

    def windows_and_echoes(hashes: Column) -> Column:
        from_each = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return F.struct(
            F.slice(from_each, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))).alias("windows"),
            F.size(F.filter(hashes, lambda h, i: F.get(hashes, i - 1) == h)).alias("echoes"),
        )

    def repeats(windows: Column) -> Column:
        any_twice = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(any_twice, _covered_words(windows)).otherwise(0)

    found = _bind(
        _bind(F.col("_measured_hashes"), windows_and_echoes),
        lambda x: F.struct(repeats(x["windows"]).alias("n_repeat_words"), x["echoes"].alias("n_echoed_words")),
    )
    measured = hashed.withColumn("_measured_found", found).withColumns({
        "n_repeat_words": F.col("_measured_found.n_repeat_words"),
        "n_echoed_words": F.col("_measured_found.n_echoed_words"),
        "n_symbols": F.char_length(F.translate("_measured_marks", "!", "")),
        "n_exclamations": F.char_length(F.translate("_measured_marks", "#*$%&|<>", "")),
    })
    return measured.select(*others, *[F.col(name).cast("long").alias(name) for name in MEASUREMENTS])


def rule_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", flagged_words: Sequence[str] = FLAGGED_WORDS
) -> DataFrame:
    """``docs`` without its text, with its measurements and ``failed_rules``: bit k is set when rule k failed."""
    bits = [F.shiftleft(F.expr(rule.fails).cast("long"), bit) for bit, rule in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, text, flagged_words).withColumn("failed_rules", failed)


def policy_mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of the policy's rules; an unknown rule name is an error."""
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in policy.rules)


def passes(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of a policy adds: ``rule``, ``n_failed`` and ``n_failed_only`` (kept if it were dropped).

    One pass over the ledger: documents are first counted by their failure
    bits, of which there are few, and the rules are told apart afterwards.
    An empty ledger gives no rows.
    """
    mask = F.lit(policy_mask(policy, rules)).cast("long")
    by_bits = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    names = [rule.name for rule in rules]
    each = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << names.index(name)).cast("long").alias("bit"))
        for name in policy.rules
    ])
    return (
        by_bits.select("bits", "n", F.inline(each))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_only"),
        )
    )
