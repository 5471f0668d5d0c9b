"""Finding passages of benchmark items in documents with one Aho-Corasick automaton.

Documents and items are normalised alike: ASCII letters lower-cased, and words
are runs of ASCII letters and digits and of all characters beyond ASCII.  The
automaton holds every window of consecutive item words; a document is scanned
once, and what is found is mapped back to places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each byte of UTF-8 text to its normalised form; what separates words becomes a space.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LEAKS = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("items", pa.list_(pa.string())),
    (
        "spans",
        pa.list_(pa.struct([
            ("first_word", pa.int64()),
            ("last_word", pa.int64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
        ])),
    ),
])
_LEAKS_SQL = (
    "struct<n_words:bigint,n_hit:bigint,items:array<string>,"
    "spans:array<struct<first_word:bigint,last_word:bigint,start:bigint,end:bigint>>>"
)


def normal_words(text: str) -> list[str]:
    """The normalised words, each as one character per UTF-8 byte."""
    return text.encode("utf-8").translate(_NORMAL).decode("latin-1").split(" ")


def _joined(text: str) -> str:
    return " ".join(["", *filter(None, normal_words(text)), ""])


def automaton(items: list[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton:
    """Every window of every item as a pattern; its value is the window's word count and the ids of its items."""
    patterns: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = _joined(text or "").split()
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            pattern = " ".join(["", *words[k : k + size], ""])
            patterns.setdefault(pattern, (size, set()))[1].update([] if item is None else [item])
    found = ahocorasick.Automaton()
    for pattern, (size, ids) in patterns.items():
        found.add_word(pattern, (size, frozenset(ids)))
    if patterns:
        found.make_automaton()
    return found


def leaks_in(text: str | None, patterns: ahocorasick.Automaton) -> dict:
    """What ``LEAKS`` holds for one text: hit words, items, and the merged runs of hit words with their place."""
    line = _joined(text or "")
    n_words = max(line.count(" ") - 1, 0)
    items: set[str] = set()
    runs: list[list[int]] = []
    seen_to, seen = 0, 0
    for end, (size, ids) in patterns.iter(line) if n_words and len(patterns) else ():
        seen += line.count(" ", seen_to, end)
        seen_to = end
        first, last = seen - size, seen - 1
        items |= ids
        # Matches come in order of their last word, so only the latest runs can overlap a new one.
        while runs and runs[-1][1] >= first - 1:
            first = min(first, runs.pop()[0])
        runs.append([first, last])
    spans = []
    if runs:
        places = [m.span() for m in _WORD.finditer(text)]
        spans = [
            {"first_word": a, "last_word": b, "start": places[a][0], "end": places[b][1]} for a, b in runs
        ]
    return {"n_words": n_words, "n_hit": sum(b - a + 1 for a, b in runs), "items": sorted(items), "spans": spans}


def _scan(items: list[tuple[str | None, str | None]], window: int):
    @F.arrow_udf(_LEAKS_SQL)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns = automaton(items, window)
        for texts in batches:
            yield pa.array([leaks_in(text.as_py(), patterns) for text in texts], type=LEAKS)

    return scan


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_item_chars: int = 1_000_000) -> DataFrame:
    """``docs`` with a column ``leaks``: word count, hit words, item ids, and the runs of hit words.

    A window is ``window`` consecutive words of an item; an item of fewer
    words, but not none, is one window.  Items need ``item_id`` and ``text``.
    A NULL text has no words, a NULL id is not listed, and items or documents
    that repeat are each treated in full.  An existing ``leaks`` is replaced.

    The items are sent to every task, so they are taken in parts of about
    ``max_item_chars`` characters.  Benchmarks normally fit in one part; each
    further part scans the documents again, and the results are merged.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_parts = total // max_item_chars + 1
    part = F.pmod(F.xxhash64("id", "text"), F.lit(n_parts))
    docs = docs.drop("leaks")
    for k in range(n_parts):
        chosen = [(row["id"], row["text"]) for row in items.filter(part == k).collect()]
        scanned = _scan(chosen, window)(F.col("text"))
        if k == 0:
            docs = docs.withColumn("leaks", scanned)
        else:
            merge = F.udf(merge_leaks, _LEAKS_SQL)
            docs = docs.checkpoint().withColumn("leaks", merge("leaks", scanned))
    return docs


def merge_leaks(a, b) -> dict:
    """The leaks of one text found with two sets of items."""
    runs: list[dict] = []
    for span in sorted((s.asDict() for s in [*a["spans"], *b["spans"]]), key=lambda s: s["first_word"]):
        if runs and runs[-1]["last_word"] >= span["first_word"] - 1:
            if span["last_word"] > runs[-1]["last_word"]:
                runs[-1] |= {"last_word": span["last_word"], "end": span["end"]}
        else:
            runs.append(span)
    return {
        "n_words": a["n_words"],
        "n_hit": sum(s["last_word"] - s["first_word"] + 1 for s in runs),
        "items": sorted({*a["items"], *b["items"]}),
        "spans": runs,
    }
