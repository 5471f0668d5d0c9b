"""Credentials in running text: plain patterns, and formats learnt from what the patterns find.

Three patterns find credentials by their surroundings or spelling: values
assigned to words such as ``password``, access keys and long hexadecimal runs.
What they find are labelled examples.  For each kind, and for ordinary text, a
probabilistic automaton is inferred: a tree of all examples' prefixes whose
states are merged wherever their continuations agree within the bounds of
chance.  Any other run of credential characters is then a secret of the format
that makes it likelier than ordinary text does by a wide margin.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans at one place are listed; LEARNT is for spans found by format.
ASSIGN, ACCESS, HEX, LEARNT = "assign", "access", "hex", "format"
KINDS = (ASSIGN, ACCESS, HEX, LEARNT)
PLAIN = "plain"

# Pattern, the group that holds the credential, and its least length.
PATTERNS = {
    ASSIGN: (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ACCESS: (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    HEX: (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
CANDIDATE_LENGTH = 16

# Examples taken of each kind, and the longest one that an automaton learns from.
EXAMPLES = 512
EXAMPLE_LENGTH = 128
# Candidates must be e**MARGIN times likelier as a credential than as ordinary text.
MARGIN = 12.0

SPAN = "array<struct<kind: string, start: int, end: int>>"
_SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def pattern_spans(text: str) -> list[tuple[int, str, int, str]]:
    """(start, kind, end, credential) of everything the patterns find."""
    return [
        (match.start(), kind, match.end(), match[group])
        for kind, (pattern, group, least) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]


def other_runs(text: str, spans: list[tuple[int, str, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Runs of credential characters that no span touches, as (start, end, run)."""
    taken = sorted((start, end) for start, _, end, _ in spans)
    k = 0
    for match in _RUN.finditer(text):
        start, end = match.span()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            yield start, end, match[0]


# --- Inference --------------------------------------------------------------------------------


class Automaton:
    """A deterministic automaton whose states know how often each character, or the end, followed."""

    END = ""

    def __init__(self, examples: Iterable[str]):
        """The prefix tree of ``examples``."""
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for symbol in example:
                self.counts[state][symbol] = self.counts[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.counts.append({})
                state = self.next[state][symbol]
            self.counts[state][self.END] = self.counts[state].get(self.END, 0) + 1

    def _agree(self, a: int, b: int, doubt: float) -> bool:
        """Whether two states, and all that follows them, could be samples of one distribution (Hoeffding's bound)."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            mine, theirs = self.counts[a], self.counts[b]
            n, m = sum(mine.values()), sum(theirs.values())
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / doubt)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if bound < 1 and any(abs(mine.get(x, 0) / n - theirs.get(x, 0) / m) > bound for x in mine.keys() | theirs.keys()):
                return False
            waiting += [(self.next[a][x], self.next[b][x]) for x in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a tree's counts to the states that its characters lead to from ``into``."""
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            for symbol, count in self.counts[state].items():
                self.counts[into][symbol] = self.counts[into].get(symbol, 0) + count
            for symbol, after in self.next[state].items():
                if symbol in self.next[into]:
                    waiting.append((self.next[into][symbol], after))
                else:
                    self.next[into][symbol] = after

    def merged(self, doubt: float = 0.05) -> Automaton:
        """Merge each state into the first settled one that it agrees with; what agrees with none is settled itself."""
        settled = [0]
        while True:
            known = set(settled)
            border = [(s, x, t) for s in settled for x, t in self.next[s].items() if t not in known]
            if not border:
                return self
            # The most travelled state tells most about what follows it.
            state, symbol, target = max(border, key=lambda edge: (self.counts[edge[0]][edge[1]], edge[1]))
            same = next((s for s in settled if self._agree(s, target, doubt)), None)
            if same is None:
                settled.append(target)
            else:
                self.next[state][symbol] = same
                self._fold(same, target)

    def score(self, text: str) -> float:
        """Log-likelihood of ``text``; a character never seen in a state is unlikely there and leads nowhere else."""
        state, total = 0, 0.0
        for symbol in (*text, self.END):
            counts = self.counts[state]
            total += math.log((counts.get(symbol, 0) + 0.05) / (sum(counts.values()) + 0.05 * 70))
            state = self.next[state].get(symbol, state)
        return total

    def compact(self) -> Automaton:
        """Forget states that nothing leads to any more."""
        order = [0]
        for state in order:
            order += [t for t in dict.fromkeys(self.next[state].values()) if t not in order]
        number = {state: k for k, state in enumerate(order)}
        self.counts = [self.counts[s] for s in order]
        self.next = [{x: number[t] for x, t in self.next[s].items()} for s in order]
        return self


def infer_formats(examples: dict[str, list[str]]) -> dict[str, Automaton]:
    """An automaton for each kind's examples."""
    return {kind: Automaton(sorted(values)).merged().compact() for kind, values in examples.items() if values}


def is_secret(run: str, formats: dict[str, Automaton], margin: float = MARGIN) -> bool:
    """Whether a credential format explains ``run`` far better than ordinary text does."""
    credentials = [automaton.score(run) for kind, automaton in formats.items() if kind != PLAIN]
    return bool(credentials) and PLAIN in formats and max(credentials) - formats[PLAIN].score(run) > margin


# --- On Spark ---------------------------------------------------------------------------------

EXAMPLE = "kind string, slot int, hash bigint, value string"


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each kind and slot, the value with the smallest hash."""
    for batch in batches:
        values = set()
        for text in batch.column("text").to_pylist():
            if text:
                spans = pattern_spans(text)
                values.update((kind, value) for _, kind, _, value in spans)
                values.update((PLAIN, run) for _, _, run in other_runs(text, spans))
        best: dict[tuple[str, int], tuple[int, str]] = {}
        for kind, value in values:
            if len(value) <= EXAMPLE_LENGTH:
                number = zlib.crc32(value.encode())
                slot = (kind, number % EXAMPLES)
                best[slot] = min(best.get(slot, (2**32, "")), (number, value))
        rows = [{"kind": kind, "slot": slot, "hash": number, "value": value} for (kind, slot), (number, value) in best.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.string()), ("slot", pa.int32()), ("hash", pa.int64()), ("value", pa.string())]))


def learn_formats(docs: DataFrame) -> dict[str, Automaton]:
    """Infer the automata from up to ``EXAMPLES`` distinct values of each kind, drawn evenly from all documents by hash."""
    found = docs.select("text").mapInArrow(_examples, EXAMPLE)
    chosen = found.groupBy("kind", "slot").agg(F.min(F.struct("hash", "value")).alias("least")).select("kind", "least.value")
    examples: dict[str, list[str]] = {}
    for row in chosen.collect():  # four kinds of 512 short values at most
        examples.setdefault(row["kind"], []).append(row["value"])
    return infer_formats(examples)


def find_secrets(docs: DataFrame, formats: dict[str, Automaton] | None = None) -> DataFrame:
    """Add ``secrets``: the spans (kind, start, end in characters) of all credentials in ``text``, in order of their start.

    NULL and empty texts have none.  Spans of different kinds may overlap; those
    found by format touch no other.  A column of the same name is replaced.
    """
    formats = learn_formats(docs) if formats is None else formats

    @F.arrow_udf(SPAN)
    def spans_of(texts: pa.Array) -> pa.Array:
        known: dict[str, bool] = {}
        out = []
        for text in texts.to_pylist():
            spans = pattern_spans(text) if text else []
            found = [(start, KINDS.index(kind), end) for start, kind, end, _ in spans]
            for start, end, run in other_runs(text, spans) if text else ():
                if len(run) >= CANDIDATE_LENGTH:
                    if run not in known:
                        known[run] = is_secret(run, formats)
                    if known[run]:
                        found.append((start, KINDS.index(LEARNT), end))
            out.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)])
        return pa.array(out, _SPAN_ARROW)

    return docs.withColumn("secrets", spans_of("text"))
