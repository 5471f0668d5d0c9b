"""Removing passages that an earlier document already has, with a difference cover of sampled places.

The question is which 50-byte strings also start in a document with a smaller
id.  As in suffix sorting with a difference cover, few places are sampled, so
that any two equal strings have a shift after which both are at a sampled place:

1. Strings are named by doubling: names of 2, 4, 8 and 16 bytes give names of 24 and of 50.
   Each 50-byte string samples the place in it whose 24 bytes have the smallest name.
   Neighbouring strings mostly share that place and form one stretch, named as a whole.
2. Stretches are sorted by the triple of sampled name, stretch name and document.  A stretch
   that an earlier document has too is repeated as a whole, and a sampled name with one
   stretch only needs no further look.
3. Where a sampled name has several stretches, their 50-byte strings are merged: in the first
   document of each stretch, every string is compared with those of the others.

Names are 64-bit numbers, and strings are compared by two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from duebook.sources.workspace import fresh_run_path

LENGTH = 50
_NAMED = 24
# Strings looked at together: longer texts are cut into pieces, shorter ones joined.
_PIECE = 1 << 16
# The strings of a sampled name in more stretches than this are dealt to several tasks.
_CROWD = 1000
_PARTS = 64
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], dtype=np.uint64)


class _Piece(NamedTuple):
    """Names of the 50-byte strings in some texts, and of the stretches they form.

    ``rows`` tells each stretch's text, ``sizes`` its number of strings, and
    ``starts`` where each string starts in its text.
    """

    starts: np.ndarray
    strings: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray
    samples: np.ndarray
    stretches: np.ndarray


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a * _FACTORS[0]) ^ (b * _FACTORS[1])
    mixed ^= mixed >> np.uint64(29)
    mixed *= _FACTORS[2]
    return mixed ^ (mixed >> np.uint64(32))


def _longer(names: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Names of all strings of ``wanted`` bytes, from those of ``length`` bytes."""
    while length < wanted:
        shift = min(length, wanted - length)
        names = _joined(names[:-shift], names[shift:])
        length += shift
    return names


def _named_piece(rows: list[int], starts: list[int], parts: list[bytes]) -> _Piece:
    data = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint64)
    named = _longer(data, 1, _NAMED)
    strings = _longer(named, _NAMED, LENGTH)
    # The smallest name in each string, with its place in the low bits; the first one of equal names.
    low = np.uint64(4 * _PIECE - 1)
    smallest = (named & ~low) | np.arange(len(named), dtype=np.uint64)
    width, wanted = 1, LENGTH - _NAMED + 1
    while width < wanted:
        shift = min(width, wanted - width)
        smallest = np.minimum(smallest[:-shift], smallest[shift:])
        width += shift
    places = (smallest & low).astype(np.int64)

    sizes = np.array([len(part) for part in parts])
    part = np.repeat(np.arange(len(parts)), sizes)
    inside = part[: len(places)] == part[LENGTH - 1 :]
    at = np.flatnonzero(inside)
    places, strings, part = places[at], strings[at], part[at]
    first = np.flatnonzero((np.diff(places, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    offsets = np.array(starts) - (np.cumsum(sizes) - sizes)
    sizes = np.diff(first, append=len(places))
    shape = ((places[first] - at[first]) * LENGTH + sizes).astype(np.uint64)
    return _Piece(
        starts=at + offsets[part],
        strings=strings,
        rows=np.array(rows)[part[first]],
        sizes=sizes,
        samples=named[places[first]],
        stretches=_joined(_joined(strings[first], strings[first + sizes - 1]), shape),
    )


def _pieces(texts: pa.Array) -> Iterator[_Piece]:
    """All strings of the texts.  Where a text is cut depends on nothing but the text."""
    rows, starts, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        body = text.as_py()
        for start in range(0, len(body) - LENGTH + 1, _PIECE):
            rows.append(row)
            starts.append(start)
            parts.append(body[start : start + _PIECE + LENGTH - 1])
            size += len(parts[-1])
            if size >= _PIECE:
                yield _named_piece(rows, starts, parts)
                rows, starts, parts, size = [], [], [], 0
    if parts:
        yield _named_piece(rows, starts, parts)


def _of_row(names: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Names that differ between the texts of a batch."""
    return _joined(names, rows.astype(np.uint64))


class _Listed:
    """The names that each text of a batch has in its list, sorted once for all pieces."""

    def __init__(self, lists: pa.Array):
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        names = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        self.names = np.sort(_of_row(names, np.repeat(np.arange(len(lists)), sizes)))
        # The low bits tell most other names apart at once.
        self.low = np.uint64((1 << (4 * len(names)).bit_length()) - 1)
        self.seen = np.zeros(int(self.low) + 1, dtype=bool)
        self.seen[self.names & self.low] = True

    def holds(self, names: np.ndarray, rows: np.ndarray) -> np.ndarray:
        own = _of_row(names, rows)
        found = self.seen[own & self.low]
        some = own[found]
        found[found] = self.names[np.minimum(np.searchsorted(self.names, some), len(self.names) - 1)] == some
        return found


def _distinct(names: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where each text first has each of its names, in the order of the texts.

    Neighbours then share a document and mostly a sampled name, so that they take little room when they are shuffled.
    """
    return np.sort(np.unique(_of_row(names, rows), return_index=True)[1])


def _batch(doc_ids: pa.Array, rows: np.ndarray, **names: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"doc_id": doc_ids.take(pa.array(rows)), **{k: v.view(np.int64) for k, v in names.items()}})


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in _pieces(batch.column(1)):
            at = _distinct(piece.stretches, piece.rows)
            yield _batch(batch.column(0), piece.rows[at], sample=piece.samples[at], stretch=piece.stretches[at])


def _unsettled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted, crowded = _Listed(batch.column(2)), _Listed(batch.column(3))
        for piece in _pieces(batch.column(1)):
            some = wanted.holds(piece.stretches, piece.rows)
            rows, samples = (np.repeat(x[some], piece.sizes[some]) for x in (piece.rows, piece.samples))
            strings = piece.strings[np.repeat(some, piece.sizes)]
            spread = np.repeat(crowded.holds(piece.stretches, piece.rows)[some], piece.sizes[some])
            part = np.where(spread, strings % np.uint64(_PARTS), np.uint64(0))
            at = _distinct(strings, rows)
            yield _batch(batch.column(0), rows[at], sample=samples[at], part=part[at], string=strings[at])


def _without(body: bytes, starts: np.ndarray) -> dict:
    change = np.zeros(len(body) + 1, dtype=np.int64)
    change[starts] += 1
    change[starts + LENGTH] -= 1
    gone = np.cumsum(change)[:-1] > 0
    return {
        "n_bytes": len(body),
        "n_removed": int(gone.sum()),
        "n_spans": int(np.count_nonzero(np.diff(gone, prepend=False) & gone)),
        "kept": np.frombuffer(body, dtype=np.uint8)[~gone].tobytes(),
    }


_KEPT = (
    StructType().add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType()).add("kept", BinaryType())
)


@F.arrow_udf(_KEPT)
def _kept(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    for bodies, stretches, strings in batches:
        repeated, merged = _Listed(stretches), _Listed(strings)
        # Texts in which nothing is listed need no names.
        some = pc.is_valid(stretches)
        texts = pc.if_else(some, bodies, pa.scalar(b"", type=bodies.type))
        rows, starts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for piece in _pieces(texts):
            row = np.repeat(piece.rows, piece.sizes)
            gone = np.repeat(repeated.holds(piece.stretches, piece.rows), piece.sizes)
            gone |= merged.holds(piece.strings, row)
            rows.append(row[gone])
            starts.append(piece.starts[gone])
        ends = np.searchsorted(np.concatenate(rows), np.arange(1, len(bodies)))
        parts = np.split(np.concatenate(starts), ends)
        yield pa.array([_without(body.as_py(), part) for body, part in zip(bodies, parts, strict=False)], type=kind)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of 50-byte strings that also start in one with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the remaining bytes of the UTF-8 text).  A NULL text
    is empty.  Strings overlap, do not cross documents, and are judged on the
    texts as given.  Rows that repeat an id are each compared with smaller ids
    only; a row without id keeps its text and takes nothing from others.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    known = docs.filter(F.col("doc_id").isNotNull() & (F.octet_length("body") >= LENGTH))

    sample, stretch = Window.partitionBy("sample"), Window.partitionBy("sample", "stretch")
    sampled = (
        known.mapInArrow(_sampled, "doc_id bigint, sample bigint, stretch bigint")
        .repartition("sample")
        .sortWithinPartitions("sample", "stretch")
        .select(
            "doc_id",
            "stretch",
            F.min("doc_id").over(stretch).alias("first_id"),
            (F.min("doc_id").over(sample) < F.max("doc_id").over(sample)).alias("shared"),
            (F.min("stretch").over(sample) < F.max("stretch").over(sample)).alias("varied"),
            (F.count("*").over(sample) > _CROWD).alias("crowded"),
        )
        .filter("shared and (varied or doc_id > first_id)")
    )
    path = fresh_run_path(spark, "repeated-stretches")
    is_first = F.col("doc_id") == F.col("first_id")
    sampled.groupBy("doc_id").agg(
        F.collect_set(F.when(~is_first, F.col("stretch"))).alias("repeated"),
        F.collect_set(F.when(is_first, F.col("stretch"))).alias("first_seen"),
        F.collect_set(F.when(is_first & F.col("crowded"), F.col("stretch"))).alias("crowded"),
    ).write.parquet(path)
    stretches = spark.read.parquet(path)

    strings = (
        known.join(stretches.filter(F.size("first_seen") > 0).select("doc_id", "first_seen", "crowded"), "doc_id")
        .mapInArrow(_unsettled, "doc_id bigint, sample bigint, part bigint, string bigint")
        .repartition("sample", "part")
        .select("doc_id", "string", F.min("doc_id").over(Window.partitionBy("sample", "part", "string")).alias("first_id"))
        .filter("doc_id > first_id")
        .groupBy("doc_id")
        .agg(F.collect_set("string").alias("strings"))
    )
    repeats = stretches.select("doc_id", "repeated").join(strings, "doc_id", "left")
    return docs.join(repeats, "doc_id", "left").select("doc_id", _kept("body", "repeated", "strings").alias("r")).select(
        "doc_id", "r.*"
    )
