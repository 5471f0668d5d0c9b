"""Phrases whose words occur together far more often than chance would have it, per language.

Words become 64-bit ids, and documents runs of ids that end where a phrase must
end.  Counting then goes length by length: a phrase of m + 1 words is a pair of
overlapping phrases of m words, and only pairs of frequent phrases are counted.
The most frequent phrases of a length get ranks; pairs of ranks are dealt to
square tiles, of which the full ones are counted by direct address in a dense
array and the others as sorted coordinates.  Frequent pairs are ranked anew for
the next length.

What the tasks are sent stays the same size for any corpus: the ranks of 8,192
phrases and a bitmap of all frequent ones.  A crowded bitmap lets rare phrases
through; their counts are exact all the same and are dropped afterwards.
Phrases are told apart by their ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm import byte_planes
from duebook.operators.ranking import top_n_per_group

UNKNOWN_LANGUAGE = "und"
ENDS_PIECE = b".,;:!?\n\x0b\x0c\r"
SEPARATES_WORDS = b" \t"

CHUNK_BYTES = 2**21  # text encoded at once
CHUNK_IDS = 2**20  # ids counted at once
SLICE_WORDS = 2**22  # words whose pairs are added up in one group
TILE_BITS = 10
RANKED = 2**13
SLOT_BITS = 16
BITMAP_BITS = 26
_BITMAP_ROW = 2**15  # bits in one row of bitmap_construct_agg

_KIND = np.zeros(256, np.uint8)
_KIND[list(SEPARATES_WORDS)] = 1
_KIND[list(ENDS_PIECE)] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One id, never 0, for two in this order."""
    h = left * np.uint64(0xBF58476D1CE4E5B9) + (right ^ (right >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) | np.uint64(1)


# --- From texts to ids ------------------------------------------------------------------------

# A row is a distinct word of a chunk of texts, or the whole chunk as a run of places in its sorted ids.
RUN = "ids binary, places binary, length int, distinct int"
ENCODED = f"lang string, word string, id bigint, n bigint, run struct<{RUN}>"
_RUN_ARROW = pa.struct([("ids", pa.binary()), ("places", pa.binary()), ("length", pa.int32()), ("distinct", pa.int32())])
_ENCODED_ARROW = pa.schema(
    [("lang", pa.string()), ("word", pa.string()), ("id", pa.int64()), ("n", pa.int64()), ("run", _RUN_ARROW)]
)


def pack_run(ids: np.ndarray, places: np.ndarray) -> dict:
    """A run of words, given as ``places`` in ``ids``."""
    return {"ids": byte_planes.pack(ids), "places": byte_planes.pack(places), "length": len(places), "distinct": len(ids)}


def unpack_run(run: dict) -> np.ndarray:
    """The word ids of a run."""
    return byte_planes.unpack(run["ids"], run["distinct"], np.uint64)[byte_planes.unpack(run["places"], run["length"], np.uint32)]


def _cut_points(kind: np.ndarray, starts: np.ndarray) -> list[int]:
    """Where to cut texts laid end to end into chunks: at a document's start or behind a character that ends a piece."""
    cuts = [0]
    while cuts[-1] < len(kind):
        at = cuts[-1] + CHUNK_BYTES
        ends = []
        following = np.searchsorted(starts, at)
        if following < len(starts):
            ends.append(int(starts[following]))
        for low in range(at, len(kind), CHUNK_BYTES):
            found = np.flatnonzero(kind[low : low + CHUNK_BYTES] == 2)
            if len(found):
                ends.append(low + int(found[0]) + 1)
            if len(found) or (ends and ends[0] <= low + CHUNK_BYTES):
                break
        cuts.append(min(ends, default=len(kind)))
    return cuts


def _encode_chunk(data: np.ndarray, kind: np.ndarray, starts: np.ndarray, seeds: np.ndarray, langs: np.ndarray):
    """All words as places among the distinct ids, counted from 1, with a 0 before each piece; then each distinct word's language, first and last byte, id and count."""
    first = np.zeros(len(data), bool)
    first[starts] = True
    word = kind == 0
    begins = word.copy()
    begins[1:] &= ~word[:-1] | first[1:]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | first[1:]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(begin):
        return None
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashed = (sums[end] - sums[begin]) * _powers(_INVERSE, len(data))[begin]
    document = np.searchsorted(starts, begin, side="right") - 1
    ids = mix(hashed, seeds[document])
    pieces = np.cumsum((kind == 2) | first)[begin]
    new_piece = np.ones(len(ids), bool)
    new_piece[1:] = pieces[1:] != pieces[:-1]
    distinct, where, places, counts = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
    run = np.zeros(len(ids) + int(new_piece.sum()), np.uint32)
    run[np.arange(len(ids)) + np.cumsum(new_piece)] = places + 1
    return run, langs[document[where]], begin[where], end[where], distinct, counts


def _texts(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given stretches of bytes as strings."""
    lengths = end - begin
    offsets = np.zeros(len(begin) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    picked = data[np.repeat(begin - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(picked)).cast(pa.string())


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
        names = batch.column("lang").fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
        seed_of = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in names.dictionary.to_pylist()]
        langs = names.indices.to_numpy()
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if offsets[0] == offsets[-1]:
            continue
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        filled = np.flatnonzero(np.diff(offsets))
        starts, langs = offsets[filled] - offsets[0], langs[filled]
        seeds = np.array(seed_of, np.uint64)[langs]
        kind = _KIND[data]
        cuts = _cut_points(kind, starts)
        for low, high in zip(cuts, cuts[1:]):
            # A chunk may begin inside a document, which then starts there.
            a, b = np.searchsorted(starts, low, side="right") - 1, np.searchsorted(starts, high)
            lowered = _LOWER[data[low:high]]
            found = _encode_chunk(lowered, kind[low:high], np.maximum(starts[a:b] - low, 0), seeds[a:b], langs[a:b])
            if found is None:
                continue
            run, lang, begin, end, ids, counts = found
            words = [names.dictionary.take(pa.array(lang)), _texts(lowered, begin, end), ids.view(np.int64), counts, pa.nulls(len(ids), _RUN_ARROW)]
            yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in words], schema=_ENCODED_ARROW)
            yield pa.RecordBatch.from_pylist([{"run": pack_run(np.concatenate([np.zeros(1, np.uint64), ids]), run)}], _ENCODED_ARROW)


# --- Counting pairs ---------------------------------------------------------------------------

# Pairs of one slice of ids, sorted and compressed; and what is left of them when all tasks' counts are added.
PACKED = "slice int, n int, columns array<binary>"
PAIRS = "id bigint, a bigint, b bigint, n bigint"
COARSE_BITS = 24


def _pack(slice_bits: int, ids: np.ndarray, *others: np.ndarray) -> pa.RecordBatch:
    """Rows of ``PACKED``, sorted by id."""
    order = np.argsort(ids)
    columns = [x[order].astype(np.uint64, copy=False) for x in (ids, *others)]
    slices = (columns[0] >> np.uint64(64 - slice_bits)).astype(np.int64)
    bounds = np.searchsorted(slices, np.arange(2**slice_bits + 1))
    rows = []
    for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
        if high > low:
            rows.append({"slice": number, "n": high - low, "columns": [byte_planes.pack(x[low:high]) for x in columns]})
    return pa.RecordBatch.from_pylist(rows, pa.schema([("slice", pa.int32()), ("n", pa.int32()), ("columns", pa.list_(pa.binary()))]))


def _add_up(min_count: int):
    """Add the counts of equal ids in one slice, and keep those that reach ``min_count``."""

    def add(packed: pa.Table) -> pa.Table:
        parts = []
        for row in packed.to_pylist():
            parts.append([byte_planes.unpack(x, row["n"], np.uint64) for x in row["columns"]])
        ids, *others, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        sums = np.add.reduceat(counts[order], first)
        enough = sums >= min_count
        kept = first[enough]
        a, b = (x[order][kept] for x in others) if others else (ids[kept], ids[kept])
        return pa.table({name: x.view(np.int64) for name, x in zip(("id", "a", "b", "n"), (ids[kept], a, b, sums[enough]))})

    return add


class Frequent:
    """The frequent phrases of one length, as every task gets them: a bitmap of all, and the ranks of the most frequent."""

    def __init__(self, bitmap: np.ndarray, most_frequent: np.ndarray):
        self.bitmap = bitmap
        self.ids = most_frequent
        self.slot = np.full(2**SLOT_BITS, -1, np.int32)
        # Where two phrases share a slot, the more frequent one has it; the other is counted without a rank.
        self.slot[(most_frequent >> np.uint64(64 - SLOT_BITS))[::-1]] = np.arange(len(most_frequent), dtype=np.int32)[::-1]

    def contains(self, ids: np.ndarray) -> np.ndarray:
        bit = ids >> np.uint64(64 - BITMAP_BITS)
        return (self.bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def ranks(self, ids: np.ndarray) -> np.ndarray:
        """Each id's rank, or -1."""
        if not len(self.ids):
            return np.full(len(ids), -1, np.int32)
        rank = self.slot[ids >> np.uint64(64 - SLOT_BITS)]
        return np.where(self.ids[rank] == ids, rank, -1)


def _read_frequent(phrases: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The bitmap (8 MB at most) and the ranked ids of ``phrases`` (id, n)."""
    bit = F.shiftrightunsigned("id", 64 - BITMAP_BITS) + 1  # Spark's bitmaps number bits and rows from 1
    rows = phrases.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    bitmap = np.zeros(2**BITMAP_BITS // 8, np.uint8)
    for row in rows.collect():
        low = (row["row"] - 1) * _BITMAP_ROW // 8
        bitmap[low : low + _BITMAP_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    most = phrases.orderBy(F.desc("n"), "id").limit(RANKED).select("id").collect()
    return bitmap, np.array([r["id"] for r in most], np.int64).view(np.uint64)


def count_ranked(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks and their counts, tile by tile."""
    side = 2**TILE_BITS
    tile = ((left >> TILE_BITS) * (RANKED // side) + (right >> TILE_BITS)).astype(np.uint16)
    order = np.argsort(tile, kind="stable")
    inside = ((left % side) * side + right % side)[order]
    bounds = np.searchsorted(tile[order], np.arange((RANKED // side) ** 2 + 1))
    found = []
    for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
        if high - low > side * side // 16:
            dense = np.bincount(inside[low:high], minlength=side * side)
            at = np.flatnonzero(dense)
            counts = dense[at]
        elif high > low:
            at, counts = np.unique(inside[low:high], return_counts=True)
        else:
            continue
        down, across = divmod(number, RANKED // side)
        found.append((at // side + down * side, at % side + across * side, counts))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def join_words(run: np.ndarray, words: int) -> np.ndarray:
    """The id of the phrase of ``words`` words that starts at each place of a run; 0 where the piece ends before."""
    for _ in range(words - 1):
        run = np.where((run[:-1] != 0) & (run[1:] != 0), mix(run[:-1], run[1:]), np.uint64(0))
    return run


def count_pairs(run: np.ndarray, words: int, frequent: Frequent, wanted: Frequent | None = None) -> tuple[np.ndarray, ...]:
    """The phrases one word longer than ``words`` in a run of word ids whose halves are frequent: id, both halves, count.

    With ``wanted``, only phrases that it contains.
    """
    run = join_words(run, words)
    known = (run != 0) & frequent.contains(run)
    at = np.flatnonzero(known[:-1] & known[1:])
    if wanted is not None:
        at = at[wanted.contains(mix(run[at], run[at + 1]))]
    a, b = run[at], run[at + 1]
    rank_a, rank_b = frequent.ranks(a), frequent.ranks(b)
    ranked = (rank_a >= 0) & (rank_b >= 0)
    left, right, counts = count_ranked(rank_a[ranked].astype(np.int64), rank_b[ranked].astype(np.int64))
    a, b = a[~ranked], b[~ranked]
    pairs, where, rest = np.unique(mix(a, b), return_index=True, return_counts=True)
    first, second = frequent.ids[left], frequent.ids[right]
    return (
        np.concatenate([mix(first, second), pairs]), np.concatenate([first, a[where]]), np.concatenate([second, b[where]]),
        np.concatenate([counts, rest]),
    )


def _count(words: int, slice_bits: int, shared, wanted=None):
    """Count pairs in many runs at a time: all of them by the upper 40 bits of their ids, or the ``wanted`` ones in full."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = Frequent(*shared.value)
        chosen = None if wanted is None else Frequent(*wanted.value)

        def counted(runs: list[np.ndarray]) -> pa.RecordBatch:
            ids, a, b, n = count_pairs(np.concatenate(runs), words, frequent, chosen)
            if chosen is not None:
                return _pack(slice_bits, ids, a, b, n)
            return _pack(slice_bits, ids >> np.uint64(COARSE_BITS) << np.uint64(COARSE_BITS), n)

        runs: list[np.ndarray] = []
        for batch in batches:
            for k in range(batch.num_rows):
                runs.append(unpack_run(batch.slice(k, 1).to_pylist()[0]))  # starts with a 0, so runs can be joined
                if sum(map(len, runs)) >= CHUNK_IDS:
                    yield counted(runs)
                    runs = []
        if runs:
            yield counted(runs)

    return count


# --- Scores -----------------------------------------------------------------------------------

# The cut into a first part and a rest that makes the phrase least surprising; of equal ones, that with the shorter first part.
_LOWEST_CUT = """
array_min(transform(first_counts, (l, k) -> named_struct(
    'score', CAST((1000 * CAST(a AS DECIMAL(38, 0)) * n) div (CAST(l AS DECIMAL(38, 0)) * rest_counts[k]) AS BIGINT),
    'k', k, 'l', l, 'r', rest_counts[k])))
"""


def find_collocations(docs: DataFrame, path: str, min_count: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by score, among those that occur ``min_count`` times.

    ``docs`` has ``text`` and ``lang``; NULL texts are empty and NULL languages
    count as ``und``.  Overlapping and repeated occurrences all count.  A
    phrase that occurs only inside a longer one of the same count is left out.
    Encoded texts and the phrases of each length are stored below ``path``.
    """
    spark = docs.sparkSession
    docs.select("lang", "text").mapInArrow(_encode, ENCODED).write.parquet(f"{path}/encoded")
    encoded = spark.read.parquet(f"{path}/encoded")
    words = encoded.filter(F.col("word").isNotNull()).groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))
    words.write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    none = F.array().cast("array<bigint>")
    phrases = words.filter(F.col("n") >= min_count).select(
        "id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n",
        none.alias("first_counts"), none.alias("rest_counts"),
    )
    runs = encoded.filter(F.col("run").isNotNull()).select("run.*")
    # Counts are added slice by slice; with more words there are more slices, not larger ones.
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    slice_bits = min(max((n_words // SLICE_WORDS).bit_length(), 6), 16)
    for length in range(2, longest + 1):
        shared = spark.sparkContext.broadcast(_read_frequent(phrases))

        def count(wanted=None) -> DataFrame:
            packed = runs.mapInArrow(_count(length - 1, slice_bits, shared, wanted), PACKED)
            return packed.groupBy("slice").applyInArrow(_add_up(min_count), PAIRS)

        # Nearly all pairs are rare.  A short form of their ids is enough to find that out; the few others are counted in full.
        candidates = count().select("id", "n")
        candidates.write.parquet(f"{path}/candidates/length={length}")
        candidates = spark.read.parquet(f"{path}/candidates/length={length}").select("id", "n")
        pair = count(spark.sparkContext.broadcast(_read_frequent(candidates))).alias("pair")
        first, second = phrases.alias("first"), phrases.alias("second")
        found = pair.join(first, F.col("pair.a") == F.col("first.id")).join(second, F.col("pair.b") == F.col("second.id"))
        found.select(
            "pair.id", "pair.a", "pair.b", "first.lang",
            F.concat_ws(" ", "first.phrase", "second.last").alias("phrase"),
            "second.last", "pair.n",
            F.concat("first.first_counts", F.array("first.n")).alias("first_counts"),
            F.concat(F.array("second.n"), "second.rest_counts").alias("rest_counts"),
        ).write.parquet(f"{path}/phrases/length={length}")
        phrases = spark.read.parquet(f"{path}/phrases/length={length}")
    phrases = spark.read.parquet(f"{path}/phrases")
    # A phrase inside a longer one of the same count is also inside one that is a word longer.
    same = F.array_compact(F.array(
        F.when(F.element_at("first_counts", -1) == F.col("n"), F.col("a")),
        F.when(F.col("rest_counts")[0] == F.col("n"), F.col("b")),
    ))
    swallowed = phrases.select(F.explode(same).alias("id")).distinct()
    kept = phrases.join(swallowed, "id", "left_anti").withColumnRenamed("n", "a_count")
    scored = (
        kept.join(totals, "lang")
        .select("lang", "phrase", F.col("a_count").alias("a"), "n", "first_counts", "rest_counts")
        .withColumn("cut", F.expr(_LOWEST_CUT))
    )
    rows = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = top_n_per_group(rows, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
