"""Near-duplicate documents by consistent weighted sampling.

A document is a weighted set of shingles, runs of five lower-cased words, with
weights of the kind term frequency times inverse document frequency.  Improved
consistent weighted sampling draws samples that two documents share with the
probability of their weighted Jaccard similarity.  Samples are banded into
buckets; documents that meet in a bucket are candidates, and their weighted
Jaccard similarity decides.

Documents with the same words are one text from the start.  In a bucket, each
text is first compared with the one that meets the most texts overall, which
joins most copies.  Texts of a bucket that are in different classes after that
are all compared with each other.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.components import connected_components
from duebook.llm.count_tables import count_table
from duebook.sources.workspace import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 14, 4
_SAMPLES = BANDS * BAND_SAMPLES
# Document frequencies are counted for hashed shingles; weights tell apart only the
# shingles found in over a tenth, over a hundredth and in fewer of the documents.
_COUNTERS = 1 << 20
_WEIGHTS = np.array([1.10, 1.05, 1.0])
_DRAWS = 1 << 12
# The texts of a large bucket are paired in blocks of about this many by this many.
_BLOCK = 256
_COLUMNS = 1 << 12

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _HALF)) * _MIX
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def shingles(text: str | None) -> np.ndarray:
    """A hash for each run of five words; a shorter text that has words is one run."""
    words = (text or "").encode("utf-8").translate(_LOWER).split()
    hashes = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    n = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    runs = np.full(n, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, dtype=np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        runs = _mixed(runs + hashes[k : k + n])
    return runs


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _count(counts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
    for batch in batches:
        for text in batch.column(0):
            counts[_counter(shingles(text.as_py()))] += 1  # once for each document, however often it has the shingle


def rarity_levels(docs: DataFrame) -> np.ndarray:
    """For each hashed shingle how rare it is: 0 rare, 1 in over a hundredth of all documents, 2 in over a tenth."""
    found = count_table(docs.select("text"), _COUNTERS, _count)
    n = max(docs.count(), 1)
    return (found * 100 > n).astype(np.int8) + (found * 10 > n)


def weighted_shingles(text: str | None, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of a text in order, how often it has each, and how rare each is."""
    hashes, times = np.unique(shingles(text), return_counts=True)
    return hashes, times, levels[_counter(hashes)]


class Sampler:
    """Draws consistent weighted samples.

    Each shingle's random numbers are those of one of 4,096 draws, chosen by
    its hash.  The values to compare are worked out beforehand for shingles that a
    text has once; shingles that share a draw are told apart by their hash.
    """

    def __init__(self) -> None:
        rng = np.random.default_rng(5)
        shape = (_DRAWS, _SAMPLES)
        self.r = rng.gamma(2.0, size=shape)
        self.log_c = np.log(rng.gamma(2.0, size=shape))
        self.beta = rng.uniform(size=shape)
        once = [self._values(np.full(_DRAWS, w), slice(None)) for w in _WEIGHTS]
        self.step = np.concatenate([x[0] for x in once])
        self.value = np.concatenate([x[1] for x in once])

    def _values(self, weights: np.ndarray, draws) -> tuple[np.ndarray, np.ndarray]:
        r, beta = self.r[draws], self.beta[draws]
        step = np.floor(np.log(weights)[:, None] / r + beta)
        return step.astype(np.int32), (self.log_c[draws] - r * (step - beta + 1)).astype(np.float32)

    def sample(self, hashes: np.ndarray, times: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """One 64-bit sample for each draw; ``hashes`` must not be empty."""
        best = np.full(_SAMPLES, np.inf, dtype=np.float32)
        chosen = np.zeros(_SAMPLES, dtype=np.uint64)
        draws = (hashes & np.uint64(_DRAWS - 1)).astype(np.int64)
        columns = np.arange(_SAMPLES)
        more = times > 1
        groups = [(np.flatnonzero(~more), False), (np.flatnonzero(more), True)]
        for members, several in groups:
            for at in range(0, len(members), 2048):
                some = members[at : at + 2048]
                if several:
                    step, value = self._values(times[some] * _WEIGHTS[levels[some]], draws[some])
                    low = value.argmin(axis=0)
                    least, steps = value[low, columns], step[low, columns]
                else:
                    rows = levels[some] * np.int64(_DRAWS) + draws[some]
                    value = self.value.take(rows, axis=0)
                    low = value.argmin(axis=0)
                    least, steps = value[low, columns], self.step[rows[low], columns]
                better = least < best
                best = np.where(better, least, best)
                chosen = np.where(better, _mixed(hashes[some][low] + steps.astype(np.uint64)), chosen)
        return chosen


def _bands(samples: np.ndarray) -> np.ndarray:
    """One hash for each band and, for closer pairs, one for each two neighbouring bands."""
    rows = samples.reshape(BANDS, BAND_SAMPLES)
    single = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_SAMPLES):
        single = _mixed(single + rows[:, k])
    return np.concatenate([single, _mixed(single + np.roll(single, 1) * _MIX)]).view(np.int64)


def _signer(levels: np.ndarray):
    @F.arrow_udf("struct<key:binary,bands:array<bigint>>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sampler = Sampler()
        kind = pa.struct([("key", pa.binary()), ("bands", pa.list_(pa.int64()))])
        for texts in batches:
            signed = []
            for text in texts:
                text = text.as_py() or ""
                words = b" ".join(text.encode("utf-8").translate(_LOWER).split())
                if not words:
                    signed.append({"key": None, "bands": None})
                    continue
                bands = _bands(sampler.sample(*weighted_shingles(text, levels)))
                signed.append({"key": hashlib.md5(words).digest(), "bands": bands})
            yield pa.array(signed, type=kind)

    return sign


def weighted_jaccard(a: tuple, b: tuple) -> float:
    """Shared weight over joint weight of two results of ``weighted_shingles``."""
    (hashes, times, levels), (others, other_times, other_levels) = a, b
    weights, other_weights = times * _WEIGHTS[levels], other_times * _WEIGHTS[other_levels]
    _, i, j = np.intersect1d(hashes, others, assume_unique=True, return_indices=True)
    shared = np.minimum(weights[i], other_weights[j]).sum()
    joint = weights.sum() + other_weights.sum() - shared
    return float(shared / joint) if joint else 0.0


def _comparer(levels: np.ndarray):
    @F.arrow_udf("double")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last, known = None, None
        for texts, centres in batches:
            found = []
            for text, centre in zip(texts.to_pylist(), centres.to_pylist(), strict=True):
                if last is None or centre != last:
                    last, known = centre, weighted_shingles(centre, levels)
                found.append(weighted_jaccard(weighted_shingles(text, levels), known))
            yield pa.array(found, type=pa.float64())

    return compare


def similarities(texts: list[tuple], others: list[tuple]) -> np.ndarray:
    """The ``weighted_jaccard`` of each of ``texts`` with each of ``others``."""

    def features(members: list[tuple]) -> tuple[np.ndarray, ...]:
        # A shingle that a text has three times is three features, so that shared features add up to the smaller count.
        hashes, times, levels = (np.concatenate([m[k] for m in members]) for k in range(3))
        owner = np.repeat(np.repeat(np.arange(len(members)), [len(m[0]) for m in members]), times)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        weights = np.repeat(_WEIGHTS[levels], times)
        total = np.bincount(owner, weights=weights, minlength=len(members))
        return _mixed(np.repeat(hashes, times) + nth.astype(np.uint64) * _MIX), owner, weights, total

    (a, owner_a, weights, total_a), (b, owner_b, _, total_b) = features(texts), features(others)
    common = np.intersect1d(a, b)
    in_a, in_b = np.isin(a, common), np.isin(b, common)
    place_a, place_b = np.searchsorted(common, a[in_a]), np.searchsorted(common, b[in_b])
    owner_a, owner_b, weights = owner_a[in_a], owner_b[in_b], weights[in_a]
    shared = np.zeros((len(texts), len(others)))
    for at in range(0, len(common), _COLUMNS):
        width = min(_COLUMNS, len(common) - at)
        left, right = np.zeros((len(texts), width)), np.zeros((len(others), width))
        here = (place_a >= at) & (place_a < at + width)
        left[owner_a[here], place_a[here] - at] = weights[here]
        here = (place_b >= at) & (place_b < at + width)
        right[owner_b[here], place_b[here] - at] = 1
        shared += left @ right.T
    return shared / np.maximum(total_a[:, None] + total_b - shared, 1e-9)


def _joiner(levels: np.ndarray, similarity: float):
    def join(block: pa.Table) -> pa.Table:
        outside = np.array(block["outside"].to_pylist())
        ids, classes = block["text_id"].to_pylist(), block["class_id"].to_pylist()
        sets = [weighted_shingles(text, levels) for text in block["text"].to_pylist()]
        rows, columns = np.flatnonzero(outside), np.flatnonzero(~outside)
        links, parent = [], {c: c for c in classes}

        def root(c):
            while parent[c] != c:
                parent[c] = c = parent[parent[c]]
            return c

        if len(rows) and len(columns):
            # Rounding must not part a pair that lies exactly at the limit.
            close = similarities([sets[k] for k in rows], [sets[k] for k in columns]) >= similarity - 1e-12
            for i, j in zip(*np.nonzero(close), strict=True):
                one, other = rows[i], columns[j]
                if (x := root(classes[one])) != (y := root(classes[other])):
                    parent[x] = y
                    links.append((max(ids[one], ids[other]), min(ids[one], ids[other])))
        return pa.table({"a": [a for a, _ in links], "b": [b for _, b in links]}, schema=pa.schema([("a", kind(block)), ("b", kind(block))]))

    def kind(block: pa.Table) -> pa.DataType:
        return block.schema.field("text_id").type

    return join


def _links_across_classes(members: DataFrame, centres: DataFrame, roots: DataFrame, bodies: DataFrame, join) -> DataFrame:
    """Links ``a``, ``b`` that join classes, after comparing all texts that share a bucket but no class.

    One text of such a pair is outside the class of the bucket's centre, which
    is mostly the largest, so only those outside are compared with all others.
    """
    home = centres.join(roots.withColumnRenamed("text_id", "centre"), "centre", "left")
    home = home.select("bucket", F.coalesce("root", "centre").alias("home"))
    classed = members.join(roots, "text_id", "left").join(home, "bucket")
    classed = classed.select("bucket", "text_id", F.coalesce("root", "text_id").alias("class_id"), "home")
    is_outside = F.col("class_id") != F.col("home")
    # In a bucket of two, the centre has met the other text already.
    sizes = classed.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if(is_outside).alias("n_outside"))
    sizes = sizes.filter("n > 2 AND n_outside > 0").select(
        "bucket", F.ceil(F.col("n_outside") / _BLOCK).alias("n_i"), F.ceil(F.col("n") / _BLOCK).alias("n_j")
    )
    mixed = classed.join(sizes, "bucket")

    def block(n: str):
        return F.pmod(F.xxhash64("text_id"), F.col(n))

    def every_block(n: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    columns = ("text_id", "class_id")
    rows = mixed.filter(is_outside).select("bucket", block("n_i").alias("i"), every_block("n_j").alias("j"), *columns, F.lit(True).alias("outside"))
    others = mixed.select("bucket", every_block("n_i").alias("i"), block("n_j").alias("j"), *columns, F.lit(False).alias("outside"))
    texts = rows.union(others).join(bodies.withColumnRenamed("doc_id", "text_id"), "text_id")
    kind = members.schema["text_id"].dataType.simpleString()
    return texts.groupBy("bucket", "i", "j").applyInArrow(join, f"a {kind}, b {kind}").distinct().checkpoint()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id``, ``class_id`` and ``n_joining_links``.

    ``class_id`` is the smallest ``doc_id`` of the class.  Documents are in
    one class if their words are the same but for ASCII case, or if a chain of links joins
    them; ``n_joining_links`` counts a text's links among those that were needed to join the classes, not all it has.  A document without
    words (NULL text included) is a class of its own.  Repeated ids are one
    document with several texts: they share a class.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    levels = rarity_levels(docs)
    signed = docs.select("doc_id", _signer(levels)("text").alias("s")).select("doc_id", "s.key", "s.bands").checkpoint()
    copies = signed.filter("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("text_id"), F.min("bands").alias("bands"))
    texts = copies.select("text_id", F.explode("bands").alias("bucket"))

    # What each text meets, over all buckets.  The original of many edited copies meets the most.
    buckets = texts.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = texts.join(buckets, "bucket").checkpoint()
    central = members.groupBy("text_id").agg(F.sum("n").alias("met"))
    ranked = members.join(central, "text_id").select("bucket", "text_id", F.struct("met", (-F.col("text_id")).alias("first")).alias("rank"))
    centres = ranked.groupBy("bucket").agg((-F.max("rank")["first"]).alias("centre")).checkpoint()
    pairs = members.join(centres, "bucket").filter("text_id != centre").select("text_id", "centre").distinct().checkpoint()

    # Only texts that have a candidate are kept for comparison.
    wanted = pairs.select("text_id").union(pairs.select("centre")).distinct().withColumnRenamed("text_id", "doc_id")
    bodies = docs.join(wanted, "doc_id", "left_semi").checkpoint()
    to_centres = (
        pairs.join(bodies.withColumnRenamed("doc_id", "text_id"), "text_id")
        .join(bodies.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text")), "centre")
        .select("text_id", "centre", _comparer(levels)("text", "centre_text").alias("similarity"))
        .filter(F.col("similarity") >= similarity)
        .select(F.col("text_id").alias("a"), F.col("centre").alias("b"))
        .distinct()
        .checkpoint()
    )
    roots = connected_components(to_centres).withColumnRenamed("node", "text_id")
    across = _links_across_classes(members, centres, roots, bodies, _joiner(levels, similarity))
    joined = roots.select(F.col("text_id").alias("a"), F.col("root").alias("b")).union(across)
    roots = connected_components(joined).withColumnRenamed("node", "text_id")
    links = to_centres.union(across)
    degree = links.select(F.explode(F.array("a", "b")).alias("text_id")).groupBy("text_id").agg(F.count("*").alias("n_joining_links"))
    classes = copies.select("key", "text_id").join(roots, "text_id", "left").join(degree, "text_id", "left")
    classes = classes.select("key", F.coalesce("root", "text_id").alias("class_id"), "n_joining_links")
    return (
        signed.select("doc_id", "key")
        .join(classes, "key", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_joining_links", F.lit(0)).alias("n_joining_links"))
    )
