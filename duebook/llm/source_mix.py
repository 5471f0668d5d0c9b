"""Mixing sources to target weights.

The words of each source, taken in order of a hash of the documents, are packed into
blocks of fixed length.  Output shards are filled with slots; how many slots of
a shard go to which source is drawn from a multinomial distribution.  A
source's slots run through a pseudorandom permutation of its blocks again and
again, so every block is used equally often, give or take one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.sources.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 20
MAX_REPEATS = 3


def mix_targets(sizes: dict[str | None, int], weights: Sequence[float]) -> dict[str | None, float]:
    """How many words each source should give.

    Sources in code-point order, NULL last, take the weights in turn.  All
    targets add up to all sizes, but none is above ``MAX_REPEATS`` times its
    source's size; what is above is shared by weight among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    left = float(sum(sizes.values()))
    targets: dict[str | None, float] = {}
    open_ = names
    while open_:
        unit = left / sum(weight[n] for n in open_)
        full = [n for n in open_ if weight[n] * unit > MAX_REPEATS * sizes[n]]
        if not full:
            return targets | {n: weight[n] * unit for n in open_}
        for name in full:
            targets[name] = float(MAX_REPEATS * sizes[name])
            left -= targets[name]
        open_ = [n for n in open_ if n not in full]
    return targets


def draw_shards(slots: Sequence[int], seed: int, shard_slots: int = SHARD_SLOTS) -> np.ndarray:
    """Slots of each source (columns) in each shard (rows).

    Each shard is a multinomial draw by what the sources have left, so the
    columns add up to ``slots`` exactly and no block is used too often.
    """
    left = np.array(slots, dtype=np.int64)
    rng = np.random.default_rng(seed)
    shards = []
    while left.sum() > 0:
        size = min(shard_slots, int(left.sum()))
        drawn = np.zeros_like(left)
        while (missing := size - int(drawn.sum())) > 0:
            rest = left - drawn
            drawn = np.minimum(drawn + rng.multinomial(missing, rest / rest.sum()), left)
        shards.append(drawn)
        left -= drawn
    return np.array(shards, dtype=np.int64).reshape(len(shards), len(slots))


def _permutation(n: int, rng: np.random.Generator) -> tuple[int, int]:
    """``a`` and ``c`` for which ``(a * i + c) % n`` runs through all of [0, n), with products below 2**63."""
    while True:
        a = int(rng.integers(1, max(2, min(n, 2**62 // max(n, 1)))))
        if np.gcd(a, n) == 1:
            return a, int(rng.integers(0, max(n, 1)))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``mix_key`` and ``mix_rank``, which with ``doc_id`` tell all rows apart, equal ones included."""
    same = Window.partitionBy("doc_id", "mix_key").orderBy("mix_key")
    return docs.withColumn("mix_rank", F.row_number().over(same))


def _key() -> Column:
    return F.xxhash64("doc_id", "source", "text").alias("mix_key")


def _slots(spark: SparkSession, slots: Sequence[int], blocks: Sequence[int], seed: int) -> DataFrame:
    """One row for each slot of the mix: ``shard``, ``source_no`` and the ``block`` that fills it."""
    runs, taken = [], [0] * len(slots)
    for shard, drawn in enumerate(draw_shards(slots, seed)):
        for source, n in enumerate(drawn.tolist()):
            while n:
                # A run ends with the shard or with the pass through the source's blocks.
                turn, first = divmod(taken[source], blocks[source])
                length = min(n, blocks[source] - first)
                a, c = _permutation(blocks[source], np.random.default_rng([seed, source, turn]))
                runs.append((shard, source, blocks[source], a, c, first, first + length - 1))
                taken[source] += length
                n -= length
    schema = "shard int, source_no int, n bigint, a bigint, c bigint, first bigint, last bigint"
    each = spark.createDataFrame(runs, schema).withColumn("i", F.explode(F.sequence("first", "last")))
    return each.select("shard", "source_no", F.expr("(a * i + c) % n").alias("block"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """How much of each document a mix of the sources takes.

    Returns for each row of ``docs`` (``doc_id``, ``source``, ``text``):
    ``doc_id``, ``mix_key``, ``mix_rank``, ``size`` (words; NULL text: 0),
    ``source_size``, ``target``, ``taken`` (words, repeats counted) and
    ``pieces``: its runs of words in order, with how often the mix uses each.
    The same rows and seed give the same mix, however they are partitioned.
    Sources are few, as each has a weight; their sizes are added up centrally.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    # Texts are read once; what follows works on a few numbers for each document.
    sized = _keyed(docs.select("doc_id", "source", size, _key())).checkpoint()

    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    targets = mix_targets({row["source"]: row["size"] for row in sources}, weights)
    blocks = [-(-row["size"] // BLOCK_WORDS) for row in sources]
    slots = [
        round(targets[row["source"]] * n / row["size"]) if row["size"] else 0
        for row, n in zip(sources, blocks, strict=True)
    ]
    known = spark.createDataFrame(
        [(k, row["source"], row["size"], float(targets[row["source"]])) for k, row in enumerate(sources)],
        "source_no int, name string, source_size bigint, target double",
    )
    sized = sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")

    # A document's place in its source's stream of words.  Documents are dealt to small buckets by
    # their key, so that no source is ever ordered as a whole.
    n_buckets = sum(row["n"] for row in sources) // 4096 + 1
    sized = sized.withColumn("bucket", F.pmod("mix_key", F.lit(n_buckets)))

    def sum_before(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    buckets = sized.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    buckets = buckets.select(
        "source_no", "bucket", sum_before("words", Window.partitionBy("source_no").orderBy("bucket")).alias("start")
    )
    order = Window.partitionBy("source_no", "bucket").orderBy("mix_key", "doc_id", "mix_rank")
    placed = (
        sized.withColumn("within", sum_before("size", order))
        .join(buckets, ["source_no", "bucket"])
        .withColumn("start", F.col("start") + F.col("within"))
        .drop("within", "bucket")
    )

    uses = _slots(spark, slots, blocks, seed).groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    last = F.col("start") + F.col("size") - 1
    spread = F.explode_outer(
        F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {BLOCK_WORDS}"), F.floor(last / BLOCK_WORDS)))
    )
    first_word = F.greatest(F.col("block") * BLOCK_WORDS, F.col("start")) - F.col("start")
    end_word = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("start") + F.col("size")) - F.col("start")
    pieces = (
        placed.withColumn("block", spread)
        .join(uses, ["source_no", "block"], "left")
        .withColumn("piece", F.struct(first_word.alias("first"), end_word.alias("end"), F.coalesce("uses", F.lit(0)).alias("uses")))
    )
    return pieces.groupBy("doc_id", "mix_key", "mix_rank").agg(
        F.first("size").alias("size"),
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.coalesce(F.sum(F.expr("piece.uses * (piece.end - piece.first)")), F.lit(0)).alias("taken"),
        F.array_sort(F.collect_list(F.when(F.col("block").isNotNull(), F.col("piece")))).alias("pieces"),
    )


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, with the columns of ``docs``.

    A document used n times gives n rows; in a copy that the mix uses in part,
    the text is that part's words, joined by spaces.  ``n_chars``, if there, is set anew.
    """
    keyed = _keyed(docs.select(F.struct("*").alias("document"), "doc_id", _key()))
    chosen = mix.filter("taken > 0").select(F.col("doc_id").alias("mixed_id"), "mix_key", "mix_rank", "pieces")
    joined = keyed.join(chosen, ["mix_key", "mix_rank"]).filter(F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    copies = F.sequence(F.lit(1), F.array_max(F.transform("pieces", lambda p: p["uses"])).cast("int"))
    joined = joined.select("document", "pieces", F.explode(copies).alias("copy"))
    text = F.col("document").getField("text")
    parts = F.transform(
        F.filter("pieces", lambda p: p["uses"] >= F.col("copy")),
        lambda p: F.array_join(F.slice(F.col("words"), (p["first"] + 1).cast("int"), (p["end"] - p["first"]).cast("int")), " "),
    )
    whole = F.forall("pieces", lambda p: p["uses"] >= F.col("copy"))
    cut = joined.withColumn("words", F.when(~whole, F.regexp_extract_all(text, F.lit(WORD), F.lit(0))))
    cut = cut.withColumn("text", F.when(F.col("words").isNull(), text).otherwise(F.array_join(parts, " ")))
    anew = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[anew.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])
