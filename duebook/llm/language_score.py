"""Scoring documents with language models learnt from part of the corpus.

Two scores are given: that of a word model, which needs nothing but word counts,
and that of an attention model over subwords.  Both learn from the documents
that are not held out.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from duebook.llm import byte_planes
from duebook.llm.attention import AttentionModel, Trainer
from duebook.llm.count_tables import count_table
from duebook.llm.subwords import FastSubwords
from duebook.sources.workspace import checkpoint_root, fresh_run_path

# Weights are averaged over all tasks after each round; a round reads twice as many documents as the one before.
ROUNDS = 3
_FIXED = 1 << 20  # weights are added up as whole numbers of this fraction, so that their order does not matter
_CHUNK_WORDS = 1_000_000
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_END = 0  # stands for the end of a text among word hashes
_CHUNKS = "chunk string, doc_ids array<bigint>, held_out array<boolean>, scores array<double>, lengths array<bigint>, places binary, words array<bigint>, counts array<bigint>"


def held_out(doc_id: str = "doc_id", parts: int = 7, part: int = 2) -> Column:
    """Whether a document is kept from learning: the CRC-32 of its id as text, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def _chunk(name: str, docs: list[tuple], scores: list[np.ndarray], vocabulary: dict[bytes, int], places: list[list[int]]) -> pa.RecordBatch:
    lengths = np.array([len(p) for p in places])
    flat = np.concatenate([np.array(p, dtype="<u4") for p in places])
    learnt = np.repeat([not held for _, held in docs], lengths)
    row = {
        "chunk": name,
        "doc_ids": [doc_id for doc_id, _ in docs],
        "held_out": [held for _, held in docs],
        "scores": np.concatenate(scores),
        "lengths": lengths,
        "places": byte_planes.pack(flat),
        "words": np.array([xxhash.xxh3_64_intdigest(w) if w else _END for w in vocabulary], dtype=np.uint64).view(np.int64),
        "counts": np.bincount(flat[learnt], minlength=len(vocabulary)),
    }
    return pa.RecordBatch.from_pylist([row], schema=pa.schema([
        ("chunk", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
        ("scores", pa.list_(pa.float64())), ("lengths", pa.list_(pa.int64())), ("places", pa.binary()),
        ("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ]))


def with_subwords(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the ids of each ``text`` as bytes, in a last column ``subwords``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FastSubwords(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                ids = [x.astype(encoder.id_type).tobytes() for x in encoder.encode(part.column("text").to_pylist())]
                yield part.append_column("subwords", pa.array(ids, type=pa.binary()))

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField("subwords", BinaryType())]))


def _subwords(batches: Iterator[pa.RecordBatch], id_type: np.dtype) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows, 128 at a time, and the ids of their texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, 128):
            part = batch.slice(at, 128)
            yield part, [np.frombuffer(x, id_type).astype(np.int64) for x in part.column("subwords").to_pylist()]


def fit_weights(model: AttentionModel, learnt: DataFrame, ranks: str) -> None:
    """Fits the weights of ``model`` to every row of ``learnt`` (``text`` and ``doc_id``), each read once.

    Texts are encoded here unless ``learnt`` has their ``subwords``.

    In each round all tasks start from the same weights, learn from their own documents, and send back
    their weights, which are averaged by the number of steps taken.  No text leaves its task.
    """
    if "subwords" not in learnt.columns:
        learnt = with_subwords(learnt, ranks)
    places = np.cumsum([weight.size for weight in model.weights.values()])
    id_type = FastSubwords(ranks).id_type

    def learn(sums: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        trainer = Trainer(model, rate)
        for _, texts in _subwords(batches, id_type):
            trainer.read(texts)
        weights = np.concatenate([weight.ravel() for weight in model.weights.values()]).astype(np.float64)
        sums[:-1] = np.rint(weights * trainer.steps * _FIXED)
        sums[-1] = trainer.steps

    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**ROUNDS - 1)) + 1
    for turn in range(ROUNDS):
        rate = 0.01 / 2**turn
        texts = learnt.filter((part >= 2**turn) & (part < 2 ** (turn + 1))).select("subwords")
        *sums, steps = count_table(texts, int(places[-1]) + 1, learn)
        if steps:
            found = np.split(np.array(sums) / (steps * _FIXED), places[:-1])
            model.weights = {
                name: flat.reshape(weight.shape).astype(np.float32)
                for (name, weight), flat in zip(model.weights.items(), found, strict=True)
            }


def _reader(id_type: np.dtype, model: AttentionModel):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, size = TaskContext.get().partitionId(), 0, 0
        docs, scores, places, vocabulary = [], [], [], {b"": 0}
        for part, encoded in _subwords(batches, id_type):
            ids, texts, held = (part.column(name).to_pylist() for name in ("doc_id", "text", "held_out"))
            scores.append(model.score(encoded) / np.log(10))
            docs += zip(ids, held, strict=True)
            for text in texts:
                words = text.encode("utf-8").translate(_LOWER).split()
                places.append([vocabulary.setdefault(word, len(vocabulary)) for word in words] + [0])
                size += len(words)
            if size >= _CHUNK_WORDS:
                yield _chunk(f"{task}-{made}", docs, scores, vocabulary, places)
                made, size = made + 1, 0
                docs, scores, places, vocabulary = [], [], [], {b"": 0}
        if docs:
            yield _chunk(f"{task}-{made}", docs, scores, vocabulary, places)

    return read


def _word_scores(n_words: int, n_distinct: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                lengths = row["lengths"].values.to_numpy()
                places = byte_planes.unpack(row["places"].as_py(), lengths.sum(), np.uint32)
                counts = np.zeros(places.max() + 1, dtype=np.int64)
                if row["known"].is_valid:
                    counts[row["known"].values.field(0).to_numpy()] = row["known"].values.field(1).to_numpy()
                starts = np.cumsum(lengths) - lengths
                logs = np.log10((counts + 1) / (n_words + n_distinct + 1))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].values,
                    "held_out": row["held_out"].values,
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat((counts > 0)[places].astype(np.int64), starts),
                    "train_tokens": np.full(len(lengths), n_words),
                    "base_score": np.add.reduceat(logs[places], starts),
                    "score": row["scores"].values,
                })

    return score


def score_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Log10 probabilities of whole documents under both models.

    ``docs`` has ``doc_id`` and ``text`` (NULL: empty); ``ranks`` is the text of a
    vocabulary's rank file.  Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (of those, seen in learning), ``train_tokens``, ``base_score`` (words, add-one
    smoothing) and ``score`` (attention model).  Every row of ``docs`` gives one.

    Counts and attention weights are learnt from all documents that are not held out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out().alias("held_out"))
    encoder = FastSubwords(ranks)
    # Five jobs read the ids, so that each text is encoded once and kept on disk until they have ended.
    docs = with_subwords(docs, ranks).persist(StorageLevel.DISK_ONLY)
    learnt = docs.filter("NOT held_out")

    def count(counts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for _, texts in _subwords(batches, id_type):
            counts += np.bincount(np.concatenate(texts), minlength=len(counts))

    path, id_type = fresh_run_path(spark, "language-score"), encoder.id_type
    try:
        model = AttentionModel(count_table(learnt.select("subwords"), encoder.end_id + 1, count))
        fit_weights(model, learnt, ranks)
        docs.mapInArrow(_reader(id_type, model), _CHUNKS).write.parquet(path)
    finally:
        docs.unpersist(blocking=True)
    chunks = spark.read.schema(_CHUNKS).parquet(path)
    # Each chunk of documents is sent the counts of its own words, and no others.
    words = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).select("chunk", "place", "w.words", "w.counts")
    counted = words.groupBy("words").agg(F.sum("counts").alias("n")).filter("n > 0")
    totals = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = words.select("chunk", "place", "words").join(counted, "words").groupBy("chunk").agg(F.collect_list(F.struct("place", "n")).alias("known"))
    known = chunks.drop("words", "counts").join(known, "chunk", "left")
    return known.mapInArrow(
        _word_scores(*totals),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
