"""Writing a corpus as compact token-id files, and reading them back.

A file set is a Parquet folder with one row for each chunk of whole documents:

* ``shard``, ``first``: the writing partition, and how many ids it wrote before the chunk;
* ``doc_ids``, ``lengths``: the documents in order and how many ids each has, end id included;
* ``ids``: the distinct ids of the chunk in ascending order, as little-endian unsigned 32-bit integers;
* ``counts``: how often the chunk has each of them, in the same form;
* ``blocks``: range-coded blocks of places in ``ids``, each with its length and the CRC-32 of what it holds.

Shards, and chunks within a shard, follow the order of document ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import range_coder
from duebook.llm.subwords import subword_encoder

CHUNK_IDS = range_coder.BLOCK_IDS * range_coder.LANES
_FILE = pa.schema([
    ("shard", pa.int64()),
    ("first", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())),
    ("ids", pa.binary()),
    ("counts", pa.binary()),
    ("blocks", pa.list_(pa.struct([("length", pa.int64()), ("crc32", pa.int64()), ("coded", pa.binary())]))),
])
_FILE_SQL = (
    "shard bigint, first bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary, counts binary,"
    " blocks array<struct<length:bigint,crc32:bigint,coded:binary>>"
)
_DOCUMENTS_SQL = "shard bigint, first bigint, doc_id bigint, n_tokens bigint, ids binary"


def _chunk(shard: int, first: int, doc_ids: list[int], encoded: list[bytes]) -> pa.RecordBatch:
    stream = np.frombuffer(b"".join(encoded), dtype="<u4")
    counts = np.bincount(stream)
    ids = np.flatnonzero(counts)
    places = (np.cumsum(counts > 0) - 1).take(stream)
    size = range_coder.block_size(len(places))
    blocks = [places[k : k + size] for k in range(0, len(places), size)]
    coded = range_coder.encode_blocks(blocks, counts[ids])
    row = {
        "shard": shard,
        "first": first,
        "doc_ids": doc_ids,
        "lengths": [len(x) // 4 for x in encoded],
        "ids": ids.astype("<u4").tobytes(),
        "counts": counts[ids].astype("<u4").tobytes(),
        "blocks": [
            {"length": len(block), "crc32": range_coder.checksum(block), "coded": data}
            for block, data in zip(blocks, coded, strict=True)
        ],
    }
    return pa.RecordBatch.from_pylist([row], schema=_FILE)


def _encoder(vocabulary: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(vocabulary)
        end = np.array([end_id], dtype="<u4").tobytes()
        shard = TaskContext.get().partitionId()
        first = size = 0
        doc_ids: list[int] = []
        encoded: list[bytes] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                for doc_id, ids in zip(
                    part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True
                ):
                    doc_ids.append(doc_id)
                    encoded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= CHUNK_IDS:
                        yield _chunk(shard, first, doc_ids, encoded)
                        first, size, doc_ids, encoded = first + size, 0, [], []
        if doc_ids:
            yield _chunk(shard, first, doc_ids, encoded)

    return encode


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encodes whole texts (NULL: empty), appends ``end_id`` to each, and writes them in order of ``doc_id``.

    ``vocabulary`` is the text of a tokenizer file.  Repeated rows and ids
    are each written, in order of their text; an empty table gives a file set
    without rows.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(_encoder(vocabulary, end_id), _FILE_SQL).write.parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            ids = np.frombuffer(row["ids"], dtype="<u4")
            blocks = range_coder.decode_blocks(
                [b["coded"] for b in row["blocks"]], [b["length"] for b in row["blocks"]], np.frombuffer(row["counts"], dtype="<u4")
            )
            for block, stored in zip(blocks, row["blocks"], strict=True):
                if range_coder.checksum(block) != stored["crc32"]:
                    raise ValueError(f"damaged block in shard {row['shard']}, chunk at id {row['first']}")
            stream = ids[np.concatenate(blocks)] if blocks else ids
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ends), row["shard"])),
                    pa.array(row["first"] + starts),
                    pa.array(row["doc_ids"], type=pa.int64()),
                    pa.array(row["lengths"], type=pa.int64()),
                    pa.array([stream[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], type=pa.binary()),
                ],
                names=["shard", "first", "doc_id", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before; ``ids`` holds
    little-endian unsigned 32-bit integers.  A damaged block is an error.
    """
    files = spark.read.schema(_FILE_SQL).parquet(path)
    # One row for each writing partition: few enough to add up here.
    sizes = files.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    offsets, total = [], 0
    for row in sizes.groupBy("shard").agg(F.sum("n").alias("n")).orderBy("shard").collect():
        offsets.append((row["shard"], total))
        total += row["n"]
    starts = spark.createDataFrame(offsets, "shard bigint, offset bigint")
    return (
        files.mapInArrow(_decode, _DOCUMENTS_SQL)
        .join(F.broadcast(starts), "shard")
        .select("doc_id", (F.col("offset") + F.col("first")).alias("start"), "n_tokens", "ids")
    )
