"""Adding up count tables of fixed size that many tasks have made."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = 1 << 13
_SCHEMA = "part bigint, task bigint, counts binary"


def _rows(counts: np.ndarray, task: int) -> pa.RecordBatch:
    parts = np.split(counts.astype("<i8"), range(_ROW, len(counts), _ROW))
    return pa.RecordBatch.from_pydict({
        "part": np.arange(len(parts)),
        "task": np.full(len(parts), task),
        "counts": pa.array([part.tobytes() for part in parts], type=pa.binary()),
    })


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first, total = None, 0
    for batch in batches:
        first = first or (batch.column("part")[0].as_py(), batch.column("task")[0].as_py())
        for counts in batch.column("counts"):
            total = total + np.frombuffer(counts.as_py(), dtype="<i8")
    yield pa.RecordBatch.from_pydict({"part": [first[0]], "task": [first[1]], "counts": [total.tobytes()]})


def count_table(rows: DataFrame, size: int, count: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None]) -> np.ndarray:
    """The sum over all tasks of a table of ``size`` counts that ``count`` fills from a task's rows.

    Tables are added up in groups of tasks first, so no task reads them all.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        count(counts, batches)
        yield _rows(counts, TaskContext.get().partitionId())

    counts = rows.mapInArrow(fill, _SCHEMA)
    for group in (F.pmod("task", F.lit(512)), F.lit(0)):
        counts = counts.groupBy("part", group.alias("group")).applyInArrow(_add, _SCHEMA)
    found = sorted(counts.collect(), key=lambda row: row["part"])
    return np.concatenate([np.frombuffer(row["counts"], dtype="<i8") for row in found]) if found else np.zeros(size, int)
