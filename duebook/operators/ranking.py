"""Exact positions and top-k without funnelling a whole table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.recode import rank_in
from duebook.sources.workspace import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _number_in_order(df: DataFrame) -> DataFrame:
    """Attach ``_pos``: 1-based position following the partitions' order and the order within them.

    Positions come from per-partition row counts and their running offsets;
    only one row per partition reaches the driver-side plan, never the data.
    The input is checkpointed first so the ids cannot change between the
    counting pass and the numbering pass.
    """
    checkpoint_root(df.sparkSession)
    staged = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    counts = staged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    # One row per partition of the input: a size bound known before running.
    numbered = staged.join(F.broadcast(offsets), pid == F.col("_pid"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _PARTITION_SHIFT)
    return numbered.withColumn("_pos", F.col("_off") + local + 1).drop("_mid", "_pid", "_off")


def global_position(
    df: DataFrame,
    order: Sequence[Column],
    *,
    within: Sequence[str] = (),
    name: str = "position",
    kind: str = "int",
) -> DataFrame:
    """Add ``name``: the exact 1-based rank of each row in ``order`` (ties must be broken by ``order``).

    The table is range-partitioned and sorted in parallel; each row's rank is
    its partition's offset plus its place in the partition.  With ``within``,
    ranks restart at 1 in every group of those columns.  ``kind`` is the type
    of the rank; tables of over two billion rows need ``bigint``.
    """
    keys = [F.col(c).asc_nulls_first() for c in within] + list(order)
    numbered = _number_in_order(df.orderBy(*keys))
    if within:
        starts = numbered.groupBy(*within).agg(F.min("_pos").alias("_start"))
        numbered = numbered.join(starts, [numbered[c].eqNullSafe(starts[c]) for c in within]).select(
            numbered["*"], (F.col("_pos") - F.col("_start") + 1).alias("_rank")
        ).drop("_pos").withColumnRenamed("_rank", "_pos")
    return numbered.withColumn(name, F.col("_pos").cast(kind)).drop("_pos")


def position_in_files(df: DataFrame, file_col: str) -> DataFrame:
    """Add ``position``: the row's place across files taken in ``file_col`` order, from 1.

    Requires every file to be read whole by one task (non-splittable input such
    as multi-line CSV), so a file's rows are contiguous and in file order.
    """
    checkpoint_root(df.sparkSession)
    staged = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    per_file = staged.groupBy(file_col).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    # One row per input file: bounded by the file listing, not by the data.
    offsets = per_file.select(file_col, "_first", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    numbered = staged.join(F.broadcast(offsets), file_col)
    return numbered.withColumn("position", F.col("_off") + F.col("_mid") - F.col("_first") + 1).drop(
        "_mid", "_first", "_off", file_col
    )


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their 1-based rank.

    Spark plans this as a group limit that keeps at most ``n`` rows per group in
    each task before the shuffle, so a huge group costs ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def sort_by_domain_order(df: DataFrame, column: str, order: Sequence[str], *, name: str = "order_rank", missing: int = 99) -> DataFrame:
    """Add ``name``: the value's place in a declared list (1-based; ``missing`` when absent), and sort by it.

    For ageing buckets and products, whose display order is their declared
    order rather than alphabetical.  Ties keep ``column``'s binary order.
    """
    ranked = df.withColumn(name, rank_in(column, tuple(order), missing))
    return ranked.orderBy(F.col(name), F.col(column).asc_nulls_last())
