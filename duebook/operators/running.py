"""Running sums over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.sources.workspace import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def running_total(df: DataFrame, amount: str, *, within: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the same ``within`` values up to and including each row in ``order``.

    The table is sorted in parallel, so a large group lies in several
    partitions.  Each partition sums its own rows; what a group has summed to
    in earlier partitions is then added.  Only the first group of a partition
    can have begun earlier, so these amounts are at most one row a partition.
    NULL amounts count 0, NULL group values are ordinary ones, and rows equal in
    ``order`` follow one another in any order.
    """
    checkpoint_root(df.sparkSession)
    groups = [F.col(c).asc_nulls_first() for c in within]
    # Stored, so that rows keep their numbers whatever happens to the tasks that read them.
    staged = df.orderBy(*groups, *order).withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    staged = staged.withColumn("_part", F.shiftright("_row", _PARTITION_SHIFT))
    value = F.coalesce(F.col(amount), F.lit(0))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begun = (
        staged.groupBy("_part", *within)
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_before", F.sum("_sum").over(earlier))
        .filter(F.col("_before").isNotNull())
        .select(F.col("_part").alias("_in"), "_before", *[F.col(c).alias(f"_of_{c}") for c in within])
    )
    so_far = Window.partitionBy("_part", *within).orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = staged.withColumn("_here", F.sum(value).over(so_far))
    same = F.col("_part") == F.col("_in")
    for c in within:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    joined = summed.join(F.broadcast(begun), same, "left")
    return joined.select(*df.columns, (F.col("_here") + F.coalesce(F.col("_before"), F.lit(0))).alias(name))
