"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.sources.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for every node but the roots.

    ``edges`` has the comparable columns ``a`` and ``b``; direction, repeats
    and loops do not matter.  In turn, every node's larger neighbours and its
    smaller ones are linked to its smallest neighbour, until each component is
    a star.  Neighbours are never gathered in one place, and the number of
    edges does not grow.
    """
    checkpoint_root(edges.sparkSession)
    state = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))

    def tidy(links: DataFrame) -> DataFrame:
        return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()

    stars, before = tidy(edges).checkpoint(), None
    while (now := stars.agg(state, F.count("*")).first()) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = tidy(both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = tidy(smaller.union(smallest)).checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
