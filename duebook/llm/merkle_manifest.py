"""A Merkle tree over a corpus: one root digest vouches for every document, and a short proof shows that a document belongs.

Each group of documents (a language, say) has a binary tree over its leaves in
a fixed order; the groups' own roots are the leaves of a last tree, whose root
is the root of all.  Two neighbours become the digest of their digests; a node
without a neighbour becomes the digest of its own.

The trees are stored as rows, one for each node at every ninth level: a row
links a node to its ancestor nine levels up and holds the siblings on the way.
A proof is then a recursive query that follows these links, so that even a
tree over billions of documents takes a handful of joins, and no task ever
holds more than one block of 512 neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.ranking import global_position

LEVELS = 9
BLOCK = 2**LEVELS
NODES = "node string, tree string, place bigint, digest binary, siblings array<binary>, parent string, parent_digest binary"
ALL_GROUPS = ""

# A digest carried up past a node's siblings: each stands left or right of it by the parity of the place reached.
_PAST_SIBLINGS = """
aggregate(
    n.siblings,
    named_struct('digest', c.folded, 'place', n.place),
    (below, sibling) -> named_struct(
        'digest', unhex(sha2(lower(CASE
            WHEN below.place % 2 = 1 THEN concat(hex(sibling), hex(below.digest))
            ELSE concat(hex(below.digest), hex(sibling))
        END), 256)),
        'place', below.place div 2),
    below -> below.digest)
"""

# The lowest rows of the trees, one for each leaf, are met once; the recursion then needs only the few rows above them.
CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT c.leaf_id, n.parent AS node, {_PAST_SIBLINGS} AS folded,
        aggregate(n.siblings, CAST('' AS BINARY), (before, sibling) -> concat(before, sibling)) AS proof,
        CAST(NULL AS BINARY) AS subroot
    FROM {{leaves}} c JOIN {{nodes}} n ON n.node = c.node AND n.tier = 0
    UNION ALL
    SELECT c.leaf_id, n.parent, {_PAST_SIBLINGS},
        aggregate(n.siblings, c.proof, (before, sibling) -> concat(before, sibling)),
        CASE WHEN n.tree = '' AND c.subroot IS NULL THEN n.digest ELSE c.subroot END
    FROM climb c JOIN {{nodes}} n ON n.node = c.node AND n.tier > 0
    WHERE c.node <> {{top}}
)
SELECT leaf_id, folded, proof, subroot FROM climb WHERE node = {{top}} LIMIT ALL
"""


def field_digest(values: Sequence[Column]) -> Column:
    """Digest of a row's values, each preceded by its length in bytes, so that no two rows read alike; NULL is ``-``."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def joined_digest(*digests: bytes) -> bytes:
    """Digest of several digests, read as hexadecimal text."""
    return hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()


def climb_block(digests: list[bytes], levels: int) -> tuple[list[list[bytes]], bytes]:
    """The siblings that each of some neighbours meets on its way up ``levels`` levels, and the digest they all end in.

    A node without a neighbour has an empty sibling.
    """
    siblings: list[list[bytes]] = [[] for _ in digests]
    for level in range(levels):
        for place, met in enumerate(siblings):
            beside = (place >> level) ^ 1
            met.append(digests[beside] if beside < len(digests) else b"")
        digests = [joined_digest(*digests[k : k + 2]) for k in range(0, len(digests), 2)]
    return siblings, digests[0]


def _climb_blocks(tier: int):
    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree, block, members = row["tree"], row["block"], row["members"]
                # A tree's only block ends at its root; all others rise the full way.
                levels = LEVELS if block else (len(members) - 1).bit_length()
                siblings, top = climb_block([m["digest"] for m in members], levels)
                rows = [
                    {"node": m["node"], "tree": tree, "place": m["place"], "digest": m["digest"], "siblings": met,
                     "parent": f"{tier + 1}:{block}:{tree}", "parent_digest": None if k else top}
                    for k, (m, met) in enumerate(zip(members, siblings))
                ]
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return climb


_ARROW = pa.schema(
    [("node", pa.string()), ("tree", pa.string()), ("place", pa.int64()), ("digest", pa.binary()),
     ("siblings", pa.list_(pa.binary())), ("parent", pa.string()), ("parent_digest", pa.binary())]
)


def _build_trees(level: DataFrame, path: str, tier: int) -> tuple[DataFrame, int]:
    """Store all levels of the trees over ``level`` (node, tree, place, digest); return each tree's root likewise, and the next tier."""
    while True:
        members = F.sort_array(F.collect_list(F.struct("place", "node", "digest"))).alias("members")
        blocks = level.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(members)
        stored = f"{path}/tier={tier}"
        blocks.mapInArrow(_climb_blocks(tier), NODES).write.parquet(stored)
        above = level.sparkSession.read.parquet(stored).filter(F.col("parent_digest").isNotNull())
        level = above.select(
            F.col("parent").alias("node"), "tree", F.floor(F.col("place") / BLOCK).alias("place"), F.col("parent_digest").alias("digest")
        )
        tier += 1
        if not level.filter("place > 0").take(1):
            return level, tier


def write_manifest(leaves: DataFrame, path: str) -> tuple[DataFrame, DataFrame, str, bytes | None]:
    """Build and store the trees over ``leaves`` (group, position, digest and any other columns) below ``path``.

    Leaves are ordered by position within their group, NULL first; groups by
    name, NULL first.  Equal positions are ordered by digest, so repeated rows
    may stand in either place.  Returns the leaves with their node, all stored
    nodes, the root's node and the root's digest (None without leaves).
    """
    spark = leaves.sparkSession
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "group"), F.lit("-")))
    order = [F.col("position").asc_nulls_first(), F.col("digest")]
    placed = global_position(named, order, within=["tree"], name="place", kind="bigint").withColumn("place", F.col("place") - 1)
    placed = placed.withColumn("node", F.concat_ws(":", F.lit("0"), "place", "tree"))
    placed.write.parquet(f"{path}/leaves")
    placed = spark.read.parquet(f"{path}/leaves")
    subroots, tier = _build_trees(placed.select("node", "tree", "place", "digest"), f"{path}/nodes", 0)
    # "-" sorts before "=", so the group without a name comes first.
    ranked = global_position(subroots.drop("place"), [F.col("tree").asc()], name="place", kind="bigint")
    groups = ranked.select("node", F.lit(ALL_GROUPS).alias("tree"), F.col("place") - 1, "digest").toDF("node", "tree", "place", "digest")
    root, last = _build_trees(groups, f"{path}/nodes", tier)
    nodes = spark.read.schema(f"{NODES}, tier int").parquet(f"{path}/nodes")
    found = root.collect()  # one row, or none
    return placed, nodes, f"{last}:0:{ALL_GROUPS}", bytes(found[0]["digest"]) if found else None


def prove(leaves: DataFrame, nodes: DataFrame, top: str) -> DataFrame:
    """Climb from every leaf (leaf_id, node, folded) to the node ``top``.

    A leaf brings its digest as ``folded`` and ends with the root that follows
    from it and the stored siblings: the real root only if the leaf is unchanged.
    ``proof`` holds the siblings one after another, ``subroot`` the root of the
    leaf's group.
    """
    return leaves.sparkSession.sql(CLIMB, leaves=leaves, nodes=nodes, top=top)
