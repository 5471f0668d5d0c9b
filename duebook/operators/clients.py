"""Client identity: the name lookup, canonical names, id consolidation and alias chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.ids import normalize_client_id
from duebook.functions.text import strip
from duebook.sources.workspace import checkpoint_root


def client_dimension(client_list: DataFrame) -> DataFrame:
    """One row per stripped client id: the name on its earliest row (smallest ``row_seq``), stripped.

    A NULL name on the earliest row stays NULL; later rows do not fill it in.
    """
    rows = client_list.select(
        strip("client_id").alias("client_id"), F.struct("row_seq", strip("client_name").alias("client_name")).alias("_r")
    )
    # The client list is dimension-sized; rows sharing a row_seq are copies.
    first = rows.groupBy("client_id").agg(F.min("_r").alias("_r"))
    return first.select("client_id", F.col("_r.client_name").alias("client_name"), F.col("_r.row_seq").alias("row_seq"))


def with_canonical_names(df: DataFrame, dimension: DataFrame, id_col: str = "corp_id", name_col: str = "corporate_name") -> DataFrame:
    """Replace ``name_col`` by the client list's name wherever the id is listed with a non-NULL name.

    Meant for client-grain tables: aggregate first, then look names up, so the
    join never meets a hot client's raw rows.
    """
    names = dimension.select(F.col("client_id").alias("_cid"), F.col("client_name").alias("_cname"))
    joined = df.join(names, df[id_col] == names["_cid"], "left")
    return joined.withColumn(name_col, F.coalesce(F.col("_cname"), F.col(name_col))).drop("_cid", "_cname")


def alias_pointers(aliases: DataFrame) -> DataFrame:
    """Normalised ``alias_id`` to target: the smallest normalised target (binary order) per alias."""
    return aliases.select(
        normalize_client_id("alias_id").alias("alias_id"),
        normalize_client_id("corp_id").alias("target"),
        F.col("corp_id").alias("target_raw"),
    ).groupBy("alias_id").agg(F.min(F.struct("target", "target_raw")).alias("t")).select(
        "alias_id", F.col("t.target").alias("target"), F.col("t.target_raw").alias("target_raw")
    )


def consolidate_ids(df: DataFrame, aliases: DataFrame, id_col: str = "corp_id", out_col: str = "corp_id") -> DataFrame:
    """Normalise ``id_col`` and replace it by its alias target, one hop only.

    Adds ``aliased`` (true when a replacement happened).  The target is the
    alias table's ``corp_id`` as written there.
    """
    pointers = alias_pointers(aliases).select(F.col("alias_id").alias("_alias"), F.col("target_raw").alias("_target"))
    normed = df.withColumn("_norm", normalize_client_id(id_col))
    joined = normed.join(pointers, normed["_norm"] == pointers["_alias"], "left")
    return joined.withColumn("aliased", F.col("_target").isNotNull()).withColumn(
        out_col, F.coalesce(F.col("_target"), F.col("_norm"))
    ).drop("_norm", "_alias", "_target")


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Follow alias pointers to the end: (alias_id, canonical_id, hops, in_cycle).

    Pointer doubling: each round joins the table with itself, so a chain of
    length L resolves in about log2(L) rounds, and each round's result is
    checkpointed to cut the lineage.  Walks that never end enter a cycle; the
    cycle's smallest id becomes its canonical id, and hops count pointers
    followed until first reaching it.
    """
    checkpoint_root(aliases.sparkSession)
    edges = alias_pointers(aliases).select("alias_id", "target").checkpoint(eager=True)

    walks = _walk_to_end(edges)
    # Nodes whose walk never reached a non-alias id lie on or lead into a cycle.
    looping = walks.filter(~F.col("done"))
    cycle_nodes = looping.select(F.col("node").alias("alias_id")).distinct()
    cycle_edges = edges.join(cycle_nodes, "alias_id", "left_semi")
    cycle_min = _cycle_minimum(cycle_edges)
    # Cut each cycle at its smallest id; every walk then ends there.
    cut = edges.join(cycle_min.filter(F.col("alias_id") == F.col("cycle_min")), "alias_id", "left_anti")
    resolved = _walk_to_end(cut)
    in_cycle = looping.select(F.col("alias_id").alias("_a")).withColumn("_loop", F.lit(True))
    # Cycle minima are aliases too: they resolve to themselves with 0 hops.
    minima = cycle_min.filter(F.col("alias_id") == F.col("cycle_min")).select(
        F.col("alias_id"), F.col("alias_id").alias("node"), F.lit(0).alias("hops"), F.lit(True).alias("done")
    )
    out = resolved.unionByName(minima)
    out = out.join(in_cycle, out["alias_id"] == in_cycle["_a"], "left")
    return out.select(
        "alias_id",
        F.col("node").alias("canonical_id"),
        F.col("hops").cast("int").alias("hops"),
        F.coalesce(F.col("_loop"), F.lit(False)).alias("in_cycle"),
    )


def _walk_to_end(edges: DataFrame) -> DataFrame:
    """For every alias: (alias_id, node, hops, done) after following pointers while possible.

    Pointer jumping: each round a walk jumps by the walk stored for the node it
    reached, so jump lengths double.  ``node`` is where the walk stops (an id
    that is not an alias) when ``done``; otherwise the walk has taken more steps
    than there are aliases, so it is going round a cycle and ``node`` is on it.
    """
    state = edges.select("alias_id", F.col("target").alias("node"), F.lit(1).cast("long").alias("hops"))
    heads = edges.select(F.col("alias_id").alias("_k"))
    n = heads.count()
    while True:
        open_walks = state.join(heads, state["node"] == heads["_k"], "left_semi")
        if open_walks.filter(F.col("hops") <= n).limit(1).count() == 0:
            break
        step = state.select(F.col("alias_id").alias("_k"), F.col("node").alias("_n"), F.col("hops").alias("_h"))
        state = state.join(step, state["node"] == step["_k"], "left").select(
            "alias_id",
            F.coalesce(F.col("_n"), F.col("node")).alias("node"),
            (F.col("hops") + F.coalesce(F.col("_h"), F.lit(0))).alias("hops"),
        ).checkpoint(eager=True)
    done = state.join(heads, state["node"] == heads["_k"], "left_anti").withColumn("done", F.lit(True))
    looping = state.join(heads, state["node"] == heads["_k"], "left_semi").withColumn("done", F.lit(False))
    return done.unionByName(looping)


def _cycle_minimum(cycle_edges: DataFrame) -> DataFrame:
    """Smallest id on each node's cycle, by doubling the stretch of cycle each node has seen."""
    state = cycle_edges.select(
        "alias_id", F.col("target").alias("node"), F.least("alias_id", "target").alias("seen_min"),
        F.lit(1).cast("long").alias("span"),
    )
    n = cycle_edges.count()
    while True:
        if n == 0 or state.agg(F.min("span")).collect()[0][0] >= n:
            break
        step = state.select(F.col("alias_id").alias("_k"), F.col("node").alias("_n"), F.col("seen_min").alias("_m"), F.col("span").alias("_s"))
        state = state.join(step, state["node"] == step["_k"]).select(
            "alias_id", F.col("_n").alias("node"), F.least("seen_min", "_m").alias("seen_min"),
            (F.col("span") + F.col("_s")).alias("span"),
        ).checkpoint(eager=True)
    return state.select("alias_id", F.col("seen_min").alias("cycle_min"))
