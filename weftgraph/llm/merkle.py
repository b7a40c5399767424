"""Merkle manifest of a table: one tree of digests for each group of rows, and one over the groups.

Every run of ``FAN`` nodes has one parent. Only every ``KEPT``-th level is stored. A proof needs the
levels between as well: they are worked out again for one aligned subtree at a time from its stored
nodes, give the siblings of its proofs, and are forgotten. A subtree has at most FAN ** KEPT stored
nodes, however many rows a group has.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.session import cut_lineage

FAN = 16
KEPT = 2

#: Siblings of a node on its way up: those left of it and those right of it, digests joined, for each level.
PATH = "array<struct<left: string, right: string>>"


def digest(*parts: str) -> str:
    """Lowercase hex SHA-256 of texts put together."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: `-` for a null, else the value's length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def next_level(nodes: list[str]) -> list[str]:
    """Parents of neighbouring nodes; the last one may have fewer children than the others."""
    return [digest(*nodes[at : at + FAN]) for at in range(0, len(nodes), FAN)]


def height(n: int) -> int:
    """Levels above ``n`` leaves."""
    levels = 0
    while n > FAN**levels:
        levels += 1
    return levels


def subtree(nodes: list[str], levels: int) -> list[list[str]]:
    """An aligned subtree from its lowest nodes up, ``levels`` levels above them."""
    found = [nodes]
    for _ in range(levels):
        found.append(next_level(found[-1]))
    return found


def siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """(left, right) siblings of the ``at``-th lowest node on each level below the subtree's top."""
    found = []
    for nodes in levels[:-1]:
        first = at // FAN * FAN
        found.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + FAN])))
        at //= FAN
    return found


def folded(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in path:
        leaf = digest(left, leaf, right)
    return leaf


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, the place of a row within its ``tree`` by ``order``, and ``n``, the tree's rows.

    Rows are sorted in ranges, and each range counts on from those before it, so that no tree has
    to fit into one task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree", *order]
    ranged = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    ranged = cut_lineage(
        ranged.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")), "ordered"
    )
    ranges = ranged.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_range")) - F.col("_n")
    ranges = ranges.select("tree", "_range", "_first", before.alias("_before"), F.sum("_n").over(tree).alias("n"))
    at = F.col("_row") - F.col("_first") + F.col("_before")
    return ranged.join(ranges, ["tree", "_range"]).withColumn("at", at).drop("_range", "_row", "_first", "_before")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / FAN**KEPT))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every KEPT-th level of all trees above ``leaves`` (tree, at, n, node), each stored once.

    The last one has the root of every tree and nothing else. ``n`` stays the number of leaves.
    """

    def parent(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        n, level = rows["n"][0].as_py(), rows["level"][0].as_py()
        top = subtree(rows["node"].to_pylist(), min(KEPT, height(n) - level))[-1][0]
        return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "n": [n], "node": [top]}, schema=of)

    of = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("n", pa.int64()), ("node", pa.string())])
    levels = [leaves.select("tree", "at", "n", "node")]
    most = leaves.agg(F.max("n")).first()[0] or 1
    for level in range(0, height(most), KEPT):
        below = _blocks(levels[-1])
        whole = below.where(F.col("n") <= FAN**level).drop("block")  # trees that have their root already
        grown = below.where(F.col("n") > FAN**level).withColumn("level", F.lit(level))
        grown = grown.groupBy("tree", "block").applyInArrow(parent, "tree string, at long, n long, node string")
        levels.append(cut_lineage(whole.union(grown), "level"))
    return levels


def paths_below(nodes: DataFrame, above: DataFrame, level: int) -> DataFrame:
    """Paths to the top for ``nodes`` (tree, at, n, node), given those of the nodes KEPT levels ``above``."""

    def extend(key: tuple, rows: pa.Table, up: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        n, beyond = rows["n"][0].as_py(), [(x["left"], x["right"]) for x in up["path"][0].as_py()]
        levels = subtree(rows["node"].to_pylist(), max(0, min(KEPT, height(n) - level)))
        paths = [siblings(levels, i) + beyond for i in range(rows.num_rows)]
        paths = pa.array([[{"left": a, "right": b} for a, b in path] for path in paths], up["path"].type)
        return pa.table({"tree": rows["tree"], "at": rows["at"], "path": paths})

    above = above.select("tree", F.col("at").alias("block"), "path")
    pairs = _blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    return pairs.applyInArrow(extend, f"tree string, at long, path {PATH}")


def proofs(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """(row, leaf, proof, folded) for ``leaves`` (tree, at, n, node, other, row), given the paths ``above``.

    ``proof`` is the digest of all siblings from the leaf to the top; ``folded`` is the root that
    follows from them and ``other``, or the leaf itself where other is null. Siblings are dropped
    once a row's proof has been made.
    """

    def prove(key: tuple, rows: pa.Table, up: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        nodes, n = rows["node"].to_pylist(), rows["n"][0].as_py()
        beyond = [(x["left"], x["right"]) for x in up["path"][0].as_py()]
        levels = subtree(nodes, min(KEPT, height(n)))
        found = {"proof": [], "folded": []}
        for i, (node, other) in enumerate(zip(nodes, rows["other"].to_pylist())):
            path = siblings(levels, i) + beyond
            found["proof"].append(digest(*(side for pair in path for side in pair)))
            found["folded"].append(folded(other or node, path))
        return pa.table({"tree": rows["tree"], "row": rows["row"], "leaf": rows["node"], **found})

    above = above.select("tree", F.col("at").alias("block"), "path")
    pairs = _blocks(leaves).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    return pairs.applyInArrow(prove, "tree string, row long, leaf string, proof string, folded string")


def _paths_of_leaves(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """Paths of the nodes one stored level above the leaves, from those of the roots (``top``) down."""
    above = top
    for k in range(len(levels) - 2, 0, -1):
        above = cut_lineage(paths_below(levels[k], above, k * KEPT), "paths")
    return above


def manifest(rows: DataFrame, group: str, order: str, fields: list[str], other: Column | None = None) -> DataFrame:
    """Proof of every row of ``rows`` in a tree for each ``group``, and in the tree over all groups.

    Leaves are digests of ``fields`` and ascend by ``order`` within their group, nulls first; rows
    that share it ascend by digest. Groups ascend by their bytes, the null group first. ``other`` is
    a digest to check in a row's place (null: its own). Returns ``order``, leaf, subroot, root,
    proof_sha256, folded_root and verified, which tells whether folded_root is the root. Repeated rows
    are leaves of their own; other columns are ignored; an empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    other = F.lit(None).cast("string") if other is None else other
    leaves = rows.select(
        tree.alias("tree"), F.col(order).alias("row"), leaf_digest(*map(F.col, fields)).alias("node"), other.alias("other")
    )
    leaves = cut_lineage(in_order(cut_lineage(leaves, "leaves"), "row", "node"), "leaves")
    levels = stored_levels(leaves)
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    subroots = cut_lineage(in_order(subroots, "group"), "subroots")
    top = stored_levels(subroots)
    root = top[-1].first()  # the last level is one node

    none = F.array().cast(PATH)
    if len(top) > 1:
        of_groups = paths_below(subroots, _paths_of_leaves(top, top[-1].select("tree", "at", none.alias("path"))), 0)
    else:
        of_groups = subroots.select("tree", "at", none.alias("path"))
    of_groups = subroots.drop("tree").join(of_groups.drop("tree"), "at")
    of_groups = cut_lineage(of_groups.select(F.col("group").alias("tree"), "node", "path"), "group-paths")
    above = _paths_of_leaves(levels, of_groups.select("tree", F.lit(0).cast("long").alias("at"), "path"))
    found = proofs(leaves, above).join(of_groups.select("tree", F.col("node").alias("subroot")), "tree")
    root = F.lit(root["node"] if root else None).cast("string")
    return found.select(
        F.col("row").alias(order),
        "leaf",
        "subroot",
        root.alias("root"),
        F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == root).alias("verified"),
    )
