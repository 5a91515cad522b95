"""Merkle manifest of a table: one hash for the whole, and for every row a witness that leads to it.

Rows are appended to their tree in order. A finished subtree stays open until its sibling is finished too; then
both become one, and the witnesses of all rows below each are extended by the hash of the other. To
do this in parallel, a tree is cut into aligned blocks that tasks append to on their own. The roots of the blocks
are then appended in the same way, and what this adds to the witness of a block belongs to all of its rows.

A witness is a list of steps from the row upwards. Each step shows how the hash of the level above is made: the
hashes left and right of the own node, which is written as ``-``.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tessera.operators.ranking import with_positions
from tessera.session import hand_over

BLOCK_LEVELS = 9
BLOCK = 1 << BLOCK_LEVELS  # nodes that one task appends to a subtree of its own
OWN = "-"


def record_hash(*fields: Column | str) -> Column:
    """SHA-256 of a record as lowercase hex.

    Every field is written as ``-`` if null, and else as its length in UTF-8 bytes, ``:`` and its value, so that no two
    records are written alike.
    """
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class OpenTree:
    """A binary tree that nodes are appended to, with the witness of each node so far."""

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self._open: list[tuple[int, str, int]] = []  # height, hash and first node of the finished subtrees, highest first

    def append(self, node: str) -> None:
        height, first = 0, len(self.witnesses)
        self.witnesses.append([])
        while self._open and self._open[-1][0] == height:
            node, first = self._joined(node, first)
            height += 1
        self._open.append((height, node, first))

    def close(self, height: int) -> str:
        """The hash at ``height``, which must be enough for all nodes; a node without a sibling is hashed alone."""
        at, node, first = self._open.pop()
        while at < height:
            if self._open and self._open[-1][0] == at:
                node, first = self._joined(node, first)
            else:
                self._extend(first, len(self.witnesses), OWN)
                node = sha256(node.encode()).hexdigest()
            at += 1
        return node

    def _joined(self, node: str, first: int) -> tuple[str, int]:
        """The parent of the last open subtree and ``node``, and its first node."""
        _, left, start = self._open.pop()
        self._extend(start, first, OWN + node)
        self._extend(first, len(self.witnesses), left + OWN)
        return sha256((left + node).encode()).hexdigest(), start

    def _extend(self, start: int, end: int, step: str) -> None:
        for witness in self.witnesses[start:end]:
            witness.append(step)


def _appended(block: pa.Table) -> pa.Table:
    """The nodes of one block with their ``path`` inside it and the ``root`` of the block."""
    block = block.sort_by("at")
    tree = OpenTree()
    for node in block["node"].to_pylist():
        tree.append(node)
    root = tree.close(min(BLOCK_LEVELS, (block["size"][0].as_py() - 1).bit_length()))
    return block.append_column("path", pa.array(tree.witnesses, pa.list_(pa.string()))).append_column(
        "root", pa.array([root] * len(block), pa.string()))


def _climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``path`` and ``root``: the witness up to the root of the node's tree.

    ``nodes`` has ``tree``, ``at`` (place in the tree from 0), ``size`` (nodes of the tree) and ``node`` (its hash).
    """
    block = F.floor(F.col("at") / BLOCK)
    schema = StructType([*nodes.withColumn("block", block).schema]).add("path", ArrayType(StringType())).add("root", "string")
    below = hand_over(nodes.withColumn("block", block).groupBy("tree", "block").applyInArrow(_appended, schema), "witnesses")
    roots = below.where(F.col("at") == F.col("block") * BLOCK).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("root").alias("node"))
    if roots.where("size > 1").isEmpty():
        return below.drop("block")
    above = _climb(roots).select("tree", F.col("at").alias("block"), F.col("path").alias("more"), F.col("root").alias("top"))
    return below.join(above, ["tree", "block"]).withColumns({"path": F.concat("path", "more"), "root": F.col("top")}).drop("block", "more", "top")


def witnessed(records: DataFrame, tree_col: str, id_col: str, leaf_col: str = "leaf") -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``path`` added (such columns are replaced).

    Every value of ``tree_col`` has its own tree, whose leaves are in the order of ``id_col``; a null id comes first, and rows that
    share an id are ordered by their hash. The roots of these trees, a null value first and the others by their
    UTF-8 bytes, are the leaves of the tree below ``root``. An empty table gives an empty result. All columns of ``records`` pass
    through several shuffles: leave out long texts that are not needed afterwards.
    """
    kept = records.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("t"), F.col(tree_col)), F.lit(""))
    packed = kept.select(F.struct("*").alias("record"), tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("node"))
    placed = with_positions(packed, [F.col("tree"), F.col("id"), F.col("node")])
    trees = hand_over(placed.groupBy("tree").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("size")), "trees")
    leaves = _climb(placed.join(trees, "tree").select("record", "tree", (F.col("pos") - F.col("first")).alias("at"), "size", "node"))
    subroots = with_positions(leaves.where("at = 0").select(F.col("tree").alias("part"), F.col("root").alias("node")), [F.col("part")])
    whole = _climb(subroots.select(
        "part", F.lit("").alias("tree"), (F.col("pos") - 1).alias("at"), F.lit(trees.count()).cast("long").alias("size"), "node"))
    upper = hand_over(whole.select(F.col("part").alias("tree"), F.col("path").alias("more"), F.col("root").alias("top")), "subroots")
    return leaves.join(upper, "tree").select(
        "record.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "more").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to over the steps of ``path``: the manifest's root only if the record is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(OWN), node), 256))


def siblings(path: Column) -> Column:
    """All hashes of a witness in one string, from the leaf upwards."""
    return F.replace(F.concat_ws("", path), F.lit(OWN), F.lit(""))
