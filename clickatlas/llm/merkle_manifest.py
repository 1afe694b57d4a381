"""Merkle manifests: one digest for a whole dataset, and a proof for every record.

Records are the leaves of a binary tree. They are appended in order, and every leaf
keeps a witness: the siblings on its way up. Appending closes subtrees from left to
right. When two subtrees of equal height meet, each one extends the witnesses of the
other with its digest, so no finished node is ever computed again.

Trees grow in aligned blocks of a fixed number of leaves, one block to a task. The
roots of the blocks are appended to a tree of their own in the same way, and so on
until one node is left.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickatlas.llm.tables import stored

# Base-2 logarithm of the leaves in a block.
BLOCK_BITS = 12
# A step of a witness is a sibling's digest after the side on which it stands; an empty step has no sibling.
LEFT, RIGHT = "<", ">"


def node_digest(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """Digest of a record: each field is ``-`` if null, else its length in UTF-8 bytes, a colon and the value."""
    written = (F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-"))
               for f in fields)
    return F.sha2(F.concat(*written), 256)


class WitnessTree:
    """A tree that grows leaf by leaf and keeps the witness of every leaf up to its open subtree."""

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self._open: list[tuple[int, str, int]] = []  # height, digest and first leaf of each open subtree

    def append(self, digest: str) -> None:
        self._open.append((0, digest, len(self.witnesses)))
        self.witnesses.append([])
        while len(self._open) > 1 and self._open[-1][0] == self._open[-2][0]:
            self._join()

    def _join(self) -> None:
        """The two newest subtrees become one, and each extends the witnesses of the other."""
        height, right, middle = self._open.pop()
        _, left, first = self._open.pop()
        for witness in self.witnesses[first:middle]:
            witness.append(RIGHT + right)
        for witness in self.witnesses[middle:]:
            witness.append(LEFT + left)
        self._open.append((height + 1, node_digest(left, right), first))

    def close(self, height: int = 0) -> str:
        """The root, at least ``height`` levels above the leaves. A node without a sibling is hashed alone."""
        while len(self._open) > 1 or self._open[0][0] < height:
            level, digest, first = self._open[-1]
            if len(self._open) > 1 and self._open[-2][0] == level:
                self._join()
                continue
            for witness in self.witnesses[first:]:
                witness.append("")
            self._open[-1] = (level + 1, node_digest(digest), first)
        return self._open[0][1]


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    def step(node: Column, sibling: Column) -> Column:
        digest = F.substring(sibling, 2, 64)
        return F.sha2(F.when(F.startswith(sibling, F.lit(LEFT)), F.concat(digest, node)).otherwise(F.concat(node, digest)), 256)

    return F.aggregate(witness, leaf, step)


def witness_digest(witness: Column) -> Column:
    """Digest of the siblings in a witness, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.substring(s, 2, 64)), ""), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add _at, the place of each node in its tree, and _nodes, the size of the tree."""
    # The place in a table sorted by ranges gives the order; it is stored, so that a lost task cannot change it.
    placed = stored(nodes.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
                    .withColumn("_place", F.monotonically_increasing_id()), "ordered-leaves")
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    sizes = placed.groupBy("_tree", "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    tree = Window.partitionBy("_tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_tree", "_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
                           F.sum("_size").over(tree).alias("_nodes"))
    return (placed.join(offsets, ["_tree", "_part"])
            .withColumn("_at", F.col("_before") + F.col("_place") - F.col("_first"))
            .drop("_place", "_part", "_first", "_before"))


def _grow(nodes: DataFrame, digest: str) -> DataFrame:
    """Add _witness and _root to the nodes of each tree, block by block and then over the roots of the blocks."""
    block = 1 << BLOCK_BITS

    def attach(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_at")
        tree = WitnessTree()
        for leaf in rows[digest].to_pylist():
            tree.append(leaf)
        root = tree.close(BLOCK_BITS if rows["_nodes"][0].as_py() > block else 0)
        return (rows.append_column("_witness", pa.array(tree.witnesses, pa.list_(pa.string())))
                .append_column("_root", pa.array([root] * len(rows), pa.string())))

    schema = T.StructType([*nodes.schema.fields, T.StructField("_block", T.LongType()),
                           T.StructField("_witness", T.ArrayType(T.StringType())), T.StructField("_root", T.StringType())])
    grown = stored(nodes.withColumn("_block", F.shiftright("_at", BLOCK_BITS)).groupBy("_tree", "_block")
                   .applyInArrow(attach, schema), "witnesses")
    if grown.where(F.col("_nodes") > block).isEmpty():
        return grown.drop("_block")
    roots = grown.where(F.col("_at") % block == 0).select(
        "_tree", F.col("_root").alias("_digest"), F.ceil(F.col("_nodes") / block).alias("_nodes"), F.col("_block").alias("_at"))
    above = _grow(roots, "_digest").select("_tree", F.col("_at").alias("_block"), F.col("_witness").alias("_above"), "_root")
    return (grown.drop("_root").join(above, ["_tree", "_block"])
            .withColumn("_witness", F.concat("_witness", "_above")).drop("_above", "_block"))


def with_witnesses(leaves: DataFrame, tree_column: str = "lang", order_column: str = "doc_id",
                   leaf_column: str = "leaf") -> DataFrame:
    """Add subroot, root and witness to rows that hold a leaf digest.

    The rows of each value of ``tree_column`` form a tree, in ascending order of
    ``order_column``; equal values follow their digests. The roots of these trees,
    ordered by the value, null first, form the tree of the whole dataset. A witness
    leads from the leaf to the root of the dataset. An empty table stays empty. Other
    columns stay; names that begin with an underscore, subroot, root and witness must
    be free.
    """
    # An order key that is never null, below all others for null.
    key = F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit(""))
    grown = _grow(_numbered(leaves.withColumn("_tree", key), [order_column, leaf_column]), leaf_column)
    trees = grown.where("_at = 0").select(F.col("_tree").alias("_name"), F.col("_root").alias("_subroot"), F.lit("").alias("_tree"))
    whole = _grow(_numbered(trees, ["_name"]), "_subroot").select(
        F.col("_name").alias("_tree"), F.col("_root").alias("root"), F.col("_witness").alias("_above"))
    return (grown.withColumnRenamed("_root", "subroot").join(whole, "_tree")
            .select(*leaves.columns, "subroot", "root", F.concat("_witness", "_above").alias("witness")))
