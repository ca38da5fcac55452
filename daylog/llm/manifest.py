"""Merkle manifest of a dataset: one root for all rows, and a witness that ties each row to it.

Every row is a leaf. The leaves of a group stand in a fixed order, and each run of
`FANOUT` neighbours is hashed to a node of the next level until one node is left, the
group's subroot. The subroots form one more tree in the same way, whose root stands
for the whole dataset. Whoever holds a row, its witness and the root can prove that the
row belongs to the dataset, without the other rows.

Witnesses grow while leaves are appended. A leaf starts with an empty witness; whenever
a run is complete, the nodes beside its own are added to the witnesses of all leaves
below the run. Aligned blocks of `BLOCK` leaves grow on the executors at the same time,
and their roots are appended to the tree above in the same way, level by level. Only
digests and the columns to keep are shuffled, never the texts they stand for.

Defined results: a null value has a digest of its own, unlike that of an empty text.
Null groups and null keys come first. Rows with equal keys are ordered by their leaf, so
repeated rows are repeated leaves. An empty table gives no rows. Input columns named as
those of `PROOF` are replaced.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daylog.llm.cluster import ship_package, stored

FANOUT = 8
LEVELS = 4
BLOCK = FANOUT**LEVELS

PROOF = ("before", "after", "subroot", "root")
PROOF_TYPES = "before array<string>, after array<string>, subroot string, root string"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in front so that no two rows read alike."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


class Witnesses:
    """A tree that leaves are appended to, with what is known of each leaf's witness so far.

    `before[i]` and `after[i]` hold, for each finished level, the digests on either side
    of the node above leaf i.
    """

    def __init__(self) -> None:
        self.before: list[list[str]] = []
        self.after: list[list[str]] = []
        # For each level, the run that still takes nodes: digest, first leaf and end of each.
        self.runs: list[list[tuple[str, int, int]]] = [[] for _ in range(LEVELS + 1)]

    def append(self, leaf: str) -> None:
        at = len(self.before)
        self.before.append([])
        self.after.append([])
        self._add(0, (leaf, at, at + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        self.runs[level].append(node)
        if len(self.runs[level]) == FANOUT and level < LEVELS:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            left, right = "".join(digests[:i]), "".join(digests[i + 1 :])
            for leaf in range(first, end):
                self.before[leaf].append(left)
                self.after[leaf].append(right)
        parent = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._add(level + 1, (parent, run[0][1], run[-1][2]))

    def finish(self, whole_tree: bool) -> str:
        """Completes the runs that are still open; the root.

        A whole tree ends at the first level with a single node, a block of a larger tree at level `LEVELS`.
        """
        for level in range(LEVELS):
            alone = len(self.runs[level]) == 1 and not any(self.runs[level + 1 :])
            if whole_tree and alone:
                return self.runs[level][0][0]
            if self.runs[level]:
                self._complete(level)
        return self.runs[LEVELS][0][0]


def grown(nodes: pa.Table) -> Witnesses:
    """The tree of one block of nodes, which must be in order."""
    tree = Witnesses()
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    return tree


def is_whole_tree(nodes: pa.Table) -> bool:
    return nodes["size"][0].as_py() <= BLOCK


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with their `position` within their `tree`, from 0, and the tree's `size`.

    Rows are sorted across the cluster; what is counted is one number for each range
    and tree, so that a tree of any size is spread over many tasks.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(
        ranges.withColumn("range", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()),
        "manifest",
    )
    parts = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "tree",
        "range",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    return (
        placed.join(stored(starts, "manifest"), ["tree", "range"])
        .withColumn("position", F.col("place") + F.col("shift"))
        .drop("range", "place", "shift")
    )


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK))


def block_roots(nodes: DataFrame) -> DataFrame:
    """The root of each block, as a node of the tree above."""

    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        size = -(-block["size"][0].as_py() // BLOCK)
        digest = grown(block).finish(is_whole_tree(block))
        return pa.table({"tree": block["tree"][:1], "position": block["block"][:1], "size": [size], "digest": [digest]})

    columns = in_blocks(nodes.select("tree", "position", "size", "digest"))
    return columns.groupBy("tree", "block").applyInArrow(root, "tree string, position long, size long, digest string")


def with_witnesses(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """`nodes` with their proof: the witness within their block, then that of the block's root in `above`."""

    def extended(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree = grown(block)
        tree.finish(is_whole_tree(block))
        for side in ("before", "after"):
            higher = root[side][0].as_py()
            witness = [lower + higher for lower in getattr(tree, side)]
            block = block.append_column(side, pa.array(witness, pa.list_(pa.string())))
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([root[name][0].as_py()] * len(block), pa.string()))
        return block.drop_columns(["block"])

    schema = StructType(nodes.schema.fields + StructType.fromDDL(PROOF_TYPES).fields)
    parents = above.select("tree", F.col("position").alias("block"), *PROOF)
    return (
        in_blocks(nodes)
        .groupBy("tree", "block")
        .cogroup(parents.groupBy("tree", "block"))
        .applyInArrow(extended, schema)
    )


def levels_above(nodes: DataFrame) -> list[DataFrame]:
    """The block roots of `nodes`, the block roots of those, and so on until each tree has one node."""
    levels = [stored(block_roots(nodes), "manifest")]
    while not levels[-1].where("size > 1").isEmpty():
        levels.append(stored(block_roots(levels[-1]), "manifest"))
    return levels


def witnesses_down(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The proofs of the lowest level, from those of the trees' roots in `top`."""
    for nodes in reversed(levels):
        top = with_witnesses(nodes, top)
    return top


def build_manifest(leaves: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """`leaves` with their proofs: the digests `before` and `after` each node on the way up, `subroot` and `root`.

    `leaf` names the column of digests, `group` that of the trees and `key` that of
    the order within a tree. All columns travel with the leaves: keep large ones out.
    """
    ship_package(leaves.sparkSession)
    kept = leaves.drop(*PROOF)
    # An empty name stands for the null group, which precedes all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = kept.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"))
    nodes = numbered(rows, "key", "digest").drop("key")
    levels = levels_above(nodes)

    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    group_nodes = numbered(groups, "group")
    group_levels = levels_above(group_nodes)
    none = F.array().cast("array<string>")
    root = group_levels[-1].select(
        "tree", "position", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root")
    )
    subroots = witnesses_down([group_nodes, *group_levels[:-1]], root).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "before", "after", F.col("digest").alias("subroot"), "root"
    )
    proofs = witnesses_down([nodes, *levels[:-1]], stored(subroots, "manifest"))
    return proofs.select("row.*", *PROOF)


def witness_digest(before: Column, after: Column) -> Column:
    """SHA-256 of a witness: all digests beside the way up, from left to right and level by level."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda left, right: F.concat(left, right)), ""), 256)


def folded_root(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf leads to with a witness; the leaf belongs to the dataset if it is the dataset's root."""
    levels = F.arrays_zip(before.alias("left"), after.alias("right"))
    return F.aggregate(levels, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))
