"""Merkle manifest of a dataset: one root that vouches for every row, and proofs that check a single one.

The rows of each group are the leaves of a tree of their own, in order; the
roots of all groups, in order, are the leaves of a top tree. A node is the
SHA-256 of up to eight neighbours below it, each written as lower-case hex.

A tree is cut into aligned blocks of 4,096 nodes, which tasks hash side by
side; the roots of the blocks are the nodes of the next, far smaller round.
Trees are persistent: a changed leaf makes a new version that copies only the
leaf's ancestors, first those inside its block, then those above it, and
shares every other node with the tree it came from.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import row_number_within
from tillroll.storage import materialize

FANOUT = 8
#: Levels that one block covers.
LEVELS = 4
BLOCK = FANOUT**LEVELS

_STEPS = "array<struct<before:string,after:string>>"
Step = tuple[str, str]


def digest(text: str) -> str:
    """SHA-256 of a text, as lower-case hex."""
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: str) -> Column:
    """The leaf of a row: a hash of its columns in order, in which NULL, an empty text and shifted borders all differ."""
    texts = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def climb(node: str, steps: list[Step]) -> Iterator[str]:
    """The ancestors of ``node``, given what lies before and after the node of each level."""
    for before, after in steps:
        node = digest(before + node + after)
        yield node


class Block:
    """A block of neighbouring nodes and all levels above them.

    A block below others always has its full height; a whole tree ends where a
    single node is left.
    """

    def __init__(self, nodes: list[str], whole: bool) -> None:
        self.levels = [nodes]
        while len(self.levels[-1]) > 1 if whole else len(self.levels) <= LEVELS:
            below = self.levels[-1]
            self.levels.append([digest("".join(below[at : at + FANOUT])) for at in range(0, len(below), FANOUT)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def steps(self, at: int) -> list[Step]:
        """The siblings of node ``at`` and of its ancestors in the block, lowest first."""
        found = []
        for level in self.levels[:-1]:
            first = at - at % FANOUT
            found.append(("".join(level[first:at]), "".join(level[at + 1 : first + FANOUT])))
            at //= FANOUT
        return found

    def replace(self, at: int, leaf: str) -> list[str]:
        """The nodes of a new version in which ``leaf`` is at ``at``: it and its ancestors; all others are shared."""
        return [leaf, *climb(leaf, self.steps(at))]


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` (_tree, _at, _node) with the number of their block and whether it is a whole tree."""
    sizes = nodes.groupBy("_tree").agg((F.max("_at") < BLOCK).alias("_whole"))
    return nodes.join(sizes, "_tree").withColumn("_block", F.floor(F.col("_at") / BLOCK))


def _block_of(table: pa.Table) -> tuple[Block, pa.Table]:
    table = table.sort_by("_at")
    return Block(table["_node"].to_pylist(), table["_whole"][0].as_py()), table


def _block_roots(nodes: DataFrame) -> DataFrame:
    def root(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"_tree": [key[0].as_py()], "_at": pa.array([key[1].as_py()], pa.int64()), "_node": [_block_of(table)[0].root]})

    return nodes.groupBy("_tree", "_block").applyInArrow(root, "_tree string, _at bigint, _node string")


def _above(nodes: DataFrame) -> DataFrame:
    """For every block of ``nodes``: _tree, _block, the steps from its root up to the tree's, and that root."""
    roots = materialize(_block_roots(nodes), "manifest_nodes")
    if roots.where("_at > 0").isEmpty():
        return roots.select("_tree", F.col("_at").alias("_block"), F.array().cast(_STEPS).alias("_steps"), F.col("_node").alias("_root"))
    return _paths(_blocks(roots)).withColumnRenamed("_at", "_block")


def _paths(nodes: DataFrame) -> DataFrame:
    """For every node: _tree, _at, the steps up to the root of its tree, and that root."""

    def paths(key: tuple, own: pa.Table, above: pa.Table) -> pa.Table:
        block, own = _block_of(own)
        upper = above["_steps"][0].as_py()
        steps = [[{"before": b, "after": a} for b, a in block.steps(at)] + upper for at in range(len(own))]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        roots = pa.array([above["_root"][0].as_py()] * len(own), pa.string())
        return pa.table({"_tree": own["_tree"], "_at": own["_at"], "_steps": pa.array(steps, kind), "_root": roots})

    pairs = nodes.groupBy("_tree", "_block").cogroup(_above(nodes).groupBy("_tree", "_block"))
    return pairs.applyInArrow(paths, f"_tree string, _at bigint, _steps {_STEPS}, _root string")


def _numbered(nodes: DataFrame, groups: list[str], order: list[Column]) -> DataFrame:
    numbered = row_number_within(nodes, groups, order, "_at", kind="bigint")
    return numbered.withColumn("_at", F.col("_at") - 1)


def manifest(
    rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf", changed_col: str | None = None
) -> DataFrame:
    """Each row's place under the root of the whole dataset, and the root that a changed row would lead to.

    ``leaf_col`` holds every row's digest, see :func:`row_digest`. Leaves lie in
    the order of ``id_col`` within their group, groups in the order of their
    bytes; NULLs come first in both. Rows that repeat an id are leaves of their
    own, in the order of their digests. ``changed_col`` may hold the digest of
    the row as it was found later, or NULL where nothing changed.

    Returns ``id_col``, ``leaf``, ``subroot`` (of the group), ``root``,
    ``proof_sha256`` (a hash of the siblings that prove the row, bottom up),
    ``folded_root`` (the root of the version with the changed leaf) and
    ``verified``, whether that is still the root. No rows give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    changed = F.col(changed_col) if changed_col else F.lit(None).cast("string")
    leaves = rows.select(F.col(id_col).alias("_id"), tree.alias("_tree"), F.col(leaf_col).alias("_node"), changed.alias("_changed"))
    order = [F.asc_nulls_first("_id"), F.asc("_node"), F.asc_nulls_first("_changed")]
    leaves = materialize(_blocks(_numbered(materialize(leaves, "manifest_leaves"), ["_tree"], order)), "manifest_leaves")

    above = materialize(_above(leaves), "manifest_paths")
    groups = above.where("_block = 0").select("_tree", F.col("_root").alias("_node"))
    tops = _numbered(groups, [], [F.asc("_tree")]).withColumnRenamed("_tree", "_group")
    tops = materialize(tops.withColumn("_tree", F.lit("")), "manifest_groups")
    ends = _paths(_blocks(tops)).select("_at", F.col("_steps").alias("_last"), F.col("_root").alias("_top"))
    ends = tops.select(F.col("_group").alias("_tree"), "_at").join(ends, "_at").drop("_at")
    above = above.join(ends, "_tree").withColumn("_steps", F.concat("_steps", "_last")).drop("_last")

    def prove(key: tuple, own: pa.Table, above: pa.Table) -> pa.Table:
        block, own = _block_of(own)
        upper = [(step["before"], step["after"]) for step in above["_steps"][0].as_py()]
        upper_text = "".join(before + after for before, after in upper)
        root, subroot = above["_top"][0].as_py(), above["_root"][0].as_py()
        proofs, folded = [], []
        for at, (leaf, changed) in enumerate(zip(own["_node"].to_pylist(), own["_changed"].to_pylist(), strict=True)):
            proofs.append(digest("".join(before + after for before, after in block.steps(at)) + upper_text))
            if changed is None or changed == leaf:
                folded.append(root)
            else:
                copied = block.replace(at, changed)
                folded.append([copied[-1], *climb(copied[-1], upper)][-1])
        same = [pa.array([value] * len(own), pa.string()) for value in (subroot, root)]
        columns = [own["_id"], own["_node"], *same, pa.array(proofs, pa.string()), pa.array(folded, pa.string())]
        return pa.table(columns, names=["_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    kind = leaves.schema["_id"].dataType.simpleString()
    pairs = leaves.groupBy("_tree", "_block").cogroup(above.groupBy("_tree", "_block"))
    proved = pairs.applyInArrow(prove, f"_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("_id", id_col)
