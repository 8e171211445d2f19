"""A Merkle tree over a dataset: one hash that stands for all rows, and a proof for each row.

The rows of a group are leaves in a stated order. Runs of ``FANOUT`` neighbours are hashed
together, level by level, until one node is left for the group; the groups' nodes are joined
to the root in the same way. A node's digest takes its children in order, so its hash passes
through one state before each child. These states are kept: to see what a changed child makes
of the tree, hashing resumes at the state before it with the new digest and the children to
its right, and the children to its left are never hashed again.

Trees are built in blocks of neighbouring nodes, each a whole subtree of the same height, and
then in blocks of these subtrees' roots, so no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.llm.common import stored

FANOUT = 3
# Levels that one task builds at a time, and so FANOUT**LEVELS nodes.
LEVELS = 8


def leaf_hash(fields: list[Column]) -> Column:
    """SHA-256 (lowercase hex) of a row's fields: ``-`` for null, else byte count, ``:`` and value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts
    ]), 256)


def numbered(df: DataFrame, order: list[str], job: str) -> DataFrame:
    """``df`` with ``place``, each row's position from 0 in the order of some columns.

    Sorts in range partitions. What is gathered for all of them is one count per partition.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), job)
    part = F.shiftright("_row", 33)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_part", before.alias("_start"))
    placed = ranged.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return placed.withColumn("place", F.col("_start") + F.col("_row").bitwiseAND((1 << 33) - 1)).drop("_part", "_start", "_row")


class _Tree:
    """A block's nodes by level, with the hash state before each node in its parent."""

    def __init__(self, nodes: list[bytes], levels: int | None) -> None:
        self.tiers, self.states = [nodes], []
        while len(self.states) < levels if levels is not None else len(self.tiers[-1]) > 1:
            below, above, before = self.tiers[-1], [], []
            for i in range(0, len(below), FANOUT):
                parent = sha256()
                for child in below[i : i + FANOUT]:
                    before.append(parent.copy())
                    parent.update(child)
                above.append(parent.hexdigest().encode())
            self.states.append(before)
            self.tiers.append(above)

    def siblings(self, i: int) -> Iterator[tuple[bytes, bytes]]:
        """What stands left and right of a leaf and of each node above it, within their parents."""
        for below in self.tiers[:-1]:
            first = i - i % FANOUT
            yield b"".join(below[first:i]), b"".join(below[i + 1 : first + FANOUT])
            i //= FANOUT

    def fold(self, i: int, node: bytes) -> bytes:
        """The block's root if leaf ``i`` were ``node``."""
        for below, states in zip(self.tiers, self.states):
            parent = states[i].copy()
            parent.update(node)
            first = i - i % FANOUT
            for right in below[i + 1 : first + FANOUT]:
                parent.update(right)
            node = parent.hexdigest().encode()
            i //= FANOUT
        return node


def _block(levels: int) -> Column:
    """The number of the block that a node is in."""
    return F.expr(f"at div {FANOUT**levels}").alias("block")


def _tree_of(block: pa.Table, levels: int) -> _Tree:
    """The tree of one sorted block; it ends at a single node when the block is its whole tree."""
    whole = block["size"][0].as_py() <= FANOUT**levels
    return _Tree([n.encode() for n in block["node"].to_pylist()], None if whole else levels)


def _roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of all blocks of nodes (``tree, at, size, node``), with the same columns."""

    def root(block: pa.Table) -> pa.Table:
        tree = _tree_of(block := block.sort_by("at"), levels)
        at, size = (block[c][0].as_py() for c in ("at", "size"))
        row = {"tree": block["tree"][0].as_py(), "at": at // FANOUT**levels, "size": -(-size // FANOUT**levels), "node": tree.tiers[-1][0].decode()}
        return pa.Table.from_pylist([row])

    return stored(nodes.groupBy("tree", _block(levels)).applyInArrow(root, nodes.schema), "manifest-nodes")


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes, the roots of their blocks, the roots of blocks of these, until each tree has one."""
    tiers = [nodes, _roots(nodes, levels)]
    while not tiers[-1].where("size > 1").isEmpty():
        tiers.append(_roots(tiers[-1], levels))
    return tiers


def _paths(tiers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """What surrounds every node of the lowest tier on its way up (``tree, at, path, subroot``).

    A path lists from below what stands left of the node in its parent, what stands right of
    it, and the same for each node above. ``tops`` has it for the only node of each tree.
    """

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        tree = _tree_of(block := block.sort_by("at"), levels)
        rest, subroot = above["path"][0].as_py(), above["subroot"][0].as_py()
        paths = [[side.decode() for sides in tree.siblings(i) for side in sides] + rest for i in range(len(block))]
        return pa.table({"tree": block["tree"], "at": block["at"], "path": paths, "subroot": [subroot] * len(paths)})

    paths = tops
    for nodes in reversed(tiers[:-1]):
        paths = nodes.groupBy("tree", _block(levels)).cogroup(paths.groupBy("tree", "at")).applyInArrow(extend, tops.schema)
    return stored(paths, "manifest-paths")


def build_manifest(leaves: DataFrame, id: str, group: str, leaf: str, candidate: str, levels: int = LEVELS) -> DataFrame:
    """Hash trees per group and over all groups, and how each row stands in them.

    ``leaf`` and ``candidate`` are columns of SHA-256 digests in hex, the second that of the
    row as it is found when it is checked. Leaves ascend by ``id`` within a group and equal
    ids by ``leaf``; groups ascend by name in the byte order of UTF-8; nulls come first.
    Returns per row ``id, leaf, subroot`` (its group's node), ``root``, ``proof_sha256`` (the
    hash of all siblings on its way to the root), ``folded_root`` (the root that ``candidate``
    leads to) and ``verified`` (whether that is the root). Repeated rows are leaves of their
    own, a group of one row has that row's leaf as its node, and other columns are dropped.
    """
    rows = leaves.select(
        F.col(group).cast("string").alias("name"), F.col(id).alias("id"), F.col(leaf).alias("node"), F.col(candidate).alias("candidate")
    )
    rows = stored(rows, "manifest-input")  # texts are hashed once, not again to find the range of each partition
    placed = numbered(rows, ["name", "id", "node"], "manifest-rows")
    groups = placed.groupBy("name").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = numbered(groups, ["name"], "manifest-groups").select(F.col("name").alias("of"), "first", "size", F.col("place").alias("tree"))
    groups = stored(groups, "manifest-groups")
    at = (F.col("place") - F.col("first")).alias("at")
    rows = placed.join(groups, F.col("name").eqNullSafe(F.col("of"))).select("tree", at, "size", "node", "id", "candidate")
    rows = stored(rows, "manifest-leaves")

    lower = _tiers(rows.select("tree", "at", "size", "node"), levels)
    one = F.lit(0).cast("bigint")
    subroots = lower[-1].select(one.alias("tree"), F.col("tree").alias("at"), F.lit(groups.count()).cast("bigint").alias("size"), "node")
    upper = _tiers(subroots, levels)
    root = F.lit(next((r.node for r in upper[-1].collect()), None))  # the one node above all
    top = upper[-1].select("tree", "at", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"))
    tops = _paths(upper, top, levels).select(F.col("at").alias("tree"), one.alias("at"), "path")
    paths = _paths(lower[1:], tops.join(lower[-1].select("tree", F.col("node").alias("subroot")), "tree"), levels)

    def check(block: pa.Table, above: pa.Table) -> pa.Table:
        tree = _tree_of(block := block.sort_by("at"), levels)
        path = [side.encode() for side in above["path"][0].as_py()]
        beyond = b"".join(path)
        states = [(sha256(left), right) for left, right in zip(path[::2], path[1::2])]
        proofs, folded = [], []
        for i, node in enumerate(block["candidate"].to_pylist()):
            proofs.append(sha256(b"".join(side for sides in tree.siblings(i) for side in sides) + beyond).hexdigest())
            node = tree.fold(i, node.encode())
            for state, right in states:
                parent = state.copy()
                parent.update(node + right)
                node = parent.hexdigest().encode()
            folded.append(node.decode())
        subroot = [above["subroot"][0].as_py()] * len(block)
        return pa.table({"id": block["id"], "leaf": block["node"], "subroot": subroot, "proof_sha256": proofs, "folded_root": folded})

    kind = rows.schema["id"].dataType.simpleString()
    checked = rows.groupBy("tree", _block(levels)).cogroup(paths.groupBy("tree", "at")).applyInArrow(
        check, f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    return checked.select(
        F.col("id").alias(id), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
