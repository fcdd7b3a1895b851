"""A Merkle manifest of a table: one digest for all rows, and short proofs for each.

Rows are the leaves of one hash tree per group, three children to a node, and
the groups' roots are the leaves of a last tree. A tree is stored as blocks, its
aligned subtrees of six levels, each built from the digests of 729 nodes. Block
roots are the leaves of the next row of blocks, until one is left.

Inside a block the nodes stand in van Emde Boas order: the upper half of the
levels first, then each subtree below it, and each of these parts in the same
way again. A path from leaf to root so touches few stretches of memory, whatever
their size. A node's place follows from its level and number alone, so nothing
else is stored.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from widthwise.llm.numbering import number_in_groups

BRANCHES = 3
BLOCK_HEIGHT = 6
BLOCK_LEAVES = BRANCHES ** BLOCK_HEIGHT
DIGEST = "S64"  # a digest as hexadecimal text
SIBLINGS = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column | str) -> Column:
    """The SHA-256 of a row: each value's text after its length in bytes and a colon, or "-" if missing."""
    def part(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _complete(levels: int) -> int:
    """The number of nodes of a complete tree."""
    return (BRANCHES ** levels - 1) // (BRANCHES - 1)


def place_in_block(levels: int, depth: int, number: np.ndarray) -> np.ndarray:
    """Where the nodes with these numbers at ``depth`` stand in a complete tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(number)
    top = levels // 2
    if depth < top:
        return place_in_block(top, depth, number)
    width = BRANCHES ** (depth - top)
    return (_complete(top) + number // width * _complete(levels - top)
            + place_in_block(levels - top, depth - top, number % width))


def _height(tree_nodes: int) -> int:
    """The height of a block in a row of so many nodes: only the last block of a tree can be lower than the others."""
    height = 0
    while height < BLOCK_HEIGHT and BRANCHES ** height < tree_nodes:
        height += 1
    return height


def _grow(leaves: list[str], height: int) -> bytes:
    """All nodes of a block in their places; places without a node are empty."""
    nodes = np.zeros(_complete(height + 1), DIGEST)
    row = leaves
    for depth in range(height, -1, -1):
        nodes[place_in_block(height + 1, depth, np.arange(len(row)))] = row
        row = [sha256("".join(row[i:i + BRANCHES]).encode()).hexdigest() for i in range(0, len(row), BRANCHES)]
    return nodes.tobytes()


def _beside(nodes: bytes, height: int, leaves: int) -> list[list[tuple[str, str]]]:
    """For each depth from the leaves up, what stands left and right of each node in its run."""
    stored, rows = np.frombuffer(nodes, DIGEST), []
    for depth in range(height, 0, -1):
        row = stored[place_in_block(height + 1, depth, np.arange(leaves))].astype(str).tolist()
        runs = [i - i % BRANCHES for i in range(leaves)]
        rows.append([("".join(row[a:i]), "".join(row[i + 1:a + BRANCHES])) for i, a in enumerate(runs)])
        leaves = -(-leaves // BRANCHES)
    return rows


def _blocks(nodes: DataFrame) -> DataFrame:
    """nodes: tree, no, digest, size (of the tree's row). Gives tree, block, size, leaves, root, nodes."""
    def grow(group: pa.Table) -> pa.Table:
        group = group.sort_by("no")
        tree, size = group["tree"][0].as_py(), group["size"][0].as_py()
        stored = _grow(group["digest"].to_pylist(), _height(size))
        root = stored[:np.dtype(DIGEST).itemsize].decode()  # depth 0 has place 0
        return pa.table({"tree": [tree], "block": [group["block"][0].as_py()], "size": [size],
                         "leaves": pa.array([group.num_rows], pa.int32()), "root": [root],
                         "nodes": pa.array([stored], pa.binary())})

    return (nodes.withColumn("block", F.floor(F.col("no") / BLOCK_LEAVES)).groupBy("tree", "block")
            .applyInArrow(grow, "tree long, block long, size long, leaves int, root string, nodes binary"))


def write_trees(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Build the trees over nodes (tree, no, digest, size) and store them below ``path``: the rows of blocks, lowest first."""
    rows: list[DataFrame] = []
    while True:
        place = f"{path}/row={len(rows)}"
        _blocks(nodes).write.parquet(place)
        rows.append(nodes.sparkSession.read.parquet(place))
        nodes = rows[-1].where(F.col("size") > BLOCK_LEAVES).select(
            "tree", F.col("block").alias("no"), F.col("root").alias("digest"),
            F.ceil(F.col("size") / BLOCK_LEAVES).alias("size"))
        if nodes.isEmpty():
            return rows


def tree_roots(rows: list[DataFrame]) -> DataFrame:
    """The root of every stored tree: tree, root."""
    whole = [r.where(F.col("size") <= BLOCK_LEAVES).select("tree", "root") for r in rows]
    for more in whole[1:]:
        whole[0] = whole[0].union(more)
    return whole[0]


def _siblings(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """members (tree, no, ...) with their siblings up to the end of ``above``, the path of their block."""
    def prove(group: pa.Table, block: pa.Table) -> pa.Table:
        block = block.to_pylist()[0]
        beside = _beside(block["nodes"], _height(block["size"]), block["leaves"])
        beside += [[(s["left"], s["right"])] for s in block["above"]]
        starts = np.cumsum([0, *map(len, beside)])
        place = group["no"].to_numpy() % BLOCK_LEAVES
        # from the block's own root on, all leaves share one path
        own = [start + place // BRANCHES ** min(depth, BLOCK_HEIGHT) for depth, start in enumerate(starts[:-1])]
        take = pa.array(np.stack(own, axis=1).ravel() if own else np.zeros(0, np.int64))
        left, right = (pa.array([s[side] for row in beside for s in row], pa.string()).take(take) for side in (0, 1))
        offsets = pa.array(np.arange(len(place) + 1) * len(own), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([left, right], ["left", "right"]))
        return group.drop_columns(["block"]).append_column("siblings", lists)

    keyed = members.withColumn("block", F.floor(F.col("no") / BLOCK_LEAVES))
    schema = StructType([*members.schema.fields, *StructType.fromDDL(f"siblings {SIBLINGS}").fields])
    return (keyed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
            .applyInArrow(prove, schema))


def find_siblings(rows: list[DataFrame], members: DataFrame, tops: DataFrame) -> DataFrame:
    """Add siblings, the proof of each member, read from the stored trees.

    members: tree and no of the leaves to prove, with any more columns. tops:
    tree and above, the siblings of each tree's own root. siblings lists for
    each step towards the root the digests left and right of the node, joined.
    """
    found = None
    for height in range(len(rows) - 1, -1, -1):
        blocks = rows[height].select("tree", "block", "size", "leaves", "nodes")
        paths = blocks.where(F.col("size") <= BLOCK_LEAVES).join(tops, "tree")
        if found is not None:
            paths = paths.union(blocks.where(F.col("size") > BLOCK_LEAVES).join(found, ["tree", "block"]))
        if height == 0:
            return _siblings(members, paths)
        below = rows[height - 1].where(F.col("size") > BLOCK_LEAVES).select("tree", F.col("block").alias("no"))
        found = _siblings(below, paths).select("tree", F.col("no").alias("block"), F.col("siblings").alias("above"))
    raise ValueError("no trees are stored")


def prove_rows(leaves: DataFrame, path: str) -> DataFrame:
    """Store the manifest of a table at ``path`` and prove every row: subroot, root and siblings are added.

    leaves: group, id and digest, with any more columns. Groups stand in
    order of their names, rows in that of their ids; missing values come first,
    and repeated ids are ordered by digest. subroot is the group's root, and
    ``fold`` leads from digest and siblings to root. An empty table gives no
    rows. Existing columns named as the new ones are replaced.
    """
    extra = [c for c in leaves.columns if c not in ("group", "id", "digest", "subroot", "root", "siblings")]
    rows = number_in_groups(leaves.select("group", "id", "digest", F.struct(F.lit(0), *extra).alias("extra")),
                            "group", [F.col("id"), F.col("digest")])
    placed = rows.select(F.col("group_no").alias("tree"), "no", F.col("group_size").alias("size"), "group", "id", "digest", "extra")
    trees = write_trees(placed.select("tree", "no", "digest", "size"), f"{path}/rows")
    names = placed.where(F.col("no") == 0).select(F.col("tree").alias("group_tree"), "group")
    roots = tree_roots(trees).join(names, F.col("tree") == F.col("group_tree")).select(
        F.lit(0).alias("all"), "group", F.col("tree").alias("group_tree"), F.col("root").alias("subroot"))
    groups = number_in_groups(roots, "all", [F.col("group")]).select(
        F.lit(0).cast("long").alias("tree"), "no", F.col("group_size").alias("size"), "group_tree", "subroot")
    forest = write_trees(groups.select("tree", "no", F.col("subroot").alias("digest"), "size"), f"{path}/groups")
    root = tree_roots(forest).first()
    top = groups.limit(1).select("tree", F.array().cast(SIBLINGS).alias("above"))
    above = find_siblings(forest, groups.select("tree", "no", "group_tree"), top)
    tops = above.select(F.col("group_tree").alias("tree"), F.col("siblings").alias("above"))
    # joined before proving, while the rows are short
    named = placed.drop("size").join(groups.select(F.col("group_tree").alias("tree"), "subroot"), "tree")
    return find_siblings(trees, named, tops).select(
        "group", "id", "digest", *[F.col(f"extra.`{c}`").alias(c) for c in extra], "subroot",
        F.lit(root and root["root"]).cast("string").alias("root"), "siblings")
