"""A Merkle manifest of a dataset, kept as append logs in postorder.

Every row is a leaf; the rows of one group form a tree, and the groups' roots form the tree of the
dataset.  Each two neighbouring nodes are hashed into their parent, and a node without neighbour is
hashed alone.  A builder takes an aligned block of leaves and appends every node when it is complete,
so a node comes right after its descendants.  Where it stands then follows from the sizes of the perfect
subtrees before it, and a proof reads its siblings from the log without searching or an index.

The roots of the blocks are the leaves of the next tier, so no task holds more than one block and a
tree of any size takes a few tiers.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.ranking import global_positions
from stockflow.session import materialize

BLOCK_LEVELS = 12
BLOCK_LEAVES = 1 << BLOCK_LEVELS
LOG_COLUMNS = "tree long, block long, size long, leaves int, nodes array<string>, top string"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row, in lower-case hexadecimal digits.

    Each value is written as its length in UTF-8 bytes, a colon and the value, or as a dash when it is
    null, so no two rows with different values are written alike.
    """

    def written(column: str | Column) -> Column:
        value = F.col(column) if isinstance(column, str) else column
        text = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(written, columns)), 256)


def join_digests(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def log_position(level: int, at: int, leaves: int) -> int:
    """Where node ``at`` of ``level`` stands in the log of a tree with so many leaves.

    A number's binary digits give the perfect subtrees that lie before a leaf; one of height h has
    2**(h+1) - 1 nodes, which makes twice the number less its count of ones.  Nodes that cover fewer
    leaves than their level could hold are completed last, from the bottom up.
    """
    end = (at + 1) << level
    if end <= leaves:
        return 2 * (end - 1) - (end - 1).bit_count() + level
    lowest_one = (leaves & -leaves).bit_length() - 1
    return 2 * leaves - leaves.bit_count() + level - lowest_one - 1


def append_nodes(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree in the order in which they are completed."""
    log: list[str] = []
    waiting: list[str | None] = [None] * (height + 1)
    for node in leaves:
        log.append(node)
        level = 0
        while level < height and waiting[level] is not None:
            node, waiting[level] = join_digests(waiting[level], node), None
            log.append(node)
            level += 1
        waiting[level] = node
    last = None
    for level in range(height):
        pair = [x for x in (waiting[level], last) if x is not None]
        last = join_digests(*pair) if pair else None
        log += [last] if pair else []
    return log


@lru_cache(maxsize=4)
def sibling_positions(leaves: int, height: int) -> list[list[tuple[str, int]]]:
    """For every leaf, from the bottom up: the side of each sibling (L, R or none) and its place in the log."""
    paths = []
    for leaf in range(leaves):
        path = []
        for level in range(height):
            other = (leaf >> level) ^ 1
            exists = other << level < leaves
            path.append(("RL"[leaf >> level & 1], log_position(level, other, leaves)) if exists else ("", -1))
        paths.append(path)
    return paths


def fold(node: str, path: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for step in path:
        node = join_digests(step[1:], node) if step[:1] == "L" else join_digests(node, step[1:])
    return node


def _height(size: int) -> int:
    """Levels above the leaves of a block: whole blocks of a larger tree all have the same."""
    return BLOCK_LEVELS if size > BLOCK_LEAVES else (size - 1).bit_length()


def _write_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("index")
    size = rows["size"][0].as_py()
    nodes = append_nodes(rows["digest"].to_pylist(), _height(size))
    first = rows.slice(0, 1)
    return pa.table(
        {
            "tree": first["tree"],
            "block": first["block"],
            "size": first["size"],
            "leaves": pa.array([rows.num_rows], pa.int32()),
            "nodes": pa.array([nodes], pa.list_(pa.string())),
            "top": [nodes[-1]],
        }
    )


def _block_paths(block: dict) -> list[list[str]]:
    """Every leaf's siblings: those in the block, then those above it."""
    nodes, above = block["nodes"], block["path"]
    places = sibling_positions(block["leaves"], _height(block["size"]))
    return [[side + nodes[at] if side else "" for side, at in path] + above for path in places]


def _leaf_paths(rows: pa.Table) -> pa.Table:
    block = rows.to_pylist()[0]
    paths = _block_paths(block)
    first = block["block"] * BLOCK_LEAVES
    return pa.table(
        {
            "tree": pa.array([block["tree"]] * len(paths), pa.int64()),
            "block": pa.array(range(first, first + len(paths)), pa.int64()),
            "path": pa.array(paths, pa.list_(pa.string())),
        }
    )


def write_log(leaves: DataFrame) -> list[DataFrame]:
    """The tiers of the log over ``leaves`` (tree, index from 0, size of the tree, digest), lowest first.

    In the last tier every tree is one block, whose ``top`` is the tree's root.
    """
    tiers = []
    while True:
        blocks = leaves.withColumn("block", F.shiftright("index", BLOCK_LEVELS)).groupBy("tree", "block")
        tiers.append(materialize(blocks.applyInArrow(_write_block, LOG_COLUMNS), "manifest-log"))
        if tiers[-1].where("block > 0").isEmpty():
            return tiers
        leaves = tiers[-1].select(
            "tree",
            F.col("block").alias("index"),
            F.ceil(F.col("size") / BLOCK_LEAVES).cast("long").alias("size"),
            F.col("top").alias("digest"),
        )


def with_upper_paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest tier's blocks with the siblings above each, given those above each tree (tree, path)."""
    blocks = tiers[-1].join(above, "tree")
    for lower in reversed(tiers[:-1]):
        paths = blocks.groupBy("tree", "block").applyInArrow(_leaf_paths, "tree long, block long, path array<string>")
        blocks = lower.join(paths, ["tree", "block"])
    return blocks


class Manifest(NamedTuple):
    """``places``: the rows with their tree, block and index; ``blocks``: log and upper siblings; ``root``: of the dataset."""

    places: DataFrame
    blocks: DataFrame
    root: str | None


def build_manifest(rows: DataFrame, group: str, key: str) -> Manifest:
    """The manifest of ``rows``, which have a column ``leaf`` (see :func:`row_digest`) beside ``group`` and ``key``.

    A group's leaves are ordered by ``key``, then digest, and the groups by name; null comes first in
    both.  Rows that repeat each other are leaves of their own.  An empty table has no root.
    """
    order = [F.col(group).asc_nulls_first(), F.col(key).asc_nulls_first(), F.col("leaf")]
    placed = global_positions(rows, order, "place", "long")
    # A tree is named by the place of its first leaf, which keeps the order of the groups.
    trees = placed.groupBy(F.col(group).alias("tree_group")).agg(
        F.min("place").alias("tree"), F.count("*").alias("size")
    )
    placed = (
        placed.join(trees, F.col(group).eqNullSafe(F.col("tree_group")))
        .withColumn("index", F.col("place") - F.col("tree"))
        .withColumn("block", F.shiftright("index", BLOCK_LEVELS))
        .drop("tree_group", "place")
    )
    tiers = write_log(placed.select("tree", "index", "size", F.col("leaf").alias("digest")))
    roots = global_positions(tiers[-1].select("tree", F.col("top").alias("subroot")), [F.col("tree")], "place", "long")
    n_trees = roots.count()
    tops = roots.select(
        F.lit(0).cast("long").alias("tree"),
        (F.col("place") - 1).alias("index"),
        F.lit(n_trees).cast("long").alias("size"),
        F.col("subroot").alias("digest"),
    )
    top_tiers = write_log(tops)
    root = top_tiers[-1].select("top").first()
    top_blocks = with_upper_paths(top_tiers, tops.sparkSession.createDataFrame([(0, [])], "tree long, path array<string>"))
    top_paths = top_blocks.groupBy("tree", "block").applyInArrow(_leaf_paths, "tree long, block long, path array<string>")
    above = roots.join(top_paths.select((F.col("block") + 1).alias("place"), "path"), "place").select("tree", "subroot", "path")
    return Manifest(placed, with_upper_paths(tiers, above.select("tree", "path")).join(above.select("tree", "subroot"), "tree"), root and root[0])


def check_rows(manifest: Manifest, key: str, shown: str) -> DataFrame:
    """Prove every row of the manifest, and test whether the digest in its column ``shown`` leads to the root.

    Columns: ``key``, leaf, subroot, root, proof_sha256 (digest of the siblings, from the bottom up),
    folded_root (where ``shown`` leads) and verified.
    """
    root = manifest.root

    def check(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        paths = _block_paths(block)
        paths = [paths[at % BLOCK_LEAVES] for at in rows["index"].to_pylist()]
        folded = [fold(digest, path) for digest, path in zip(rows["shown"].to_pylist(), paths, strict=True)]
        return pa.table(
            {
                key: rows["key"],
                "leaf": rows["leaf"],
                "subroot": [block["subroot"]] * rows.num_rows,
                "root": [root] * rows.num_rows,
                "proof_sha256": [join_digests(*(step[1:] for step in path)) for path in paths],
                "folded_root": folded,
                "verified": [x == root for x in folded],
            }
        )

    rows = manifest.places.select("tree", "block", "index", "leaf", F.col(key).alias("key"), F.col(shown).alias("shown"))
    key_type = rows.schema["key"].dataType.simpleString()
    return (
        rows.groupBy("tree", "block")
        .cogroup(manifest.blocks.groupBy("tree", "block"))
        .applyInArrow(
            check,
            f"`{key}` {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
        )
    )
