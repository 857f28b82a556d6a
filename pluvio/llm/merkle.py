"""Merkle manifest of a dataset: a digest over all rows, and for each row a proof that it belongs.

The rows of a group are the leaves of a tree, and the groups' roots are the leaves of one more.
A tree is built in blocks of consecutive leaves.  Within a block every level is one window over
the same order: the first leaf of a node stands for it, its siblings stand a fixed number of rows
before and behind, and the first child of a run hashes the run to the parent.  The roots of the
blocks are the leaves of the next blocks, so a group of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.session import materialize

#: Leaves of one block at most.
BLOCK = 1024


def hashed(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts put together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` where null.

    The lengths keep rows apart whose values only join to the same text.
    """
    texts = (value.cast("string") for value in values)
    return hashed(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings on each level."""
    return F.aggregate(path, leaf, lambda node, run: hashed(run["before"], node, run["after"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in ``tree`` by ``order`` and the tree's ``size``."""
    order = ["tree", *order]
    numbered = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")),
        "tree-places",
    )
    by_part = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        numbered.groupBy("tree", "part")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"))
        .select(
            "tree",
            "part",
            (F.coalesce(F.sum("rows").over(by_part), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
        )
    )
    return numbered.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _climbed(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` (tree, place, size, node) with their ``block``, their ``path`` in it and, on its first row, its ``top``."""
    in_block = Window.partitionBy("tree", "block").orderBy("place")
    rows = nodes.withColumn("block", F.floor(F.col("place") / fanout**levels)).withColumn("top", F.col("node"))
    for level in range(levels):
        width = fanout**level  # leaves under a node of this level, but for the last
        on_level = F.ceil(F.col("size") / width)
        at = F.floor(F.col("place") / width)
        slot = at % fanout
        run = F.least(F.lit(fanout), on_level - (at - slot))
        empty = F.lit("")
        before = [F.when(slot >= k, F.lag("top", k * width).over(in_block)).otherwise(empty) for k in range(fanout - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead("top", k * width).over(in_block)).otherwise(empty) for k in range(1, fanout)]
        siblings = F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after"))
        stands = (F.col("place") % width == 0) & (on_level > 1)
        parent = F.when(stands & (slot == 0), hashed(F.col("top"), siblings["after"]))
        rows = rows.withColumns(
            {f"run{level}": F.when(stands, siblings), "top": F.when(on_level > 1, parent).otherwise(F.col("top"))}
        )
    # Rows that stand for no node have the siblings of the last row that does.
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    runs = F.array(*(F.last(f"run{level}", ignorenulls=True).over(so_far) for level in range(levels)))
    return rows.withColumn("path", F.filter(runs, lambda run: run.isNotNull())).drop(*(f"run{level}" for level in range(levels)))


def _grown(placed: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The climbed nodes of each series of levels, lowest first, and the root (tree, node) of each tree."""
    largest = placed.agg(F.max("size")).first()[0] or 1
    levels = 1
    while fanout ** (levels + 1) <= BLOCK and fanout**levels < largest:
        levels += 1
    width = fanout**levels
    climbed, nodes = [], placed
    while not climbed or largest > 1:
        climbed.append(_climbed(nodes, fanout, levels))
        tops = climbed[-1].where(F.col("place") % width == 0).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"), F.col("top").alias("node")
        )
        nodes = materialize(tops, "tree-nodes")
        largest = -(-largest // width)
    return climbed, nodes.select("tree", "node")


def _descended(climbed: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest of ``climbed`` with ``path`` up to what ``above`` (tree, onward, roots) has, and its ``roots``."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for nodes in reversed(climbed):
        found = nodes.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "onward"))
        above = found.select("tree", F.col("place").alias("block"), F.col("path").alias("onward"), "roots")
    return found


def manifest(rows: DataFrame, leaf: str, group: str, order: str, fanout: int = 2) -> DataFrame:
    """For each row: ``row`` (its columns), ``leaf``, ``subroot`` of its group, ``root`` and ``path``.

    ``leaf`` names the column that holds the row's digest.  Within a ``group`` leaves ascend by
    ``order``; while several nodes remain, every ``fanout`` consecutive ones, or fewer at the end,
    become the hash of their digests.  The groups' subroots, ordered by the group's bytes, give
    the root in the same way.  ``path`` has the siblings ``before`` and ``after`` on each level.

    A null group is a group and comes first, as does a null order.  Rows with equal order are
    ordered by digest, so the root does not depend on how the rows are stored.  No rows give no
    rows.
    """
    name = F.col(group).cast("string")
    leaves = materialize(
        rows.select(
            F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"),
            F.col(order).alias("order"),
            F.col(leaf).alias("node"),
            F.struct("*").alias("row"),
        ),
        "leaves",
    )
    placed = materialize(_placed(leaves, ["order", "node"]).drop("order"), "placed-leaves")
    trees, subroots = _grown(placed, fanout)
    forest, root = _grown(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"]), fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    groups = _descended(forest, root.select("tree", nothing.alias("onward"), F.col("node").alias("roots")))
    roots = F.struct(F.col("node").alias("subroot"), F.col("roots").alias("root"))
    proven = _descended(trees, groups.select(F.col("name").alias("tree"), F.col("path").alias("onward"), roots.alias("roots")))
    return proven.select("row", F.col("node").alias("leaf"), "roots.subroot", "roots.root", "path")
