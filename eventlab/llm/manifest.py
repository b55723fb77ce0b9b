"""A Merkle manifest of a dataset: one digest for everything, short proofs for each row.

Rows are leaves.  Every run of eight neighbours is hashed into a node, runs of nodes into
further nodes, until one is left per group; the groups' roots form a tree of the same kind.
The manifest keeps one record per node, from its digest to its children's digests, so equal
subtrees are stored once and a changed row replaces only the records above it.

A proof is found from the top: a leaf's rank in its group, read in base eight, says which
child to follow, and the other children are collected on the way.  Leaves below the same node
share that way, so each node is looked up once, however many leaves ask.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlab.session import checkpoint_root

FAN_OUT = 8
_BITS = 3
_HEX = 64


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values, each as its UTF-8 length, a colon and its text; null is '-'."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Trees:
    """Roots (tree, height, digest) and the records (digest, children) of some trees."""

    roots: DataFrame
    records: DataFrame


def place(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add ``pos``, the rank from 0 inside the row's tree, and ``total``, the tree's rows.

    The table is sorted by range over all tasks, so a tree with most of the rows is spread;
    only row counts per task and tree are summed up.  Rows that tie are equal in ``order``.
    """
    checkpoint_root(rows.sparkSession)
    lined = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order) \
        .withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).checkpoint()
    stretches = lined.groupBy(tree, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(tree)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.select(tree, "_task", F.sum("_n").over(whole).alias("total"), (
        F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    return lined.join(offsets, [tree, "_task"]).withColumn("pos", F.col("_row") + F.col("_offset")) \
        .drop("_task", "_row", "_offset")


def build_trees(leaves: DataFrame) -> Trees:
    """Hash leaves (tree, pos, total, digest) level by level until each tree has one node."""
    level = leaves.select("tree", "pos", "total", "digest", F.lit(0).alias("height"))
    roots, records = level.where("total = 1"), None
    most = leaves.agg(F.max("total")).first()[0] or 0
    while most > 1:
        most = -(-most // FAN_OUT)
        children = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "digest"))), lambda x: x["digest"]), "")
        level = level.where("total > 1").groupBy(
            "tree", F.shiftright("pos", _BITS).alias("pos"), F.shiftright(F.col("total") + FAN_OUT - 1, _BITS).alias("total"),
            (F.col("height") + 1).alias("height")).agg(children.alias("children")) \
            .withColumn("digest", F.sha2("children", 256)).checkpoint()
        roots = roots.unionByName(level.where("total = 1").drop("children"))
        stored = level.select("digest", "children")
        records = stored if records is None else records.unionByName(stored)
    if records is None:
        records = leaves.where(F.lit(False)).select("digest", F.col("digest").alias("children"))
    return Trees(roots.select("tree", "height", "digest"), records.dropDuplicates(["digest"]))


def prove(wanted: DataFrame, roots: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``path`` to placed rows (tree, pos, total, ...): for each level from the root down,
    the siblings left and right of the node that leads to the row.

    ``roots`` holds (tree, height, digest, path) and any more columns, which the rows of the
    tree get too; what ``path`` has already leads to the tree's root from above.
    """
    given = ["path", *[c for c in roots.columns if c not in ("tree", "height", "digest", "path")]]
    tallest, below = roots.agg(F.max("height")).first()[0] or 0, None
    for height in range(tallest, 0, -1):
        nodes = roots.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("at"), "digest", *given)
        nodes = nodes if below is None else nodes.unionByName(below)
        opened = nodes.join(records, "digest").withColumnRenamed("at", "above").drop("digest")
        asked = wanted.withColumn("at", F.shiftright("pos", _BITS * (height - 1)))
        below = _follow(asked.select("tree", "at").distinct() if height > 1 else asked, opened)
    alone = wanted.where("total = 1").join(roots.where("height = 0").select("tree", *given), "tree")
    return alone if below is None else below.drop("at", "digest").unionByName(alone)


def _follow(asked: DataFrame, opened: DataFrame) -> DataFrame:
    """Step from opened nodes to the child each row asks for, collecting the other children."""
    start = _HEX * F.pmod("at", F.lit(FAN_OUT)).cast("int")
    others = F.struct(F.substring("children", F.lit(1), start).alias("left"),
                      F.substring("children", start + _HEX + 1, F.length("children")).alias("right"))
    return asked.withColumn("above", F.shiftright("at", _BITS)).join(opened, ["tree", "above"]).withColumns({
        "digest": F.substring("children", start + 1, F.lit(_HEX)),
        "path": F.concat("path", F.array(others))}).drop("above", "children")


def proof_digest(path: Column) -> Column:
    """SHA-256 over the siblings of a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(F.reverse(path), lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to with the siblings of a path."""
    return F.aggregate(F.reverse(path), leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def prove_rows(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Build the manifest of a table of leaf digests and prove every row against it.

    Each group's leaves form a tree in ascending order of ``key``, nulls first and ties by
    digest; the groups' roots, null group first and then bytewise, form the tree above.  Adds
    ``subroot``, ``root`` and ``path``.  An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    placed = place(rows.withColumn("tree", name), "tree", key, leaf)
    groups = build_trees(placed.withColumnRenamed(leaf, "digest"))
    subroots = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "height", F.col("digest").alias("subroot"))
    top = place(subroots, "tree", "name")
    whole = build_trees(top.withColumnRenamed("subroot", "digest"))
    start = whole.roots.withColumns({"root": F.col("digest"), "path": F.array().cast("array<struct<left:string,right:string>>")})
    ends = prove(top, start, whole.records).select(
        F.col("name").alias("tree"), "height", F.col("subroot").alias("digest"), "subroot", "root", "path").checkpoint()
    return prove(placed, ends, groups.records).drop("tree", "pos", "total")
