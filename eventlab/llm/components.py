"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1_024


def with_group_values(rows: DataFrame, group: str, member: str,
                      **values: tuple[Column, Callable[[Column], Column]]) -> DataFrame:
    """Add aggregates over each group to its rows, without a task that holds a whole group.

    Every value is a pair: the aggregate of some of the rows, and how such partial results are
    combined, as in ``n=(F.count("*"), F.sum)``.  Groups are dealt by ``member`` into up to
    ``SLICES`` slices, which exchange one row each.  Rows with a null group are left out.
    """
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(member), F.lit(SLICES)))
    whole = Window.partitionBy(group)
    slices = rows.groupBy(group, "_slice").agg(*[part.alias(name) for name, (part, _) in values.items()]) \
        .withColumns({name: combine(F.col(name)).over(whole) for name, (_, combine) in values.items()})
    return rows.join(slices, [group, "_slice"]).drop("_slice")


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it is connected to.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): each hangs a
    node's neighbours below the smallest of them, so the graph shrinks to one star per
    component in a few rounds.  Every round is checkpointed, and only edge counts and
    checksums reach the driver.  Returns (node, component); isolated nodes have no edges
    and are not listed.
    """

    def hang(links: DataFrame, large: bool) -> DataFrame:
        # Each node u with its neighbours v: all of them in the large step, the smaller
        # ones in the small step.
        around = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if large:
            around = around.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        moved = with_group_values(around, "u", "v", low=(F.min("v"), F.min)).withColumn("low", F.least("low", "u"))
        if large:
            out = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("low").alias("b"))
        else:
            out = moved.select(F.explode(F.array("v", "u")).alias("a"), F.col("low").alias("b"))
        return out.where(F.col("a") != F.col("b")).distinct()

    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    for _ in range(max_rounds):
        links = hang(hang(links, True), False).checkpoint()
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            break
        seen = state
    else:
        raise RuntimeError(f"no stable components after {max_rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
