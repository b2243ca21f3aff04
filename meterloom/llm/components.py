"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterloom.llm.store import keep_for_joins as keep


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one: the larger neighbours, or the others."""
    both = edges.union(edges.select(F.col("b"), F.col("a"))) if large else edges
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    joined = both.join(least, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return out.where("a > b").distinct()


def _kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The written edges, and a mark that tells whether two sets of edges are equal."""
    seen = Observation()
    mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    table = keep(edges.observe(seen, F.count(F.lit(1)).alias("n"), mark.alias("mark")), "components")
    return table, (seen.get["n"], seen.get["mark"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Group linked nodes: returns `node`, `component` (its smallest node) for every linked node
    but the smallest ones themselves.

    `edges` has two id columns, in any order; self links and repeats are harmless. Alternates
    between linking larger and smaller neighbours to the smallest known node, which needs about
    log(n) steps for any shape of graph. Every step is a grouped minimum and a join by node, whose
    skewed partitions adaptive execution splits.
    """
    a, b = edges.columns
    edges, before = _kept(edges.where(F.col(a) != F.col(b))
                          .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    while before[0]:
        edges, after = _kept(_star(_star(edges, large=True), large=False))
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def with_component(df: DataFrame, components: DataFrame, column: str, name: str) -> DataFrame:
    """Add `name`: the component of the node in `column`, which is the node itself if it has no link."""
    named = components.select(F.col("node").alias(column), F.col("component").alias("_named"))
    return df.join(named, column, "left").withColumn(name, F.coalesce("_named", column)).drop("_named")


def join_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """The components after `edges` (a, b) link more nodes; only edges between components are worked on."""
    between = with_component(with_component(edges, components, "a", "x"), components, "b", "y").select("x", "y")
    joined = connected_components(between)
    moved = with_component(components, joined, "component", "now").select("node", F.col("now").alias("component"))
    return keep(moved.union(joined), "components")
