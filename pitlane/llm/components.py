"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.batches import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node of ``links`` (a, b).

    In each round every node joins the neighbour that comes first in some order,
    and the graph shrinks to the nodes joined.  The order is by id at first, which
    settles stars at once, and by a fresh hash in later rounds, so that long
    chains shrink by a constant factor too.  Nothing but a count reaches the driver.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = stored(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                    .withColumn("label", F.col("id")), "labels")
    turn = 0
    while not edges.isEmpty():
        def order(node):
            rank = F.xxhash64(F.lit(turn), node) if turn else F.lit(0).cast("long")
            return F.struct(rank.alias("rank"), node.alias("node"))

        both = edges.union(edges.select("b", "a"))
        joined = stored(both.groupBy("a").agg(F.min(order(F.col("b"))).alias("first"))
                        .select(F.col("a").alias("node"), F.least("first", order(F.col("a")))["node"].alias("next")),
                        "joined")
        edges = stored(edges.join(joined.toDF("a", "next_a"), "a").join(joined.toDF("b", "next_b"), "b")
                       .where("next_a <> next_b")
                       .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b"))
                       .distinct(), "links")
        labels = stored(labels.join(joined.toDF("label", "next"), "label", "left")
                        .select("id", F.coalesce("next", "label").alias("label")), "labels")
        turn += 1
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(smallest, "label").select("id", "component")


def with_links(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, component) after ``links`` (a, b) were added; only what they join is worked on."""
    one, other = labels.toDF("a", "component_a"), labels.toDF("b", "component_b")
    between = links.join(one, "a", "left").join(other, "b", "left").select(
        F.coalesce("component_a", "a").alias("a"), F.coalesce("component_b", "b").alias("b"))
    merged = connected_components(between)
    known = labels.join(merged.toDF("component", "whole"), "component", "left").select(
        "id", F.coalesce("whole", "component").alias("component"))
    return stored(known.union(merged.join(labels, "id", "left_anti")), "labels")
