"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); component is its smallest reachable node.

    Each pass maps every node to its smallest neighbour (or itself) and replaces the
    links by links between those, until none is left.  "Smallest" goes by a hash of the
    nodes: in their own order a chain of rising nodes would shrink by one link a pass, in a
    random order it shrinks by half or so.  The maps are then chained backwards, and
    each component is named by its smallest node.  Only joins and partial aggregates touch the links, so a node with
    very many links is split like any other skewed key.
    """
    links = materialize(links.where("a <> b").select(*[
        F.struct(F.xxhash64(end).alias("hash"), F.col(end).alias("node")).alias(end) for end in "ab"]).distinct(), "links")
    maps: list[DataFrame] = []
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = materialize(both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.first("a"), F.min("b")).alias("component")), "components")
        maps.append(to)
        ends = [to.select(F.col("node").alias(c), F.col("component").alias(f"to_{c}")) for c in "ab"]
        links = materialize(links.join(ends[0], "a").join(ends[1], "b").where("to_a <> to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            break
    found = maps.pop()
    while maps:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("later"))
        found = maps.pop().join(later, "component", "left").select(
            "node", F.coalesce("later", "component").alias("component"))
    found = materialize(found.select("node.node", F.col("component.node").alias("root")), "components")
    names = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(names, "root").select("node", "component")
