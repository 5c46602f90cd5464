"""Connected components by alternating large-star and small-star steps.

Each step replaces a node's links by links to the smallest node it knows of, first for its larger
neighbours, then for its smaller ones. Components collapse into stars around their smallest node
within a logarithmic number of rounds, however long the chains are. A node's smallest neighbour is a
pre-aggregated minimum, so a node with very many links costs no more than others; links are
written every round to cut lineage, and rounds end as soon as only stars are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from refinery.session import fresh_folder


def _written(links: DataFrame) -> DataFrame:
    path = fresh_folder(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path)


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Links (larger, smaller), the smaller end replaced by its own smallest neighbour if that is smaller still."""
    return links.join(_least(links).withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("m", "b").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links (larger, smaller), all ends of the links from one larger node linked to the smallest of them."""
    ends = F.explode(F.array("a", "b")).alias("a")
    return links.join(_least(links), "a").select(ends, F.col("m").alias("b")).filter("a != b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either has one link, to a smaller node, or is the smaller end of all its links."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.up").alias("ups"), F.min("end.up").alias("least"))
    return nodes.filter("ups > 1 or ups = 1 and least = 0").count() == 0


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Links between nodes of any orderable type to (node, label): the smallest node reachable.

    Every node that a link names gets one row. Links with a null end and of a node to itself add nothing.
    """
    links = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = _written(links.distinct())
    while not _are_stars(links):
        links = _written(_small_star(_large_star(links)))
    centres = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(centres.withColumn("label", F.col("node")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` (node) and ``edges`` (node, key) to (node, component, component_size).

    Nodes that share a key, such as a phone number, belong together, transitively. Edges stay
    (node, key) pairs, so a key shared by many nodes never expands into all node pairs. The
    component label is the smallest node reachable; unlinked nodes are components of size one.
    """
    # Keys are nodes too, ordered behind all others.
    vertex = lambda kind, c: F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value"))
    found = link_components(edges.select(vertex(1, "key").alias("a"), vertex(0, "node").alias("b")).filter("a.value is not null and b.value is not null"))
    found = found.filter("node.kind = 0").select(F.col("node.value").alias("node"), F.col("label.value").alias("component"))
    labels = nodes.select("node").distinct().join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")
