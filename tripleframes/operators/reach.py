"""Reachability over graph edges: k-hop neighbourhoods and sameAs clusters.

Both are iterative Spark jobs. Each round is a join of the edge table with
the current frontier or labelling, followed by an aggregation whose partial
results combine map-side; every round's result is checkpointed so that
lineage stays short and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframes import vocab
from tripleframes.functions.terms import is_node
from tripleframes.operators.joins import semi_join
from tripleframes.session import cut_lineage


def node_edges(table: DataFrame) -> DataFrame:
    """Distinct directed steps ``(src, dst)`` along triples whose object is
    an IRI or blank node; literals are never followed."""
    return (table.filter(is_node("object"))
            .select(F.col("subject").alias("src"), F.col("object.value").alias("dst"))
            .distinct())


def k_hop(starts: DataFrame, edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Nodes within ``max_hops`` steps of ``starts`` (column ``node``), each
    with its smallest hop count; starts are at hop 0. Each hop's frontier
    is materialised, so it is counted cheaply and broadcast when small."""
    edges = cut_lineage(edges)
    visited = cut_lineage(starts.select("node").distinct().withColumn("hop", F.lit(0)))
    frontier = visited.select("node")
    for hop in range(1, max_hops + 1):
        step = (semi_join(edges, frontier.withColumnRenamed("node", "src"), "src")
                .select(F.col("dst").alias("node")).distinct())
        new = step.join(visited, "node", "left_anti")
        new = cut_lineage(new.withColumn("hop", F.lit(hop)))
        visited = visited.unionByName(new)
        frontier = new.select("node")
    return visited


def sameas_edges(tables: list[DataFrame]) -> DataFrame:
    """Undirected owl:sameAs links to IRIs, as directed pairs both ways."""
    links = None
    for t in tables:
        part = t.filter((F.col("predicate") == vocab.OWL_SAME_AS)
                        & (F.col("object.kind") == vocab.URI)).select(
            F.col("subject").alias("a"), F.col("object.value").alias("b"))
        links = part if links is None else links.unionByName(part)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # A self-link is kept: it makes its IRI a node of a one-node cluster.
    return both.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` are directed pairs ``(a, b)`` listed both ways. In each round,
    every node learns the smallest label among its neighbours and passes it
    on to the node that its own label names, so whole groups move at once;
    then each label jumps to its own label. The rounds grow with the
    logarithm of a chain's length, whatever its numbering, and end when no
    label changes.
    """
    edges = cut_lineage(edges)
    labels = cut_lineage(edges.select(F.col("a").alias("node")).distinct()
                         .withColumn("label", F.col("node")))
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "a"), "a")
                .groupBy(F.col("b").alias("node")).agg(F.min("label").alias("near")))
        heard = labels.join(near, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("near", "label")).alias("least"))
        offers = heard.select("node", "least").unionByName(
            heard.filter(F.col("least") < F.col("label"))
            .select(F.col("label").alias("node"), "least"))
        hooked = cut_lineage(offers.groupBy("node").agg(F.min("least").alias("label")))
        after = cut_lineage(hooked.join(
            hooked.select(F.col("node").alias("label"), F.col("label").alias("next")), "label")
            .select("node", F.col("next").alias("label")))
        changed = after.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old"))
        labels = after
        if changed.isEmpty():
            return labels


def sameas_clusters(tables: list[DataFrame]) -> DataFrame:
    """``(node, cluster, size)``: identity clusters of owl:sameAs links,
    named by their smallest IRI."""
    labels = connected_components(sameas_edges(tables))
    sizes = labels.groupBy("label").agg(F.count("*").cast("long").alias("size"))
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("cluster"), "size")
