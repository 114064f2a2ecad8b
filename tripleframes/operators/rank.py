"""PageRank with a proof of its accuracy.

A node's rank is a constant plus what its in-links pass on. The constant holds
the ranks of nodes without links, spread over all nodes; it is the same for
every node, so it only scales the ranks, and can be left at 1 until the end.
What remains is a sum over ever longer walks, added up one length at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframes.operators.reach import node_edges
from tripleframes.session import cut_lineage

DAMPING = 0.85


def page_rank(table: DataFrame, within: float = 0.01) -> DataFrame:
    """``(node, rank)`` of every subject and every linked node of a graph table;
    each rank is within the share ``within`` of the exact one, and all sum to 1.

    Several triples from one node to another are one link. If one more step
    never adds more than ``r`` times what the last step added to the same node,
    later steps never do either, so all of them together add at most ``r / (1 -
    r)`` times the last step. The walk ends when that is small for every node,
    or when all that is still under way is small for any single one."""
    edges = node_edges(table).filter(F.col("dst").isNotNull())
    fan_out = edges.groupBy("src").agg(F.count("*").alias("links"))
    links = cut_lineage(edges.join(fan_out, "src").select(
        F.col("src").alias("node"), "dst", (DAMPING / F.col("links")).alias("share")), "links")
    nodes = table.select(F.col("subject").alias("node")).union(links.select("dst")).distinct()
    # ``added`` by the last step, and the ``total`` so far.
    steps = [cut_lineage(nodes.select("node", F.lit(1.0).alias("added"), F.lit(1.0).alias("total")),
                         "ranks")]
    small = within / 2  # the rest is for the scale, which is as inexact as the ranks
    while True:
        arrived = links.join(steps[-1], "node").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("share") * F.col("added")).alias("added"))
        before = steps[-1].select("node", F.col("added").alias("before"), "total")
        # A walk's end is also that of the next shorter one: no node is new here.
        step = cut_lineage(arrived.join(before, "node").select(
            "node", "added", "before", (F.col("total") + F.col("added")).alias("total")), "ranks")
        steps.append(step.drop("before"))
        growth, largest, moving = step.agg(
            F.max(F.col("added") / F.col("before")), F.max(F.col("added") / F.col("total")),
            F.sum("added")).first()
        if (moving is None or growth < 1 and largest * growth / (1 - growth) <= small
                or moving * DAMPING / (1 - DAMPING) <= small):
            break
    total = reduce(DataFrame.unionByName, [s.select("node", "added") for s in steps]).groupBy("node").agg(
        F.sum("added").alias("total"))
    total = cut_lineage(total, "ranks")
    scale = total.agg(F.sum("total")).first()[0] or 1.0
    return total.select("node", (F.col("total") / scale).alias("rank"))
