"""Graph patterns over graph tables, as Spark joins.

A graph table holds statements ``(subject, predicate, object, ...)``; the
graph is the *set* of its distinct ``(subject, predicate, object)``, so
repeated harvests of one statement count once. Selection happens before
deduplication, so only the selected triples are shuffled for ``distinct``.

Patterns come in two shapes:

* ``describe_*`` functions return one row per solution, exactly as a
  SPARQL endpoint would list them (for inspection and tests);
* ``*_solutions`` functions return the same bag of triples in weighted
  form, ``(subject, predicate, object, n)``: a node reached by ``k`` member
  edges gives each of its triples once with ``n = k`` instead of ``k``
  copies. Counting and grouping work on weights; copies are only made where
  an output needs one row per value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframes import vocab
from tripleframes.functions.terms import is_node
from tripleframes.operators.joins import semi_join


def triples(table: DataFrame) -> DataFrame:
    """The statement columns of a graph table."""
    return table.select("subject", "predicate", "object")


def graph(table: DataFrame) -> DataFrame:
    """The graph of a table: its distinct triples."""
    return triples(table).distinct()


def class_members(table: DataFrame, class_iri: str,
                  membership_predicate: str = vocab.KB_INSTANCE_OF) -> DataFrame:
    """Distinct subjects with a membership triple whose object is the IRI
    ``class_iri`` (a literal spelling the class does not count)."""
    return (
        table.filter(
            (F.col("predicate") == membership_predicate)
            & (F.col("object.kind") == vocab.URI)
            & (F.col("object.value") == class_iri)
        )
        .select("subject")
        .distinct()
    )


def describe_class(table: DataFrame, class_iri: str,
                   membership_predicate: str = vocab.KB_INSTANCE_OF) -> DataFrame:
    """Every distinct triple of every member of a class, the membership
    triple included: ``(subject, predicate, object)``."""
    members = class_members(table, class_iri, membership_predicate)
    # Members come from one pushed-down filtered scan, cheap to count: they
    # are broadcast when few enough, which keeps the graph from shuffling.
    return semi_join(triples(table), members, "subject").distinct()


def member_edges(table: DataFrame, class_iri: str,
                 membership_predicate: str = vocab.KB_INSTANCE_OF) -> DataFrame:
    """Distinct member triples pointing at a node (IRI or blank node):
    ``(root, p_root, node)``; the membership edge reaches the class node."""
    return (
        describe_class(table, class_iri, membership_predicate)
        .filter(is_node("object"))
        .select(
            F.col("subject").alias("root"),
            F.col("predicate").alias("p_root"),
            F.col("object.value").alias("node"),
        )
    )


def node_triples(table: DataFrame, nodes: DataFrame, node_col: str = "node") -> DataFrame:
    """Distinct triples whose subject is one of ``nodes``."""
    keys = nodes.select(F.col(node_col).alias("subject")).distinct()
    # Reached nodes come out of a join; counting them would compute that
    # join twice, so AQE decides at run time from the measured shuffle size.
    return triples(table).join(keys, "subject", "left_semi").distinct()


def describe_neighbours(table: DataFrame, class_iri: str,
                        membership_predicate: str = vocab.KB_INSTANCE_OF) -> DataFrame:
    """One row per (member edge, distinct triple of the node it reaches):
    ``(root, p_root, subject, predicate, object)``. A node reached by ``k``
    edges gives its triples ``k`` times."""
    edges = member_edges(table, class_iri, membership_predicate)
    nt = node_triples(table, edges).withColumnRenamed("subject", "node")
    return edges.join(nt, "node").select(
        "root", "p_root", F.col("node").alias("subject"), "predicate", "object"
    )


def neighbour_solutions(table: DataFrame, class_iri: str,
                        membership_predicate: str = vocab.KB_INSTANCE_OF) -> DataFrame:
    """The triples of :func:`describe_neighbours`, weighted by the number of
    member edges reaching their subject."""
    edges = member_edges(table, class_iri, membership_predicate)
    fan_in = edges.groupBy(F.col("node").alias("subject")).agg(F.count("*").alias("n"))
    # fan_in has one row per node, so the join keeps each node triple once
    # per repeat in the table; the distinct then drops the repeats.
    return triples(table).join(fan_in, "subject").distinct()


def sameas_links(table: DataFrame, subject_regex: str | None = None) -> DataFrame:
    """Distinct ``(root, target)`` owl:sameAs links to IRIs, keeping targets
    that match ``subject_regex`` (case-sensitive, anchored only as written).
    Literal objects are never links."""
    links = table.filter(
        (F.col("predicate") == vocab.OWL_SAME_AS) & (F.col("object.kind") == vocab.URI)
    ).select(F.col("subject").alias("root"), F.col("object.value").alias("target"))
    if subject_regex is not None:
        links = links.filter(F.col("target").rlike(subject_regex))
    return links.distinct()


def describe_sameas(table: DataFrame, class_iri: str, subject_regex: str | None,
                    membership_predicate: str = vocab.RDF_TYPE) -> DataFrame:
    """A member's triples re-keyed to each of its matching sameAs targets:
    ``(root, subject, predicate, object)``, one row per (root, target,
    distinct triple of the root). One hop, no closure, no reverse links."""
    members = describe_class(table, class_iri, membership_predicate)
    roots = class_members(table, class_iri, membership_predicate).withColumnRenamed("subject", "root")
    links = sameas_links(table, subject_regex).join(roots, "root", "left_semi")
    return links.join(members.withColumnRenamed("subject", "root"), "root").select(
        "root", F.col("target").alias("subject"), "predicate", "object"
    )


def sameas_solutions(table: DataFrame, class_iri: str, subject_regex: str | None,
                     membership_predicate: str = vocab.RDF_TYPE) -> DataFrame:
    """The triples of :func:`describe_sameas` with weight 1 each."""
    return describe_sameas(table, class_iri, subject_regex, membership_predicate).select(
        "subject", "predicate", "object", F.lit(1).cast("long").alias("n")
    )


def describe_neighbour_sameas(table: DataFrame, class_iri: str, subject_regex: str | None,
                              membership_predicate: str = vocab.RDF_TYPE) -> DataFrame:
    """Triples of nodes one edge from a member, re-keyed to each of the
    node's matching sameAs targets: ``(root1, p_root, root, subject,
    predicate, object)``, one row per (edge, target, distinct triple)."""
    edges = member_edges(table, class_iri, membership_predicate)
    targets = sameas_links(table, subject_regex).join(
        edges.select(F.col("node").alias("root")).distinct(), "root", "left_semi"
    )
    nt = node_triples(table, targets, "root").withColumnRenamed("subject", "root")
    keyed = edges.withColumnRenamed("root", "root1").join(
        targets.withColumnRenamed("root", "node"), "node"
    ).select("root1", "p_root", F.col("node").alias("root"), "target")
    return keyed.join(nt, "root").select(
        "root1", "p_root", "root", F.col("target").alias("subject"), "predicate", "object"
    )


def neighbour_sameas_solutions(table: DataFrame, class_iri: str, subject_regex: str | None,
                               membership_predicate: str = vocab.RDF_TYPE) -> DataFrame:
    """The triples of :func:`describe_neighbour_sameas`, weighted by the
    number of member edges reaching the re-keyed node."""
    edges = member_edges(table, class_iri, membership_predicate)
    fan_in = edges.groupBy(F.col("node").alias("root")).agg(F.count("*").alias("n"))
    targets = sameas_links(table, subject_regex).join(fan_in, "root")
    nt = node_triples(table, targets, "root").withColumnRenamed("subject", "root")
    return targets.join(nt, "root").select(
        F.col("target").alias("subject"), "predicate", "object", "n"
    )


def _term_of_subject(col: str):
    c = F.col(col)
    return F.struct(
        F.when(c.startswith("_:"), F.lit(vocab.BNODE)).otherwise(F.lit(vocab.URI)).alias("kind"),
        c.alias("value"),
        F.lit(None).cast("string").alias("datatype"),
        F.lit(None).cast("string").alias("lang"),
    )


def match_pattern(table: DataFrame, patterns: list[tuple[str, str, str]]) -> DataFrame:
    """Solutions of a conjunction of triple patterns over the graph of
    ``table``, with bag semantics.

    Each item of a pattern is a variable (``?name``) or a constant full IRI;
    constants match IRI terms only. Variables shared between patterns join
    on the whole term, so a literal spelling an IRI never joins with it.
    Returns one column per variable holding its term (a struct); patterns
    are joined in the order given, so list the most selective first.
    """
    g = graph(table).select(
        _term_of_subject("subject").alias("s"),
        F.struct(F.lit(vocab.URI).alias("kind"), F.col("predicate").alias("value"),
                 F.lit(None).cast("string").alias("datatype"),
                 F.lit(None).cast("string").alias("lang")).alias("p"),
        F.col("object").alias("o"),
    ).filter(F.col("o").isNotNull())

    frames = []
    for pattern in patterns:
        part = g
        bound: dict[str, str] = {}
        for pos_name, item in zip(("s", "p", "o"), pattern):
            if item.startswith("?"):
                var = item[1:]
                if var in bound:
                    part = part.filter(F.col(pos_name) == F.col(bound[var]))
                else:
                    bound[var] = pos_name
            else:
                part = part.filter(
                    (F.col(f"{pos_name}.kind") == vocab.URI) & (F.col(f"{pos_name}.value") == item)
                )
        frames.append(part.select(*[F.col(p).alias(v) for v, p in bound.items()]))

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        shared = [c for c in right.columns if c in left.columns]
        if not shared:
            raise ValueError("patterns must share a variable; cross products are not evaluated")
        return left.join(right, shared)

    return reduce(join, frames)
