"""Search documents kept current while statements are added and removed.

A change of one triple can only alter the documents of a few subjects: its own,
those its subject links to, and the twins of both. Each micro-batch finds these,
collects what their documents are made of, builds them as a batch job would, and
leaves all others alone.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripleframes import vocab
from tripleframes.functions.terms import flat_term, is_node, is_uri, term_of
from tripleframes.operators import documents, patterns
from tripleframes.operators.joins import bounded_broadcast, semi_join
from tripleframes.plans.settings import JobSettings
from tripleframes.plans.sources import job_solutions
from tripleframes.schema import TERM, TERM_COLUMNS
from tripleframes.session import cut_lineage
from tripleframes.streaming.jobs import SERVED, served_documents
from tripleframes.streaming.ledger import EpochLedger
from tripleframes.tables import GRAPH_TABLES

CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("graph_table", T.StringType()),
    T.StructField("op", T.StringType()), T.StructField("subject", T.StringType()),
    T.StructField("predicate", T.StringType()), T.StructField("object", TERM),
    T.StructField("changed_at", T.TimestampType())])

_TRIPLE = ["subject", "predicate", *TERM_COLUMNS]
_STATEMENT = T.StructType([T.StructField(c, T.StringType()) for c in ["graph_table", *_TRIPLE]])
_LOGGED = T.StructType([*_STATEMENT, T.StructField("change_id", T.LongType()), T.StructField("op", T.StringType())])


def _same(a: DataFrame, b: DataFrame, columns: list[str]):
    """Join condition on whole terms, null fields being equal."""
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in columns])


def _latest(log: DataFrame, batch: DataFrame) -> DataFrame:
    """The last change of each triple, in whatever order changes arrived: its
    operation ``op``, that of the ``log`` alone (``earlier``), and whether the
    ``batch`` has a change of it (``touched``)."""
    both = log.withColumn("new", F.lit(False)).unionByName(batch.withColumn("new", F.lit(True)))
    old = ~F.col("new")
    return both.groupBy(*_STATEMENT.names).agg(
        F.max_by("op", "change_id").alias("op"),
        F.max_by(F.when(old, F.col("op")), F.when(old, F.col("change_id"))).alias("earlier"),
        F.max("new").alias("touched"))


class _Graphs:
    """Both graphs after some changes, as tables for pattern joins."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    def graph_table(self, name: str) -> DataFrame:
        return self.tables[name]


def _changed(base: DataFrame, latest: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """A graph table with the latest changes of its triples, and the triples that
    the batch added to it or removed from it.

    The table is compared with the changes once, and the result materialised, as
    every step of a batch reads it."""
    flat = base.select("subject", "predicate", *flat_term())
    own = latest.filter(F.col("graph_table") == name).drop("graph_table")
    change = own.select(*(F.col(c).alias(f"_{c}") for c in _TRIPLE), "op", "earlier", "touched")
    match = reduce(lambda x, y: x & y, [flat[c].eqNullSafe(change[f"_{c}"]) for c in _TRIPLE])

    def compared(rows: DataFrame, given: bool) -> DataFrame:
        now = F.coalesce(F.col("op") == "add", F.lit(True))
        was = F.coalesce(F.col("earlier") == "add", F.lit(given))
        return rows.select(*_TRIPLE, F.col("op").isNotNull().alias("known"), now.alias("now"),
                           (F.coalesce("touched", F.lit(False)) & (now != was)).alias("changed"))

    stored = cut_lineage(compared(flat.join(change, match, "left"), True), "graph")
    found = stored.filter("known").select(*_TRIPLE)
    other = cut_lineage(compared(own.join(found, _same(own, found, _TRIPLE), "left_anti"), False), "added")
    rows = stored.unionByName(other)
    triple = ["subject", "predicate", term_of().alias("object")]
    return rows.filter("now").select(*triple), cut_lineage(
        rows.filter("changed").select(*_TRIPLE).distinct().select(*triple), "effective")


def _nodes(graph: DataFrame, effective: DataFrame, membership: str) -> DataFrame:
    """``(node)``: subjects whose triples changed and things that more or fewer
    links of members lead to."""
    joined_or_left = effective.filter((F.col("predicate") == membership) & is_uri()).select("subject")
    edges = effective.unionByName(semi_join(graph, joined_or_left.distinct(), "subject")).filter(is_node())
    return effective.select(F.col("subject").alias("node")).union(edges.select("object.value")).distinct()


def affected(graphs: _Graphs, effective: dict[str, DataFrame], job: JobSettings) -> DataFrame:
    """``(subject)``: the subjects whose documents the ``effective`` changes of
    each graph may alter."""
    found = []
    for s in job.sources:
        changes = effective[s.graph_table]
        graph = graphs.graph_table(s.graph_table).unionByName(changes)  # with what was removed
        near = changes.select(F.col("subject").alias("node")).distinct()
        if s.query_kind in (vocab.NEIGHBOURS, vocab.NEIGHBOUR_SAMEAS):
            near = _nodes(graph, changes, s.membership_predicate)
        if s.query_kind in (vocab.SAMEAS, vocab.NEIGHBOUR_SAMEAS):
            links = patterns.sameas_links(graph, s.subject_regex)
            near = links.join(near.withColumnRenamed("node", "root"), "root").select("target")
        found.append(near.toDF("subject"))
    return reduce(DataFrame.union, found).distinct()


def _parts(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """The triples of ``nodes`` (column ``subject``), the links to them, and what
    tells whether the links come from members."""
    nodes = bounded_broadcast(cut_lineage(nodes, "nodes"))
    own = graph.join(nodes, "subject", "left_semi")
    to = graph.filter(is_node()).join(nodes.withColumnRenamed("subject", "to"),
                                      F.col("object.value") == F.col("to"), "left_semi")
    classes = graph.filter(F.col("predicate").isin(*set(vocab.MEMBERSHIP_PREDICATE.values()))).join(
        to.select("subject").distinct(), "subject", "left_semi")
    return own.unionByName(to).unionByName(classes)


def build_documents(graphs: _Graphs, job: JobSettings, subjects: DataFrame) -> DataFrame:
    """The job's documents of some subjects, from the parts of the graphs that
    these are made of."""
    parts = {}
    for name in {s.graph_table for s in job.sources}:
        graph, nodes = graphs.graph_table(name), subjects
        kinds = {s.query_kind for s in job.sources if s.graph_table == name}
        if kinds & {vocab.SAMEAS, vocab.NEIGHBOUR_SAMEAS}:
            roots = patterns.sameas_links(graph).join(
                subjects.withColumnRenamed("subject", "target"), "target", "left_semi")
            nodes = subjects.union(roots.select("root")).distinct()
        parts[name] = cut_lineage(_parts(graph, nodes), "parts")
    solutions = job_solutions(subjects.sparkSession, _Graphs(parts), job).join(subjects, "subject", "left_semi")
    return documents.subject_documents(cut_lineage(solutions, "solutions"), job.excluded_features)


def start_incremental_documents(stream: DataFrame, tables: dict[str, DataFrame], job: JobSettings,
                                out: str, wait: bool = True) -> StreamingQuery:
    """Keep the documents of ``job`` over ``tables`` current under ``out`` while
    ``stream`` brings changes (columns of ``CHANGES``).

    The first start builds all documents. Of several changes to one triple, the
    one with the highest ``change_id`` counts; other operations and tables are
    ignored. A job with row limits can't be built in parts and is refused."""
    if any(s.row_limit for s in job.sources):
        raise ValueError(f"job {job.job_name!r} has row limits")
    spark = stream.sparkSession
    ledger = EpochLedger(spark, out)
    empty = spark.createDataFrame([], _LOGGED)

    def write(changes: DataFrame, found: DataFrame, epoch: int, attempt: str) -> None:
        ledger.write(changes, "changes", epoch, attempt)
        ledger.write(found.select(*SERVED.names), "documents", epoch, attempt)
        ledger.commit(epoch, attempt)

    if not ledger.committed():
        solutions = cut_lineage(job_solutions(spark, _Graphs(tables), job), "solutions")
        first = documents.subject_documents(solutions, job.excluded_features)
        write(empty, first.withColumn("removed", F.lit(False)), -1, ledger.new_attempt())

    def each(batch: DataFrame, epoch: int) -> None:
        here = cut_lineage(batch.filter(F.col("op").isin("add", "remove") & F.col("graph_table").isin(
            *GRAPH_TABLES)).select("graph_table", "subject", "predicate", *flat_term(), "change_id", "op"), "changes")
        log = ledger.read("changes", _LOGGED).filter(F.col("epoch") != epoch).drop("epoch")
        latest = cut_lineage(_latest(log, here), "latest")
        graphs, effective = {}, {}
        for name, table in tables.items():
            graphs[name], effective[name] = _changed(table, latest, name)
        new = _Graphs(graphs)
        subjects = cut_lineage(affected(new, effective, job), "affected")
        fresh = cut_lineage(build_documents(new, job, subjects), "fresh")
        gone = subjects.join(fresh.select(F.col("id").alias("subject")), "subject", "left_anti").select(
            F.col("subject").alias("id"), *(F.lit(None).cast(SERVED[c].dataType).alias(c) for c in (
                "type", "key", "pos", "value")), F.lit(True).alias("removed"))
        write(here, fresh.withColumn("removed", F.lit(False)).unionByName(gone), epoch, ledger.new_attempt())

    query = stream.writeStream.foreachBatch(each).option(
        "checkpointLocation", os.path.join(out, "checkpoint")).trigger(availableNow=True).start()
    if wait:
        query.awaitTermination()
    return query


def incremental_documents(spark: SparkSession, out: str) -> DataFrame:
    """The documents as they are now: ``(id, type, key, pos, value)``."""
    return served_documents(spark, out)
