"""Ready-to-run jobs over a folder of input tables.

Every function here takes ``(spark, folder)``: ``folder`` holds the graph
tables (``entity_graph``, ``alt_graph``), the recorded endpoint pages
(``result_pages``), the settings (``source_queries``, ``job_targets``) and
the previous index snapshot (``indexed_documents``) as Parquet. Each
returns a flat DataFrame; jobs that also write (documents, schema,
snapshots, ingest tables) write to a fresh folder from
:func:`tripleframes.session.work_dir`.

Most jobs are views of the ``org_index`` job, the shipped job that builds
documents for the members of a class, their neighbours and their sameAs
twins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframes import vocab
from tripleframes.functions.keys import clean_key, schema_target
from tripleframes.operators import clean, documents, grouping, inference, patterns, profiles, reach
from tripleframes.operators.limits import bounded, check_page_sizes, page_plan
from tripleframes.plans.settings import JobSettings, read_settings
from tripleframes.plans.sources import cleaning_audit, describe_source, job_solutions
from tripleframes.session import cut_lineage, work_dir
from tripleframes.tables import Tables

ORG_INDEX = "org_index"
PEOPLE_INDEX = "people_index"
DEV_SAMPLE = "dev_sample"



def flat_term():
    return [F.col("object.kind").alias("kind"), F.col("object.value").alias("value"),
            F.col("object.datatype").alias("datatype"), F.col("object.lang").alias("lang")]


def row_columns():
    return ["subject", "predicate", *flat_term(), "harvested_at"]


def settings(spark: SparkSession, folder: str) -> tuple[Tables, dict[str, JobSettings]]:
    tables = Tables(spark, folder)
    return tables, read_settings(tables["source_queries"], tables["job_targets"])


def job(spark: SparkSession, folder: str, name: str) -> tuple[Tables, JobSettings]:
    tables, jobs = settings(spark, folder)
    if name not in jobs:
        raise KeyError(f"no job named {name!r} in source_queries")
    return tables, jobs[name]


def org_solutions(spark: SparkSession, folder: str, sources=None) -> tuple[JobSettings, DataFrame]:
    """The cleaned, weighted triples of org_index (or of some of its sources),
    materialised so that all that is derived from them reads one snapshot."""
    tables, j = job(spark, folder, ORG_INDEX)
    chosen = None if sources is None else tuple(j.source(r) for r in sources)
    return j, cut_lineage(job_solutions(spark, tables, j, chosen), "solutions")


# Row filters over the primary graph -------------------------------------

def drop_blank_objects(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)["entity_graph"]
    return clean.drop_blank_objects(t).select(*row_columns())


def drop_sentinel_values(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)["entity_graph"]
    return clean.drop_sentinel_values(t).select(*row_columns())


def exclude_predicates(spark: SparkSession, folder: str) -> DataFrame:
    tables, j = job(spark, folder, ORG_INDEX)
    pats = j.source(0).exclude_patterns
    return clean.exclude_predicates(tables["entity_graph"], None if pats is None else list(pats)) \
        .select(*row_columns())


def filter_subject_regex(spark: SparkSession, folder: str) -> DataFrame:
    tables, j = job(spark, folder, ORG_INDEX)
    return patterns.sameas_links(tables["alt_graph"], j.source(2).subject_regex)


def term_accessors(spark: SparkSession, folder: str) -> DataFrame:
    from tripleframes.functions.terms import literal_datatype
    t = Tables(spark, folder)["entity_graph"].filter(F.col("object").isNotNull())
    return t.groupBy(F.col("object.kind").alias("kind"),
                     literal_datatype("object").alias("datatype")).agg(
        F.count("*").cast("long").alias("rows")).select(
        "kind", (F.col("kind") == vocab.URI).alias("is_uri"),
        (F.col("kind") == vocab.LITERAL).alias("is_literal"), "datatype", "rows")


def clean_key_table(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    preds = t["entity_graph"].select("predicate").unionByName(t["alt_graph"].select("predicate"))
    return preds.distinct().select("predicate", clean_key("predicate").alias("key"))


def schema_target_names(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)["job_targets"]
    return t.select("job_name", "document_target",
                    schema_target("document_target").alias("schema_target"))


# Graph patterns ------------------------------------------------------------

def _flat(df: DataFrame, lead: list[str]) -> DataFrame:
    return df.select(*lead, "predicate", *flat_term())


def describe_class(spark: SparkSession, folder: str) -> DataFrame:
    tables, j = job(spark, folder, ORG_INDEX)
    s = j.source(0)
    return _flat(describe_source(tables.graph_table(s.graph_table), s), ["subject"])


def describe_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    tables, j = job(spark, folder, ORG_INDEX)
    s = j.source(1)
    return _flat(describe_source(tables.graph_table(s.graph_table), s),
                 ["root", "p_root", "subject"])


def sameas_rekey(spark: SparkSession, folder: str) -> DataFrame:
    tables, j = job(spark, folder, ORG_INDEX)
    s = j.source(2)
    return _flat(describe_source(tables.graph_table(s.graph_table), s), ["root", "subject"])


def neighbour_sameas_rekey(spark: SparkSession, folder: str) -> DataFrame:
    tables, j = job(spark, folder, ORG_INDEX)
    s = j.source(3)
    return _flat(describe_source(tables.graph_table(s.graph_table), s),
                 ["root1", "p_root", "root", "subject"])


KB_DIRECT = "http://kb.example.org/prop/direct/"
KB_ENTITY = "http://kb.example.org/entity/"


def match_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Founders' countries of class members: ?c P31 Q100 . ?c P112 ?f . ?f P27 ?n."""
    t = Tables(spark, folder)["entity_graph"]
    sol = patterns.match_pattern(t, [
        ("?c", KB_DIRECT + "P31", KB_ENTITY + "Q100"),
        ("?c", KB_DIRECT + "P112", "?f"),
        ("?f", KB_DIRECT + "P27", "?n"),
    ])
    return sol.select(F.col("c.value").alias("c"), F.col("f.value").alias("f"),
                      F.col("n.value").alias("n"))


def bounded_scan(spark: SparkSession, folder: str) -> DataFrame:
    tables, jobs = settings(spark, folder)
    s = jobs[DEV_SAMPLE].source(0)
    raw = describe_source(tables.graph_table(s.graph_table), s)
    return bounded(raw, s.row_limit, s.page_size).select("subject", "predicate", *flat_term())


# Union, cleaning audit, counts ----------------------------------------------

def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    from tripleframes.operators.ordering import expand_weights
    tables, j = job(spark, folder, ORG_INDEX)
    sol = job_solutions(spark, tables, j, j.entity_sources)
    return expand_weights(sol.select("source_rank", "subject", "predicate", *flat_term(), "n"), "n")


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    tables, j = job(spark, folder, ORG_INDEX)
    return cleaning_audit(tables, j)


def triple_counts(spark: SparkSession, folder: str) -> DataFrame:
    tables, j = job(spark, folder, ORG_INDEX)
    sol = job_solutions(spark, tables, j)
    return role_counts(spark, sol)


def role_counts(spark: SparkSession, solutions: DataFrame) -> DataFrame:
    """``(role, triples)`` with both roles always present."""
    roles = spark.createDataFrame([(vocab.ENTITY,), (vocab.ENRICHMENT,)], "role string")
    counted = solutions.select(
        F.when(F.col("role") == vocab.ENTITY, F.lit(vocab.ENTITY))
        .otherwise(F.lit(vocab.ENRICHMENT)).alias("role"), "n"
    ).groupBy("role").agg(F.sum("n").alias("triples"))
    return roles.join(counted, "role", "left").select(
        "role", F.coalesce("triples", F.lit(0)).cast("long").alias("triples"))


def merge_enrichments(spark: SparkSession, folder: str) -> DataFrame:
    _, sol = org_solutions(spark, folder)
    ent = F.when(F.col("role") == vocab.ENTITY, F.col("n")).otherwise(0)
    enr = F.when(F.col("role") != vocab.ENTITY, F.col("n")).otherwise(0)
    return sol.groupBy("subject").agg(F.sum(ent).cast("long").alias("entity_triples"),
                                      F.sum(enr).cast("long").alias("enrichment_triples"))


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = merge_enrichments(spark, folder)
    return m.agg(
        F.sum((F.col("entity_triples") > 0).cast("long")).alias("entity_subjects"),
        F.sum(((F.col("entity_triples") > 0) & (F.col("enrichment_triples") > 0)).cast("long"))
        .alias("enriched"),
        F.sum(((F.col("entity_triples") == 0) & (F.col("enrichment_triples") > 0)).cast("long"))
        .alias("enrichment_only"),
    ).select(*[F.coalesce(c, F.lit(0)).cast("long").alias(c)
               for c in ("entity_subjects", "enriched", "enrichment_only")])


# Subject records -----------------------------------------------------------

def group_subjects(spark: SparkSession, folder: str) -> DataFrame:
    _, sol = org_solutions(spark, folder)
    return grouping.group_subjects(sol)


def subject_type(spark: SparkSession, folder: str) -> DataFrame:
    _, sol = org_solutions(spark, folder)
    return grouping.subject_type(sol)


def subject_property_types(spark: SparkSession, folder: str) -> DataFrame:
    j, sol = org_solutions(spark, folder)
    return grouping.subject_property_types(sol, j.excluded_features)


def subject_literals(spark: SparkSession, folder: str) -> DataFrame:
    _, sol = org_solutions(spark, folder)
    return grouping.subject_literals(sol)


def exclude_features(spark: SparkSession, folder: str) -> DataFrame:
    j, sol = org_solutions(spark, folder)
    return grouping.predicate_values(sol, j.excluded_features)


def multi_typed_subjects(spark: SparkSession, folder: str) -> DataFrame:
    _, sol = org_solutions(spark, folder)
    return grouping.multi_typed_subjects(sol)


def largest_subjects(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The ``top`` subjects by number of values (a top-k report)."""
    from pyspark.sql import Window
    _, sol = org_solutions(spark, folder)
    sizes = grouping.subject_sizes(sol)
    order = [F.col("n_values").desc(), F.col("subject").asc()]
    best = sizes.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "subject", "n_values", "n_predicates")


# Documents and schema ------------------------------------------------------

def subject_documents(spark: SparkSession, folder: str) -> DataFrame:
    j, sol = org_solutions(spark, folder)
    return documents.subject_documents(sol, j.excluded_features)


def class_documents(spark: SparkSession, folder: str) -> DataFrame:
    j, sol = org_solutions(spark, folder, sources=[0])
    return documents.subject_documents(sol, j.excluded_features)


def literal_features(spark: SparkSession, folder: str) -> DataFrame:
    j, sol = org_solutions(spark, folder)
    return documents.literal_features(sol, j.excluded_features)


def labels_group(spark: SparkSession, folder: str) -> DataFrame:
    j, sol = org_solutions(spark, folder)
    return documents.labels_group(sol, j.excluded_features)


def names_group(spark: SparkSession, folder: str) -> DataFrame:
    j, sol = org_solutions(spark, folder)
    return documents.names_group(sol, j.excluded_features)


def search_index_documents(spark: SparkSession, folder: str) -> DataFrame:
    j, sol = org_solutions(spark, folder)
    return documents.search_index_documents(sol, j.excluded_features)


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    j, sol = org_solutions(spark, folder)
    return documents.key_collisions(sol, j.excluded_features)


def type_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return documents.type_histogram(subject_documents(spark, folder))


def document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and values per org_index document, for index sizing."""
    j, sol = org_solutions(spark, folder)
    return documents.document_sizes(sol, j.excluded_features)


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    j, sol = org_solutions(spark, folder)
    return inference.infer_schema(sol, j.excluded_features)


def schema_documents(spark: SparkSession, folder: str) -> DataFrame:
    return inference.schema_documents(infer_schema(spark, folder))


def datatype_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    j, sol = org_solutions(spark, folder)
    return inference.datatype_conflicts(sol, j.excluded_features)



# Profiles and reachability -------------------------------------------------

def _graph_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {name: t[name] for name in ("entity_graph", "alt_graph")}


def predicate_usage(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.predicate_usage(_graph_tables(spark, folder))


def approx_distinct_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_distinct_subjects(_graph_tables(spark, folder))


def approx_subject_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    _, sol = org_solutions(spark, folder)
    return profiles.subject_size_quantiles(grouping.subject_sizes(sol))


def neighbour_fanout(spark: SparkSession, folder: str) -> DataFrame:
    tables, j = job(spark, folder, ORG_INDEX)
    s = j.source(1)
    t = tables.graph_table(s.graph_table)
    return profiles.neighbour_fanout(
        patterns.member_edges(t, s.class_iri, s.membership_predicate), t)


def k_hop_neighbours(spark: SparkSession, folder: str, max_hops: int = 3) -> DataFrame:
    tables, j = job(spark, folder, ORG_INDEX)
    s = j.source(0)
    t = tables.graph_table(s.graph_table)
    starts = patterns.class_members(t, s.class_iri, s.membership_predicate) \
        .withColumnRenamed("subject", "node")
    return reach.k_hop(starts, reach.node_edges(patterns.graph(t)), max_hops) \
        .select("node", F.col("hop").cast("int").alias("hop"))


def sameas_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return reach.sameas_clusters(list(_graph_tables(spark, folder).values()))


def _source_counts(tables: Tables, sources) -> DataFrame:
    """Raw solutions per source; sources of one pattern share its count."""
    from functools import reduce
    from tripleframes.plans.sources import raw_solutions
    alike: dict[tuple, list] = {}
    for s in sources:
        regex = s.subject_regex if s.query_kind in (vocab.SAMEAS, vocab.NEIGHBOUR_SAMEAS) else None
        alike.setdefault((s.graph_table, s.query_kind, s.class_iri, regex), []).append(s)
    frames = [
        raw_solutions(tables.graph_table(same[0].graph_table), same[0]).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("solutions")
        ).select(F.inline(F.array(*[
            F.struct(F.lit(s.job_name).alias("job_name"),
                     F.lit(s.source_rank).cast("int").alias("source_rank")) for s in same])),
            "solutions")
        for same in alike.values()
    ]
    return reduce(DataFrame.unionByName, frames)


def pattern_count(spark: SparkSession, folder: str) -> DataFrame:
    tables, jobs = settings(spark, folder)
    return _source_counts(tables, [s for j in jobs.values() for s in j.sources])


def scan_page_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Pages per configured query; the solution count is only computed for
    sources without a row limit, as a scan would."""
    tables, jobs = settings(spark, folder)
    sources = [s for j in jobs.values() for s in j.sources]
    need = [s for s in sources if s.row_limit is None]
    check_page_sizes(s.page_size for s in sources)
    rows = [(s.job_name, s.source_rank, s.row_limit, s.page_size) for s in sources]
    conf = spark.createDataFrame(
        rows, "job_name string, source_rank int, row_limit bigint, page_size int")
    if need:
        counts = _source_counts(tables, need)
        conf = conf.join(counts, ["job_name", "source_rank"], "left")
    else:
        conf = conf.withColumn("solutions", F.lit(None).cast("long"))
    return page_plan(conf)


def load_graph_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate both graph tables against the declared schema; write good
    rows to ``<out>/validated/<table>`` and the rest, with their reason, to
    ``<out>/quarantine/<table>``; return row counts per reason.

    A table fails, before anything is written, if one of its files has a column
    of another name or type, or lacks a declared one. A column that a file lacks
    reads as null, so a file in which no row has a value of a column lacks it."""
    import os
    from functools import reduce
    from tripleframes.schema import GRAPH_TABLE
    from tripleframes.tables import table_path
    out = out or work_dir(spark, "load_graph_files")
    counts = []
    for name in ("entity_graph", "alt_graph"):
        path = table_path(folder, name)
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
        if {f.name: f.dataType for f in found} != {f.name: f.dataType for f in GRAPH_TABLE}:
            raise ValueError(f"{path}: schema {found.simpleString()} differs from "
                             f"{GRAPH_TABLE.simpleString()}")
        table = spark.read.schema(GRAPH_TABLE).parquet(path)
        lacking = profiles.files_without_values(table).first()
        if lacking:
            raise ValueError(f"{lacking['file']} has no values of {', '.join(lacking['columns'])}")
        checked = profiles.load_validation(table)
        checked.filter(F.col("reason") == "ok").drop("reason").write.mode("errorifexists") \
            .parquet(os.path.join(out, "validated", name))
        checked.filter(F.col("reason") != "ok").write.mode("errorifexists") \
            .parquet(os.path.join(out, "quarantine", name))
        counts.append(checked.groupBy("reason").agg(F.count("*").cast("long").alias("rows"))
                      .select(F.lit(name).alias("table_name"), "reason", "rows"))
    return reduce(DataFrame.unionByName, counts)


# Whole jobs, sinks and snapshots -------------------------------------------

def _build(spark: SparkSession, folder: str, name: str, out: str | None = None, enrich=None):
    from tripleframes.plans.build import build_job
    from tripleframes.sinks.bulk import BulkFileSink
    tables, j = job(spark, folder, name)
    sink = BulkFileSink(out or work_dir(spark, name))
    return build_job(spark, tables, j, sink, enrich=enrich), sink


def build_org_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build org_index into bulk files under ``out`` (a fresh folder if not
    given); a rerun on the same ``out`` replaces what a stopped run left."""
    result, _ = _build(spark, folder, ORG_INDEX, out)
    return result.documents


def build_people_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """As :func:`build_org_index`, for people_index."""
    result, _ = _build(spark, folder, PEOPLE_INDEX, out)
    return result.documents


def build_dev_sample(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """As :func:`build_org_index`, for the small development job."""
    result, _ = _build(spark, folder, DEV_SAMPLE, out)
    return result.documents


def build_graph(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every job named in the settings, each written to its own targets
    under one output folder; documents of all jobs with their job name."""
    from functools import reduce
    from tripleframes.plans.build import build_job
    from tripleframes.sinks.bulk import BulkFileSink
    tables, jobs = settings(spark, folder)
    sink = BulkFileSink(out or work_dir(spark, "build_graph"))
    frames = [
        build_job(spark, tables, jobs[name], sink).documents
        .select(F.lit(name).alias("job_name"), "*")
        for name in sorted(jobs)
    ]
    return reduce(DataFrame.unionByName, frames)


def enrich(spark: SparkSession, folder: str, transform=None) -> DataFrame:
    """org_index built with ``transform``, a function from triples to
    triples, applied before grouping; by default it folds twin predicate
    spellings into one canonical IRI."""
    from tripleframes.plans.enrich import canonical_predicates
    result, _ = _build(spark, folder, ORG_INDEX, enrich=transform or canonical_predicates)
    return result.documents


def write_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build org_index into bulk files and read the documents back:
    ``(target, id, doc)``."""
    from tripleframes.sinks.bulk import read_bulk_target
    result, sink = _build(spark, folder, ORG_INDEX)
    _, j = job(spark, folder, ORG_INDEX)
    return read_bulk_target(spark, sink.root, j.document_target)


def write_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build org_index and read the schema documents back: ``(target,
    name, key, datatype)``."""
    from tripleframes.functions.keys import schema_target_py
    from tripleframes.sinks.bulk import read_bulk_target
    result, sink = _build(spark, folder, ORG_INDEX)
    _, j = job(spark, folder, ORG_INDEX)
    docs = read_bulk_target(spark, sink.root, schema_target_py(j.document_target))
    parsed = docs.select("target", F.from_json(
        "doc", "name string, propertiesDefinition map<string,string>").alias("d"))
    return parsed.select("target", F.col("d.name").alias("name"),
                         F.explode_outer("d.propertiesDefinition").alias("key", "datatype"))


def _upsert_run(spark: SparkSession, folder: str, out: str | None) -> DataFrame:
    """The merged snapshot as written, new and kept documents in folders of
    their own, which give the column ``origin``."""
    import os
    from tripleframes.operators import snapshots
    fresh = _build(spark, folder, ORG_INDEX)[0].weighted
    old = Tables(spark, folder)["indexed_documents"]
    out = out or work_dir(spark, "index_snapshot")
    for origin, documents_of in ((snapshots.NEW, snapshots.documents_to_snapshot(fresh)),
                                 (snapshots.KEPT, snapshots.kept_documents(old, fresh))):
        documents_of.write.mode("errorifexists").parquet(os.path.join(out, f"origin={origin}"))
    return spark.read.parquet(out)


def upsert_documents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert org_index documents into the previous snapshot, written to a
    new location; ``(id, origin, type)`` per document of the result."""
    return _upsert_run(spark, folder, out).select(
        F.col("doc_id").alias("id"), "origin", F.col("doc_type").alias("type"))


def rebuild_upsert_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild org_index, upsert into the previous snapshot (written to a
    new location), and return the merged documents flat with their origin."""
    from tripleframes.operators import snapshots
    return snapshots.snapshot_rows(_upsert_run(spark, folder, out), "origin")


def document_diff(spark: SparkSession, folder: str) -> DataFrame:
    from tripleframes.operators import snapshots
    return snapshots.document_diff(Tables(spark, folder)["indexed_documents"],
                                   subject_documents(spark, folder))


# Recorded endpoint pages ---------------------------------------------------

def decode_terms(spark: SparkSession, folder: str) -> DataFrame:
    from tripleframes.sources import pages
    return pages.decode_terms(Tables(spark, folder)["result_pages"])


def project_triples(spark: SparkSession, folder: str) -> DataFrame:
    from tripleframes.sources import pages
    return pages.project_triples(Tables(spark, folder)["result_pages"])


def page_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    from tripleframes.sources import pages
    return pages.page_fetch_audit(Tables(spark, folder)["result_pages"])


def ingest_result_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the recorded pages into ``triples``, ``quarantine`` and
    ``missing_pages`` tables under a fresh folder; return the triples."""
    from tripleframes.sources import pages
    return pages.ingest(spark, Tables(spark, folder)["result_pages"],
                        out or work_dir(spark, "ingest_result_pages"))


def resume_page_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The page ingest in restartable batches; pass the same ``out`` again
    to resume a stopped run."""
    from tripleframes.sources import pages
    return pages.resumable_ingest(spark, Tables(spark, folder)["result_pages"],
                                  out or work_dir(spark, "resume_page_ingest"))


# Streams -------------------------------------------------------------------

def _table_glob(folder: str, name: str) -> str:
    # A file stream reads folders or globs; the braces make a glob that
    # matches exactly this table's file (or folder of files).
    return f"{folder.rstrip('/')}/{name}.{{parquet}}"


def stream_triple_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from tripleframes.streaming import jobs
    out = out or work_dir(spark, "stream_triple_counts")
    stream = jobs.file_stream(spark, _table_glob(folder, "entity_graph"), jobs.GRAPH_TABLE)
    jobs.start_triple_counts(stream, out)
    return jobs.triple_counts_view(spark, out)


def stream_page_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from tripleframes.streaming import jobs
    out = out or work_dir(spark, "stream_page_ingest")
    jobs.start_page_ingest(jobs.pages_stream(spark, _table_glob(folder, "result_pages")), out)
    return jobs.page_ingest_view(spark, out)


def org_documents_builder(spark: SparkSession, folder: str):
    """A function from graph tables to org_index documents, with the
    settings read once from ``folder``."""
    from tripleframes.plans.sources import job_solutions
    _, j = job(spark, folder, ORG_INDEX)

    class _Graphs:
        def __init__(self, tables):
            self.tables = tables

        def graph_table(self, name):
            return self.tables[name]

    def build(tables: dict[str, DataFrame]) -> DataFrame:
        sol = cut_lineage(job_solutions(spark, _Graphs(tables), j))
        return documents.subject_documents(sol, j.excluded_features)

    return build


def stream_subject_documents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from tripleframes.streaming import jobs
    out = out or work_dir(spark, "stream_subject_documents")
    stream = jobs.graph_stream(spark, {n: _table_glob(folder, n)
                                       for n in ("entity_graph", "alt_graph")})
    jobs.start_subject_documents(stream, org_documents_builder(spark, folder), out)
    return jobs.served_documents(spark, out)
