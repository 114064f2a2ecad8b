"""Job settings, read from the ``source_queries`` and ``job_targets`` tables.

Settings are configuration: a handful of rows per job that do not grow with
the data, so they are collected to the driver once and drive how the plan
is built.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tripleframes import vocab


@dataclass(frozen=True)
class SourceSettings:
    """One configured query of a job."""

    job_name: str
    source_rank: int
    role: str
    graph_table: str
    query_kind: str
    class_iri: str
    endpoint: str | None = None
    query_text: str | None = None
    prefixes: tuple[tuple[str, str], ...] = ()
    row_limit: int | None = None
    page_size: int | None = None
    exclude_patterns: tuple[str, ...] | None = None
    subject_regex: str | None = None

    @property
    def membership_predicate(self) -> str:
        return vocab.MEMBERSHIP_PREDICATE[self.query_kind]


@dataclass(frozen=True)
class JobSettings:
    """Sources (in rank order) and store settings of one job."""

    job_name: str
    sources: tuple[SourceSettings, ...] = ()
    document_target: str | None = None
    id_field: str = "id"
    excluded_features: tuple[str, ...] = field(default_factory=tuple)

    def source(self, rank: int) -> SourceSettings:
        for s in self.sources:
            if s.source_rank == rank:
                return s
        raise KeyError(f"job {self.job_name!r} has no source of rank {rank}")

    @property
    def entity_sources(self) -> tuple[SourceSettings, ...]:
        return tuple(s for s in self.sources if s.role == vocab.ENTITY)

    @property
    def enrichment_sources(self) -> tuple[SourceSettings, ...]:
        return tuple(s for s in self.sources if s.role != vocab.ENTITY)


def _opt_tuple(value):
    return None if value is None else tuple(value)


def read_settings(source_queries: DataFrame, job_targets: DataFrame) -> dict[str, JobSettings]:
    """All jobs named in ``source_queries``, with their store settings.

    Rows repeated for one ``(job_name, source_rank)`` are copies and count once.
    """
    by_job: dict[str, dict[int, SourceSettings]] = {}
    for r in source_queries.collect():
        src = SourceSettings(
            job_name=r["job_name"],
            source_rank=int(r["source_rank"]),
            role=r["role"],
            graph_table=r["graph_table"],
            query_kind=r["query_kind"],
            class_iri=r["class_iri"],
            endpoint=r["endpoint"],
            query_text=r["query_text"],
            prefixes=tuple((p["prefix"], p["namespace"]) for p in (r["prefixes"] or [])),
            row_limit=r["row_limit"],
            page_size=r["page_size"],
            exclude_patterns=_opt_tuple(r["exclude_patterns"]),
            subject_regex=r["subject_regex"],
        )
        by_job.setdefault(src.job_name, {})[src.source_rank] = src
    targets = {r["job_name"]: r for r in job_targets.collect()}
    jobs = {}
    for name, sources in by_job.items():
        t = targets.get(name)
        jobs[name] = JobSettings(
            job_name=name,
            sources=tuple(sources[k] for k in sorted(sources)),
            document_target=None if t is None else t["document_target"],
            id_field="id" if t is None or t["id_field"] is None else t["id_field"],
            excluded_features=() if t is None else tuple(t["excluded_features"] or ()),
        )
    return jobs


def page_cap(row_limit: int | None, page_size: int | None) -> int | None:
    """Rows a paged read returns for a row limit: whole pages, the last one
    not clipped. ``None`` means no cap (the full count)."""
    if page_size is not None and page_size < 1:
        raise ValueError(f"page size must be at least 1, got {page_size}")
    if row_limit is None:
        return None
    if row_limit <= 0:
        return 0
    if page_size is None:
        return row_limit
    return -(-row_limit // page_size) * page_size
