"""``sparql``: read a graph pattern's solutions from a SPARQL endpoint.

One input partition per page: page ``k`` sends ``SELECT * WHERE { q }
OFFSET k*page_size LIMIT page_size`` after a ``PREFIX p: <ns>`` header, so
pages are fetched in parallel by Spark tasks. The number of rows read is
the ``limit`` option when given (no count request), else the endpoint's
``COUNT(*)`` of the pattern, sent once from the driver while planning;
either way it is rounded up to whole pages (limit 25, page size 10 reads
30 rows) and ``limit`` 0 reads nothing.

    spark.dataSource.register(SparqlDataSource)
    df = (spark.read.format("sparql")
          .option("endpoint", url).option("query", "?s ?p ?o")
          .option("prefixes", json.dumps([["kb", "http://kb.example.org/"]]))
          .option("page_size", "1000").load())

Options: ``endpoint``, ``query`` (required); ``prefixes`` (JSON list of
``[prefix, namespace]``); ``limit``; ``page_size`` (default 1000, ``none``
for a single page); ``order_by`` (variables, makes pages stable);
``on_error`` (``fail``, the default, raises so that Spark retries the task;
``skip`` logs and leaves the page empty); ``transport`` (``module:function``
taking ``(endpoint, query_text)`` and returning the response text; the
default sends an HTTP GET). The default schema is ``subject, predicate,
object`` as terms; give ``.schema(...)`` to read other variables, one
``TERM`` column each. A blank node is spelled ``_:label`` and the legacy
``typed-literal`` type is read as a literal.
"""

from __future__ import annotations

import importlib
import json
import logging
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tripleframes import vocab

log = logging.getLogger(__name__)

TERM_DDL = "struct<kind string, value string, datatype string, lang string>"
DEFAULT_SCHEMA = f"subject {TERM_DDL}, predicate {TERM_DDL}, object {TERM_DDL}"


def http_get(endpoint: str, query: str) -> str:
    import urllib.parse
    import urllib.request

    url = endpoint + ("&" if "?" in endpoint else "?") + urllib.parse.urlencode({"query": query})
    req = urllib.request.Request(url, headers={"Accept": "application/sparql-results+json"})
    with urllib.request.urlopen(req, timeout=120) as resp:
        return resp.read().decode("utf-8")


def _resolve(spec: str | None):
    if not spec:
        return http_get
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def prefix_header(prefixes) -> str:
    return "".join(f"PREFIX {p}: <{ns}>\n" for p, ns in prefixes)


def page_query(prefixes, pattern: str, offset: int, limit: int | None,
               order_by: str | None = None) -> str:
    text = prefix_header(prefixes) + f"SELECT * WHERE {{ {pattern} }}"
    if order_by:
        text += f" ORDER BY {order_by}"
    if offset:
        text += f" OFFSET {offset}"
    if limit is not None:
        text += f" LIMIT {limit}"
    return text


def count_query(prefixes, pattern: str) -> str:
    return prefix_header(prefixes) + f"SELECT (COUNT(*) AS ?count) WHERE {{ {pattern} }}"


def plan_pages(n: int, page_size: int | None) -> list[tuple[int, int]]:
    """``(offset, limit)`` of each page for ``n`` rows; the last page is
    not clipped."""
    if n <= 0:
        return []
    if page_size is None:
        return [(0, n)]
    if page_size < 1:
        raise ValueError(f"page size must be at least 1, got {page_size}")
    return [(k * page_size, page_size) for k in range(-(-n // page_size))]


def decode_binding_term(t: dict | None):
    """A results-JSON term as a ``(kind, value, datatype, lang)`` tuple."""
    if t is None:
        return None
    ty, value = t.get("type"), t.get("value")
    if ty == "uri":
        return (vocab.URI, value, None, None)
    if ty == "bnode":
        return (vocab.BNODE, "_:" + value, None, None)
    if ty in ("literal", "typed-literal"):
        lang = t.get("xml:lang")
        dt = t.get("datatype") or (vocab.RDF_LANG_STRING if lang else vocab.XSD_STRING)
        return (vocab.LITERAL, value, dt, lang)
    return None


@dataclass
class Page(InputPartition):
    """A page to read; ``counted`` is how many rows the endpoint's own count
    puts on it, if it was asked."""

    offset: int
    limit: int
    counted: int | None = None


class SparqlReader(DataSourceReader):
    def __init__(self, schema, options: dict, send=None):
        self.send = send
        self.columns = [f.name for f in schema.fields]
        self.endpoint = options["endpoint"]
        self.pattern = options["query"]
        self.prefixes = [tuple(p) for p in json.loads(options.get("prefixes", "[]"))]
        self.limit = int(options["limit"]) if options.get("limit") not in (None, "", "none") else None
        ps = options.get("page_size", str(vocab.DEFAULT_PAGE_SIZE))
        self.page_size = None if ps in ("", "none", "null") else int(ps)
        if self.page_size is not None and self.page_size < 1:
            raise ValueError(f"page size must be at least 1, got {self.page_size}")
        self.order_by = options.get("order_by")
        self.on_error = options.get("on_error", "fail")
        self.transport = options.get("transport")

    def _transport(self):
        return self.send or _resolve(self.transport)

    def _count(self) -> int:
        send = self._transport()
        try:
            body = json.loads(send(self.endpoint, count_query(self.prefixes, self.pattern)))
            return int(body["results"]["bindings"][0]["count"]["value"])
        except Exception:
            if self.on_error == "skip":
                log.warning("count request to %s failed; reading nothing", self.endpoint)
                return 0
            raise

    def partitions(self):
        if self.limit is not None:
            return [Page(o, lim) for o, lim in plan_pages(self.limit, self.page_size)]
        n = self._count()
        return [Page(o, lim, min(lim, n - o)) for o, lim in plan_pages(n, self.page_size)]

    def read(self, partition):
        if partition is None:  # no pages planned
            return
        # An endpoint may cap its answers below the limit asked for, so the
        # rest of the page is asked for until it is full or nothing follows.
        got, wanted = 0, partition.limit if partition.counted is None else partition.counted
        while got < wanted:
            try:
                bindings = self._bindings(partition.offset + got, partition.limit - got)
                if not bindings and partition.counted is not None:
                    raise ValueError(f"{self.endpoint} counted {wanted} rows from offset "
                                     f"{partition.offset} but returned {got}")
            except Exception:
                if self.on_error == "skip":
                    log.warning("page at offset %d failed after %d rows; skipped",
                                partition.offset, got)
                    return
                raise
            if not bindings:
                return
            for b in bindings:
                yield tuple(decode_binding_term(b.get(c)) for c in self.columns)
            got += len(bindings)

    def _bindings(self, offset: int, limit: int) -> list[dict]:
        text = page_query(self.prefixes, self.pattern, offset, limit, self.order_by)
        return json.loads(self._transport()(self.endpoint, text))["results"]["bindings"]


class SparqlDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "sparql"

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema) -> SparqlReader:
        return SparqlReader(schema, self.options)


def register(spark, transport=None) -> None:
    """Register the ``sparql`` source; ``transport``, a callable taking
    ``(endpoint, query_text)``, replaces HTTP for every read."""
    if transport is None:
        spark.dataSource.register(SparqlDataSource)
        return

    class BoundSparqlDataSource(SparqlDataSource):
        def reader(self, schema) -> SparqlReader:
            return SparqlReader(schema, self.options, send=transport)

    spark.dataSource.register(BoundSparqlDataSource)


def scan_source(spark, src, transport=None, on_error: str = "fail"):
    """Read one configured source from its endpoint, with its prefixes,
    row limit and page size, as ``subject, predicate, object`` terms. Rows
    are ordered, so that pages read at different times neither overlap nor
    leave gaps.
    ``transport`` is a callable or a ``module:function`` name."""
    if callable(transport):
        register(spark, transport)
        transport = None
    else:
        register(spark)
    reader = (spark.read.format("sparql")
              .option("endpoint", src.endpoint)
              .option("query", src.query_text)
              .option("order_by", "?subject ?predicate ?object")
              .option("prefixes", json.dumps([list(p) for p in src.prefixes]))
              .option("page_size", "none" if src.page_size is None else str(src.page_size))
              .option("on_error", on_error))
    if src.row_limit is not None:
        reader = reader.option("limit", str(src.row_limit))
    if transport:
        reader = reader.option("transport", transport)
    return reader.load()
