"""``bulkindex``: a Spark data source that sends bulk index requests.

Each task turns its rows ``(id, doc)`` into bulk lines for one target and
sends them in batches of ``batch_size`` records to ``<endpoint>/_bulk``.
The transport is replaceable: option ``transport`` names a callable as
``module:function`` taking ``(url, body)``; the default posts over HTTP.
A failed request raises, so Spark retries the task.

    records.write.format("bulkindex").option("endpoint", url) \\
        .option("target", "kg_demo/resources").mode("append").save()
"""

from __future__ import annotations

import importlib
import json
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


def http_post(url: str, body: str) -> None:
    import urllib.request

    req = urllib.request.Request(url, data=body.encode("utf-8"), method="POST",
                                 headers={"Content-Type": "application/x-ndjson"})
    with urllib.request.urlopen(req, timeout=60) as resp:
        reply = json.loads(resp.read() or b"{}")
    if reply.get("errors"):
        raise RuntimeError(f"bulk request to {url} reported errors")


def _resolve(spec: str | None):
    if not spec:
        return http_post
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def action(target: str, doc_id: str) -> str:
    index, _, doc_type = target.partition("/")
    meta = {"_index": index}
    if doc_type:
        meta["_type"] = doc_type
    meta["_id"] = doc_id
    return json.dumps({"index": meta}, ensure_ascii=False)


@dataclass
class BulkCommit(WriterCommitMessage):
    records: int
    requests: int


class BulkIndexWriter(DataSourceWriter):
    def __init__(self, options: dict):
        self.url = options["endpoint"].rstrip("/") + "/_bulk"
        self.target = options["target"]
        self.batch_size = int(options.get("batch_size", "500"))
        self.transport = options.get("transport")
        if not self.target:
            raise ValueError("a document target is required")

    def write(self, iterator):
        send = _resolve(self.transport)
        lines: list[str] = []
        records = requests = 0
        for row in iterator:
            if row["id"] is None:
                raise ValueError("a record has a null id")
            lines.append(action(self.target, row["id"]))
            lines.append(row["doc"])
            records += 1
            if len(lines) >= 2 * self.batch_size:
                send(self.url, "\n".join(lines) + "\n")
                requests += 1
                lines = []
        if lines:
            send(self.url, "\n".join(lines) + "\n")
            requests += 1
        return BulkCommit(records, requests)


class BulkIndexDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "bulkindex"

    def schema(self) -> str:
        return "id string, doc string"

    def writer(self, schema, overwrite: bool) -> BulkIndexWriter:
        return BulkIndexWriter(self.options)


def register(spark) -> None:
    spark.dataSource.register(BulkIndexDataSource)
