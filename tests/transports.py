"""Stand-in transports for the endpoint source and the bulk writer.

They answer from, and record to, a folder named in the endpoint string, so
that Spark tasks in other processes can use them. Solutions are made up by
each test.
"""

from __future__ import annotations

import json
import os
import re
import uuid


def _folder(endpoint: str) -> str:
    return endpoint.split(":", 1)[1]


def answer(endpoint: str, query: str) -> str:
    folder = _folder(endpoint)
    with open(os.path.join(folder, f"request-{uuid.uuid4().hex}.txt"), "w") as fh:
        fh.write(query)
    if os.path.exists(os.path.join(folder, "fail")):
        raise ConnectionError("endpoint down")
    with open(os.path.join(folder, "solutions.json")) as fh:
        rows = json.load(fh)
    if "COUNT(*)" in query:
        return json.dumps({"results": {"bindings": [{"count": {"type": "literal",
                                                               "value": str(len(rows))}}]}})
    off = re.search(r"OFFSET (\d+)", query)
    lim = re.search(r"LIMIT (\d+)", query)
    start = int(off.group(1)) if off else 0
    end = start + int(lim.group(1)) if lim else len(rows)
    return json.dumps({"head": {"vars": ["subject", "predicate", "object"]},
                       "results": {"bindings": rows[start:end]}})


def requests(folder: str) -> list[str]:
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("request-"):
            with open(os.path.join(folder, name)) as fh:
                out.append(fh.read())
    return out


def record_bulk(url: str, body: str) -> None:
    folder = url.split(":", 1)[1].rsplit("/_bulk", 1)[0]
    with open(os.path.join(folder, f"bulk-{uuid.uuid4().hex}.ndjson"), "w") as fh:
        fh.write(body)
