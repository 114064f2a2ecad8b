"""Reference SQL for the jobs in :mod:`tripleframes.plans.runs`.

Each ``<job>.sql`` states in plain SQL (DuckDB dialect, tables registered
as views under their names) what the Spark job of the same name returns.
The tests run both and compare. ``{solutions:<job>}`` in a file stands for
the shared CTEs of ``job_solutions.sql`` for that job, and
``{solutions:<job>:<rank>,...}`` for some of its sources only;
``{triples:<job>}`` is only their first part, cleaned triples as ``base``, and
``{documents:<job>}`` the second, which reads them as ``sol``.
``{include:<name>}`` stands for the whole query of ``<name>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_SHARED = ("job_solutions", "job_documents")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem not in _SHARED)


def load(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    triples, rest = ((_DIR / f"{part}.sql").read_text() for part in _SHARED)

    def expand(m: re.Match) -> str:
        ranks = f" AND source_rank IN ({m.group(3)})" if m.group(3) else ""
        parts = {"triples": triples, "documents": rest,
                 "solutions": f"{triples},\nsol AS (SELECT * FROM base),\n{rest}"}
        return parts[m.group(1)].replace("{job}", m.group(2)).replace("{ranks}", ranks)

    text = re.sub(r"\{include:(\w+)\}", lambda m: load(m.group(1)), text)
    return re.sub(r"\{(triples|documents|solutions):(\w+)(?::([\d,]+))?\}", expand, text)
