"""Field names for the search index.

A predicate IRI becomes a field name by keeping the text after its first
``://`` (up to the next ``://``), then writing ``.`` as ``_`` and ``/`` as
``:``. An IRI without ``://`` (such as ``urn:x``) is translated whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search groups the index fills from feature fields, by field-name suffix
# (case-sensitive): "#label" matches "label", "#prefLabel" does not.
LABEL_SUFFIX = "label"
NAME_SUFFIX = ":name"
GROUP_SUFFIXES = {"labelsGroup": LABEL_SUFFIX, "namesGroup": NAME_SUFFIX}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_key(predicate) -> Column:
    """Index field name of a predicate IRI."""
    p = _col(predicate)
    segment = F.split_part(p, F.lit("://"), F.lit(2))
    base = F.coalesce(F.nullif(segment, F.lit("")), p)
    return F.translate(base, "./", "_:")


def clean_key_py(predicate: str) -> str:
    """The same rule in plain Python, for small driver-side settings."""
    parts = predicate.split("://")
    base = parts[1] if len(parts) > 1 and parts[1] else predicate
    return base.replace(".", "_").replace("/", ":")


def schema_target(document_target) -> Column:
    """Schema index of a document target: ``schemas/`` + target with every
    ``/`` written as ``:``."""
    return F.concat(F.lit("schemas/"), F.translate(_col(document_target), "/", ":"))


def schema_target_py(document_target: str) -> str:
    return "schemas/" + document_target.replace("/", ":")


def in_group(key, suffix: str) -> Column:
    """True when a field name belongs to the search group of ``suffix``."""
    return F.coalesce(_col(key).endswith(suffix), F.lit(False))
