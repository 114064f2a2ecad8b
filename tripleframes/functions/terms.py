"""Column expressions over RDF terms.

A term is ``struct<kind, value, datatype, lang>`` with ``kind`` one of
``uri``, ``literal`` or ``bnode``. Everything here is a native Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripleframes import vocab


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iri(value) -> Column:
    """An IRI term."""
    return F.struct(
        F.lit(vocab.URI).alias("kind"),
        _col(value).cast("string").alias("value"),
        F.lit(None).cast("string").alias("datatype"),
        F.lit(None).cast("string").alias("lang"),
    )


def literal(value, datatype=None, lang=None) -> Column:
    """A literal term; a missing datatype becomes rdf:langString when a
    language is given, else xsd:string."""
    lang_c = F.lit(None).cast("string") if lang is None else _col(lang).cast("string")
    given = F.lit(None).cast("string") if datatype is None else _col(datatype).cast("string")
    dt = F.coalesce(
        given,
        F.when(lang_c.isNotNull(), F.lit(vocab.RDF_LANG_STRING)).otherwise(
            F.lit(vocab.XSD_STRING)
        ),
    )
    return F.struct(
        F.lit(vocab.LITERAL).alias("kind"),
        _col(value).cast("string").alias("value"),
        dt.alias("datatype"),
        lang_c.alias("lang"),
    )


def blank(label) -> Column:
    """A blank-node term spelled ``_:label``."""
    return F.struct(
        F.lit(vocab.BNODE).alias("kind"),
        F.concat(F.lit("_:"), _col(label).cast("string")).alias("value"),
        F.lit(None).cast("string").alias("datatype"),
        F.lit(None).cast("string").alias("lang"),
    )


def is_uri(term="object") -> Column:
    return F.coalesce(_col(term)["kind"] == vocab.URI, F.lit(False))


def is_literal(term="object") -> Column:
    return F.coalesce(_col(term)["kind"] == vocab.LITERAL, F.lit(False))


def is_blank(term="object") -> Column:
    return F.coalesce(_col(term)["kind"] == vocab.BNODE, F.lit(False))


def is_node(term="object") -> Column:
    """True for terms that name a node one can walk to: IRIs and blank nodes."""
    return F.coalesce(_col(term)["kind"].isin(vocab.URI, vocab.BNODE), F.lit(False))


def literal_datatype(term="object") -> Column:
    """A literal's datatype; null for IRIs and blank nodes whatever the
    stored field holds."""
    t = _col(term)
    return F.when(t["kind"] == vocab.LITERAL, t["datatype"])


def is_sentinel(term="object") -> Column:
    """True for literals holding the null-date placeholder, in any case and
    with any datatype."""
    t = _col(term)
    return F.coalesce(
        (t["kind"] == vocab.LITERAL) & (F.upper(t["value"]) == F.lit(vocab.SENTINEL_DATE)),
        F.lit(False),
    )


def value_order(term="object", source_rank="source_rank") -> list[Column]:
    """Sort key that fixes the order of a predicate's values.

    Later sources first, then IRIs before other terms, then value, datatype
    and language in code-point order, with null read as empty.
    """
    t = _col(term)
    return [
        (-_col(source_rank)).alias("_o_rank"),
        F.when(t["kind"] == vocab.URI, 0).otherwise(1).alias("_o_kind"),
        F.coalesce(t["value"], F.lit("")).alias("_o_value"),
        F.coalesce(t["datatype"], F.lit("")).alias("_o_datatype"),
        F.coalesce(t["lang"], F.lit("")).alias("_o_lang"),
    ]


def flat_term(term="object") -> list[Column]:
    """The four term fields as top-level columns."""
    t = _col(term)
    return [t["kind"].alias("kind"), t["value"].alias("value"),
            t["datatype"].alias("datatype"), t["lang"].alias("lang")]


def term_of(kind="kind", value="value", datatype="datatype", lang="lang") -> Column:
    """Rebuild a term struct from flat columns (null when kind is null)."""
    k = _col(kind)
    return F.when(
        k.isNotNull(),
        F.struct(k.alias("kind"), _col(value).alias("value"),
                 _col(datatype).alias("datatype"), _col(lang).alias("lang")),
    )
