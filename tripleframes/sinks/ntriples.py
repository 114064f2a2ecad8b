"""Triples as W3C N-Triples lines, written with column expressions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframes import vocab

# Characters that an IRI can't hold: up to the space, and these.
_NOT_IN_IRIS = "\\<>\"{}|^`" + "".join(map(chr, range(0x21)))


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda t, p: F.replace(t, F.lit(p[0]), F.lit(p[1])), pairs, text)


def iri(value: Column) -> Column:
    """An IRI in angle brackets; the backslash is escaped first, as escapes
    begin with one."""
    escaped = _replaced(value, [(c, f"\\u{ord(c):04X}") for c in _NOT_IN_IRIS])
    plain = ~value.rlike(r"[\x00-\x20<>\"{}|^`\\]")
    return F.concat(F.lit("<"), F.when(plain, value).otherwise(escaped), F.lit(">"))


def literal(term: Column) -> Column:
    text = _replaced(term["value"], [("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")])
    typed = term["datatype"].isNotNull() & (term["datatype"] != vocab.XSD_STRING)
    return F.concat(F.lit('"'), text, F.lit('"'), F.when(
        term["lang"].isNotNull(), F.concat(F.lit("@"), term["lang"])).when(
        typed, F.concat(F.lit("^^"), iri(term["datatype"]))).otherwise(F.lit("")))


def lines(triples: DataFrame) -> DataFrame:
    """The distinct lines of ``(subject, predicate, object)``, without line
    breaks. Triples whose object is neither an IRI nor a literal, or has no
    value, are left out."""
    term = F.col("object")
    node = F.when(F.col("subject").startswith("_:"), F.col("subject")).otherwise(iri(F.col("subject")))
    value = F.when(term["kind"] == vocab.URI, iri(term["value"])).when(
        term["kind"] == vocab.LITERAL, literal(term))
    return triples.select(F.concat(
        node, F.lit(" "), iri(F.col("predicate")), F.lit(" "), value, F.lit(" .")).alias("line")).filter(
        F.col("line").isNotNull()).distinct()
