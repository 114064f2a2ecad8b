"""Per-source cleaning of pattern solutions.

Rules, in the order a solution is tested:

1. ``unbound``: the object is null;
2. ``blank_object``: the object is a blank node (blank *subjects* stay);
3. ``sentinel``: a literal equal to the null-date placeholder, any case,
   any datatype;
4. ``excluded_predicate``: the predicate contains one of the source's
   exclusion patterns as a plain substring, ignoring case (an empty pattern
   matches everything).

Each rule is a native filter expression, so cleaning fuses with the scan
and the pattern joins in one code-generated stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframes.functions.terms import is_blank, is_sentinel

UNBOUND = "unbound"
BLANK_OBJECT = "blank_object"
SENTINEL = "sentinel"
EXCLUDED_PREDICATE = "excluded_predicate"
KEPT = "kept"
RULES = [UNBOUND, BLANK_OBJECT, SENTINEL, EXCLUDED_PREDICATE]


def predicate_excluded(patterns: list[str] | None, predicate="predicate") -> Column:
    """True when the predicate contains any pattern, ignoring case."""
    if not patterns:
        return F.lit(False)
    p = F.lower(F.col(predicate) if isinstance(predicate, str) else predicate)
    tests = [p.contains(F.lit(pat.lower())) for pat in patterns]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def cleaning_rule(patterns: list[str] | None, term="object", predicate="predicate") -> Column:
    """Name of the first rule that removes a solution, or ``kept``."""
    t = F.col(term) if isinstance(term, str) else term
    return (
        F.when(t.isNull(), F.lit(UNBOUND))
        .when(is_blank(t), F.lit(BLANK_OBJECT))
        .when(is_sentinel(t), F.lit(SENTINEL))
        .when(predicate_excluded(patterns, predicate), F.lit(EXCLUDED_PREDICATE))
        .otherwise(F.lit(KEPT))
    )


def drop_unbound(df: DataFrame, term: str = "object") -> DataFrame:
    return df.filter(F.col(term).isNotNull())


def drop_blank_objects(df: DataFrame, term: str = "object") -> DataFrame:
    """Drop triples whose object is a blank node; null objects stay."""
    return df.filter(~is_blank(term))


def drop_sentinel_values(df: DataFrame, term: str = "object") -> DataFrame:
    """Drop literals holding the null-date placeholder; null objects stay."""
    return df.filter(~is_sentinel(term))


def exclude_predicates(df: DataFrame, patterns: list[str] | None,
                       predicate: str = "predicate") -> DataFrame:
    """Drop triples whose predicate contains any pattern, ignoring case."""
    if patterns is None:
        return df
    return df.filter(~predicate_excluded(patterns, predicate))


def clean_solutions(df: DataFrame, patterns: list[str] | None) -> DataFrame:
    """All cleaning rules of one source."""
    return df.filter(cleaning_rule(patterns) == F.lit(KEPT))
