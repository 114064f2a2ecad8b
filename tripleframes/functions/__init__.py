"""Column helpers: term accessors, field names, search groups."""

from tripleframes.functions.keys import clean_key, in_group, schema_target
from tripleframes.functions.terms import (
    blank,
    flat_term,
    iri,
    is_blank,
    is_literal,
    is_node,
    is_sentinel,
    is_uri,
    literal,
    literal_datatype,
    term_of,
    value_order,
)

__all__ = [
    "blank", "clean_key", "flat_term", "in_group", "iri", "is_blank", "is_literal",
    "is_node", "is_sentinel", "is_uri", "literal", "literal_datatype", "schema_target",
    "term_of", "value_order",
]
