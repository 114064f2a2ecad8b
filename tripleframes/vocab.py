"""IRIs and literal constants that the graph build relies on.

These are standard RDF/OWL/XSD vocabulary terms plus the knowledge-base
property used for class membership. They are plain data so that every
operator and test reads the same spelling.
"""

# W3C vocabulary: rdf:type, owl:sameAs, and the two datatypes a plain or
# language-tagged literal receives when the source gives none.
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDF_LANG_STRING = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"
OWL_SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"
XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"

# Knowledge-base "instance of" property: selects class members in the
# primary graph without typing them.
KB_INSTANCE_OF = "http://kb.example.org/prop/direct/P31"

# The null-date placeholder some harvesters write instead of leaving a date
# out; compared case-insensitively.
SENTINEL_DATE = "+0000-00-00T00:00:00Z"

# Term kinds.
URI = "uri"
LITERAL = "literal"
BNODE = "bnode"

# Roles of a configured source.
ENTITY = "entity"
ENRICHMENT = "enrichment"

# Query kinds a source row may name, and the predicate that marks class
# membership for each: the primary graph uses the "instance of" property,
# the enrichment graph uses rdf:type.
MEMBERS = "members"
NEIGHBOURS = "neighbours"
SAMEAS = "sameas"
NEIGHBOUR_SAMEAS = "neighbour_sameas"
MEMBERSHIP_PREDICATE = {
    MEMBERS: KB_INSTANCE_OF,
    NEIGHBOURS: KB_INSTANCE_OF,
    SAMEAS: RDF_TYPE,
    NEIGHBOUR_SAMEAS: RDF_TYPE,
}

# Default rows per page when a source names no page size at all.
DEFAULT_PAGE_SIZE = 1000
