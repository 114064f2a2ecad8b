"""Spark schemas of the tables the library reads and produces."""

from pyspark.sql import types as T

TERM = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

# A harvested graph table: one statement per row.
GRAPH_TABLE = T.StructType(
    [
        T.StructField("subject", T.StringType()),
        T.StructField("predicate", T.StringType()),
        T.StructField("object", TERM),
        T.StructField("harvested_at", T.TimestampType()),
    ]
)

# Cleaned triples of a job: object kept as a term, tagged with the rank of
# the source that produced them.
TRIPLES = T.StructType(
    [
        T.StructField("source_rank", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("predicate", T.StringType()),
        T.StructField("object", TERM),
    ]
)

# Flat object columns used by every row-per-value output.
TERM_COLUMNS = ["kind", "value", "datatype", "lang"]

RESULT_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("source_rank", T.IntegerType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Flat documents: one row per feature value; a document without features
# has one row with null key, pos and value.
DOCUMENT_ROWS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

INDEX_FEATURES = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("values", T.ArrayType(T.StringType())),
        ]
    )
)
