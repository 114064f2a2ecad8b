"""Turns raw documents into packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, folder)`` that returns a table;
``run`` writes it as Parquet and hands it to the next. All but the last
return the columns of ``documents``.

No stage drops a document for lacking an id or a text. Unless a stage says
otherwise, rows that repeat are treated alike and all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframes.llm import mixing, near_duplicates, secret_scan, toxicity
from tripleframes.llm.jobs import pack_documents
from tripleframes.session import cut_lineage, work_dir

# Runs of words by which near duplicates are found. With shorter ones, texts
# that differ in more places would be dropped as copies.
DUPLICATE_WORDS = 5


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the documents in ``dropped``, which is written first: its
    size then lets Spark choose whether to broadcast it."""
    return docs.join(cut_lineage(dropped.select("doc_id").distinct(), "dropped"),
                     "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the limit for toxicity. Null and empty texts
    stay, unless most labelled examples are toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _without(docs, toxicity.toxicity(docs, labels).filter("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates.

    Null, empty and blank texts have no duplicates. Of rows that repeat both
    id and text, one stays; rows without an id all stay.
    """
    found = near_duplicates.near_duplicates(docs, words=DUPLICATE_WORDS)
    left = _without(docs, found.filter(~F.col("kept")))
    # Ids hardly ever repeat, so only rows that share one are compared.
    repeated = cut_lineage(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"),
                           "repeated")
    return left.join(repeated, "doc_id", "left_anti").unionByName(
        left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(
        docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark. Null
    texts stay null."""
    return secret_scan.redacted(docs, work_dir(spark, "ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them. A null source is a
    source; documents without words count nothing towards its size."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2,048 tokens.
    Null and empty texts are one piece that holds the end id."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name)
    return docs
