"""Credentials in texts, found once per content and remembered in a ledger.

A text is addressed by the SHA-256 of its bytes. The ledger is a Parquet
folder with one row per content and rule version that has been scanned,
findings or not. A scan reads only contents that the ledger lacks under the
current rules, appends them, and joins the findings back to every document,
old or new, that holds the content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframes.llm import spans
from tripleframes.llm.columns import pick, rows_of, with_row
from tripleframes.session import cut_lineage

VALUE = "[A-Za-z0-9+/_.=-]"
ASSIGN = ("(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?"
          f"({VALUE}+)")

# Kinds in order of rank: pattern, and what a text must hold to be searched
# (any of some strings, or a pattern that is cheaper than the search).
BASE_RULES = {
    "assign": (ASSIGN, [":", "="]),
    "access": ("AKIA[A-Z0-9]{16,}+", ["AKIA"]),
    "hex": ("(?<![0-9a-f])[0-9a-f]{24,}+", "[0-9a-f]{24}"),
}
MORE_RULES = {
    "private_key": ("-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", ["PRIVATE KEY-----"]),
    "signed_token": (r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"
                     r"\.[A-Za-z0-9_-]{10,}+", ["eyJ"]),
    "url_login": (r"://[^\s:/@]{1,64}:[^\s:/@]{1,64}@", ["://"]),
}
RULES = {**BASE_RULES, **MORE_RULES}
# Any change to a rule makes a new version, under which all content is unseen.
RULES_VERSION = hashlib.sha256(repr(sorted(RULES.items())).encode()).hexdigest()[:16]

FOUND = "array<struct<start:int,rank:int,end:int,kind:string>>"
LEDGER_SCHEMA = f"blob binary, rules string, found {FOUND}"


def _named(rank: int, kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                              s["end"].alias("end"), F.lit(kind).alias("kind"))


def find_secrets(text: Column) -> Column:
    """``array<struct<start, rank, end, kind>>`` of a text's secrets in code
    points, ordered by start and then kind."""
    found = []
    for rank, (kind, (pattern, needs)) in enumerate(RULES.items()):
        if isinstance(needs, str):
            worth = text.rlike(needs)
        else:
            worth = F.lit(False)
            for part in needs:
                worth = worth | F.contains(text, F.lit(part))
        hits = spans.find(text, pattern, worth)
        if kind == "assign":
            hits = F.filter(hits, lambda s: F.length(
                F.regexp_extract(s["found"], ASSIGN, 2)) >= 6)
        found.append(F.transform(hits, _named(rank, kind)))
    return F.array_sort(F.concat(*found)).cast(FOUND)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty before the first scan."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan(docs: DataFrame, ledger: str, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """``(id, found)`` for every row of ``docs``, after bringing ``ledger`` up
    to date.

    Null texts count as empty. Repeated rows and copies are scanned once and
    each get the findings. ``docs`` is read twice and must not change in
    between. Two scans at once may both append a content; readers take one.
    """
    spark = docs.sparkSession
    held = pick(docs, id_column, text_column).toDF("id", "text").select(
        "id", F.coalesce("text", F.lit("")).alias("text")).select(
        "id", F.unhex(F.sha2("text", 256)).alias("blob"), "text")
    versions = cut_lineage(held.select("id", "blob"), "versions")

    seen = read_ledger(spark, ledger).filter(F.col("rules") == RULES_VERSION)
    # One document stands for each unseen content. Texts then move by content
    # and document, so that the copies of one text don't meet in one task.
    unseen = (versions.groupBy("blob").agg(F.min("id").alias("one"))
              .join(seen.select("blob"), "blob", "left_anti")
              .withColumnRenamed("blob", "unseen"))
    todo = held.join(unseen.hint("shuffle_hash"),
                     (F.col("blob") == F.col("unseen")) & F.col("id").eqNullSafe(F.col("one")),
                     "left_semi")
    (todo.select("blob", F.lit(RULES_VERSION).alias("rules"),
                 find_secrets(F.col("text")).alias("found"))
     .write.mode("append").parquet(ledger))

    findings = (read_ledger(spark, ledger)
                .filter((F.col("rules") == RULES_VERSION) & (F.size("found") > 0))
                .dropDuplicates(["blob"]).select("blob", "found"))
    return versions.join(findings, "blob", "left").select(
        F.col("id").alias(id_column), F.coalesce("found", F.array().cast(FOUND)).alias("found"))


def secrets_report(docs: DataFrame, ledger: str) -> DataFrame:
    """Counts per base kind, a digest of the base spans and all spans, for
    every document."""
    found = scan(docs, ledger)
    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE_RULES),
        F.sha2(spans.written(base), 256).alias("base_sha256"),
        spans.written(F.col("found")).alias("spans"))


def redacted(docs: DataFrame, ledger: str, id_column: str = "doc_id", text_column: str = "text",
             length_column: str = "n_chars") -> DataFrame:
    """``docs`` with the secrets in their texts replaced, and the lengths of
    those texts brought up to date. All rows stay; null texts stay null."""
    scan(docs, ledger, id_column, text_column)
    spark = docs.sparkSession
    # Written apart, so that its size lets Spark choose whether to broadcast.
    found = cut_lineage(read_ledger(spark, ledger).filter(
        (F.col("rules") == RULES_VERSION) & (F.size("found") > 0))
        .dropDuplicates(["blob"]).select("blob", "found"), "findings")
    held = with_row(docs, text_column).toDF("text", "row").withColumn(
        "blob", F.unhex(F.sha2("text", 256)))
    text = F.when(F.col("found").isNull(), F.col("text")).otherwise(
        redact(F.col("text"), F.col("found")))
    joined = held.join(found, "blob", "left").select("row", "found", text.alias("text"))
    row = F.col("row").withField(f"c{docs.columns.index(text_column)}", F.col("text"))
    if length_column in docs.columns:
        at = f"c{docs.columns.index(length_column)}"
        row = row.withField(at, F.when(F.col("found").isNull(), F.col("row")[at]).otherwise(
            F.length("text").cast(docs.schema[length_column].dataType)))
    return rows_of(joined.select(row.alias("row")), docs.columns)


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """``text`` with every found span replaced by ``mark``; spans that touch
    or overlap are replaced together.

    Spans are replaced block by block, each in its own part of the text, so
    that the time grows with the text and not with its square.
    """
    def replaced(block: Column, begin: Column, end: Column) -> Column:
        def within(part: Column) -> Column:
            def step(so_far: Column, s: Column) -> Column:
                between = F.substring(part, so_far["at"] - begin + 1, s["start"] - so_far["at"])
                return F.struct(
                    F.greatest(so_far["at"], s["end"]).alias("at"),
                    F.when((s["start"] > so_far["at"]) | (so_far["at"] == 0),
                           F.concat(so_far["out"], between, F.lit(mark)))
                    .otherwise(so_far["out"]).alias("out"))

            return F.aggregate(block, F.struct(begin.alias("at"), F.lit("").alias("out")), step,
                               lambda done: done["out"])

        return spans.once(F.substring(text, begin + 1, end - begin), within)

    def ends(blocks: Column) -> Column:
        """Where each block's part begins, and where the last one ends."""
        return F.aggregate(blocks, F.array(F.lit(0)), lambda so_far, block: F.array_append(
            so_far, F.greatest(F.element_at(so_far, -1), F.array_max(block["end"]))))

    def cut(blocks: Column) -> Column:
        return spans.once(ends(blocks), lambda at: F.concat(
            F.array_join(F.transform(blocks, lambda block, i: replaced(
                block, F.get(at, i), F.get(at, i + 1))), ""),
            F.substring(text, F.element_at(at, -1) + 1, F.length(text))))

    return F.when(F.size(found) > 0, spans.once(spans.in_blocks(found), cut)).otherwise(text)
