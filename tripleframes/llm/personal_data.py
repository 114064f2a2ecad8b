"""Personal data in texts: patterns propose, checksums confirm, context scores.

Everything is a projection of Spark SQL functions over single rows, so there
is no shuffle and no group that could grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframes.llm import spans
from tripleframes.llm.columns import pick

# Kinds that are always reported when their check passes, in order of rank.
BASE_KINDS = ("email", "ip", "card", "phone")
# Kinds that need a score of MIN_SCORE, from a checksum or from context words.
SCORED_KINDS = ("iban", "national_id", "local_phone")
MIN_SCORE = 0.7

# The lookbehinds with \G start a match at the first character of a run, or
# where the last match ended: the leftmost match, found in linear time.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
         r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+][ .(-]{0,2})\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"

CONTEXT_WORDS = {
    "email": "mail|contact|write",
    "ip": "ip|address|host|server|login",
    "card": "card|credit|debit|visa|payment",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|account|bank|transfer",
    "national_id": "ssn|social security|national id|tax id",
    "local_phone": "phone|tel|call|mobile|fax",
}
# Score of a span that passed its check, before context adds CONTEXT_BONUS.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7,
         "iban": 0.8, "national_id": 0.5, "local_phone": 0.5}
CONTEXT_BONUS = 0.2


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    figures = F.filter(F.split(F.reverse(number), ""), lambda c: c != "")
    values = F.transform(figures, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def mod_97(iban: Column) -> Column:
    """Whether an account number without spaces has remainder 1 under ISO 7064."""
    turned = F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4))
    figures = F.filter(F.split(turned, ""), lambda c: c != "")
    left = F.aggregate(figures, F.lit(0), lambda a, c: F.when(
        c.rlike("[0-9]"), a * 10 + c.cast("int")).otherwise(a * 100 + F.ascii(c) - 55) % 97)
    return F.length(iban).between(15, 34) & (left == 1)


def _confirmed_iban(found: Column) -> Column:
    """The longest run of leading groups that is an account number, or null:
    a capitalised word after the number would else be taken for its end."""
    groups = F.split(found, " ")
    starts = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)),
                         lambda n: F.array_join(F.slice(groups, F.lit(1), n), " "))
    return F.get(F.filter(starts, lambda s: mod_97(F.replace(s, F.lit(" "), F.lit("")))), 0)


def _checks() -> dict[str, tuple]:
    """For each kind: pattern, characters that a text must hold to be searched,
    and the test of a match."""
    n = lambda s: F.length(spans.digits(s["found"]))
    return {
        "email": (EMAIL, "@", lambda s: F.lit(True)),
        "ip": (IP, "digit", lambda s: ~F.exists(
            F.split(s["found"], r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) > 3)
            & ~F.exists(F.split(s["found"], r"\."),
                        lambda p: F.right(p, F.lit(4)).cast("int") > 255)),
        "card": (CARD, "digit", lambda s: n(s).between(14, 19) & luhn(spans.digits(s["found"]))),
        "phone": (PHONE, "+", lambda s: n(s).between(10, 15)),
        "iban": (IBAN, "digit", lambda s: _confirmed_iban(s["found"]).isNotNull()),
        "national_id": (NATIONAL_ID, "digit", lambda s: F.lit(True)),
        "local_phone": (LOCAL_PHONE, "digit", lambda s: F.lit(True)),
    }


def find_personal_data(docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``(id, found)``: each text's personal data.

    ``found`` is an array of ``struct<start, rank, end, kind, score>`` in
    code points, ordered by start and then kind. One row per input row;
    null and empty texts have an empty array, and repeated rows repeat.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    held = pick(docs, id_column, text_column).toDF("id", "text").select(
        "id", F.coalesce("text", F.lit("")).alias("text"))
    # Kept as a column, so that each text is searched for digits once.
    held = held.withColumn("digit", F.col("text").rlike("[0-9]"))
    text = F.col("text")
    checks = _checks()
    kinds = [*BASE_KINDS, *SCORED_KINDS]
    found = held.select("id", *(spans.find(
        text, checks[k][0],
        F.col("digit") if checks[k][1] == "digit" else F.contains(text, F.lit(checks[k][1])),
    ).alias(k) for k in kinds))

    def scored(rank: int, kind: str) -> Column:
        def one(s: Column) -> Column:
            end = s["end"]
            if kind == "iban":
                end = s["start"] + F.length(_confirmed_iban(s["found"]))
            near = F.lower(s["before"]).rlike(rf"\b({CONTEXT_WORDS[kind]})")
            score = F.lit(PRIOR[kind]) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
            return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                            F.lit(kind).alias("kind"), F.round(score, 2).alias("score"))

        kept = F.transform(F.filter(F.col(kind), checks[kind][2]), one)
        return kept if kind in BASE_KINDS else F.filter(kept, lambda s: s["score"] >= MIN_SCORE)

    return found.select(
        F.col("id").alias(id_column),
        F.array_sort(F.concat(*(scored(i, k) for i, k in enumerate(kinds)))).alias("found"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the always-reported spans, all spans, and
    the score of each, for every document."""
    found = find_personal_data(docs)
    base = F.filter("found", lambda s: s["rank"] < len(BASE_KINDS))
    count = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(spans.written(base), 256).alias("base_sha256"),
        spans.written(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s["score"]).alias("scores"))
