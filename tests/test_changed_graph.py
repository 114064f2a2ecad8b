"""A batch of changes is compared with a graph table once, by whole terms."""

from __future__ import annotations

from tripleframes.schema import TERM
from tripleframes.streaming import incremental

TRIPLES = "subject string, predicate string, object " + TERM.simpleString()
LOGGED = ("graph_table string, subject string, predicate string, kind string, value string, "
          "datatype string, lang string, change_id long, op string")


def _name(value, lang=None):
    return ("literal", value, None, lang)


def test_a_table_after_changes_and_what_the_batch_did(spark):
    base = spark.createDataFrame([
        ("a", "p", _name("kept")), ("a", "p", _name("gone")), ("a", "p", _name("gone")),
        ("a", "p", _name("gone", "en")), ("b", "p", _name("back")), ("c", "p", None)], TRIPLES)

    def change(number, op, subject, term, table="entity_graph"):
        return (table, subject, "p", *(term or (None,) * 4), number, op)

    log = spark.createDataFrame([
        change(1, "remove", "b", _name("back")), change(2, "add", "b", _name("early")),
        change(9, "add", "b", _name("late"))], LOGGED)
    batch = spark.createDataFrame([
        change(3, "remove", "a", _name("gone")), change(4, "add", "a", _name("kept")),
        change(5, "add", "b", _name("back")), change(6, "remove", "b", _name("never")),
        change(7, "remove", "b", _name("late")), change(8, "add", "d", _name("new")),
        change(10, "remove", "c", None), change(11, "add", "e", _name("other"), "alt_graph")], LOGGED)
    latest = incremental._latest(log, batch)
    table, effective = incremental._changed(base, latest, "entity_graph")

    def rows(df):
        return sorted({tuple(r) for r in df.select("subject", "object.value", "object.lang").collect()}, key=str)

    assert rows(table) == [("a", "gone", "en"), ("a", "kept", None), ("b", "back", None),
                           ("b", "early", None), ("b", "late", None), ("d", "new", None)]
    assert rows(effective) == [("a", "gone", None), ("b", "back", None), ("c", None, None), ("d", "new", None)]
    assert "Join" not in table._jdf.queryExecution().executedPlan().toString()
