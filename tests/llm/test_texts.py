"""Personal data, secrets, mixing, near duplicates and toxicity, compared with
plain Python on small tables. All personal data, credentials and insults here
are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import sys
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripleframes.llm import mixing, near_duplicates, personal_data, secret_scan, toxicity
from tripleframes.llm.tokens import kept
from tripleframes.session import work_dir

SCHEMA = "doc_id long, text string, TEXT string, source string, found string"


def table(spark, texts, sources=None):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame(
        [(i, t, "other", sources[i] if sources else None, "own") for i, t in enumerate(texts)],
        SCHEMA)


def written(found):
    found.sort()
    return hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, _, k, e in found).encode()).hexdigest()


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+",
         lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return written([(m.start(), rank, kind, m.end()) for rank, (kind, pattern, check)
                    in enumerate(kinds) for m in re.finditer(pattern, text or "") if check(m)])


PERSONAL = [
    "a@b.c_d@e.f", "x@@y.z a@b a@b.", "\U0001f600 999.1.1.1 1.2.3.4.5.6.7.8",
    "0001.02.255.0256 10001.1.1.1 00001.1.1.1", "4111 1111 1111 1111 and 4111-1111-1111-1111-",
    "+1 (555) 123-4567+49 30 1234567)", None, "", "1 2 3 4 5  6", "+1((((", "+" + "9" * 50_000,
    "\xe9.\xfc@x.y.z" * 3, "@" * 1000 + "1." * 3000, "a@b.c " * 2000,
    "x a@b.c \U0001f600" * 50_000, "AB12" + "A" * 90_000, "AB12 CDEF " * 9_000]


def test_personal_data_equals_plain_matching(spark):
    rows = personal_data.personal_data_report(table(spark, PERSONAL)).collect()
    assert {r.doc_id: r.base_sha256 for r in rows} == {
        i: personal(t) for i, t in enumerate(PERSONAL)}


def test_checksums_and_context_add_spans(spark):
    texts = ["iban DE89 3704 0044 0532 0130 00 BANK", "DE88 3704 0044 0532 0130 00",
             "ssn 078-05-1120", "part 078-05-1120", "call 555-123-4567", "555-123-4567"]
    rows = personal_data.personal_data_report(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == [
        "iban:5:32", "", "national_id:4:15", "", "local_phone:5:17", ""]


def secret(text):
    kinds = [
        ("assign", re.compile("(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?"
                              "([A-Za-z0-9+/_.=-]+)", re.I | re.A), lambda m: len(m[2]) >= 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    return written([(m.start(), rank, kind, m.end()) for rank, (kind, pattern, check)
                    in enumerate(kinds) for m in pattern.finditer(text or "") if check(m)])


SECRETS = [
    "secret=token:abcdefgh", "\U0001f600 PassWord : 'abc.def' token==abc token='=abcdef",
    "AKIAAKIA" + "A" * 12, None, "", "f" * 24 + "g" + "f" * 23, "a" * 100_000,
    "token = \"" + "0a" * 20 + "\" tail", "token=abcdef" * 2000, "plain words", "token=abcdef, " * 50_000]


def test_secrets_equal_plain_matching_for_all_copies(spark):
    rows = secret_scan.secrets_report(table(spark, SECRETS * 2), work_dir(spark, "ledger")).collect()
    assert {r.doc_id: r.base_sha256 for r in rows} == {
        i: secret(t) for i, t in enumerate(SECRETS * 2)}


def test_only_unseen_contents_are_scanned(spark):
    ledger = work_dir(spark, "ledger")
    secret_scan.scan(table(spark, ["token=abcdef", "token=abcdef", "b"]), ledger)
    assert secret_scan.read_ledger(spark, ledger).count() == 2
    later = secret_scan.scan(table(spark, ["b", "token=abcdef", "c"]), ledger)
    assert secret_scan.read_ledger(spark, ledger).count() == 3
    assert {r.doc_id: len(r.found) for r in later.collect()} == {0: 0, 1: 1, 2: 0}


def test_redaction_keeps_rows_and_columns(spark):
    docs = table(spark, ["ab token=abcdef, password: qwerty1 x", None, "clean", "token=abcdef"])
    out = secret_scan.redacted(docs, work_dir(spark, "ledger"))
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == [
        (0, "ab [secret], [secret] x", "other", None, "own"), (1, None, "other", None, "own"),
        (2, "clean", "other", None, "own"), (3, "[secret]", "other", None, "own")]


def test_redaction_of_many_secrets_in_one_text(spark):
    # Made-up secrets; a login inside an assignment overlaps it.
    one = "\U0001f600 token=abcdef, ftp://me:token=abcdef@host secret: x1y2z3\n"
    docs = table(spark, [one * n for n in (1, 127, 128, 129, 20_000)])
    out = secret_scan.redacted(docs, work_dir(spark, "ledger"))
    clean = "\U0001f600 [secret], ftp[secret]host [secret]\n"
    assert [row[1] for row in out.orderBy("doc_id").collect()] == [
        clean * n for n in (1, 127, 128, 129, 20_000)]


def test_mixing_reaches_shared_targets(spark):
    sizes = {"a": 1000, "b": 4000, "c": 3000, None: 500}
    texts, sources = [], []
    for source, words in sizes.items():
        for _ in range(100):
            texts.append("w " * (words // 100))
            sources.append(source)
    docs = table(spark, [*texts, None, " \t"], [*sources, "empty", "empty"])
    rows = mixing.mixed_sizes(docs).collect()
    assert len(rows) == len(texts) + 2
    # Weights 5, 2, 1, 5, 2 for a, b, c, empty, null: of 12,750 words, a and null
    # stop at twice their size, and b and c share the rest two to one, until b stops.
    target = {1000: 2000, 500: 1000, 4000: 9750 * 2 / 3, 3000: 9750 / 3, 0: 0}
    taken = collections.Counter()
    for r in rows:
        assert r.target == pytest.approx(target[r.source_size]) and r.taken <= 2 * r.size
        taken[r.source_size] += r.taken
    for size, words in taken.items():
        assert abs(words - target[size]) <= 0.02 * size
    assert sorted(map(tuple, mixing.mixed_sizes(docs).collect())) == sorted(map(tuple, rows))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    renamed = mixed.toDF("id", "first", "second", "source", "found")
    assert renamed.agg(F.sum(mixing.words(F.col("first")))).first()[0] == sum(taken.values())


def grouped(texts):
    """Components of brute-force comparison, by smallest number."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n = min(4, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_near_duplicates_equal_brute_force(spark):
    base = [f"w{i}" for i in range(120)]
    chain = [" ".join(base[i * 8:] + [f"x{j}" for j in range(i * 8)]) for i in range(8)]
    texts = [*chain, *reversed(chain), None, "", " \n", "one two", "One  TWO", "one",
             " ".join(base[:60]) + " y" * 100, "long " * 50_000,
             *(" ".join(base[:50] + [f"z{k}"] + base[50:]) for k in range(30))]
    rows = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == grouped(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_the_pipeline_keeps_texts_that_overlap_less_on_five_words(spark):
    # One changed word in 40 leaves 82 % of the runs of four words in common, 78 % of five.
    words = [f"w{i}" for i in range(400)]
    changed = [f"x{i}" if i % 40 == 20 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame(
        list(enumerate([" ".join(words), " ".join(changed), " ".join(words)])),
        "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 1]


def test_the_pipeline_keeps_one_of_repeated_rows(spark):
    docs = spark.createDataFrame(
        [(1, "same row twice"), (1, "same row twice"), (2, "another"), (3, None), (3, None),
         (None, "no id"), (None, "no id")], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, left.collect()), key=str) == [
        (1, "same row twice"), (2, "another"), (3, None), (None, "no id"), (None, "no id")]


def test_a_sketch_fills_and_agrees_as_sets_overlap():

    one = near_duplicates.sketch(np.array([7], np.uint64), 64)
    assert len(one) == 64 and (one < 1 << 63).all()
    random = np.random.default_rng(1).integers(0, 1 << 62, 1200).astype(np.uint64)
    agreed = [(near_duplicates.sketch(random[:1000], 4096)
               == near_duplicates.sketch(random[200:], 4096)).mean()]
    assert abs(agreed[0] - 800 / 1200) < 0.03


def test_toxicity_on_labels_held_out(spark):
    # Every text has words of its own, as terms of copied passages count once.
    texts = [" ".join([f"w{i}x{k}" for k in range(9)] + (["foulword", "nasty", f"z{i}"]
                                                         if i % 5 == 0 else [])) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)],
                                   "doc_id long, toxic int")
    docs = table(spark, [*texts, None, ""])
    rows = toxicity.toxicity(docs, labels).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == int(r.doc_id < 600 and r.doc_id % 5 == 0) for r in rows)
    assert any(r.held_out for r in rows)


def test_toxicity_knows_every_telling_term(spark):
    # 250 made-up insults; each toxic text has the ten of one group.
    insults = [[f"{chr(97 + k)}{n}" for n in "klmnopqrst"] for k in range(25)]
    texts = [" ".join(f"{word} {i}q{k}" for k, word in enumerate(
        insults[i // 6 % 25] if i % 6 == 0 else [f"{i}p{n}" for n in range(10)]))
        for i in range(3600)]
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(3600)],
                                   "doc_id long, toxic int")
    rows = toxicity.toxicity(table(spark, texts), labels).collect()
    assert [r.doc_id for r in rows if r.predicted != int(r.doc_id % 6 == 0)] == []


def test_toxicity_equals_comparing_with_every_example(spark):
    # No word tells the labels apart here, so all words weigh by rarity alone.
    random = np.random.default_rng(5)
    texts = [" ".join(f"v{int(n)}" for n in random.zipf(1.5, 30) % 400) for _ in range(240)]
    toxic = [int(i % 3 == 0) for i in range(240)]
    docs = [*texts, *texts[:60], "", None, "unseen words", "v1 " * 200_000 + texts[7]]
    found = {r.doc_id: r for r in toxicity.toxicity(
        table(spark, docs), spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")).collect()}

    counts = [collections.Counter((text or "").split()) for text in docs]
    having = collections.Counter(word for n in counts for word in n)
    examples = [i for i in range(240) if zlib.crc32(str(i).encode()) % 3 != 1]
    seen = {word for i in examples for word in counts[i]}
    rate = sum(toxic[i] for i in examples) / len(examples)

    def vector(n):
        weights = {word: (1 + math.log(times)) * math.log1p(
            len(docs) / (having[word] if word in seen else 1)) for word, times in n.items()}
        length = math.hypot(*weights.values())
        return {word: weight / length for word, weight in weights.items()}

    vectors = [vector(n) for n in counts]
    for i, one in enumerate(vectors):
        near = sorted(((sum(weight * vectors[e].get(word, 0) for word, weight in one.items()), e)
                       for e in examples), reverse=True)[:toxicity.NEIGHBOURS]
        votes = [(c * c / ((1 - c) ** 2 + toxicity.CLOSEST), toxic[e]) for c, e in near if c > 0]
        doubt = toxicity.DOUBT
        expected = (sum(v * t for v, t in votes) + doubt * rate) / (sum(v for v, _ in votes) + doubt)
        assert found[i].score == pytest.approx(expected, abs=1e-4), i
        if i % 240 in examples and i < 300:
            assert texts[found[i].evidence[0]] == docs[i]
            assert found[i].predicted == toxic[i % 240]


def test_toxicity_frees_what_workers_keep_of_earlier_steps(spark, monkeypatch):
    still_kept, score = spark.sparkContext.accumulator(0), toxicity.ExampleIndex.score

    def watched(self, at, cosines):
        still_kept.add(int("tripleframes_kept" in sys.modules))
        return score(self, at, cosines)

    def keep(batches):
        kept("an encoder", list)
        yield from batches

    # So many short tasks that every idle worker gets one.
    spark.range(0, 64, 1, 64).mapInArrow(keep, "id long").collect()
    monkeypatch.setattr(toxicity.ExampleIndex, "score", watched)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    docs = table(spark, [f"one {'bad' if i % 2 else 'good'} word" for i in range(40)])
    assert len(toxicity.toxicity(docs, labels).collect()) == 40
    assert still_kept.value == 0


def test_toxicity_without_documents_or_labels(spark):
    docs = table(spark, ["one text", None])
    labels = spark.createDataFrame([(0, 1), (None, 0), (1, None)], "doc_id long, toxic int")
    assert toxicity.toxicity(docs.limit(0), labels).count() == 0
    for some in (labels, labels.limit(0)):
        assert [(r.score, r.predicted) for r in toxicity.toxicity(docs, some).collect()] == [(0.0, 0)] * 2


def test_examples_of_both_labels_fit_into_one_block():
    assert toxicity.BLOCK >= 2 * toxicity.EXAMPLES


def test_the_block_index_finds_the_nearest_examples(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 64)
    random = np.random.default_rng(2)
    weights = random.random((500, 12)) * (random.random((500, 12)) < 0.3)
    index = toxicity.ExampleIndex(list(range(500)), weights, np.zeros(500), np.ones(500), 0.0)
    for _ in range(50):
        terms = np.sort(random.choice(12, 3, replace=False))
        query = random.random(3)
        at, cosines = index.nearest(terms, query, 10)
        best = np.sort((weights[:, terms] @ query))[::-1][:10]
        assert np.allclose(cosines, best)


@pytest.mark.parametrize("job", [
    personal_data.personal_data_report, mixing.mixed_sizes, mixing.mix,
    near_duplicates.near_duplicates])
def test_empty_tables_give_empty_results(spark, job):
    assert job(table(spark, [])).count() == 0
