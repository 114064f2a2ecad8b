"""Token counts, the token store, packing and vector searches, compared with
the tokenizer library and with brute force."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripleframes.llm import (
    hamming_search,
    inner_products,
    packing,
    perfect_hash,
    token_counts,
    token_store,
    tokens,
)
from tripleframes.session import work_dir

BITS = ["", " ", "  ", "\n", "\t", "a", "the", "'re", "'", "'s", "!", "12", "\xe9", "日本",
        "\U0001f600", "\xa0", " ", "\x1c", "<|endoftext|>", "<|end", "ing.", ",", "́",
        "Σ", "hello", "..."]
TEXTS = ["".join(random.Random(i).choices(BITS, k=i % 15)) for i in range(400)]
DOCS = [*TEXTS[:60], None, "", "plain words here. " * 3000]


def file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def encoded(name, texts, end):
    library = tokens.load(file(name))
    return [np.array([*library.encode(t or "", add_special_tokens=False).ids, end], "<u4")
            for t in texts]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_memory_gives_the_librarys_ids(name):
    encoder = tokens.Encoder(file(name))
    for _ in range(2):  # the second time from memory
        assert [i.tolist() for i in encoder(TEXTS)] == [
            e[:-1].tolist() for e in encoded(name, TEXTS, 0)]


def test_counts_at_every_prefix():
    library = tokens.load(file("byte_bpe_50k.json"))
    counter = token_counts.PrefixCounter(file("byte_bpe_50k.json"))
    for text in [*TEXTS[:150], "-" * 150, "it's we're"]:
        assert counter.counts(text).tolist() == [
            len(library.encode(text[:k], add_special_tokens=False).ids)
            for k in range(len(text) + 1)]


def test_counts_and_stored_steps(spark):
    counted = token_counts.count_tokens(
        table(spark, DOCS), file("byte_bpe_50k.json"), limit=20, keep_steps=True)
    rows = counted.select("*", token_counts.tokens_at(F.col("steps"), F.col("fits_chars")).alias(
        "within"), token_counts.chars_within(F.col("steps"), F.lit(20)).alias("chars")).collect()
    for r, ids in zip(sorted(rows), encoded("byte_bpe_50k.json", DOCS, 0), strict=True):
        assert (r.n_tokens, r.over_limit) == (len(ids) - 1, len(ids) > 21)
        assert r.n_bytes == len((DOCS[r.doc_id] or "").encode())
        assert r.within <= 20 and r.chars == r.fits_chars


def test_the_store_gives_back_every_document(spark):
    folder = work_dir(spark, "store")
    docs = table(spark, DOCS).unionByName(spark.createDataFrame(
        [(None, "no id"), (3, "again")], "doc_id long, text string"))
    token_store.write_store(docs, folder, file("byte_bpe_50k.json"), end_id=2)
    rows = token_store.stored_documents(docs, folder).collect()
    texts = sorted([*enumerate(DOCS), (3, "again")], key=lambda d: (d[0], d[1] or ""))
    at, want = 0, []
    for (key, _), ids in zip([(None, ""), *texts], encoded(
            "byte_bpe_50k.json", ["no id", *(t for _, t in texts)], 2), strict=True):
        want.append((key, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    got = sorted(((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in rows), key=lambda r: r[1])
    assert got == want
    strange = spark.createDataFrame([(10**12, 0), (5, 0)], "id long, copy long")
    assert [r.id for r in token_store.find_keys(strange, folder).collect()] == [5]


def test_the_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).integers(0, 1 << 62, (5000, 2)).astype(np.uint64)
    levels = perfect_hash.build(keys)
    levels = perfect_hash.from_bytes(perfect_hash.to_bytes(levels), [len(x) for x in levels])
    assert sorted(perfect_hash.numbers(levels, keys)) == list(range(5000))


def test_packing_places_every_piece_once(spark):
    rows = packing.pack(table(spark, DOCS), file("word_bpe_49k.json"), length=64).collect()
    ids = encoded("word_bpe_49k.json", DOCS, 0)
    assert sum(r.length for r in rows) == sum(map(len, ids))
    placed = {}
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + 64]
        assert (r.length, r.ids_crc32, r.start) == (len(part), zlib.crc32(part), 64 * r.piece)
        placed.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in placed.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64


def test_the_fullest_open_sequence_closes_first():
    bins = packing.OpenSequences(10, most=2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def vectors(spark):
    made = np.random.default_rng(4).normal(size=(700, 8))
    made[100:300] = made[7]  # a vector with many copies
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(700, None), (701, [float("nan")] * 8), (702, [0.0] * 8), (703, [None] * 8), (704, [])]
    return made, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def ranked(rows):
    out = {}
    for r in sorted(rows):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_nearest_by_codes_recalls_brute_force(spark):
    made, frame = vectors(spark)
    got = ranked(hamming_search.nearest(frame, F.col("id") % 20 == 0, k=10).collect())
    found = 0
    for i in range(0, 700, 20):
        apart = np.sqrt(((made - made[i]) ** 2).sum(axis=1))
        best = [j for j in np.lexsort((np.arange(700), apart)) if j != i][:10]
        assert len(got[i]) == 10 and all(s == pytest.approx(apart[j]) for j, s in got[i])
        found += len({j for j, _ in got[i]} & set(best))
    assert found >= 0.9 * 10 * 35


def test_top_products_are_exact(spark):
    made, frame = vectors(spark)
    got = ranked(inner_products.top_products(frame, F.col("id") % 20 == 0, k=5).collect())
    whole = np.floor(made * 256).astype(np.int64)
    for i in range(0, 700, 20):
        scores = np.append(whole @ whole[i], [0])  # the zero vector, 702
        ids = np.append(np.arange(700), 702)
        best = [(ids[j], scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
        assert got[i] == best


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert hamming_search.nearest(none, F.col("id") % 2 == 0).count() == 0
    assert inner_products.top_products(none, F.col("id") % 2 == 0).count() == 0
    docs = table(spark, DOCS).limit(0)
    assert packing.pack(docs, file("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(docs, file("byte_bpe_50k.json"), limit=5).count() == 0
    folder = work_dir(spark, "store")
    assert token_store.store_and_read(docs, folder, file("byte_bpe_50k.json"), 2).count() == 0
