"""Aligned tokens, compared with both tokenizer libraries on whole texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from tripleframes.llm import alignment, tokens

BITS = ["", " ", "  ", "\n", "\t", " a", "the", "'re", " 's", "!", "12", "\xe9", "日本", "\U0001f600",
        "\xa0", " the", "\x1c", "<|endoftext|>", "<s>", " <0x41>", "ing. ", ",", "́", "Σ",
        " hello", "...", "▁", " unbelievably", "​", " x"]


def made(seed, most=15):
    return "".join(random.Random(seed).choices(BITS, k=seed % most))


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def by_libraries(files, texts):
    """What the operator returns, from tokens of whole texts and byte offsets."""
    from sentencepiece import SentencePieceProcessor

    first, second = tokens.load(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = alignment._byte_letters()
    out, counts = [], collections.Counter()
    for text in texts:
        sides, spelled = [], []
        for encode in (
                lambda t: [(i, bytes(letters[c] for c in first.id_to_token(i)))
                           for i in first.encode(" " + t, add_special_tokens=False).ids],
                lambda t: [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                            else second.id_to_piece(i).replace("▁", " ").encode())
                           for i in second.encode(t)]):
            found, at = [], 0
            for i, part in encode(text or ""):
                found.append((i, at, at + len(part)))
                at += len(part)
            sides.append(found)
            spelled.append(b"".join(p for _, p in encode(text or "")))
        if not text or spelled != [(" " + text).encode()] * 2:
            out.append(([], [], 0, "", []))
            continue
        a, b = sides
        links = [(i, j) for i, s, e in a for j, t, u in b if s < u and t < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        written = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high)
                                    for side in sides) for low, high in zip([0, *cuts], cuts))
        counts.update(links)
        out.append((a, b, len(cuts), hashlib.sha256(written.encode()).hexdigest(), links))
    most = collections.Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(len(a), len(b), n, len(links), sum(counts[p] == most[p[1]] for p in links),
             sum(counts[p] for p in links), digest) for a, b, n, digest, links in out]


def rows(spark, texts, files, **options):
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, TEXT string, words int")
    found = alignment.align(docs, *files, **options).collect()
    return [tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                 "groups_sha256")) for r in sorted(found)]


def test_alignment_equals_both_libraries(spark, files):
    texts = [*map(made, range(300)), None, "", " ", "a b c", "a b c", "x" * 5_000]
    want = by_libraries(files, texts)
    assert sum(w[0] == 0 for w in want) < 100
    assert rows(spark, texts, files) == want


def test_long_texts_are_joined_from_ranges(spark, files):
    texts = [made(i, 600) for i in range(400, 430)] + ["日本語" * 100, " hello" * 500, None, "short"]
    assert rows(spark, texts, files, range_size=20) == by_libraries(files, texts)


def test_joining_fragments_is_associative(files):
    both = alignment.Tokenizers(*files)
    for seed in range(40):
        text = "".join(random.Random(seed).choices([" unbelievably", " hello", "日", " été", "12"], k=60))
        parts = [alignment.fragment(both, *r) for r in alignment.ranges(text.strip(), 8 + seed)]
        joined = alignment.whole(both, parts)
        while len(parts) > 1:  # any two neighbours first
            i = random.Random(len(parts)).randrange(len(parts) - 1)
            parts[i:i + 2] = [alignment.join(both, *parts[i:i + 2])]
        again = alignment.whole(both, parts)
        assert ";".join(again.groups) == ";".join(joined.groups)
        assert np.array_equal(again.links, joined.links) and np.array_equal(again.times, joined.times)


def test_an_empty_table(spark, files):
    assert rows(spark, [], files) == []
