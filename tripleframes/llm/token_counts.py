"""Exact token counts at every prefix of a text.

In byte pair encoding, tokens form the encoding of a string exactly if each
neighbouring pair is the encoding of its own concatenation. So the last
token of a prefix is the one token that ends there and fits the last token
of the prefix before it, and one pass over a word gives the count at each of
its characters. With these counts at hand, how many tokens a truncated text
has and where a budget ends are lookups; nothing is encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframes.llm.columns import pick
from tripleframes.llm.tokens import WordMemory, kept, load, portions

_SPACES = re.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")


class PrefixCounter:
    """Token counts at the prefixes of texts, for byte-level vocabularies.

    A text's counts are kept as ``steps``: for each character, one signed
    byte with the change of the count. A change can be negative, as a longer
    word may have fewer tokens.
    """

    def __init__(self, file: str):
        self._library = load(file)
        self._vocabulary = set(self._library.get_vocab(with_added_tokens=False))
        self._longest = max(map(len, self._vocabulary))
        special = sorted((t.content for t in self._library.get_added_tokens_decoder().values()),
                         key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self._fits: dict[tuple[str, str], bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._memory = WordMemory(self._of_words, self.steps)

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        for some in portions(texts):
            yield from self._memory(some)

    def _of_words(self, words: list[str]) -> list[bytes]:
        """Steps of words. Behind a space, words don't change each other, and
        so are taken as one text."""
        if not all(w.startswith(" ") for w in words):
            return [self.steps(w) for w in words]
        steps, ends = self.steps("".join(words)), accumulate(map(len, words))
        return [steps[end - len(w):end] for w, end in zip(words, ends, strict=True)]

    def steps(self, text: str) -> bytes:
        return np.diff(self.counts(text)).astype(np.int8).tobytes()

    def counts(self, text: str) -> np.ndarray:
        """The count at each prefix, from the empty one to the whole text."""
        parts = self._special.split(text)
        found, total = [np.zeros(1, np.int64)], 0
        for i in range(0, len(parts), 2):
            # Until its last character, a special token is ordinary text.
            special = parts[i + 1] if i + 1 < len(parts) else ""
            here = self._ordinary(parts[i] + special[:-1])
            found.append(total + here[1:])
            if special:
                total += int(here[len(parts[i])]) + 1
                found.append(np.array([total]))
            else:
                total += int(here[-1])
        return np.concatenate(found)

    def _ordinary(self, text: str) -> np.ndarray:
        pieces = [piece for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]
        if len(self._pieces) > 1_000_000:
            self._pieces.clear()
        self._learn(set(pieces).difference(self._pieces))
        steps = np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.int8)
        counts = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
        if len(steps) > len(text):  # from bytes to characters
            starts = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
            counts = counts[np.append(np.flatnonzero(starts), len(starts))]
        for run in _SPACES.finditer(text):
            # White space at a text's end is one piece; before a word, two.
            if run.end() < len(text):
                counts[run.end()] = counts[run.start()] + self._ordinary(run[0])[-1]
        return counts

    def _learn(self, pieces: set[str]) -> None:
        """Remember the steps of words, by the last token of each prefix. In
        sorted order, each word goes on from what it shares with the last."""
        done, last, counts = "", [""], [0]
        for piece in sorted(pieces):
            same = 0
            for a, b in zip(done, piece, strict=False):
                if a != b:
                    break
                same += 1
            del last[same + 1:], counts[same + 1:]
            for end in range(same + 1, len(piece) + 1):
                for start in range(max(0, end - self._longest), end):
                    token = piece[start:end]
                    if token in self._vocabulary and self._fit(last[start], token):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
            done = piece
            known = counts
            if piece in ("'re", "'ve", "'ll"):  # one piece only once it is whole
                known = [0, 1, 2, counts[3]]
            self._pieces[piece] = bytes((b - a) & 255 for a, b in pairwise(known))

    def _fit(self, before: str, token: str) -> bool:
        """Whether ``before`` and ``token`` stay apart when encoded together."""
        known = self._fits.get((before, token))
        if known is None:
            if len(self._fits) > 1_000_000:
                self._fits.clear()
            found = [t.value for t in self._library.model.tokenize(before + token)]
            known = self._fits[before, token] = found == ([before, token] if before else [token])
        return known


def _cut(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    within = np.flatnonzero(counts <= budget)
    return int(within[-1]) + 1 if len(within) else 0


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text", keep_steps: bool = False) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit, fits_chars[, steps])`` per row.

    ``tokenizer`` is the path of a byte-level tokenizer file that every
    executor can read. ``fits_chars`` is the length of the longest prefix of
    at most ``limit`` tokens. ``keep_steps`` adds the counts at all prefixes,
    for ``tokens_at`` and ``chars_within``. Null texts count as empty, with 0
    tokens; repeated rows repeat; other columns of ``docs`` are ignored.
    """
    held = pick(docs, id_column, text_column).toDF("id", "text")
    kind = held.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept(f"counts {tokenizer}", lambda: PrefixCounter(tokenizer))
        for batch in batches:
            n_tokens, fits, stored = [], [], []
            for steps in counter(batch["text"].to_pylist()):
                n_tokens.append(int(np.frombuffer(steps, np.int8).sum(dtype=np.int64)))
                fits.append(len(steps) if n_tokens[-1] <= limit else _cut(steps, limit))
                stored.append(steps if keep_steps else None)
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "n_tokens": pa.array(n_tokens, pa.int64()),
                "fits_chars": pa.array(fits, pa.int64()),
                "steps": pa.array(stored, pa.binary()), "n_bytes": batch["n_bytes"]})

    held = held.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = held.mapInArrow(
        count, f"id {kind}, n_tokens long, fits_chars long, steps binary, n_bytes long")
    return counted.select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"), "fits_chars",
        *(["steps"] if keep_steps else []))


def tokens_at(steps: Column, chars: Column) -> Column:
    """Tokens of the first ``chars`` characters, from stored steps."""
    @F.pandas_udf("long")
    def at(steps: pd.Series, chars: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, np.int8)[:c].sum(dtype=np.int64))
                          for s, c in zip(steps, chars, strict=True)], dtype="int64")

    return at(steps, chars)


def chars_within(steps: Column, budget: Column) -> Column:
    """Characters of the longest prefix within ``budget`` tokens, from stored
    steps."""
    @F.pandas_udf("long")
    def within(steps: pd.Series, budget: pd.Series) -> pd.Series:
        return pd.Series([_cut(s, b) for s, b in zip(steps, budget, strict=True)], dtype="int64")

    return within(steps, budget)
