"""Encoding texts with a tokenizer file, word by word with a memory.

A tokenizer of the supported files never joins a character in front of a
space with what follows it, so a text whose spaces are single ones between
words has the tokens of its words. Words repeat a lot; each is encoded once
per memory. All other texts are encoded whole.
"""

from __future__ import annotations

import gc
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType
from typing import TypeVar

import numpy as np

T = TypeVar("T")

# White space other than single spaces and line feeds: such texts go whole.
_OTHER_SPACE = re.compile(
    r"[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

REMEMBERED = 1_000_000
_LETTERS = frozenset(chr(i) for i in range(256) if chr(i).isalpha())


def splits_at_spaces(text: str) -> bool:
    """Whether every space of ``text`` stands alone between words."""
    return not ("  " in text or " \n" in text or "\n " in text or _OTHER_SPACE.search(text))


def portions(texts: Iterable[str | None], most: int = 4_000_000) -> Iterator[list[str]]:
    """Lists of consecutive texts with about ``most`` characters each, null as
    empty, to bound what is held for one list at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def kept(name: str, make: Callable[[], T]) -> T:
    """What ``make`` returns, kept in this Python worker for its next tasks.

    Functions reach a worker as copies whose globals end with the task, so
    the object hangs on a module of the process. Only the latest is kept.
    """
    held = sys.modules.setdefault("tripleframes_kept", ModuleType("tripleframes_kept"))
    if getattr(held, "name", None) != name:
        held.name, held.object = name, make()
    return held.object


def let_go() -> None:
    """Free what this Python worker keeps, for a step that doesn't use it.

    Workers go on to other steps. An encoder that remembers a million words
    would otherwise take its room next to all that those hold."""
    if sys.modules.pop("tripleframes_kept", None):
        gc.collect()  # an encoder and its memory refer to each other


class WordMemory:
    """Values of words as bytes, joined to values of texts.

    ``of_words`` computes the values of many strings at once. The first word
    of a text stands without a space, later ones with the space before them.
    The first ``most`` different words are remembered, which include nearly
    all frequent ones; others are computed anew in each call.
    """

    def __init__(self, of_words, of_text, most: int = REMEMBERED):
        self._of_words, self._of_text, self._most = of_words, of_text, most
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        known, fresh, parts = self._known.get, {}, []
        for text in texts:
            if not splits_at_spaces(text):
                parts.append((None, [self._of_text(text)], []))
                continue
            first, *words = text.split(" ")
            values = list(map(known, words))
            gaps = []
            if None in values:
                gaps = [(i, words[i]) for i, value in enumerate(values) if value is None]
                fresh.update(dict.fromkeys(word for _, word in gaps))
            parts.append((first, values, gaps))
        firsts = list({p[0] for p in parts if p[0] is not None})
        first = dict(zip(firsts, self._of_words(firsts), strict=True))
        fresh = dict(zip(fresh, self._of_words([" " + w for w in fresh]), strict=True))
        if len(self._known) < self._most:
            self._known.update(fresh)
        out = []
        for start, values, gaps in parts:
            for i, word in gaps:
                values[i] = fresh[word]
            out.append((b"" if start is None else first[start]) + b"".join(values))
        return out


def load(file: str):
    """The tokenizer in ``file``; Spark's tasks already use every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(file)


class Encoder:
    """Token ids of texts as integers, two bytes each where the vocabulary
    allows it. Special tokens are added nowhere, but their strings in a text
    are taken for them, as the library does by default."""

    def __init__(self, file: str):
        self._library = load(file)
        self.dtype = np.dtype("u2" if self._library.get_vocab_size() <= 1 << 16 else "u4")
        self._kind = "H" if self.dtype.itemsize == 2 else "I"
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._memory = WordMemory(self._of_words, self._of_text)
        self._parts: dict[str, bytes] = {"": b""}
        self._feed = self._of_text("\n")

    def _of_text(self, text: str) -> bytes:
        return array(self._kind, self._library.encode(text, add_special_tokens=False).ids).tobytes()

    def _of_words(self, words: list[str]) -> list[bytes]:
        return [self._of_word(word) for word in words]

    def _of_word(self, word: str) -> bytes:
        """Ids of a word by way of its parts, which differ less than words do.

        Every supported tokenizer starts anew between a letter and a full
        stop or comma, and at both sides of a single line feed.
        """
        ids = self._parts.get(word)
        if ids is not None:
            return ids
        stem = word.rstrip(".,")
        if "\n" in word and "\n\n" not in word:
            before, _, after = word.partition("\n")
            return self._of_word(before) + self._feed + self._of_word(after)
        if stem != word and stem[-1:] in _LETTERS:
            return self._of_word(stem) + self._of_word(word[len(stem):])
        ids = self._of_part(word)
        if len(self._parts) < REMEMBERED:
            self._parts[word] = ids
        return ids

    def _of_part(self, part: str) -> bytes:
        """What the library does for a text without special tokens, step by
        step; for short strings, this is much faster than ``encode``."""
        if any(special in part for special in self._special):
            return self._of_text(part)
        normal = self._library.normalizer
        pieces = self._library.pre_tokenizer.pre_tokenize_str(
            normal.normalize_str(part) if normal else part)
        encode = self._library.model.tokenize
        return array(self._kind, [t.id for p, _ in pieces for t in encode(p)]).tobytes()

    def __call__(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        for some in portions(texts):
            for ids in self._memory(some):
                yield np.frombuffer(ids, self.dtype)


def encoder_of(file: str) -> Encoder:
    """The worker's encoder for a tokenizer file, with all it remembers."""
    return kept(f"ids {file}", lambda: Encoder(file))
