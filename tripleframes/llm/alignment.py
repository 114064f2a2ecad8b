"""Which tokens of two tokenizers cover the same bytes.

Where tokens of both end at one byte, they are cut into groups. Within a
group, tokens of both that overlap are linked, and the links of all texts
together tell which id of one vocabulary stands for which of the other.

Long texts are cut into ranges, and each range gives a fragment: tokens in
front of its first common end, closed groups, tokens after its last common
end. Joining two neighbours closes the group between them. Joining is
associative, so fragments of one text are joined as a tree, in many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframes.llm.columns import pick
from tripleframes.llm.tokens import kept, load, portions, splits_at_spaces
from tripleframes.session import cut_lineage

# Characters of a range, and how many fragments one task joins at a time.
RANGE = 1 << 16
FAN = 16
# Words, and different words, of the texts that share one list of words.
MOST_WORDS, MOST_DIFFERENT = 4_000_000, 400_000

# No token of either kind reaches over a single space between two words.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

_SHARED = "chunk string, words binary, pairs array<long>, times array<long>, links binary, sizes binary"


def words_of(text: str) -> list[str]:
    """Parts of a text that both tokenizers encode as if they stood alone."""
    if splits_at_spaces(text) and text[0] != " " != text[-1]:
        return text.split(" ")
    return _BETWEEN_WORDS.split(text)


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable
    characters for themselves, then the others in order from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level tokenizer, A, and a sentence-piece one, B, side by side."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self._a, self._letters = load(byte_file), _byte_letters()
        self._b = SentencePieceProcessor(model_file=piece_file)
        self.size_a = {i: len(token) for token, i in self._a.get_vocab().items()}
        self._piece = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size()))]
        self.size_b = list(map(len, self._piece))

    def encode(self, words: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Ids of A and of B for each word with a space in front; nothing for
        a word whose tokens don't spell it."""
        cut, encode = self._a.pre_tokenizer.pre_tokenize_str, self._a.model.tokenize
        for word, b in zip(words, self._b.encode(words, num_threads=1), strict=True):
            a = [token for piece, _ in cut(" " + word) for token in encode(piece)]
            spelled = (" " + word).encode()
            same = (bytes(self._letters[c] for t in a for c in t.value) == spelled
                    and b"".join(map(self._piece.__getitem__, b)) == spelled)
            yield ([t.id for t in a], b) if same else None

    def groups(self, a: list[int], b: list[int]) -> tuple[list[str], list[int]]:
        """The groups of tokens that cover the same bytes, written as text, and
        the links in them: the id of A in the upper 32 bits, of B in the lower."""
        written, links = [], []
        i = j = from_a = from_b = ahead = 0  # bytes by which A's token ends later
        while i < len(a):
            if i == from_a and j == from_b:
                ahead = self.size_a[a[i]] - self.size_b[b[j]]
            links.append(a[i] << 32 | b[j])
            if ahead < 0:
                i += 1
                ahead += self.size_a[a[i]]
            elif ahead > 0:
                j += 1
                ahead -= self.size_b[b[j]]
            else:
                i, j = i + 1, j + 1
                written.append(f"{','.join(map(str, a[from_a:i]))}|{','.join(map(str, b[from_b:j]))}")
                from_a, from_b = i, j
        return written, links


def tokenizers(byte_file: str, piece_file: str) -> Tokenizers:
    return kept(f"pair {byte_file} {piece_file}", lambda: Tokenizers(byte_file, piece_file))


# Long texts ------------------------------------------------------------------

def ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of a text, of about ``size`` characters: the words that the
    range touches, and where in them it begins and ends.

    A range may begin within a word, but not where there is no space between
    words ``size`` characters before and after.
    """
    def between(at: int) -> bool:
        return 0 < at < len(text) - 1 and not text[at - 1].isspace() and not text[at + 1].isspace()

    def nearest(find, first: int, last: int) -> int:
        at = find(" ", first, last)
        while at >= 0 and not between(at):
            first, last = (at + 1, last) if find == text.find else (first, at)
            at = find(" ", first, last)
        return at

    cuts = [(0, -1, 0)]
    for at in range(size, len(text), size):
        before, after = nearest(text.rfind, at - size, at), nearest(text.find, at, at + size)
        if before >= 0 and after >= 0:
            cuts.append((at, before, after))
    for (low, start, _), (high, _, end) in zip(
            cuts, [*cuts[1:], (len(text), 0, len(text))], strict=True):
        # A space stands in front of the words, also of a text's first one.
        begin = 1 + len(text[start + 1:low].encode()) if low else 0
        yield text[start + 1:end], begin, 1 + len(text[start + 1:high].encode())


@dataclass
class Fragment:
    """What is known of a byte range of one text. A fragment without a common
    end is all ``head``."""

    head: tuple[list[int], list[int]] = field(default_factory=lambda: ([], []))
    closed: bool = False
    groups: list[str] = field(default_factory=list)  # each of one or more groups
    links: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    tail: tuple[list[int], list[int]] = field(default_factory=lambda: ([], []))
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    spelled: bool = True


def _counted(links: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different links, in order, with how often they occur."""
    order = np.argsort(links, kind="stable")
    links = links[order]
    first = np.flatnonzero(np.append(True, links[1:] != links[:-1])[:len(links)])
    return links[first], np.add.reduceat(times[order], first) if len(first) else times


def fragment(both: Tokenizers, words: str, begin: int, end: int) -> Fragment:
    """The fragment of the tokens of ``words`` that end after byte ``begin``
    and up to byte ``end``."""
    found = list(both.encode(words_of(words)))
    if None in found:
        return Fragment(spelled=False)
    sides = []
    for k, size in enumerate((both.size_a, both.size_b)):
        ids = np.array([i for pair in found for i in pair[k]], np.int64)
        ends = np.cumsum([size[i] for i in ids])
        here = (ends > begin) & (ends <= end)
        sides.append((ids[here], ends[here]))
    (a, ends_a), (b, ends_b) = sides
    common = np.intersect1d(ends_a, ends_b)
    first, last = (common[0], common[-1]) if len(common) else (end, end)
    head = a[ends_a <= first].tolist(), b[ends_b <= first].tolist()
    tail = a[ends_a > last].tolist(), b[ends_b > last].tolist()
    groups, links = both.groups(a[(ends_a > first) & (ends_a <= last)].tolist(),
                                b[(ends_b > first) & (ends_b <= last)].tolist())
    links, times = _counted(np.array(links, np.int64), np.ones(len(links), np.int64))
    return Fragment(head, len(common) > 0, [";".join(groups)] if groups else [], links, times, tail,
                    len(a), len(b), len(groups))


def join(both: Tokenizers, left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    if not (left.spelled and right.spelled):
        return Fragment(spelled=False)
    open_ = left.tail if left.closed else left.head
    between = open_[0] + right.head[0], open_[1] + right.head[1]
    n_groups = left.n_groups + right.n_groups
    groups, links, times = left.groups, left.links, left.times
    if left.closed and right.closed:
        seam, crossing = both.groups(*between)
        groups, n_groups = groups + [";".join(seam)] * bool(seam), n_groups + len(seam)
        links = np.concatenate([links, np.array(crossing, np.int64)])
        times = np.concatenate([times, np.ones(len(crossing), np.int64)])
    links, times = _counted(np.concatenate([links, right.links]),
                            np.concatenate([times, right.times]))
    return Fragment(
        left.head if left.closed else between, left.closed or right.closed,
        groups + right.groups, links, times,
        right.tail if right.closed else between if left.closed else ([], []),
        left.n_a + right.n_a, left.n_b + right.n_b, n_groups)


def whole(both: Tokenizers, parts: Iterable[Fragment]) -> Fragment:
    """All fragments of a text as one that is closed at both ends: an empty
    range has a common end, too."""
    return reduce(lambda x, y: join(both, x, y), [*parts, Fragment(closed=True)],
                  Fragment(closed=True))


_FRAGMENT = ("head_a array<int>, head_b array<int>, closed boolean, groups string, links array<long>, "
             "times array<long>, tail_a array<int>, tail_b array<int>, n_a long, n_b long, "
             "n_groups long, spelled boolean")


def _to_row(f: Fragment) -> dict:
    return {"head_a": f.head[0], "head_b": f.head[1], "closed": f.closed,
            "groups": ";".join(f.groups), "links": f.links, "times": f.times,
            "tail_a": f.tail[0], "tail_b": f.tail[1], "n_a": f.n_a, "n_b": f.n_b,
            "n_groups": f.n_groups, "spelled": f.spelled}


def _from_rows(rows: pa.Table) -> Iterator[Fragment]:
    for i in range(len(rows)):
        r = {name: rows[name][i] for name in rows.column_names}
        lists = {name: r[name].as_py() for name in ("head_a", "head_b", "tail_a", "tail_b", "groups")}
        yield Fragment(
            (lists["head_a"], lists["head_b"]), r["closed"].as_py(),
            [lists["groups"]] if lists["groups"] else [],
            r["links"].values.to_numpy(), r["times"].values.to_numpy(),
            (lists["tail_a"], lists["tail_b"]), *(r[n].as_py() for n in (
                "n_a", "n_b", "n_groups", "spelled")))


def _long_texts(held: DataFrame, files: tuple[str, str], size: int) -> DataFrame:
    """Rows as of ``_short_texts``, for texts that are cut into ranges."""
    kind = held.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            for i in range(len(batch)):
                parts = list(ranges(batch["text"][i].as_py(), size))
                row += 1
                yield pa.RecordBatch.from_pydict({
                    "row": [f"{TaskContext.get().partitionId()}-{row}"] * len(parts),
                    "part": pa.array(range(len(parts)), pa.int64()),
                    "id": batch["id"].take(pa.array([i] * len(parts))),
                    **dict(zip(("words", "begin", "end"), zip(*parts, strict=True), strict=True))})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*files)
        for batch in batches:
            for i in range(len(batch)):
                found = _to_row(fragment(both, *(batch[c][i].as_py() for c in ("words", "begin", "end"))))
                yield _typed({"row": batch["row"][i:i + 1], "part": batch["part"][i:i + 1],
                              "id": batch["id"][i:i + 1]}, found)

    def _typed(keys: dict, found: dict) -> pa.RecordBatch:
        types = {"head_a": pa.list_(pa.int32()), "links": pa.list_(pa.int64())}
        types |= {n: types["head_a"] for n in ("head_b", "tail_a", "tail_b")} | {"times": types["links"]}
        return pa.RecordBatch.from_pydict(
            keys | {n: pa.array([v], types.get(n)) for n, v in found.items()})

    def joined(rows: pa.Table) -> pa.Table:
        both, rows = tokenizers(*files), rows.sort_by("part")
        one = reduce(lambda x, y: join(both, x, y), _from_rows(rows))
        keys = {"row": rows["row"][:1].combine_chunks(), "id": rows["id"][:1].combine_chunks(),
                "part": pa.array([rows["part"][0].as_py() // FAN])}
        return pa.Table.from_batches([_typed({n: keys[n] for n in ("row", "part", "id")}, _to_row(one))])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*files)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for i, part in enumerate(_from_rows(table)):
                f = whole(both, [part]) if part.spelled else Fragment(spelled=False)
                chunk = "long " + batch["row"][i].as_py()
                yield _text_rows(batch["id"][i:i + 1], chunk, [f.n_a], [f.n_b], [f.n_groups],
                                 [hashlib.sha256(";".join(f.groups).encode()).hexdigest()
                                  if f.spelled else ""],
                                 [np.repeat(np.arange(len(f.links), dtype="<u4"), f.times).tobytes()])
                yield _list_row(batch["id"].type, chunk, f.links, f.times,
                                np.arange(len(f.links)), np.ones(len(f.links)))

    # Ranges are written, so that a text keeps its number, and dealt to tasks.
    parts = cut_lineage(held.mapInArrow(
        cut, f"row string, part long, id {kind}, words string, begin long, end long"), "ranges")
    most = parts.agg(F.max("part")).first()[0]
    schema = f"row string, part long, id {kind}, {_FRAGMENT}"
    found = cut_lineage(parts.repartition("row", "part").mapInArrow(encode, schema), "fragments")
    while most:
        found = cut_lineage(found.groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(
            joined, schema), "fragments")
        most //= FAN
    return found.mapInArrow(finished, _rows_schema(kind))


# All texts -------------------------------------------------------------------

def _rows_schema(kind: str) -> str:
    return f"id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, {_SHARED}"


def _text_rows(ids: pa.Array, chunk: str, n_a, n_b, n_groups, digests, words) -> pa.RecordBatch:
    """One row per text. ``words`` are numbers in the list of its chunk."""
    n = len(ids)
    none = pa.nulls(n)
    return pa.RecordBatch.from_pydict({
        "id": ids, "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()),
        "n_groups": pa.array(n_groups, pa.int64()), "groups_sha256": pa.array(digests, pa.string()),
        "chunk": pa.array([chunk] * n), "words": pa.array(words, pa.binary()),
        "pairs": none.cast(pa.list_(pa.int64())), "times": none.cast(pa.list_(pa.int64())),
        "links": none.cast(pa.binary()), "sizes": none.cast(pa.binary())})


def _list_row(kind: pa.DataType, chunk: str, pairs, times, links, sizes) -> pa.RecordBatch:
    """The list of a chunk: its different links and how often its texts have
    them, and for all words one after the other, which of them they have."""
    nothing = pa.nulls(1)
    return pa.RecordBatch.from_pydict({
        "id": nothing.cast(kind), **{n: nothing.cast(pa.int64()) for n in ("n_a", "n_b", "n_groups")},
        "groups_sha256": nothing.cast(pa.string()), "chunk": pa.array([chunk]),
        "words": nothing.cast(pa.binary()), "pairs": pa.array([pairs], pa.list_(pa.int64())),
        "times": pa.array([times], pa.list_(pa.int64())),
        "links": pa.array([np.asarray(links).astype("<u4").tobytes()]),
        "sizes": pa.array([np.asarray(sizes).astype("<u4").tobytes()])})


class WordList(dict):
    """Numbers of the different words of some texts, with what is known of
    each word. Unknown words get the next number when asked for."""

    def __init__(self, both: Tokenizers):
        self._both = both
        self.used = 0
        self._groups: list[str] = []
        self._links: list[int] = []
        self._known = np.empty((0, 5), np.int64)  # tokens of A, of B, groups, links, misspelled
        self._times = np.empty(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return self[word]

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, bytes]]:
        numbers = [np.fromiter(map(self.__getitem__, words_of(t)), "<u4") if t else None for t in texts]
        self._learn(list(self)[len(self._groups):])
        good = []
        for at in numbers:
            n_a, n_b, n_groups, _, misspelled = (
                self._known[at].sum(axis=0).tolist() if at is not None else (0, 0, 0, 0, 1))
            if misspelled:
                yield 0, 0, 0, "", b""
                continue
            good.append(at)
            groups = ";".join(map(self._groups.__getitem__, at.tolist()))
            yield n_a, n_b, n_groups, hashlib.sha256(groups.encode()).hexdigest(), at.tobytes()
        if good:
            self._times += np.bincount(np.concatenate(good), minlength=len(self))
            self.used += sum(map(len, good))

    def _learn(self, words: list[str]) -> None:
        known = []
        for found in self._both.encode(words):
            groups, links = self._both.groups(*found) if found else ([], [])
            self._groups.append(";".join(groups))
            self._links += links
            known.append((*map(len, found or ((), ())), len(groups), len(links), not found))
        self._known = np.concatenate([self._known, np.array(known, np.int64).reshape(-1, 5)])
        self._times = np.append(self._times, np.zeros(len(words), np.int64))

    def row(self, kind: pa.DataType, chunk: str) -> pa.RecordBatch:
        sizes = self._known[:, 3]
        pairs, which = np.unique(np.array(self._links, np.int64), return_inverse=True)
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, which, np.repeat(self._times, sizes))
        return _list_row(kind, chunk, pairs, times, which, sizes)


def _short_texts(held: DataFrame, files: tuple[str, str]) -> DataFrame:
    """One row per text, with its words as numbers in the list of its chunk,
    and one row per chunk with that list."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*files)
        task, chunks = TaskContext.get().partitionId(), 0
        words, kind = WordList(both), None
        for batch in batches:
            kind, at = batch["id"].type, 0
            for some in portions(batch["text"].to_pylist()):
                rows = zip(*words.align(some), strict=True)
                yield _text_rows(batch["id"][at:at + len(some)], f"{task}-{chunks}", *rows)
                at += len(some)
                if words.used >= MOST_WORDS or len(words) >= MOST_DIFFERENT:
                    yield words.row(kind, f"{task}-{chunks}")
                    words, chunks = WordList(both), chunks + 1
        if len(words):
            yield words.row(kind, f"{task}-{chunks}")

    return held.mapInArrow(align, _rows_schema(held.schema["id"].dataType.simpleString()))


def align(docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id",
          text_column: str = "text", range_size: int = RANGE) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``
    for every row of ``docs``.

    ``byte_file`` is a byte-level tokenizer (A), ``piece_file`` a sentence-piece
    model (B); each encodes a space and the text, special tokens as plain text.
    A pair of ids counts as often as it is linked in all rows. ``n_best`` is how
    many links have the highest count of their B id, ``count_sum`` the sum of
    all links' counts. Null and empty texts, and those that the tokens of
    either don't spell, have zeros and an empty digest and link nothing.
    Repeated rows repeat and count each time; other columns are ignored.

    Texts above ``range_size`` characters are cut into ranges, except where
    such a length has no single space between words.
    """
    held = pick(docs, id_column, text_column).toDF("id", "text")
    files, kind = (byte_file, piece_file), held.schema["id"].dataType.simpleString()
    long_ = F.coalesce(F.length("text") > range_size, F.lit(False))
    rows = _short_texts(held.filter(~long_), files)
    if not held.filter(long_).isEmpty():
        rows = rows.unionByName(_long_texts(held.filter(long_), files, range_size))
    rows = cut_lineage(rows, "aligned")

    lists = rows.filter("pairs is not null").select(
        "chunk", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select(
        "chunk", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    counts = lists.groupBy("pair").agg(F.sum("times").alias("n")).withColumn(
        "b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = cut_lineage(counts.join(highest, "b").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best")), "counts")

    def score(texts: pa.Table, counted: pa.Table) -> pa.Table:
        is_list = texts["pairs"].is_valid()
        shared, texts = texts.filter(is_list), texts.filter(texts["pairs"].is_null())
        counted = counted.sort_by("pair")
        links, sizes = (np.frombuffer(shared[c][0].as_py(), "<u4") if len(shared) else np.empty(0, "<u4")
                        for c in ("links", "sizes"))
        ends = np.cumsum(sizes, dtype=np.int64)
        of_word = {}
        for name in ("n", "best"):
            values = counted[name].to_numpy().astype(np.int64)[links]
            sums = np.append(0, np.cumsum(values))
            of_word[name] = sums[ends] - sums[ends - sizes]
        words = [np.frombuffer(w.as_py(), "<u4") for w in texts["words"]]
        return pa.table({
            **{c: texts[c] for c in ("id", "n_a", "n_b", "n_groups")},
            **{c: pa.array([int(of_word[v][w].sum()) for w in words], pa.int64())
               for c, v in (("n_best", "best"), ("count_sum", "n"))},
            "groups_sha256": texts["groups_sha256"]})

    scored = rows.groupBy("chunk").cogroup(lists.join(counts, "pair").select(
        F.col("chunk").alias("of"), "pair", "n", "best").groupBy("of")).applyInArrow(
        score, f"id {kind}, n_a long, n_b long, n_groups long, n_best long, count_sum long, "
               "groups_sha256 string")
    return scored.select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups",
        # In a group, each end of a token but the common one makes another link.
        (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
        "n_best", "count_sum", "groups_sha256")
