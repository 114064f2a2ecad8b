"""Toxicity by the nearest labelled examples.

Documents are compared with labelled ones by the cosine of their TF-IDF
vectors over all words; terms that tell the two labels apart weigh more. The
examples lie in an inverted index in blocks that know their largest weight per
term, so that blocks which can't hold a near example are skipped and the
nearest found are exact. Their labels, weighted by nearness, are the score;
the examples themselves are the evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframes.llm.columns import pick
from tripleframes.llm.tokens import let_go
from tripleframes.session import cut_lineage

EXAMPLES = 2_000  # at most, of each label
NEIGHBOURS = 40
REJECTED = 0.7
# Examples in a block. Smaller blocks can be skipped more often, but looking at
# them costs more than that saves, so all examples of both labels fit into one.
BLOCK = 4096
# A term must be so many times likelier in one label, and be so far beyond
# chance that few of a million terms get there without cause.
MIN_RATIO, MIN_CHI_SQUARE = 4.0, 30.0
# How many times more than other words such a term weighs.
EMPHASIS = 30.0
# Keeps the vote of an exact copy finite, yet above that of any crowd.
CLOSEST = 1e-8
# Weight of the examples' overall rate next to the votes.
DOUBT = 0.05

# ASCII punctuation separates words like white space does; A-Z are lower-cased.
_PLAIN = bytes(32 if i < 128 and not chr(i).isalnum() else ord(chr(i).lower()) if i < 128 else i
               for i in range(256))

# Beginnings of words count as terms too, so that unseen forms are recognised.
STEMS = (4, 5, 6, 7)
LEVELS = (2, 4)


def _words(text: str | None) -> list[str]:
    return (text or "").encode().translate(_PLAIN).decode().split()


def _place(around: str) -> int:
    return xxhash.xxh3_64_intdigest(around) >> 1


def _terms(word: str) -> list[str]:
    """A word and its beginnings, which end in a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def _levels(term: str, count: int) -> list[str]:
    """A term and, where it is repeated, terms for that: a cosine doesn't see
    how much of a thing there is."""
    return [term, *(f"{term}*{least}" for least in LEVELS if count >= least)]


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def examples(labels: DataFrame, most: int) -> DataFrame:
    """``(id, toxic)``: up to ``most`` documents of each label to learn from,
    in order of a hash, and in ``stands_for`` how many each stands for."""
    known = (labels.filter(F.col("toxic").isin(0, 1) & F.col("id").isNotNull()
                           & ~held_out(F.col("id")))
             .groupBy("id").agg(F.max("toxic").alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(most)
             .withColumn("stands_for", F.lit(max(1.0, sizes.get(label, 0) / most)))
             for label in (0, 1)]
    return parts[0].unionByName(parts[1])


def telling_terms(learned: DataFrame) -> list[str]:
    """All terms that one label has much more often than the other.

    ``learned`` is ``(id, toxic, text)``. A term counts once per document and
    once per pair of words around it (a beginning, once per word that has it),
    so that a passage copied into many documents doesn't make its words telling.
    """
    kind = learned.schema["id"].dataType.simpleString()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"].to_pylist()):
                words = ["", *_words(text), ""]
                found = {(term, _place(f"{words[at - 1]} {words[at + 1]}" if term == word else word))
                         for at, word in enumerate(words[1:-1], 1) for term in _terms(word)}
                first = dict(sorted(found, reverse=True))
                counts = Counter(term for word in words[1:-1] for term in _terms(word))
                found.update((level, first[term]) for term, n in counts.items() if n > 1
                             for level in _levels(term, n)[1:])
                terms, where = zip(*found, strict=True) if found else ((), ())
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].take(pa.array([i] * len(terms), pa.int64())),
                    "toxic": batch["toxic"].take(pa.array([i] * len(terms), pa.int64())),
                    "term": pa.array(terms, pa.string()), "place": pa.array(where, pa.int64())})

    label = learned.schema["toxic"].dataType.simpleString()
    counts = learned.select("id", "toxic", "text").mapInArrow(
        places, f"id {kind}, toxic {label}, term string, place long").groupBy(
        "term", "toxic").agg(F.least(F.count_distinct("id"), F.count_distinct("place")).alias("n"))
    sizes = {r["toxic"]: r["count"] for r in learned.groupBy("toxic").count().collect()}
    n1, n0 = float(sizes.get(1, 0)), float(sizes.get(0, 0))
    if not n1 or not n0:
        return []
    by_term = counts.groupBy("term").agg(*(
        F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0)).cast("double").alias(name)
        for label, name in ((1, "a"), (0, "b"))))
    a, b = F.col("a"), F.col("b")
    ratio = ((a + 0.5) / (n1 + 1)) / ((b + 0.5) / (n0 + 1))
    chi = (a * n0 - b * n1) ** 2 * (n1 + n0) / ((a + b) * F.greatest(
        n1 + n0 - a - b, F.lit(1.0)) * n1 * n0)
    chosen = (by_term.withColumn("chi", chi)
              .filter((F.greatest(ratio, 1 / ratio) >= MIN_RATIO)
                      & (F.col("chi") >= MIN_CHI_SQUARE))
              .select("term").collect())
    return sorted(r["term"] for r in chosen)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    numbers = np.repeat(ends - sizes.cumsum(), sizes)
    numbers += np.arange(len(numbers))
    return numbers


class ExampleIndex:
    """Labelled examples by term, in blocks of similar ones.

    ``weights`` has a row per example and a column per term, or is the row
    numbers, term numbers and values of those above zero. Only these are
    held, in runs of one term and block.
    """

    def __init__(self, ids: list, weights: np.ndarray | tuple, toxic: np.ndarray,
                 stands_for: np.ndarray, base_rate: float):
        rows, terms, values = weights if isinstance(weights, tuple) else (
            *np.nonzero(weights), weights[np.nonzero(weights)])
        # Examples with the same heaviest term are similar.
        heaviest = np.zeros(len(ids), np.int64)
        rising = np.lexsort((-terms, values))
        heaviest[rows[rising]] = terms[rising]
        order = np.argsort(heaviest, kind="stable")
        self.ids = [ids[i] for i in order]
        self.toxic, self.stands_for = toxic[order], stands_for[order]
        self.base_rate = base_rate

        rows = np.argsort(order)[rows]
        by_term = np.lexsort((rows, terms))
        # Every worker holds these, so numbers take no more bytes than they need.
        self.rows, self.values = rows[by_term].astype(np.min_scalar_type(len(ids))), values[by_term]
        terms = terms[by_term]
        blocks = rows[by_term] // BLOCK
        new = np.append(True, (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1]))
        self.starts = np.flatnonzero(new[:len(terms)])
        self.ends = np.append(self.starts[1:], len(terms))[:len(self.starts)]
        self.blocks = blocks[self.starts]
        # The runs of term t are those from runs[t] up to runs[t + 1].
        self.runs = np.searchsorted(terms[self.starts], np.arange(terms.max(initial=-1) + 2))
        self.highest = np.maximum.reduceat(self.values, self.starts) if len(terms) else self.values

    @classmethod
    def of(cls, parts: dict) -> ExampleIndex:
        """The index that has these ``parts``, which are the ``vars`` of one."""
        index = cls.__new__(cls)
        vars(index).update(parts)
        return index

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple:
        """Numbers and cosines of the ``k`` nearest examples, nearest first.
        Each of the ``terms`` must be one that an example has."""
        first, last = self.runs[terms], self.runs[terms + 1]
        runs, weights = _ranges(first, last), np.repeat(weights, last - first)
        blocks = self.blocks[runs]
        most = np.bincount(blocks, self.highest[runs] * weights)
        promising = np.argsort(-most, kind="stable")
        place = np.argsort(promising)[blocks]
        cosines, least = np.zeros(len(self.ids)), 0.0
        # More blocks at a time, the longer the search takes.
        done, size = 0, 1
        while done < len(promising) and most[promising[done]] > max(0.0, least - 1e-12):
            here = (place >= done) & (place < done + size)
            starts, ends = self.starts[runs[here]], self.ends[runs[here]]
            held = _ranges(starts, ends)
            parts = self.values[held]
            parts *= np.repeat(weights[here], ends - starts)
            cosines += np.bincount(self.rows[held], parts, minlength=len(cosines))
            if len(cosines) > k:
                least = np.partition(cosines, -k)[-k]
            done, size = done + size, size * 2
        at = np.flatnonzero((cosines > 0) & (cosines >= least))
        at = at[np.lexsort((at, -cosines[at]))[:k]]
        return at, cosines[at]

    def score(self, at: np.ndarray, cosines: np.ndarray) -> float:
        """The share of toxic votes, or the base rate without a near example.
        Votes fall with the square of the distance."""
        votes = cosines ** 2 / ((1 - cosines) ** 2 + CLOSEST) * self.stands_for[at]
        total = votes.sum() + DOUBT
        return float((votes @ self.toxic[at] + DOUBT * self.base_rate) / total)


class Terms:
    """Counts the terms of texts: all words, and the telling terms among
    their beginnings and repeats."""

    def __init__(self, telling: list[str]):
        self.telling = set(telling)
        # Most words share no beginning with a telling term and need one look.
        self.starts = {term.split("*")[0].rstrip("-")[:STEMS[0]] for term in telling}

    def count(self, text: str | None) -> dict[str, int]:
        words = Counter(_words(text))
        more = Counter()
        for word, times in words.items():
            if word[:STEMS[0]] in self.starts:
                for term in _terms(word):
                    more[term] += times
        return words | {level: times for term, times in more.items()
                        for level in _levels(term, times) if level in self.telling}


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf
    return weights / np.sqrt((weights ** 2).sum())


def _counted(learned: DataFrame, terms: Terms) -> pa.Table:
    """``(id, toxic, stands_for, terms, counts)`` of the examples, by id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms.count(text.as_py()) for text in batch["text"]]
            yield batch.drop_columns(["text"]).append_column(
                "terms", pa.array([list(n) for n in found], pa.list_(pa.string()))).append_column(
                "counts", pa.array([list(n.values()) for n in found], pa.list_(pa.int64())))

    rest = learned.select("id", "toxic", "stands_for", "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest.schema if f.name != "text")
    return rest.mapInArrow(count, f"{kinds}, terms array<string>, counts array<long>").orderBy(
        "id").toArrow()


def _idf(held: DataFrame, terms: Terms, number: dict[str, int]) -> tuple[np.ndarray, float]:
    """The weight of each numbered term, by how few of all texts have it, and
    that of a term which only one text has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        texts, having = 0, np.zeros(len(number), np.int64)
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                having[[number[term] for term in terms.count(text.as_py()) if term in number]] += 1
        had = np.flatnonzero(having)
        yield pa.RecordBatch.from_pydict({
            "term": np.append(had, -1), "n": np.append(having[had], texts)})

    counts = held.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n")).toArrow()
    which, n = counts["term"].to_numpy(), counts["n"].to_numpy()
    texts = n[which < 0].sum()
    having = np.ones(len(number))
    having[which[which >= 0]] = n[which >= 0]
    idf = np.log1p(texts / having)
    idf[[number[term] for term in terms.telling if term in number]] *= EMPHASIS
    return idf, float(np.log1p(texts))


def toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
             text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """``(id, held_out, score, predicted, evidence)`` for every row of ``docs``.

    Learns from at most ``EXAMPLES`` documents of each label that are not
    held out and whose texts are in ``docs``; how common a term is, is
    counted over all of ``docs``. A word that no example has only lengthens
    a document's vector and weighs like one that a single document has.
    ``evidence`` lists the three nearest examples; a copy of an example has
    one of that text first. Null and empty texts, and those that share no word
    with an example, get the rate at which examples are toxic. Without
    examples of both labels, every score is 0. Repeated rows repeat; null ids
    are scored. ``docs`` is read three times and must not change in between.
    """
    held = pick(docs, id_column, text_column).toDF("id", "text")
    kind = held.schema["id"].dataType.simpleString()
    known = cut_lineage(examples(
        pick(labels, id_column, label_column).toDF("id", "toxic"), EXAMPLES), "examples")
    # At most 2 * EXAMPLES rows, so safe to broadcast.
    learned = cut_lineage(held.join(F.broadcast(known), "id").dropDuplicates(["id"]), "learned")
    terms = Terms(telling_terms(learned))

    # The examples' words: bounded by their number, whatever the size of docs.
    rows = _counted(learned, terms)
    toxic = rows["toxic"].to_numpy().astype(float)
    if len(set(toxic)) < 2:
        rows, toxic = rows.slice(0, 0), toxic[:0]
    stands_for = rows["stands_for"].to_numpy()
    words = rows["terms"].combine_chunks().flatten().dictionary_encode()
    number = {term: i for i, term in enumerate(words.dictionary.to_pylist())}
    idf, rarest = _idf(held, terms, number)
    which = words.indices.to_numpy()
    weights = (1 + np.log(rows["counts"].combine_chunks().flatten().to_numpy())) * idf[which]
    of = np.repeat(np.arange(len(rows)), [len(found) for found in rows["terms"]])
    weights /= np.sqrt(np.bincount(of, weights ** 2, minlength=len(rows)))[of]
    index = ExampleIndex(rows["id"].to_pylist(), (of, which, weights), toxic, stands_for,
                         float(stands_for @ toxic / max(stands_for.sum(), 1.0)))
    # Loaded once per worker. As a part of the function below, it would be held
    # twice, as an object and pickled.
    shared = held.sparkSession.sparkContext.broadcast((number, idf, vars(index)))
    del number, idf, index

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        number, idf, parts = shared.value
        index = ExampleIndex.of(parts)
        for batch in batches:
            scores, evidence = [], []
            for text in batch["text"]:
                found = terms.count(text.as_py())
                at, cosines = np.empty(0, np.int64), np.empty(0)
                if found and index.ids:
                    here = np.array([number.get(term, -1) for term in found])
                    weights = _weighted(np.array(list(found.values())),
                                        np.where(here < 0, rarest, idf[here]))
                    at, cosines = index.nearest(here[here >= 0], weights[here >= 0], NEIGHBOURS)
                scores.append(index.score(at, cosines))
                evidence.append([index.ids[i] for i in at[:3]])
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "score": pa.array(scores, pa.float64()),
                "evidence": pa.array(evidence, pa.list_(batch.schema.field("id").type))})

    return held.mapInArrow(score, f"id {kind}, score double, evidence array<{kind}>").select(
        F.col("id").alias(id_column), F.coalesce(held_out(F.col("id")), F.lit(False))
        .alias("held_out"), "score",
        F.when(F.col("score") >= REJECTED, 1).otherwise(0).alias("predicted"), "evidence")
