"""Near-duplicate documents by word shingles.

Sketches whose coordinates agree as often as two shingle sets overlap put
similar documents into common buckets. Documents of a bucket are compared on
their full sets: first each with the bucket's leader, which joins up large
groups of copies in as many comparisons as they have members; then whatever
is still apart in a bucket, if long rows of one-bit coordinates show that a
pair can be near enough. Pairs inside a bucket's largest group are never
looked at, and pairs that merely share a passage are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframes.llm.columns import pick
from tripleframes.operators.reach import connected_components
from tripleframes.session import cut_lineage

WORDS = 4
PERCENT = 80
# Two sets that overlap by 80 % miss each other in all 40 bands of 6
# coordinates with a chance of 5 in a million.
BANDS, ROWS = 40, 6

# Each bit of two sets differs with half the chance that a coordinate does.
# Sets that overlap enough differ in more bits than MOST_APART, five standard
# deviations above the mean, with a chance below one in a million.
BITS = 2048
_DIFFER = (1 - PERCENT / 100) / 2
MOST_APART = int(BITS * _DIFFER + 5 * (BITS * _DIFFER * (1 - _DIFFER)) ** 0.5)

_FILLED = np.uint64(1 << 63)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``words`` words.

    Words are split at ASCII white space, with A-Z in lower case. A text
    with fewer words is one run; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    runs = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mix(runs + hashes[i:len(runs) + i])
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


def sketch(hashes: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """``size`` coordinates of a set that is not empty.

    Each round throws every element into a bin with a new hash, and a bin
    keeps the smallest value of its earliest round. From round ``size`` on,
    each round fills one bin from all elements, so none stays empty. Rounds
    after all are filled change nothing, and are run in batches.
    """
    out = np.full(size, _FILLED)
    batch = int(1.2 * size * np.log(size) / len(hashes)) + 1
    for first in range(0, 2 * size, batch):
        rounds = np.arange(first, min(first + batch, 2 * size), dtype=np.uint64)[:, None]
        thrown = _mix(hashes[None, :] ^ _mix(rounds + np.uint64(1)))
        bins = np.where(rounds < size, (thrown >> np.uint64(40)) % np.uint64(size),
                        rounds % np.uint64(size))
        values = (rounds << np.uint64(40)) | (thrown & np.uint64((1 << 40) - 1))
        np.minimum.at(out, bins.astype(np.int64).ravel(), values.ravel())
        if (out != _FILLED).all():
            break
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One hash for each band of a sketch."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).T:
        keys = _mix(keys + column)
    return keys


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, same, bands = [], [], []
        for text in batch["text"]:
            found = shingles(text.as_py(), words)
            sizes.append(len(found))
            same.append(xxhash.xxh3_128_digest(found) if len(found) else None)
            bands.append(band_keys(sketch(found)).view(np.int64) if len(found) else None)
        yield pa.RecordBatch.from_pydict({
            "id": batch["id"], "size": pa.array(sizes, pa.int64()),
            "same": pa.array(same, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "shingles": pa.array(
            [shingles(t.as_py(), words).view(np.int64) for t in batch["text"]],
            pa.list_(pa.int64()))})


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` ``(a, b)`` whose full sets overlap enough. ``b`` may be
    one document for very many pairs, so its set is joined last."""
    both = (pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
            .filter((F.size("of_a") * 100 >= F.size("of_b") * PERCENT)
                    & (F.size("of_b") * 100 >= F.size("of_a") * PERCENT)))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(common * 100 >= (F.size("of_a") + F.size("of_b") - common) * PERCENT).select(
        "a", "b")


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.values.to_numpy().view(np.uint64) for s in batch["shingles"]]
        rows = [np.packbits((sketch(s, BITS) & np.uint64(1)).astype(np.uint8)).view(np.int64)
                for s in sets]
        yield pa.RecordBatch.from_pydict({
            "id": batch["id"], "size": pa.array(map(len, sets), pa.int64()),
            "bits": pa.array(rows, pa.list_(pa.int64()))})


def _apart(crowded: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that share a bucket but no group so far, and whose
    sizes and bits allow enough overlap."""
    placed = cut_lineage(crowded.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("label", "id").alias("label")), "placed")
    largest = (placed.groupBy("band", "label").count().groupBy("band")
               .agg(F.max_by("label", "count").alias("largest"), F.count("*").alias("groups"))
               .filter("groups > 1").drop("groups"))
    mixed = cut_lineage(placed.join(largest, "band"), "mixed")
    kind = sets.schema["id"].dataType.simpleString()
    bits = sets.join(mixed.select("id").distinct(), "id", "left_semi").mapInArrow(
        _bits, f"id {kind}, size long, bits array<long>")
    shared = mixed.groupBy("id").agg(F.collect_list("band").alias("bands"))
    members = cut_lineage(mixed.join(bits.join(shared, "id"), "id"), "members")

    a, b = members.filter("label != largest").alias("a"), members.alias("b")
    differ = sum(F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i]))
                 for i in range(BITS // 64))
    near = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.label") != F.col("b.label"))
                  # Two documents outside the largest group meet once.
                  & ((F.col("b.label") == F.col("b.largest")) | (F.col("a.id") < F.col("b.id")))
                  & (F.col("a.size") * 100 >= F.col("b.size") * PERCENT)
                  & (F.col("b.size") * 100 >= F.col("a.size") * PERCENT)
                  & (differ <= MOST_APART)
                  # The first bucket that two documents share lists them.
                  & (F.array_min(F.array_intersect("a.bands", "b.bands")) == F.col("a.band")))
    return near.select(F.least("a.id", "b.id").alias("a"),
                       F.greatest("a.id", "b.id").alias("b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", words: int = WORDS) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Texts are compared by their runs of ``words`` words; longer runs ask for
    closer copies, as each changed word breaks as many runs as they are long.
    ``component_id`` is the smallest id that links lead to, and ``kept``
    holds for that document alone. Null, empty and blank texts have no
    shingles and no links. Rows without an id are kept and have no links
    either; rows that repeat an id count as one document. Other columns are
    ignored.
    """
    held = pick(docs, id_column, text_column).toDF("id", "text")
    kind = held.schema["id"].dataType.simpleString()
    signed = cut_lineage(held.mapInArrow(
        partial(_sign, words=words),
        f"id {kind}, size long, same binary, bands array<long>"), "signed")

    # Equal sets are one node, named by the smallest id.
    nodes = cut_lineage(signed.filter(F.col("id").isNotNull() & (F.col("size") > 0))
                        .groupBy("same").agg(F.min("id").alias("node")), "nodes")
    buckets = (signed.join(nodes.withColumnRenamed("node", "id"), ["same", "id"], "left_semi")
               .select("id", F.explode("bands").alias("band")))
    leaders = buckets.groupBy("band").agg(
        F.count("*").alias("n"), F.min_by("id", F.xxhash64("id", "band")).alias("leader"))
    crowded = cut_lineage(buckets.join(leaders.filter("n > 1").drop("n"), "band"), "crowded")

    wanted = crowded.select("id").distinct()
    sets = cut_lineage(held.join(wanted.hint("shuffle_hash"), "id", "left_semi").mapInArrow(
        partial(_sets, words=words), f"id {kind}, shingles array<long>"), "sets")

    tried = cut_lineage(crowded.filter("id != leader").select(
        F.col("id").alias("a"), F.col("leader").alias("b")).distinct(), "tried")
    links = cut_lineage(linked(tried, sets), "links")
    labels = connected_components(_both_ways(links))

    rest = _apart(crowded, labels, sets).join(
        _both_ways(tried), ["a", "b"], "left_anti")
    more = cut_lineage(linked(rest, sets), "links")
    if not more.isEmpty():
        labels = connected_components(_both_ways(links.unionByName(more)))

    named = nodes.join(labels, "node", "left").select(
        "same", F.coalesce("label", "node").alias("component"))
    found = signed.join(named, "same", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
