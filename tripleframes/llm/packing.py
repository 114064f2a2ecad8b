"""Packing documents into training sequences of a fixed length.

Documents are encoded where they lie and become short rows, one per piece
of at most a sequence's length. These are dealt evenly to groups of bounded
size, and each group is packed by best fit with a bounded number of open
sequences.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframes.llm.columns import pick
from tripleframes.llm.tokens import encoder_of
from tripleframes.session import cut_lineage

GROUP_PIECES = 16_384
OPEN_SEQUENCES = 8_192


class OpenSequences:
    """Best fit over at most ``most`` open sequences.

    Bit ``f`` of ``_free`` is set while some open sequence has ``f`` places
    left, so the tightest one that fits a piece is the lowest set bit from
    the piece's length on. When all are taken, the fullest closes first.
    """

    def __init__(self, length: int, most: int):
        self._length, self._most = length, most
        self._free, self._open = 0, 0
        self._with_free: list[list[int]] = [[] for _ in range(length + 1)]
        self._next = 0

    def _take(self, free: int) -> int:
        held = self._with_free[free]
        sequence = held.pop()
        if not held:
            self._free ^= 1 << free
        self._open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``size`` tokens."""
        fitting = self._free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self._open == self._most:
                self._take((self._free & -self._free).bit_length() - 1)
            free, sequence = self._length, self._next
            self._next += 1
        left = free - size
        if left:
            self._with_free[left].append(sequence)
            self._free |= 1 << left
            self._open += 1
        return sequence, self._length - free


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``: each document's ids with
    ``end_id`` behind them, cut only where they exceed ``length``."""
    held = pick(docs, id_column, text_column).toDF("id", "text")
    kind = held.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in batches:
            rows = []
            for at, ids in enumerate(encoder(batch["text"].to_pylist())):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start:start + length]
                    rows.append((at, piece, start, len(part), zlib.crc32(part)))
            whose, piece, start, size, sums = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].take(pa.array(whose)), "piece": piece.astype(np.int32),
                "start": start, "length": size, "ids_crc32": sums})

    return held.mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 2048,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, piece, start, length, ids_crc32, sequence_id, offset)``: where
    every piece of every document goes.

    Each group takes its longest pieces first, so that short ones fill what
    is left. Null and empty texts are one piece holding the end id. Repeated
    rows are packed as often as they stand in ``docs``; other columns are
    ignored; an empty table gives an empty one.
    """
    pieces = cut_lineage(cut_pieces(docs, tokenizer, end_id, length, id_column, text_column),
                         "pieces")
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    # Dealt by place in the written table: no key can crowd one group.
    dealt = pieces.withColumn(
        "dealt", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def fill(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("ids_crc32", "ascending")])
        bins = OpenSequences(length, OPEN_SEQUENCES)
        places = np.array([bins.place(size) for size in group["length"].to_pylist()], np.int64)
        first = group["dealt"][0].as_py() << 32
        return (group.drop(["dealt"]).append_column("sequence_id", pa.array(places[:, 0] + first))
                .append_column("offset", pa.array(places[:, 1])))

    kind = pieces.schema["id"].dataType.simpleString()
    return dealt.groupBy("dealt").applyInArrow(
        fill, f"id {kind}, piece int, start long, length long, ids_crc32 long,"
              " sequence_id long, offset long").withColumnRenamed("id", id_column)
