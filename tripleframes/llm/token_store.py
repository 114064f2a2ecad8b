"""Token ids of documents in raw files, with constant-time access by key.

A store is a folder that all executors reach:

* ``ids-*.bin``: the ids of consecutive documents in ascending order of
  their keys, each with the end id behind it, as little-endian integers of
  two bytes (four for vocabularies over 65,536) and nothing else;
* ``shards``: a Parquet table with one row per file, in order: its name, and
  how many ids lie in the files before it;
* ``index``: a Parquet table with one row per bucket of keys: a minimal
  perfect hash, and for each key, in the order of its numbers, a fingerprint
  and the document's file, offset and length.

Tasks that ran twice leave files that ``shards`` doesn't name.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripleframes.llm import perfect_hash
from tripleframes.llm.columns import pick
from tripleframes.llm.tokens import encoder_of
from tripleframes.session import cut_lineage

BUCKET_KEYS = 20_000
PLACE = np.dtype([("mark", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("length", "<i8")])


def _hashed(keys: DataFrame, buckets: int) -> DataFrame:
    """Keys ``(id, copy)`` with two hashes and a bucket. A null id is a key."""
    return keys.withColumns({
        "h1": F.xxhash64(F.lit(1), F.col("id"), F.col("copy")),
        "h2": F.xxhash64(F.lit(2), F.col("id"), F.col("copy")),
        "bucket": F.pmod(F.xxhash64(F.lit(3), F.col("id"), F.col("copy")), F.lit(buckets)),
    })


def _hashes(table: pa.Table) -> np.ndarray:
    return np.stack([table[c].to_numpy().view(np.uint64) for c in ("h1", "h2")], axis=1)


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of all ``docs`` and their index to the new ``folder``.

    Null and empty texts have the end id only. Documents that share an id,
    or have none, follow each other in order of their texts and are told
    apart by ``copy``, counted from 0. Other columns are ignored.
    """
    ordered = (pick(docs, id_column, text_column).toDF("id", "text")
               .repartitionByRange(F.col("id").asc_nulls_first())
               .sortWithinPartitions(F.col("id").asc_nulls_first(), "text"))
    kind = ordered.schema["id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        files, path = FileSystem.from_uri(folder)
        name, shard = f"ids-{uuid.uuid4().hex}.bin", TaskContext.get().partitionId()
        encoder, out, offset, copy, last = encoder_of(tokenizer), None, 0, -1, object()
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            if out is None:
                files.create_dir(path, recursive=True)
                out = files.open_output_stream(f"{path}/{name}")
            copies, offsets, lengths = [], [], []
            ids = batch["id"].to_pylist()
            for key, tokens in zip(ids, encoder(batch["text"].to_pylist()), strict=True):
                copy, last = (copy + 1 if key == last else 0), key
                out.write(tokens.tobytes() + end)
                copies.append(copy)
                offsets.append(offset)
                lengths.append(len(tokens) + 1)
                offset += lengths[-1]
            n = len(ids)
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "copy": pa.array(copies, pa.int64()),
                "shard": pa.array([shard] * n, pa.int32()), "file": pa.array([name] * n),
                "width": pa.array([encoder.dtype.itemsize] * n, pa.int32()),
                "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64())})
        if out is not None:
            out.close()

    placed = cut_lineage(ordered.mapInArrow(
        write, f"id {kind}, copy long, shard int, file string, width int, offset long,"
               " length long"), "placed")
    # One row per file here.
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    (placed.groupBy("shard", "file", "width").agg(F.sum("length").alias("ids"))
     .withColumn("before", F.coalesce(before, F.lit(0))).write.parquet(f"{folder}/shards"))

    def index(bucket: pa.Table) -> pa.Table:
        keys = _hashes(bucket)
        levels = perfect_hash.build(keys)
        places = np.empty(len(keys), PLACE)
        order = perfect_hash.numbers(levels, keys)
        places["mark"][order] = keys[:, 1] >> np.uint64(32)
        for c in ("shard", "offset", "length"):
            places[c][order] = bucket[c].to_numpy()
        return pa.table({
            "bucket": bucket["bucket"][:1], "sizes": pa.array([[len(x) for x in levels]]),
            "bits": [perfect_hash.to_bytes(levels)], "places": [places.tobytes()]})

    buckets = max(1, math.ceil(placed.count() / BUCKET_KEYS))
    (_hashed(placed.select("id", "copy", "shard", "offset", "length"), buckets)
     .withColumn("buckets", F.lit(buckets)).groupBy("bucket")
     .applyInArrow(index, "bucket long, sizes array<long>, bits binary, places binary")
     .withColumn("buckets", F.lit(buckets)).write.parquet(f"{folder}/index"))


def find_keys(keys: DataFrame, folder: str) -> DataFrame:
    """``(id, copy, file, width, offset, length, start)`` of the distinct keys
    ``(id, copy)`` that the store holds; ``start`` counts the ids of all
    documents before one. A foreign key passes for one with a chance of one
    in four billion."""
    spark = keys.sparkSession
    index = spark.read.parquet(f"{folder}/index")
    first = index.select("buckets").head()
    kind = keys.schema["id"].dataType.simpleString()

    def look_up(keys: pa.Table, index: pa.Table) -> pa.Table:
        if len(index) and len(keys):
            row = index.select(["sizes", "bits", "places"]).to_pylist()[0]
            hashes = _hashes(keys)
            places = np.frombuffer(row["places"], PLACE)
            at = perfect_hash.numbers(perfect_hash.from_bytes(row["bits"], row["sizes"]), hashes)
            held = (at >= 0) & (places["mark"][at] == hashes[:, 1] >> np.uint64(32))
            keys, places = keys.filter(pa.array(held)), places[at[held]]
        else:
            keys, places = keys.slice(0, 0), np.empty(0, PLACE)
        return pa.table({"id": keys["id"], "copy": keys["copy"], **{
            c: np.ascontiguousarray(places[c]) for c in ("shard", "offset", "length")}})

    found = (_hashed(keys, first["buckets"] if first else 1).groupBy("bucket")
             .cogroup(index.groupBy("bucket"))
             .applyInArrow(look_up, f"id {kind}, copy long, shard int, offset long, length long"))
    return found.join(spark.read.parquet(f"{folder}/shards"), "shard").select(
        "id", "copy", "file", "width", "offset", "length",
        (F.col("before") + F.col("offset")).alias("start"))


def read_ids(found: DataFrame, folder: str, keep_ids: bool = True) -> DataFrame:
    """``(id, copy, start, n_tokens, ids_crc32[, ids])`` of found keys, from
    the files. The checksum is of the ids as four-byte integers."""
    kind = found.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        files, path = FileSystem.from_uri(folder)
        name, held = None, None
        for batch in batches:
            sums, ids = [], []
            for file, width, offset, length in zip(*(
                    batch[c].to_pylist() for c in ("file", "width", "offset", "length")),
                    strict=True):
                if file != name:
                    if held is not None:
                        held.close()
                    name, held = file, files.open_input_file(f"{path}/{file}")
                raw = held.read_at(length * width, offset * width)
                one = np.frombuffer(raw, f"<u{width}").astype("<u4")
                sums.append(zlib.crc32(one))
                ids.append(one if keep_ids else None)
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "copy": batch["copy"], "start": batch["start"],
                "n_tokens": batch["length"], "ids_crc32": pa.array(sums, pa.int64()),
                "ids": pa.array(ids, pa.list_(pa.int64()))})

    # In the order of the files, so that each task reads one stretch.
    stretches = found.repartitionByRange("start").sortWithinPartitions("start")
    out = stretches.mapInArrow(
        read, f"id {kind}, copy long, start long, n_tokens long, ids_crc32 long, ids array<long>")
    return out if keep_ids else out.drop("ids")


def stored_documents(docs: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Every document of ``docs`` as the store in ``folder`` holds it."""
    keys = (pick(docs, id_column).toDF("id").groupBy("id").count()
            .select("id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1))
                    .alias("copy")))
    return read_ids(find_keys(keys, folder), folder, keep_ids=False).withColumnRenamed(
        "id", id_column)


def store_and_read(docs: DataFrame, folder: str, tokenizer: str,
                   end_id: int) -> DataFrame:
    """Write ``docs`` to a new store and return what it gives back for each."""
    write_store(docs, folder, tokenizer, end_id)
    return stored_documents(docs, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
