"""The operators applied to the whole tables of a folder.

Every job is a function of ``(spark, folder)``, where the folder holds the
Parquet tables ``documents``, ``embeddings`` and ``labels``. Tokenizer files
lie in the folder that the environment variable TOKENIZER_DIR names, at the
same path on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframes.llm import (
    alignment,
    hamming_search,
    inner_products,
    language_model,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    secret_scan,
    token_counts,
    token_store,
    toxicity,
    whitening,
)
from tripleframes.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest and spans."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by way of a ledger that starts empty."""
    return secret_scan.secrets_report(_table(spark, folder, "documents"), work_dir(spark, "ledger"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources at weights 5, 2 and 1 takes of each document."""
    return mixing.mixed_sizes(_table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts of all documents, and which exceed 512 tokens."""
    return token_counts.count_tokens(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), limit=512)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """``docs`` packed into sequences of 2,048 tokens."""
    return packing.pack(docs, _tokenizer("word_bpe_49k.json"), end_id=0, length=2048)


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids, written to an indexed store and read back."""
    return token_store.store_and_read(
        _table(spark, folder, "documents"), work_dir(spark, "tokens"),
        _tokenizer("byte_bpe_50k.json"), end_id=2)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, by binary codes."""
    return hamming_search.nearest(_table(spark, folder, "embeddings"), F.col("id") % 100 == 0, k=10)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth vector, exactly."""
    return inner_products.top_products(
        _table(spark, folder, "embeddings"), F.col("id") % 50 == 0, k=5)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by 80 % or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels not held out."""
    return toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Which tokens of a byte-level and a sentence-piece tokenizer stand for
    each other, for every document and counted over all."""
    return alignment.align(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                           _tokenizer("piece_bpe_32k.model"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 8 whitened components of every vector."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=8)


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of most of them."""
    return language_model.score(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
