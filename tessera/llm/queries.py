"""The operators of this subpackage applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)``.  The operators return their full
results (texts, id arrays, spans); what is returned here are digests of them,
one row for each document unless a docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, compression_lm, decontaminate, language_id, license_rules, repeated_spans, shards, simhash, token_store, vector_forest
from tessera.session import new_run_dir
from tessera.sources.snapshot import materialize
from tessera.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a public tokenizer's file in ``folder`` (default: the TOKENIZER_DIR variable)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as a token store, read it back, and tell where each document's ids start, their number and CRC-32."""
    path = new_run_dir(spark, "token-store")
    token_store.write_token_store(read_table(spark, data_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json").decode(), path, end_id=1)

    return token_store.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_level_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ``documents`` by byte-level merge ranks and decode them again; SHA-256 of the ids and of the bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_and_decode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors found for each vector of ``embeddings`` whose id is divisible by 50: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_forest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item of ``benchmark`` that a document holds most of, with its coverage: a row for each document and item."""
    return decontaminate.leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of ``documents`` (``doc_id``) and of every web page of ``pages`` (``page_id``).

    Texts are judged by models of the labelled documents.  A document's
    source stands for its host.  Its label is no evidence, since the models
    learn from it.
    """
    docs, html = read_table(spark, data_dir, "documents"), F.col("html")
    model = language_id.train(docs)
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&[a-z]+;", " ")
    pages = language_id.identify(read_table(spark, data_dir, "pages"), model, F.col("page_id"), text,
                                 F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1), F.regexp_extract(html, r"(?i)<html[^>]*\blang=[\"']?([a-zA-Z-]+)", 1))
    found = language_id.identify(docs, model, *map(F.col, ("doc_id", "text", "source")), F.lit(None).cast("string"))
    return found.withColumnRenamed("id", "doc_id").unionByName(pages.withColumnRenamed("id", "page_id"), allowMissingColumns=True)


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in every document: see :func:`license_rules.detect`."""
    return license_rules.detect(read_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by models that learn from about six sevenths of them, chosen by their id's CRC-32."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return compression_lm.score(read_table(spark, data_dir, "documents"), learn)


def long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur twice: sizes, number of runs removed, SHA-256 of the rest."""
    removed = F.col("removed")
    return repeated_spans.without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", F.aggregate(removed, F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0]).alias("n_removed"),
        F.size(removed).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16 and its slot there in one reproducible shuffle of all ``documents``.

    ``size`` is the text's bytes and one more; ``law`` says that the shards'
    row counts differ by one at most.  Another number of shards deals all
    rows anew, so there is no ``grown_shard``.
    """
    text = F.coalesce("text", F.lit(""))
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    # The digests are stored because numbering them reads them twice.
    placed = shards.shuffle_into_shards(materialize(digests, "text-digests"), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
