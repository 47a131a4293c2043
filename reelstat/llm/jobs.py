"""Runnable jobs over the corpus tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import (benchmark_leaks, bpe, filter_audit, metric_tree, mixing, near_text, near_vectors, quality, shards, token_files, toxicity,
                          warc)
from reelstat.session import scratch_path
from reelstat.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a training run reads, how often and in which order, with no source read more than twice."""
    return mixing.mix_sources(read_table(spark, root, "documents")).select("doc_id", "source", "epoch", "block")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the bytes that they decode to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)
    return coded.select("doc_id", "n_tokens", F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_text.near_duplicates(read_table(spark, root, "documents")).select("doc_id", "class_id", "kept")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, root, "labels")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, root, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, root, "labels")))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's tokens to coded files and report, from these files, where each document lies and its checksum."""
    path = scratch_path(spark, "token-files")
    table = token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    read = token_files.read_token_files(spark, path, table).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return (read.join(token_files.block_starts(spark, path), ["range", "block"])
            .select("doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, in eight contiguous shards of near-equal bytes."""
    placed = shards.assign_shards(read_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    return metric_tree.top_inner_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and classes of near-equal vectors within each label."""
    return near_vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as WARC, each payload once, and report the records read back from the archives."""
    packages = warc.write_packages(read_table(spark, root, "pages"), scratch_path(spark, "archives"))
    return warc.read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def leaked_test_items(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document are copied from test items, and from which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_leaks.find_test_passages(docs, read_table(spark, root, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start)
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of the filters."""
    return filter_audit.audit_text_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
