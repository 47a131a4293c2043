"""Turn raw documents into token ids for training: filter, deduplicate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but
the last return the columns of ``documents``. ``run`` writes each stage's
result to the shared scratch folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import bpe, mixing, near_text, quality, toxicity
from reelstat.llm.jobs import tokenizer_file
from reelstat.session import scratch_path
from reelstat.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below their language's threshold."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(model) < 0.5)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality of at least 0.3."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality(model) >= 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_text.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, with those of small sources repeated until the sources follow their weights."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document in place of its text, checked to decode to the same bytes (``intact``)."""
    coded = bpe.encode_documents(docs.withColumn("text_bytes", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)),
                                 tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)
    return coded.withColumn("intact", F.sha2("decoded", 256) == F.col("text_bytes")).drop("decoded", "text_bytes")


STAGES = [("toxicity", drop_toxic), ("quality", keep_good), ("near copies", drop_near_copies), ("mixing", mix), ("tokens", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
