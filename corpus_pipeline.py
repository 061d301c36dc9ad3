"""Corpus preparation: from raw documents to token ids, in stages that each read what the
stage before wrote.

    from corpus_pipeline import run
    tokens = run(spark, "/path/to/tables")

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, mixing, near_duplicates, quality, toxicity
from vitrine.session import run_folder
from vitrine.sources.tables import read_table

TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity classifier rejects."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < TOXIC_FROM)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), model) >= GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each near-duplicate class."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out each source to its target and put the rows in training order."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return docs.select("doc_id", "source", bpe.encode(F.col("text"), bpe.read_ranks()).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's output is written to the shared
    folder and read back, so a lost executor never repeats an earlier stage."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
