"""The corpus pipeline and cases that once stopped its stages.  All texts are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitrine.llm import bpe, jobs, mixing, toxicity
from vitrine.sources.tables import read_table

needs_ranks = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_ranks
def test_all_stages_run_on_odd_rows(spark, odd):
    documents = read_table(spark, odd, "documents")
    docs = documents
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, odd).checkpoint()
        assert 0 < kept.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == documents.columns
            assert not kept.select("doc_id").distinct().join(docs, "doc_id", "left_anti").filter("doc_id is not null").count()
        docs = kept
    tokens = bpe.read_ranks()
    decoded = docs.select("doc_id", bpe.decode(F.col("ids"), tokens).cast("string").alias("decoded")).distinct()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assert not decoded.join(texts, (texts.doc_id == decoded.doc_id) & (texts.text == decoded.decoded), "left_anti") \
        .filter("doc_id is not null").count()


@needs_ranks
def test_texts_are_encoded_once(spark, sf0001, capsys):
    jobs.token_round_trip(spark, sf0001).explain()
    assert capsys.readouterr().out.count("ids_of(") == 1


def test_mixing_allows_any_column_name(spark):
    rows = spark.createDataFrame([(i, "some words here", "a", 1, 2, 3.0, "x") for i in range(20)],
                                 "doc_id long, text string, source string, _time int, _placed int, time double, document string")
    mixed = mixing.mixed_documents(rows)
    assert mixed.columns == rows.columns and mixed.count() == 20


def test_toxicity_without_labelled_texts_is_the_prior(spark):
    docs = spark.createDataFrame([(1, "hello there"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(7, 1), (8, 0), (9, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = [r.s for r in docs.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()]
    assert scores == [pytest.approx(2 / 5)] * 2
