"""One job per training-data operator: read the tables of a data directory, apply the
operator to the whole table and return its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, quality, toxicity, warc
from vitrine.llm.hamming import nearest_codes, sign_code
from vitrine.llm.language_model import score_documents
from vitrine.llm.licences import licence_passages
from vitrine.llm.linked_vectors import linked_vectors
from vitrine.llm.mixing import in_training_order, mixing_plan
from vitrine.llm.near_duplicates import near_duplicate_classes
from vitrine.llm.spelling_variants import spelling_variants, word_counts
from vitrine.llm.whitening import whitened_vectors
from vitrine.session import run_folder
from vitrine.sources.tables import read_table


def _remainder(parts: int) -> Column:
    """A repeatable split of documents: crc32 of the id's decimal text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _fold(parts: int) -> Column:
    return F.coalesce(_remainder(parts) == 2, F.lit(False)).alias("held_out")


def _classified(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    return (documents.select("doc_id", _fold(4), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(_remainder(4) != 2)
    model = quality.fit_quality(documents, labels)
    return _classified(documents, quality.quality_score(F.col("text"), model), 0.7)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(_remainder(4) != 2)
    model = toxicity.fit_toxicity(documents, labels)
    return _classified(documents, toxicity.toxicity_score(F.col("text"), model), 0.3)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    tokens = bpe.read_ranks(ranks)
    encoded = read_table(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text"), tokens).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), tokens), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's part in the training mix, in training order."""
    return in_training_order(mixing_plan(read_table(spark, data_dir, "documents")))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learnt outside the held-out fold."""
    return score_documents(read_table(spark, data_dir, "documents"), _remainder(7) != 2)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for every document and licence passage; a document without any has one row
    of NULLs."""
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", F.explode_outer(licence_passages(F.col("text"))).alias("found")).select("doc_id", "found.*"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read the archives back, one row per page."""
    folder = f"{run_folder(spark, 'archives')}/pages"
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    page = lambda name: F.replace(F.col(name), F.lit(warc.PAGE_URN), F.lit("")).try_cast("long")
    return warc.resolved(warc.read_archives(spark, folder, keep_payload=False)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest sign codes among all embeddings for every twentieth embedding."""
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.filter("id % 20 = 0")).withColumnRenamed("id", "vec_id")


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the frequent words of all documents.

    Every 199th pair of document and word, by checksum, has lost one letter, so the groups
    can be checked against known slips."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.regexp_extract_all("text", F.lit(r"[A-Za-z\u00C0-\u00FF]{6,}"), F.lit(0))
    runs = (read_table(spark, data_dir, "documents").select("doc_id", F.explode(found).alias("run"))
            .withColumn("run", F.translate("run", capitals, capitals.lower())))
    run, mark = F.col("run"), F.crc32(F.concat_ws(":", "doc_id", "run"))
    slip = F.pmod(mark, F.char_length(run)).cast("int")
    word = F.when(mark % 199 == 0, F.concat(F.substr(run, F.lit(1), slip), F.substr(run, slip + 2))).otherwise(run)
    return spelling_variants(word_counts(runs, word, shortest=6, least=5))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings of cosine 0.9 and more."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four leading principal axes."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings"))
