"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """Texts of at most ``per_class`` labelled documents of each class, and how many
    labelled documents each class has.

    Rows are chosen by the hash of their id, so a rerun picks the same ones wherever
    they are stored.  The chosen ids (at most twice ``per_class``) are the only side
    that is broadcast.  Rows without an id or with a label other than 0 and 1 are left
    out; a missing text is an empty one.  Returns ``text`` and ``label``.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label")) \
        .filter("id is not null and label in (0, 1)")
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chosen = reduce(DataFrame.unionByName, (
        known.filter(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        for value in (0, 1)))
    texts = documents.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "label"), sizes
