"""Toxicity classifier over character n-grams.

Each feature is the presence of a hashed run of three to five characters, scaled by its
naive Bayes log-count ratio (how much likelier it is in toxic than in clean documents).
A logistic regression over the scaled features gives the score.  Spellings inside longer
words and other inflections share their n-grams, so no word list is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.samples import labelled_sample
from vitrine.llm.text import characters, slices
from vitrine.session import shared_dir

BITS = 20
ORDERS = (3, 4, 5)
#: Text looked at in one go.  Each of its bytes takes about a hundred bytes of working memory.
PIECE_BYTES = 1 << 18
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1], np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """``slots`` maps an n-gram's bucket to its feature (0: none).  ``weights`` holds the
    bias, then each feature's regression weight times its log-count ratio, then the
    squared ratios, which normalise a document's feature vector."""

    slots: np.ndarray
    weights: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each order: the bucket of the n-gram at every character, the character
    offsets of the documents and the order."""
    codes, ends = characters(data, offsets)
    run = np.zeros(len(codes), np.uint32)
    for k in range(max(ORDERS)):
        size = len(codes) - k
        if size <= 0:
            return
        run = run[:size] + codes[k:] * _FACTORS[k]
        if k + 1 in ORDERS:
            mixed = (run ^ (run >> np.uint32(15))) * _FACTORS[0]
            yield mixed >> np.uint32(32 - BITS), ends, k + 1


def _present(column: pa.Array, slots: np.ndarray | None = None
             ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with the distinct (row, feature) pairs that occur in them."""
    for first, last, data, offsets in slices(column, PIECE_BYTES):
        pairs = []
        for bucket, ends, order in _grams(data, offsets):
            if slots is None:
                at, feature = np.arange(len(bucket)), bucket.astype(np.int64)
            else:
                feature = slots[bucket]
                at = np.flatnonzero(feature)
                feature = feature[at].astype(np.int64)
            row = np.searchsorted(ends, at, "right") - 1
            whole = at + order <= ends[row + 1]
            pairs.append(row[whole] << BITS | feature[whole])
        found = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        yield first, last, found >> BITS, found & ((1 << BITS) - 1)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many clean and toxic documents have each bucket, added up piece by piece."""
    counts = np.zeros(2 << BITS, np.int32)
    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False)
        for first, _, row, feature in _present(batch.column("text")):
            np.add.at(counts, feature * 2 + label[first + row], 1)
    clean, toxic = counts[::2], counts[1::2]
    used = np.flatnonzero(clean | toxic)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(clean[used].astype(np.int64)), pa.array(toxic[used].astype(np.int64))],
        ["bucket", "clean", "toxic"])


def _fit(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, odds: float,
         ridge: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Logistic regression by accelerated gradient descent on sparse binary rows scaled
    by ``ratio``; ``odds`` restores the class balance that the sample changed."""
    size = len(ratio)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    col = np.concatenate(rows).astype(np.int64) if rows else np.zeros(0, np.int64)
    scale = ratio[col] / np.sqrt(np.maximum(np.bincount(row, ratio[col] ** 2, len(rows)), 1))[row]
    weights, ahead = np.zeros(size), np.zeros(size)
    bias = ahead_bias = 0.0
    for step in range(steps):
        logit = np.bincount(row, ahead[col] * scale, len(rows)) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels
        grad = np.bincount(col, error[row] * scale, size) / len(rows) + ridge * 1e-2 * ahead
        new, new_bias = ahead - 4 * grad, ahead_bias - 4 * error.mean()
        pace = step / (step + 3)
        ahead, ahead_bias = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    return np.r_[bias + np.log(odds), weights]


def _feature_rows(slots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for first, last, row, feature in _present(batch.column("text"), slots):
                cuts = np.searchsorted(row, np.arange(last - first + 1))
                kept += [feature[a:b].astype(np.uint16).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(kept, pa.binary())], ["label", "features"])
    return run


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                 per_class: int = 2000, features: int = 4096) -> ToxicityModel:
    """Learn from ``labels`` (doc_id and a 0/1 column) and the texts of ``documents``.

    The fit reads a repeatable sample of at most ``per_class`` documents of each class
    and keeps the ``features`` n-grams whose presence differs most between the classes.
    Only counts of those and the sample's feature ids reach the driver.  Without labels,
    or without labelled documents of both classes, every text scores the smoothed share of
    toxic labels.
    """
    shared_dir(documents.sparkSession)
    sample, sizes = labelled_sample(documents, labels, label, per_class)
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    slots = np.zeros(1 << BITS, np.uint16)
    sample = sample.withColumn("text", F.lower("text")).repartition(8).checkpoint()
    picked = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(picked) < 2:
        return ToxicityModel(slots, np.array([np.log((toxic + 1) / (clean + 1))]))
    counts = (sample.mapInArrow(_bucket_counts, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    share = [(F.col(c) + 1) / F.lit(picked.get(v, 0) + 2.0) for v, c in ((0, "clean"), (1, "toxic"))]
    best = (counts.select("bucket", F.log(share[1] / share[0]).alias("ratio"),
                          (F.abs(share[1] - share[0]) * F.abs(F.log(share[1] / share[0]))).alias("gain"))
            .orderBy(F.desc("gain"), "bucket").limit(features).collect())
    slots[[r["bucket"] for r in best]] = np.arange(1, len(best) + 1)
    ratio = np.array([0.0] + [r["ratio"] for r in best])
    rows = sample.mapInArrow(_feature_rows(slots), "label int, features binary").collect()
    balance = (toxic / clean) / (picked.get(1, 1) / picked.get(0, 1))
    weights = _fit([np.frombuffer(r["features"], np.uint16) for r in rows],
                   np.array([r["label"] for r in rows], float), ratio, balance)
    return ToxicityModel(slots, np.r_[weights[0], weights[2:] * ratio[1:], ratio[1:] ** 2])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a whole text is toxic.  An empty or missing text has no
    n-grams and scores by the bias alone."""
    size = len(model.weights) // 2
    gain = np.r_[0.0, model.weights[1:size + 1]]
    norm = np.r_[0.0, model.weights[size + 1:]]

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column))
        for first, last, row, feature in _present(column, model.slots):
            total = np.bincount(row, gain[feature], last - first)
            out[first:last] = total / np.sqrt(np.maximum(np.bincount(row, norm[feature], last - first), 1))
        return pa.array(1 / (1 + np.exp(-np.clip(out + model.weights[0], -700, 700))))

    return score(F.lower(text))
