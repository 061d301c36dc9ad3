"""Quality classifier by nearest-neighbour voting in a latent semantic space.

A document is a vector of damped term counts in two halves of equal weight.  One half
counts its words and pairs of neighbouring words, hashed.  The other counts their written
forms (which characters a word starts and ends with, whether it repeats the one before)
and pairs of those, so running prose, tables, shouting and repetition lie far apart in
every language.  A truncated singular value decomposition of a labelled sample turns the
counts into a short latent vector.  The sample's vectors are broadcast, every document is
compared with all of them in blocks of exact cosine products, and its nearest neighbours
vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.samples import labelled_sample
from vitrine.llm.text import mix, slices, words

FORM_BITS = 11
WORD_BITS = 13
#: Terms below this number are forms and pairs of forms, the others words and pairs of words.
FORMS = 2 << FORM_BITS
TERMS = FORMS + (2 << WORD_BITS)
_CHUNK = 1 << 15


@dataclass(frozen=True)
class QualityModel:
    """Term weights, projection to the latent space, and the labelled vectors in it."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def _character_kinds() -> np.ndarray:
    """A small number for each byte: letters and digits by kind, other characters each
    by itself."""
    kinds = np.arange(256, dtype=np.uint64)
    for low, high, kind in ((97, 123, 97), (65, 91, 65), (48, 58, 48), (128, 256, 128)):
        kinds[low:high] = kind
    return kinds


_KINDS = _character_kinds()


_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


class Terms(NamedTuple):
    """Distinct terms of each document in a run of rows, in document order."""

    doc: np.ndarray
    term: np.ndarray
    count: np.ndarray


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and documents of lower-case words without ASCII punctuation.  In scripts
    written without spaces (Chinese, Japanese, Thai, Lao, Burmese, Khmer) each character
    is a word."""
    lead = np.flatnonzero(data[:-2] >= 0xE0)
    code = data[lead].astype(np.int64) << 8 | data[lead + 1]
    alone = lead[((code >= 0xE380) & (code < 0xEA00)) | ((code >= 0xE0B8) & (code < 0xE0BC))
                 | ((code >= 0xE180) & (code < 0xE183)) | ((code >= 0xE19E) & (code < 0xE1A0))]
    found = words(_PLAIN[data], np.union1d(offsets, np.r_[alone, alone + 3]), lower=True)
    return found.hashes, np.searchsorted(offsets, found.starts, "right") - 1


def _hashed(values: np.ndarray, doc: np.ndarray, bits: int, first: int) -> np.ndarray:
    """Terms from ``first`` on for single values and pairs of neighbours, with their documents."""
    shift = np.uint64(64 - bits)
    joined = doc[1:] == doc[:-1]
    single = (mix(values) >> shift).astype(np.int64)
    pair = (mix(values[:-1] * np.uint64(0x9E3779B97F4A7C15) + values[1:]) >> shift).astype(np.int64)[joined]
    return np.concatenate([doc * TERMS + first + single, doc[:-1][joined] * TERMS + first + (1 << bits) + pair])


def _term_counts(column: pa.Array) -> Iterator[tuple[int, int, Terms]]:
    """Runs of rows with their term counts."""
    for first, last, data, offsets in slices(column):
        found = words(data, offsets)
        final = found.ends - 1
        parts = (found.starts, np.minimum(found.starts + 1, final), np.maximum(final - 1, found.starts), final)
        form = np.zeros(len(final), np.uint64)
        for at in parts:
            form = form << np.uint64(8) | _KINDS[data[at]]
        joined = found.doc[1:] == found.doc[:-1]
        form[1:] |= ((found.hashes[1:] == found.hashes[:-1]) & joined).astype(np.uint64) << np.uint64(40)
        keys, count = np.unique(np.concatenate([
            _hashed(form, found.doc, FORM_BITS, 0), _hashed(*_plain_words(data, offsets), WORD_BITS, FORMS)]),
            return_counts=True)
        yield first, last, Terms(keys // TERMS, keys % TERMS, count)


def _weighted(terms: Terms, weights: np.ndarray, rows: int) -> np.ndarray:
    """Damped and weighted counts; the words of a document have length 1, and so do its forms."""
    values = np.log1p(terms.count) * weights[terms.term]
    half = terms.doc * 2 + (terms.term >= FORMS)
    length = np.sqrt(np.bincount(half, values ** 2, 2 * rows))
    return (values / np.maximum(length, 1e-9)[half]).astype(np.float32)


def _projected(terms: Terms, values: np.ndarray, projection: np.ndarray, rows: int) -> np.ndarray:
    """Latent vectors of a run of rows."""
    out = np.zeros((rows, projection.shape[1]), np.float32)
    for a in range(0, len(values), _CHUNK):
        doc = terms.doc[a:a + _CHUNK]
        starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        out[doc[starts]] += np.add.reduceat(
            projection[terms.term[a:a + _CHUNK]] * values[a:a + _CHUNK, None], starts, axis=0)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, counts = [], []
        for first, last, found in _term_counts(batch.column("text")):
            cuts = np.searchsorted(found.doc, np.arange(last - first + 1))
            for a, b in zip(cuts, cuts[1:]):
                terms.append(found.term[a:b].astype(np.uint16).tobytes())
                counts.append(found.count[a:b].astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(terms, pa.binary()),
                                          pa.array(counts, pa.binary())], ["label", "terms", "counts"])


def _dense(terms: Terms, values: np.ndarray, rows: int) -> Iterator[np.ndarray]:
    """The term matrix in blocks of rows, so it never exists as a whole."""
    for a in range(0, rows, 256):
        low, high = np.searchsorted(terms.doc, (a, a + 256))
        block = np.zeros((min(256, rows - a), TERMS), np.float32)
        block[terms.doc[low:high] - a, terms.term[low:high]] = values[low:high]
        yield block


def _latent_axes(terms: Terms, values: np.ndarray, rows: int, size: int) -> np.ndarray:
    """Leading right singular vectors, by subspace iteration from a fixed start."""
    start = np.random.default_rng(0).standard_normal((TERMS, size + 16)).astype(np.float32)
    for _ in range(4):
        start, _ = np.linalg.qr(sum(block.T @ (block @ start) for block in _dense(terms, values, rows)))
    _, _, turn = np.linalg.svd(np.concatenate([block @ start for block in _dense(terms, values, rows)]), full_matrices=False)
    return np.ascontiguousarray((start @ turn.T)[:, :size], np.float32)


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                per_class: int = 2000, size: int = 64) -> QualityModel:
    """Learn from ``labels`` (doc_id and a 0/1 column) and the texts of ``documents``.

    The neighbours are a repeatable sample of at most ``per_class`` documents of each
    class, so what is broadcast never exceeds 2 * per_class vectors of ``size`` numbers.
    Without labels every text scores 0.5.
    """
    sample, sizes = labelled_sample(documents, labels, label, per_class)
    rows = sample.mapInArrow(_sample_counts, "label int, terms binary, counts binary").collect()
    if not rows:
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32),
                            np.zeros((0, 1), np.float32), np.zeros(0), 0.5)
    rows.sort(key=lambda r: (r["label"], bytes(r["terms"]), bytes(r["counts"])))
    terms = Terms(np.repeat(np.arange(len(rows)), [len(r["terms"]) // 2 for r in rows]),
                  np.frombuffer(b"".join(r["terms"] for r in rows), np.uint16).astype(np.int64),
                  np.frombuffer(b"".join(r["counts"] for r in rows), np.uint32))
    marks = np.array([r["label"] for r in rows], float)
    spread = np.bincount(terms.term, minlength=TERMS)
    weights = np.where(spread > 0, np.log((1 + len(rows)) / (1 + spread)), 0).astype(np.float32)
    values = _weighted(terms, weights, len(rows))
    projection = _latent_axes(terms, values, len(rows), min(size, len(rows)))
    prior = sizes.get(1, 0) / sum(sizes.values())
    return QualityModel(weights, projection, _unit(_projected(terms, values, projection, len(rows))), marks, prior)


def quality_score(text: Column, model: QualityModel, neighbours: int = 15) -> Column:
    """Share (0 to 1) of the votes of a whole text's nearest labelled neighbours that say
    good.  A text without words is like no neighbour and scores 0, or 0.5 when nothing
    was learnt."""
    wanted = min(neighbours, len(model.labels))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = np.full(len(column), 0.5 if not wanted else 0.0)
        for first, last, terms in _term_counts(column) if wanted else ():
            rows = last - first
            near = _unit(_projected(terms, _weighted(terms, model.weights, rows), model.projection, rows))
            filled = np.bincount(terms.doc, minlength=rows) > 0
            for a in range(0, rows, 256):
                cosine = near[a:a + 256] @ model.vectors.T
                top = np.argpartition(-cosine, wanted - 1, axis=1)[:, :wanted]
                vote = np.maximum(np.take_along_axis(cosine, top, 1).astype(float), 1e-6) ** 4
                share = (vote * model.labels[top]).sum(1) / vote.sum(1)
                out[first + a:first + a + len(share)] = np.where(filled[a:a + 256], share, 0.0)
        return pa.array(np.clip(out, 0, 1))

    return score(text)
