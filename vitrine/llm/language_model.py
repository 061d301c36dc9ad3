"""Corpus language model by deleted interpolation.

A token's probability mixes three estimates: its share after the token before it, its
share of all tokens, and an equal share for every known type and one unknown.  How much
each counts depends on how often the context was seen.  The mixture weights come from
expectation-maximisation over all training documents, with each one's own n-grams deleted
from the counts.

Counts are exchanged in bulk.  Documents are dealt to blocks; a block asks once for each
distinct n-gram it holds, sending sorted hashes cut into key ranges.  Each range adds up
what all blocks sent and answers every block in the order it asked.  So a frequent word
costs one entry per block, not one per occurrence, and no task holds a whole vocabulary.
Within a block, only token numbers are held for all its texts; estimates are worked out for a
run of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import mix, slices, words
from vitrine.session import run_folder

#: Most documents and text of a block, about.
BLOCK_ROWS = 3000
BLOCK_BYTES = 16 << 20
#: Tokens whose estimates are worked out in one go, about; a longer document is not cut.
RUN_TOKENS = 1 << 17
LEVELS = 40
_STEPS_PER_E = 20
_END = np.uint64(0x5851F42D4C957F2C)
_ONE, _EVEN = np.uint64(1), np.uint64(0xFFFFFFFFFFFFFFFE)


class Tokens(NamedTuple):
    """Every token of a block in text order: document, own key and key with its context.
    ``keys`` lists the distinct keys; word, pair and context point into it."""

    doc: np.ndarray
    keys: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    context: np.ndarray


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order and the place of each value among them.  Sorts
    ``values`` itself, so a large array is not copied."""
    order = np.argsort(values)
    values.sort()
    new = np.zeros(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    where = np.empty(len(values), np.int32)
    where[order] = np.cumsum(new, dtype=np.int32)
    new[:1] = True
    return values[new], where


def _tokens(column: pa.Array) -> Tokens:
    """Lower-cased words of each text and its end, whose key also precedes first words."""
    own, both, docs = [], [], []
    for first, last, data, offsets in slices(column):
        found = words(data, offsets, lower=True)
        each = np.bincount(found.doc, minlength=last - first)
        word = np.insert(found.hashes, np.cumsum(each), _END) & _EVEN
        before = np.r_[_END & _EVEN, word[:-1]]
        own.append(word)
        both.append(mix(before * np.uint64(0x9E3779B97F4A7C15) + word) | _ONE)
        docs.append(np.repeat(np.arange(first, last, dtype=np.int32), each + 1))
    if not own:
        none = np.zeros(0, np.int32)
        return Tokens(none, np.zeros(0, np.uint64), none, none, none)
    values = np.concatenate(own + both)
    del own, both
    keys, where = _distinct(values)
    word, pair = np.split(where, 2)
    context = np.r_[np.searchsorted(keys, _END & _EVEN).astype(np.int32), word[:-1]]
    return Tokens(np.concatenate(docs), keys, word, pair, context)


def _runs(doc: np.ndarray) -> Iterator[slice]:
    """Tokens of whole documents, about ``RUN_TOKENS`` at a time."""
    start = 0
    while start < len(doc):
        end = int(np.searchsorted(doc, doc[min(start + RUN_TOKENS, len(doc)) - 1], "right"))
        yield slice(start, end)
        start = end


def _pack(values: np.ndarray) -> bytes:
    """Numbers with equal bytes side by side, which the shuffle's compression shrinks."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpack(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _ask(ranges: int):
    def run(block: pa.Table) -> pa.Table:
        tokens = _tokens(block.column("text").combine_chunks())
        known = block.column("training").to_numpy()[tokens.doc] if len(tokens.doc) else np.zeros(0, bool)
        counts = np.zeros(len(tokens.keys), np.int32)
        for at in (tokens.word, tokens.pair):
            np.add.at(counts, at[known], 1)
        part = (tokens.keys >> np.uint64(40)) * np.uint64(ranges) >> np.uint64(24)
        cuts = np.searchsorted(part, np.arange(ranges + 1))
        rows = [(k, _pack(np.diff(tokens.keys[a:b], prepend=np.uint64(0))), _pack(counts[a:b]))
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        part, keys, counts = zip(*rows) if rows else ((), (), ())
        return pa.table({"block": pa.array([block.column("block")[0].as_py()] * len(rows), pa.int64()),
                         "part": pa.array(part, pa.int64()), "keys": pa.array(keys, pa.binary()),
                         "counts": pa.array(counts, pa.binary())})
    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Total counts for each block in its own order; a row without a block has the
    range's number of tokens and types."""
    keys = [np.cumsum(_unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in asked.column("keys")]
    counts = np.concatenate([_unpack(c.as_py(), np.int32) for c in asked.column("counts")])
    distinct, where = _distinct(np.concatenate(keys))
    total = np.bincount(where, counts, len(distinct)).astype(np.int64)
    single = total[(distinct & _ONE) == 0]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    part = asked.column("part")[0].as_py()
    return pa.table({
        "block": pa.array([*asked.column("block").to_pylist(), None], pa.int64()),
        "part": pa.array([part] * (len(keys) + 1), pa.int64()),
        "totals": pa.array([*(_pack(t) for t in np.split(total[where], ends)), None], pa.binary()),
        "tokens": pa.array([0] * len(keys) + [int(single.sum())], pa.int64()),
        "types": pa.array([0] * len(keys) + [int((single > 0).sum())], pa.int64())})


def _totals(answers: pa.Table) -> np.ndarray:
    rows = sorted(zip(answers.column("part").to_pylist(), answers.column("totals").to_pylist()))
    return np.concatenate([_unpack(raw, np.int64) for _, raw in rows]) if rows else np.zeros(0, np.int64)


def _estimates(pair, context, word, size):
    """Context level and the estimates from the context and from the token alone."""
    level = np.minimum(np.log2(np.maximum(context, 0) + 1).astype(np.int64), LEVELS - 1)
    return level, pair / np.maximum(context, 1), word / max(size, 1)


def _held_out_cells(size: int):
    """Held-out tokens counted by context level and rounded logarithms of both estimates."""
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, total = _tokens(block.column("text").combine_chunks()), _totals(answers)
        training = block.column("training").to_numpy()
        cells, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for run in _runs(tokens.doc):
            wanted = training[tokens.doc[run]]
            doc = tokens.doc[run][wanted].astype(np.int64)
            left = []
            for name in ("pair", "context", "word"):
                at = getattr(tokens, name)[run][wanted]
                _, where, own = np.unique(doc * len(tokens.keys) + at, return_inverse=True, return_counts=True)
                left.append(np.maximum(total[at] - own[where], 0))
            level, near, far = _estimates(*left, size)
            steps = [np.where(p > 0, np.round(np.log(np.maximum(p, 1e-300)) * _STEPS_PER_E), 1).astype(np.int64)
                     for p in (near, far)]
            # The three numbers of a cell share one integer, which sorts faster than columns.
            for all_runs, found in zip((cells, counts), np.unique(
                    level << 32 | 1 - steps[0] << 16 | 1 - steps[1], return_counts=True)):
                all_runs.append(found)
        cells, where = _distinct(np.concatenate(cells))
        n = np.bincount(where, np.concatenate(counts), len(cells)).astype(np.int64)
        return pa.table({"level": cells >> 32, "near": 1 - (cells >> 16 & 0xFFFF), "far": 1 - (cells & 0xFFFF), "n": n})
    return run


def _mixture(cells: np.ndarray, types: int, rounds: int = 50) -> np.ndarray:
    """Weights (LEVELS x 3) by expectation-maximisation; a level takes over the weights
    of the one below as its start and keeps them when it has no held-out tokens."""
    weights = np.tile([0.0, 0.9, 0.1], (LEVELS, 1))
    for level in range(LEVELS):
        if level:
            weights[level] = weights[level - 1] if level > 1 else [0.3, 0.6, 0.1]
        rows = cells[cells[:, 0] == level]
        if not len(rows):
            continue
        shares = np.stack([*(np.where(rows[:, k] <= 0, np.exp(np.minimum(rows[:, k], 0) / _STEPS_PER_E), 0)
                             for k in (1, 2)), np.full(len(rows), 1 / (types + 1))], 1)
        mine = np.maximum(weights[level], [1e-3 if level else 0, 1e-3, 1e-3])
        for _ in range(rounds):
            parts = shares * mine
            mine = (parts / parts.sum(1, keepdims=True) * rows[:, 3:]).sum(0) / rows[:, 3].sum()
        mine = np.maximum(mine, [0, 0, 1e-6])
        weights[level] = mine / mine.sum()
    return weights


def _score(size: int, types: int, weights: np.ndarray):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, total = _tokens(block.column("text").combine_chunks()), _totals(answers)
        docs = block.num_rows
        known, base, score = np.zeros((3, docs))
        for run in _runs(tokens.doc):
            word = total[tokens.word[run]]
            level, near, far = _estimates(total[tokens.pair[run]], total[tokens.context[run]], word, size)
            mixed = weights[level, 0] * near + weights[level, 1] * far + weights[level, 2] / (types + 1)
            for sums, values in ((known, word > 0), (base, np.log10((word + 1) / (size + types + 1))),
                                 (score, np.log10(mixed))):
                sums += np.bincount(tokens.doc[run], values, docs)
        return pa.table({
            "doc_id": block.column("doc_id"), "held_out": pa.array(~block.column("training").to_numpy()),
            "n_tokens": np.bincount(tokens.doc, minlength=docs), "n_known": known.astype(np.int64),
            "train_tokens": np.full(docs, size), "base_score": base, "score": score})
    return run


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text, learnt from the rows where ``training`` holds.

    Tokens are runs of characters other than ASCII white space, A-Z in lower case, and one
    end per text; a missing text has only its end.  Returns doc_id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (add-one unigrams) and
    score.  Without training rows every token has the unknown type's probability.
    """
    folder = run_folder(documents.sparkSession, "ngram-counts")
    rows, text = documents.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    size = max(1, -(-rows // BLOCK_ROWS), -(-(text or 0) // BLOCK_BYTES))
    drawn = F.xxhash64("doc_id")
    blocks = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(training, F.lit(True)).alias("training"), F.pmod(drawn, F.lit(size)).alias("block"))
    (blocks.groupBy("block").applyInArrow(_ask(size), "block long, part long, keys binary, counts binary")
     .groupBy("part").applyInArrow(_answer, "block long, part long, totals binary, tokens long, types long")
     .write.parquet(f"{folder}/totals"))
    answers = documents.sparkSession.read.parquet(f"{folder}/totals")
    seen = answers.filter("block is null").agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = seen[0] or 0, seen[1] or 0
    answers = answers.filter("block is not null").select("block", "part", "totals")
    cells = (blocks.groupBy("block").cogroup(answers.groupBy("block"))
             .applyInArrow(_held_out_cells(tokens), "level long, near long, far long, n long")
             .groupBy("level", "near", "far").agg(F.sum("n")).collect())
    weights = _mixture(np.array([tuple(c) for c in cells], np.int64).reshape(-1, 4), types)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(tokens, types, weights), "doc_id long, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double")
