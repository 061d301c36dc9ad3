"""Working memory of the functions that run in tasks.  All texts are made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm import language_model, toxicity

DOCUMENTS, WORDS = 1200, 500


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(1)
    return [" ".join(map(str, draw.integers(0, 5000, WORDS))) for _ in range(DOCUMENTS)]


def with_peak(function, *inputs):
    """The function's result and the most bytes that it held at a time."""
    tracemalloc.start()
    try:
        return function(*inputs), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_counting_ngrams_holds_one_piece_of_the_texts(texts):
    batch = pa.RecordBatch.from_pydict({"text": texts, "label": pa.array([0, 1] * (DOCUMENTS // 2), pa.int32())})
    (counts,), peak = with_peak(lambda: list(toxicity._bucket_counts(iter([batch]))))
    assert max(counts.column("clean").to_pylist()) <= DOCUMENTS // 2
    assert peak < 80e6


def test_language_model_holds_little_for_each_token(texts):
    tokens = DOCUMENTS * (WORDS + 1)
    block = pa.table({"doc_id": range(DOCUMENTS), "text": texts, "training": [True] * DOCUMENTS,
                      "block": pa.array([0] * DOCUMENTS, pa.int64())})
    language_model._ask(1)(block.slice(0, 1))  # fills the tables that words are hashed with
    asked, ask = with_peak(language_model._ask(1), block)
    answers = language_model._answer(asked)
    assert answers.column("tokens").to_pylist() == [0, tokens]
    answers = answers.slice(0, 1).select(["block", "part", "totals"])
    weights = np.tile([0.3, 0.6, 0.1], (language_model.LEVELS, 1))
    cells, fit = with_peak(language_model._held_out_cells(tokens), block, answers)
    _, score = with_peak(language_model._score(tokens, 5001, weights), block, answers)
    assert sum(cells.column("n").to_pylist()) == tokens
    assert max(ask, fit, score) < 100 * tokens
