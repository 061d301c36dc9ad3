"""Spelling variants, linked vectors and whitening against brute force.  All words and
vectors are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import jobs, linked_vectors, spelling_variants, tiles, whitening

VECTORS = "vec_id long, embedding array<double>, node long, filter string, x int, mark string"


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter parts two words."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_brute_force(counts: dict[str, int], dominance: int = 5) -> dict:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best is not None and counts[best] >= dominance * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root] is not None:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def found_variants(frame) -> dict:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in frame.collect()}


def made_up_words(size: int) -> dict[str, int]:
    draw = random.Random(3)
    words = set()
    while len(words) < size:
        word = "".join(draw.choices("abé漢", k=draw.randint(1, 9)))
        words.add(word)
        if draw.random() < 0.5:
            words.add(word + draw.choice("ab"))
    return {word: int(5 ** draw.uniform(0, 5)) for word in sorted(words)}


@pytest.mark.parametrize("points", [spelling_variants.TILE_POINTS, 40])
def test_variants_match_brute_force(spark, monkeypatch, points):
    # With few code points a tile, most groups are cut into several pieces.
    monkeypatch.setattr(spelling_variants, "TILE_POINTS", points)
    counts = made_up_words(300)
    counts |= {"x" * 5000: 9, "x" * 5001: 60, "x" * 4999 + "y": 60}
    frame = spark.createDataFrame([(w, n, 1, "a") for w, n in counts.items()], "word string, n long, width int, near string")
    assert found_variants(spelling_variants.spelling_variants(frame)) == variants_by_brute_force(counts)


def test_variants_of_documents_with_slips(spark, tmp_out):
    draw = random.Random(5)
    stems = ["".join(draw.choices("abcdeÀé", k=draw.randint(5, 9))) for _ in range(40)]
    texts = [" ".join(draw.choices(stems, k=60)) + "; UPPER×case 123" for _ in range(120)] + [None, "", "x" * 9000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    counts = Counter()
    for number, text in enumerate(texts):
        letter = lambda c: c.isascii() and c.isalpha() or "À" <= c <= "ÿ"
        for run in "".join(c if letter(c) else " " for c in text or "").split():
            run = "".join(c.lower() if c.isascii() else c for c in run)
            mark = zlib.crc32(f"{number}:{run}".encode())
            if mark % 199 == 0:
                run = run[:mark % len(run)] + run[mark % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert found_variants(jobs.word_variants(spark, tmp_out)) == variants_by_brute_force(counts)


def test_no_words_give_no_variants(spark):
    assert not spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).collect()


def test_tiles_let_every_two_rows_of_a_group_meet_once(spark):
    rows = spark.createDataFrame([(g, i) for g, n in ((0, 30), (1, 3), (2, 1)) for i in range(n)], "g int, i int")
    met = Counter()
    groups = {}
    for r in tiles.in_tiles(rows, ["g"], rows["i"], 7).collect():
        groups.setdefault((r.g, r.tile), []).append(r)
    for (g, tile), members in groups.items():
        for a in members:
            for b in members:
                if a.i < b.i and (tile.a == tile.b or a.piece != b.piece):
                    met[g, a.i, b.i] += 1
    assert set(met.values()) == {1} and len(met) == 30 * 29 // 2 + 3


def clustered(seed: int, size: int = 24) -> np.ndarray:
    """A large group of like vectors, chains of small steps, and single ones."""
    draw = np.random.default_rng(seed)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    group = unit(draw.standard_normal(size)) + 0.06 * draw.standard_normal((120, size))
    chain = unit(np.cumsum(0.07 * draw.standard_normal((60, size)), 0) + unit(draw.standard_normal(size)))
    return np.concatenate([group, chain, draw.standard_normal((120, size))]) * draw.uniform(0.1, 9, (300, 1))


def links_by_brute_force(rows: np.ndarray, cosine: float) -> list[tuple]:
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    alike = rows @ rows.T >= cosine
    np.fill_diagonal(alike, False)
    root = np.arange(len(rows))
    for _ in range(len(rows)):
        root = np.minimum(root, np.where(alike, root, len(rows)).min(1))
    return [(i, int(alike[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(rows))]


@pytest.mark.parametrize("piece", [linked_vectors.PIECE, 16])
def test_links_match_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(linked_vectors, "PIECE", piece)
    rows = clustered(1)
    rows[200:210] = rows[5]
    frame = spark.createDataFrame([(i, v.tolist(), 1, "a", 2, "m") for i, v in enumerate(rows)], VECTORS)
    got = sorted(map(tuple, linked_vectors.linked_vectors(frame, missed=0.0).collect()))
    assert got == links_by_brute_force(rows, 0.9)


def test_filters_reach_the_promised_recall():
    draw = np.random.default_rng(2)
    one, other = draw.standard_normal((2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other = 0.9 * one + 0.19 ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    words = linked_vectors.code_words(50_000)
    cap = linked_vectors._cap(64, words, 0.9, 0.002)
    caught = [set(zip(*map(np.ndarray.tolist, linked_vectors.caught_by(rows, words, cap)))) for rows in (one, other)]
    assert len({row for row, _ in caught[0] & caught[1]}) >= 0.99 * 3000


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 0.0], [1e300, 2e300], [1.0, 2.0]]
    rows = [(i, v, 1, "a", 2, "m") for i, v in enumerate(vectors)] + [(9, [1.0, 2.0], 1, "a", 2, "m"), (None, [1.0, 2.0], 1, "a", 2, "m")]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in linked_vectors.linked_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    alone = {i: (0, i, True) for i in range(10)}
    assert got == alone | {0: (2, 0, True), 8: (2, 0, False), 9: (2, 0, False)}
    assert not linked_vectors.linked_vectors(spark.createDataFrame([], VECTORS)).collect()


def test_whitening_matches_a_dense_decomposition(spark):
    draw = np.random.default_rng(4)
    size = 40
    rows = draw.standard_normal((700, size)) * np.linspace(1, 1.5, size)
    rows = np.concatenate([rows, rows[:50]])
    vectors = [(i, v.tolist(), 1, "a", 2, "m") for i, v in enumerate(rows)]
    vectors += [(900, None, 1, "a", 2, "m"), (901, [float("nan")] * size, 1, "a", 2, "m"), (902, [1.0], 1, "a", 2, "m"),
                (None, rows[0].tolist(), 1, "a", 2, "m")]
    got = whitening.whitened_vectors(spark.createDataFrame(vectors, VECTORS)).collect()

    whole = np.floor(rows * 256).astype(int)
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * 751 and {r.n for r in got} == {700}
    white = np.zeros((len(rows), 4))
    for r in got:
        if r.vec_id is not None:
            white[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == ((n * whole[r.vec_id] - sums) ** 2).sum()
            assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
            assert r.identity_error < 1e-9
    true = (whole - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    assert np.allclose(white * np.sign((white * true).sum(0)), true, atol=1e-8)


def test_whitening_of_few_directions_and_of_nothing(spark):
    line = [(i, [float(i), 2.0 * i, 1.0], 1, "a", 2, "m") for i in range(5)]
    got = whitening.whitened_vectors(spark.createDataFrame(line, VECTORS)).collect()
    assert [r.component for r in got] == [1] * 5 and got[0].explained == pytest.approx(1)
    for rows in ([], line[:1], line[:1] * 3):
        assert not whitening.whitened_vectors(spark.createDataFrame(rows, VECTORS)).collect()


def test_deviations_beyond_64_bits_are_missing():
    axes = whitening.Axes(10 ** 6, np.array([0, 0]), np.zeros((2, 0)), np.zeros(0), 1.0, 0.0)
    assert whitening._deviations(np.array([[10 ** 6, 0], [3, 4]]), axes).to_pylist() == [None, 25 * 10 ** 12]
