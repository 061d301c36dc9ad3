"""Document fingerprints: a Merkle tree over sections, paragraphs and passages.

A text is cut into sections (at blank lines, or every eight lines), paragraphs (lines) and
passages (32 characters).  Each node's hash covers its children's, so equal roots mean
equal texts, and comparing two trees only descends where branches differ.

The tree is written as text: the root's 32 hexadecimal digits, then for each section ``/``
and its 16 digits, for each of its paragraphs ``.`` and 16 digits, and 8 for each passage.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PASSAGE = 32
SECTION_LINES = 8
_DIGITS = 8
_NODE = 16


def _sections(text: str) -> list[list[str]]:
    sections: list[list[str]] = [[]]
    for line in text.split("\n"):
        if not line.strip() or len(sections[-1]) == SECTION_LINES:
            sections.append([])
        sections[-1].append(line)
    return [s for s in sections if s]


def _digest(raw: bytes) -> bytes:
    return blake2b(raw, digest_size=16).digest()


def tree(text: str) -> str:
    """The fingerprint of one text."""
    sections, out = [], []
    for section in _sections(text):
        paragraphs, lines = [], []
        for line in section:
            raw = line.encode("utf-32-le")
            passages = [_digest(raw[i:i + 4 * PASSAGE]) for i in range(0, len(raw), 4 * PASSAGE)]
            paragraphs.append(_digest(b"".join(passages)))
            lines.append("." + paragraphs[-1].hex()[:_NODE] + "".join([p.hex()[:_DIGITS] for p in passages]))
        sections.append(_digest(b"".join(paragraphs)))
        out.append("/" + sections[-1].hex()[:_NODE] + "".join(lines))
    return _digest(b"".join(sections)).hex() + "".join(out)


def _unshared(left: list[str], right: list[str], digits: int) -> tuple[list[str], list[str]]:
    """Branches of each side without an equal on the other, told by their first digits."""
    def rest(branches: list[str], others: list[str]) -> list[str]:
        known = Counter(b[:digits] for b in others)
        out = []
        for branch in branches:
            if known[branch[:digits]]:
                known[branch[:digits]] -= 1
            else:
                out.append(branch)
        return out

    return rest(left, right), rest(right, left)


def alike(left: str, right: str) -> float:
    """Share of passages that two trees have in common; 1 only for equal roots."""
    if left[:32] == right[:32]:
        return 1.0
    sides = left.split("/")[1:], right.split("/")[1:]
    total = sum(len(b) - _NODE - b.count(".") * (_NODE + 1) for side in sides for b in side) // _DIGITS
    sides = _unshared(*sides, _NODE)
    sides = _unshared(*([p for b in side for p in b.split(".")[1:]] for side in sides), _NODE)
    sides = _unshared(*([b[i:i + _DIGITS] for b in side for i in range(_NODE, len(b), _DIGITS)] for side in sides), _DIGITS)
    return min(1 - (len(sides[0]) + len(sides[1])) / total, 1 - 1e-9) if total else 0.0


def _out_of_order(left: list[str], right: list[str]) -> list[int]:
    """Places on the right outside a longest common subsequence.  Each row of its table is
    one integer whose zero bits mark where the length grows."""
    places: dict[str, int] = {}
    for place, branch in enumerate(right):
        places[branch] = places.get(branch, 0) | 1 << place
    full = (1 << len(right)) - 1
    rows = [full]
    for branch in left:
        met = rows[-1] & places.get(branch, 0)
        rows.append((rows[-1] + met | rows[-1] - met) & full)
    out, row, place = [], len(left), len(right) - 1
    while place >= 0:
        if rows[row] >> place & 1:
            out.append(place)
            place -= 1
        else:
            row -= 1
            if rows[row] >> place & 1:
                place -= 1
    return out[::-1]


def edited_paragraphs(left: str, right: str) -> list[int]:
    """Numbers (from 0) of the right text's paragraphs that are new, changed or moved against
    the left text.  Equal sections at either end are not entered."""
    if left[:32] == right[:32]:
        return []
    one, two = left.split("/")[1:], right.split("/")[1:]
    first = 0
    while one and two and one[0][:_NODE] == two[0][:_NODE]:
        first += two[0].count(".")
        one, two = one[1:], two[1:]
    while one and two and one[-1][:_NODE] == two[-1][:_NODE]:
        one, two = one[:-1], two[:-1]
    sides = ([p[:_NODE] for b in side for p in b.split(".")[1:]] for side in (one, two))
    return [first + place for place in _out_of_order(*sides)]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; a missing text counts as empty."""
    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([tree(value.as_py() or "") for value in column], pa.string())
    return run(text)


def likeness(left: Column, right: Column) -> Column:
    """How much of two fingerprinted texts is the same, from 0 to 1; NULL if either is missing."""
    @F.arrow_udf("double")
    def run(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array([alike(a, b) if a is not None and b is not None else None
                         for a, b in zip(one.to_pylist(), two.to_pylist())], pa.float64())
    return run(left, right)


def edits(left: Column, right: Column) -> Column:
    """Numbers of the second text's new, changed or moved paragraphs (array<int>)."""
    @F.arrow_udf("array<int>")
    def run(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array([edited_paragraphs(a, b) if a is not None and b is not None else None
                         for a, b in zip(one.to_pylist(), two.to_pylist())], pa.list_(pa.int32()))
    return run(left, right)
