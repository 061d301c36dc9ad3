"""Whitening of embeddings along their leading principal axes.

The axes are eigenvectors of the covariance matrix, found without building that matrix.  A
pass over the table multiplies it with a few columns Q at once: every task centres its rows X
and returns X'(XQ).  Passes are combined by the Chebyshev recurrence into a polynomial that is
small on the unwanted part of the spectrum and grows steeply above it, so each round turns the
columns towards the leading axes.  QR then makes them orthonormal, and Rayleigh-Ritz splits
them into single axes.  Rounds end when the residuals certify the axes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import run_folder

#: Bytes of one stored block, columns beyond the wanted axes, and passes of one round.
BLOCK = 4 << 20
SPARE = 28
DEGREE = 8
#: Largest error of an axis, as the sine of its angle to the true one.
ERROR = 1e-12
#: Bytes of partial results that are added up without grouping them first.
DIRECT = 64 << 20
_LONGEST = float(2 ** 40)


@dataclass(frozen=True)
class Axes:
    """Number of distinct vectors and their sums, leading axes (as columns) with their
    variances in falling order, the variance of all dimensions together, and the largest
    entry by which the whitened vectors' covariance differs from the identity."""

    count: int
    sums: np.ndarray
    columns: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    @property
    def weights(self) -> np.ndarray:
        """Columns that turn a centred vector into whitened numbers."""
        return self.columns / np.sqrt(self.variances)


def whole_numbers(vector: Column, scale: int) -> Column:
    """Every entry times ``scale``, rounded down; NULL for a vector that is NULL or empty or
    has NULL or non-finite entries.  Results beyond 2**40 are set to that."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    limited = lambda c: F.greatest(F.lit(-_LONGEST), F.least(F.lit(_LONGEST), c.cast("double") * scale))
    return F.when(sound, F.transform(vector, lambda c: F.floor(limited(c)).cast("long")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


@dataclass(frozen=True)
class _Blocks:
    """Distinct vectors as blocks of numbers in a written table."""

    table: DataFrame
    size: int
    files: int

    def total(self, part: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray:
        """Sum over all vectors of what ``part`` returns for some of them, as numbers of
        ``kind``.  Every task adds up its own results.  If there are too many for the
        driver, groups of them are added up first."""
        size = self.size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for block in batch.column(0):
                    got = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, size))
                    total = got if total is None else total + got
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["total"])

        def joined(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(one.as_buffer(), kind) for one in table["total"])
            return pa.table({"total": pa.array([total.tobytes()], pa.binary())})

        shape = part(np.zeros((1, size), np.int64)).shape
        width = 8 * int(np.prod(shape))
        totals = self.table.mapInArrow(run, "total binary")
        if self.files * width > DIRECT:
            group = F.pmod(F.spark_partition_id(), F.lit(max(1, DIRECT // width)))
            totals = totals.groupBy(group).applyInArrow(joined, "total binary")
        return sum(np.frombuffer(row["total"], kind) for row in totals.collect()).reshape(shape)


def _stored(vectors: DataFrame, size: int) -> _Blocks:
    """Write the distinct vectors of column ``x`` to the shared folder."""
    rows = max(1, BLOCK // (8 * size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _matrix(batch.column(0), size)
            blocks = [numbers[a:a + rows].tobytes() for a in range(0, len(numbers), rows)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["rows"])

    spark = vectors.sparkSession
    folder = run_folder(spark, "vectors")
    vectors.select("x").distinct().mapInArrow(run, "rows binary").write.parquet(folder)
    table = spark.read.schema("rows binary").parquet(folder)
    return _Blocks(table, size, len(table.inputFiles()))


def _least_variance(times: Callable[[np.ndarray], np.ndarray], size: int) -> float:
    """A lower bound of the variances along all axes, estimated in a few Lanczos steps."""
    start = np.random.default_rng(1).standard_normal(size)
    basis, main, side = [start / np.linalg.norm(start)], [], []
    for _ in range(min(DEGREE, size)):
        ahead = times(basis[-1][:, None])[:, 0]
        main.append(float(basis[-1] @ ahead))
        for _ in range(2):
            ahead -= np.array(basis).T @ (np.array(basis) @ ahead)
        side.append(float(np.linalg.norm(ahead)))
        if side[-1] <= 1e-12 * abs(main[0]):
            break
        basis.append(ahead / side[-1])
    values, vectors = np.linalg.eigh(np.diag(main) + np.diag(side[:-1], 1) + np.diag(side[:-1], -1))
    return max(0.0, float(values[0] - side[-1] * abs(vectors[-1, 0])))


def _filtered(times: Callable[[np.ndarray], np.ndarray], columns: np.ndarray, ahead: np.ndarray,
              low: float, high: float, top: float) -> np.ndarray:
    """The columns after a Chebyshev polynomial of the covariance that stays small between
    ``low`` and ``high`` and is 1 at ``top``.  ``ahead`` is the covariance times the columns."""
    middle, reach = (low + high) / 2, (high - low) / 2
    first = scale = reach / (top - middle)
    before, now = columns, (ahead - middle * columns) * (scale / reach)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - middle * now) * (2 * following / reach) - scale * following * before
        scale = following
    return now


def leading_axes(vectors: DataFrame, size: int, wanted: int = 4) -> Axes:
    """The ``wanted`` leading principal axes of the distinct vectors in column ``x``
    (array<long>, each of ``size`` entries); fewer if they vary in fewer directions, none if
    there are no two different vectors."""
    blocks = _stored(vectors, size)
    if not blocks.table.head(1):
        return Axes(0, np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    count, *sums = blocks.total(lambda rows: np.r_[len(rows), rows.sum(0)], np.int64).tolist()
    sums = np.array(sums)
    mean = sums / count
    total = float(blocks.total(lambda rows: np.array([((rows - mean) ** 2).sum()]))[0]) / count
    if not total:
        return Axes(count, sums, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)

    def times(columns: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ columns)
        return blocks.total(part) / count

    random = np.random.default_rng(0)
    columns, _ = np.linalg.qr(random.standard_normal((size, min(size, wanted + SPARE))))
    low, last = None, np.inf
    while True:
        ahead = times(columns)
        values, turn = np.linalg.eigh((columns.T @ ahead + ahead.T @ columns) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        columns, ahead = columns @ turn, ahead @ turn
        found = min(wanted, int((values > 1e-12 * values[0]).sum()))
        residual = np.linalg.norm(ahead - columns * values, axis=0)[:found]
        # A residual r turns an axis by at most about r over the distance to the next variance.
        gaps = [min(np.abs(np.delete(values, k) - values[k]), default=values[k]) for k in range(found)]
        error = float((residual / np.maximum(gaps, 1e-300)).max())
        rounding = 16 * np.finfo(float).eps * float(values[0])
        if columns.shape[1] == size or error <= ERROR or residual.max() <= rounding:
            break
        if error > last / 4:
            # Variances lie too close together for these columns, so add as many again.
            more = random.standard_normal((size, min(columns.shape[1], size - columns.shape[1])))
            columns, last = np.linalg.qr(np.hstack([columns, more]))[0], np.inf
            continue
        last = error
        low = min(values[-1], _least_variance(times, size) if low is None else low)
        columns, _ = np.linalg.qr(_filtered(times, columns, ahead, low, max(values[-1], low + rounding), values[0]))

    columns, values = columns[:, :found], values[:found]
    weights = columns / np.sqrt(values)

    def products(rows: np.ndarray) -> np.ndarray:
        white = np.c_[(rows - mean) @ weights, np.ones(len(rows))]
        return white.T @ white

    moments = blocks.total(products) / count
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return Axes(count, sums, columns, values, total, float(np.abs(covariance - np.eye(found)).max()))


def _deviations(rows: np.ndarray, axes: Axes) -> pa.Array:
    """Sum over dimensions of (count * x - sum) ** 2, exact; NULL beyond 64 bits."""
    most = max(int(np.abs(rows).max(initial=0)) * axes.count, int(np.abs(axes.sums).max(initial=0)))
    if rows.shape[1] * (2 * most) ** 2 >= 1 << 63:
        rows = rows.astype(object)
    total = ((axes.count * rows - axes.sums) ** 2).sum(1)
    return pa.array([v if v < 1 << 63 else None for v in total.tolist()], pa.int64())


def whitened_vectors(vectors: DataFrame, scale: int = 256, wanted: int = 4) -> DataFrame:
    """Every vector of ``embedding`` along the leading axes of all distinct vectors: one row
    per ``vec_id`` and ``component`` (from 1, by falling variance).

    Entries are scaled by ``scale`` and rounded down first.  ``n`` is the number of distinct
    vectors, ``deviation`` the exact sum of squares of n * x - sum (NULL beyond 64 bits),
    ``whitened`` the coordinate over the axis's standard deviation, ``explained`` the axis's
    share of all variance, and ``identity_error`` how far the whitened vectors' covariance is
    from the identity.  Vectors that are NULL or empty or have NULL or non-finite entries are
    left out, and so are those of another size than most.  Without two different vectors the
    result is empty.  Repeated rows stay repeated.
    """
    rows = (vectors.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("x")).filter("x is not null"))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    size = sizes[0]["size"] if sizes else 1
    rows = rows.filter(F.size("x") == size)
    axes = leading_axes(rows, size, wanted)
    found = len(axes.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if found else ():
            numbers = _matrix(batch.column("x"), size)
            each = np.repeat(np.arange(len(numbers)), found)
            component = np.tile(np.arange(found), len(numbers))
            white = (numbers - axes.sums / axes.count) @ axes.weights
            same = lambda value: pa.array(np.full(len(each), value))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array((component + 1).astype(np.int32)),
                same(axes.count), _deviations(numbers, axes).take(pa.array(each)), pa.array(white.ravel()),
                pa.array((axes.variances / axes.total)[component]), same(axes.identity_error)],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                "explained double, identity_error double")
