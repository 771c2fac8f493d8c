"""Whitening of embeddings by exact covariances.

Vectors are scaled to whole numbers, so that every sum is exact and does not depend on how rows are
dealt to tasks. The covariance of two dimensions follows from three variances (polarisation):
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. So only squares are added up, of each dimension and of
the sum of each pair, after taking off a whole number close to the mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import staged, unused_name

#: A vector entry c counts as the whole number floor(SCALE * c).
SCALE = 256.0
#: Vectors that are looked at together.
ROWS = 2048
#: Exact sums leave the tasks in parts of so many bits: whole numbers of any size, added up as longs.
PART_BITS = 40


class Whitening(NamedTuple):
    """What whitening needs: ``n`` vectors were fitted, ``sums`` are theirs per dimension; components in columns."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def whole_numbers(vector: str = "embedding") -> Column:
    """The vector as whole numbers; null if it is null or holds nulls, NaN or infinities."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double")) != float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """An Arrow column of lists of ``size`` numbers as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def parts(totals: dict[int, int]) -> pa.RecordBatch:
    """Whole numbers of any size by key, as rows (key, part, value); the last part carries the sign."""
    rows = []
    for key, total in totals.items():
        part = 0
        while not -(1 << PART_BITS) <= total < 1 << PART_BITS:
            rows.append((key, part, total & ((1 << PART_BITS) - 1)))
            total, part = total >> PART_BITS, part + 1
        rows.append((key, part, total))
    keys, numbers, values = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(numbers, pa.int32()), pa.array(values, pa.int64())], names=["key", "part", "value"])


def exact_sums(df: DataFrame, column: str, add, size: int) -> dict[int, int]:
    """Exact totals by key over all rows; ``add`` turns a matrix of whole numbers into the totals of each key in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, int] = {}
        for batch in batches:
            for lo in range(0, len(batch), ROWS):
                for key, total in enumerate(add(matrix(batch.column(0).slice(lo, ROWS), size))):
                    totals[key] = totals.get(key, 0) + int(total)
        yield parts(totals)

    found = df.select(column).mapInArrow(run, "key long, part int, value long").groupBy("key", "part").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    out: dict[int, int] = {}
    for key, part, value in found.collect():  # a few rows for each pair of dimensions, however many vectors
        out[key] = out.get(key, 0) + (int(value) << PART_BITS * part)
    return out


def exact(x: np.ndarray, factor: int = 1) -> np.ndarray:
    """``x`` in a type that holds sums of ``factor`` of its products exactly: longs if they can, else Python's numbers."""
    largest = max(abs(int(x.max())), abs(int(x.min()))) if x.size else 0
    return x if factor * largest * largest < 1 << 62 else x.astype(object)


def column_sums(x: np.ndarray) -> np.ndarray:
    return exact(x, len(x)).sum(axis=0)


def square_sums(centre: np.ndarray):
    """Squares of each centred dimension, then of the sum of each pair (0, 1), (0, 2) ... (1, 2) ..., added up over the rows."""
    def add(x: np.ndarray) -> list[int]:
        far = x.size and max(abs(int(x.max())), abs(int(x.min()))) >= 1 << 61
        y = x.astype(object) - centre.astype(object) if far else x - centre
        y = np.ascontiguousarray(exact(y, 4 * len(y)).T)
        out = list((y * y).sum(axis=1))
        for i in range(len(y) - 1):
            both = y[i] + y[i + 1:]
            out.extend((both * both).sum(axis=1))
        return out
    return add


def common_length(df: DataFrame, column: str) -> int:
    """The length that most vectors have (the greatest of equally frequent ones); 0 without vectors."""
    most = df.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def fit_whitening(numbers: DataFrame, column: str, size: int) -> Whitening:
    """Fit to a written table of different vectors of ``size`` whole numbers in ``column``.

    The driver holds one number per pair of dimensions, as the eigenvectors need them together.
    """
    n = numbers.count()
    sums = exact_sums(numbers, column, column_sums, size)
    sums = [sums.get(k, 0) for k in range(size)]
    centre = [s // max(n, 1) for s in sums]
    squares = exact_sums(numbers, column, square_sums(np.array(centre, np.int64)), size)
    rest = [s - n * c for s, c in zip(sums, centre)]  # sums of the centred numbers

    def variance(total: int, of_sums: int) -> int:  # times n squared
        return n * total - of_sums * of_sums

    single = [variance(squares.get(i, 0), rest[i]) for i in range(size)]
    covariance = np.zeros((size, size))
    key = size
    for i in range(size):
        covariance[i, i] = single[i] / max(n * n, 1)
        for j in range(i + 1, size):
            both = variance(squares.get(key, 0), rest[i] + rest[j])
            covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / max(2 * n * n, 1)
            key += 1
    variances, components = np.linalg.eigh(covariance)
    return Whitening(n, sums, variances[::-1].clip(0), components[:, ::-1], float(np.trace(covariance)))


def projection(model: Whitening, components: int) -> tuple[np.ndarray, np.ndarray]:
    """(centre, factors) of the first ``components``; a component without variance has NaN factors."""
    e = model.variances[:components]
    spread = e > model.total_variance * len(model.sums) * np.finfo(float).eps
    scale = np.where(spread, 1 / np.sqrt(np.where(spread, e, 1)), np.nan)
    return np.array([s / max(model.n, 1) for s in model.sums]), model.components[:, :components] * scale


def identity_error(numbers: DataFrame, column: str, model: Whitening, components: int) -> float | None:
    """The largest absolute entry of the whitened vectors' measured covariance minus the identity; None without variance."""
    centre, factors = projection(model, components)
    factors = factors[:, ~np.isnan(factors[0])] if factors.size else factors[:, :0]
    width = factors.shape[1]
    if not width:
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for lo in range(0, len(batch), ROWS):
                white = (matrix(batch.column(0).slice(lo, ROWS), len(centre)) - centre) @ factors
                total += white.T @ white
        yield pa.RecordBatch.from_pydict({"key": np.arange(width * width), "value": total.ravel()})

    sums = numbers.select(column).mapInArrow(run, "key long, value double").groupBy("key").agg(F.sum("value")).collect()
    measured = np.zeros(width * width)
    for key, value in sums:
        measured[key] = value / model.n
    return float(np.abs(measured - np.eye(width).ravel()).max())


def deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """The sum over all dimensions of (n * x - sum of the dimension) squared; null beyond 64 bits."""
    sums = np.array([float(s) for s in model.sums])
    rough = ((x * float(model.n) - sums) ** 2).sum(axis=1)
    fits = rough < 2.0 ** 62
    if all(abs(s) < 1 << 62 for s in model.sums):
        off = np.where(fits[:, None], x, 0) * np.int64(model.n) - np.array(model.sums, np.int64)
    else:
        off = (x.astype(object) * model.n - np.array(model.sums, object)) * fits[:, None]
    return pa.array((off * off).sum(axis=1).astype(np.int64) if len(x) else np.zeros(0, np.int64), mask=~fits)


def whiten(df: DataFrame, components: int = 4, vector: str = "embedding") -> DataFrame:
    """The other columns of ``df``, once for each of the first ``components`` of its vector.

    Adds ``component`` (from 1, by falling variance), ``n`` (different vectors, as whole numbers, that were fitted),
    ``deviation`` (see ``deviations``), ``whitened`` (the centred vector along the component, scaled to variance 1),
    ``explained`` (the component's share of all variance) and ``identity_error``. Rows are left out if their vector
    is null, empty, holds nulls, NaN or infinities, or has another length than most. Equal vectors are fitted once.
    A component without variance has null ``whitened``; ``explained`` is null if nothing varies.
    Other columns of these names are replaced.
    """
    column = unused_name(df, "numbers")
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = [c for c in df.columns if c != vector and c.lower() not in added]
    rows = df.withColumn(column, whole_numbers(vector)).where(F.col(column).isNotNull() & (F.size(column) > 0))
    different = staged(rows.select(column).distinct(), "different_vectors")
    size = common_length(different, column)
    different = different.where(F.size(column) == size)
    model = fit_whitening(different, column, size)
    error = identity_error(different, column, model, components)
    centre, factors = projection(model, components)
    width = factors.shape[1]
    explained = [float(e) / model.total_variance if model.total_variance else None for e in model.variances[:width]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), ROWS):
                part = batch.slice(lo, ROWS)
                x = matrix(part.column(len(part.columns) - 1), size)
                white = ((x - centre) @ factors).ravel()
                row = pa.array(np.repeat(np.arange(len(part)), width))
                new = [pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(part))), pa.array(np.full(len(row), model.n)),
                       deviations(x, model).take(row), pa.array(white, mask=np.isnan(white)), pa.array(explained * len(part), pa.float64()),
                       pa.array([error] * len(row), pa.float64())]
                yield pa.RecordBatch.from_arrays([c.take(row) for c in part.columns[:-1]] + new, names=[*kept, *added])

    schema = df.select(*kept).schema
    for name, kind in zip(added, ("integer", "long", "long", "double", "double", "double")):
        schema = schema.add(name, kind)
    return rows.where(F.size(column) == size).select(*kept, column).mapInArrow(run, schema)
