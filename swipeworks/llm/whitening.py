"""Whitening embeddings: uncorrelated components of variance one.

Vectors are scaled to whole numbers, so that all sums over them are exact and
don't depend on how the rows are spread.  The scatter of the distinct vectors
about their mean is factored by Cholesky's method with pivoting.  One-sided
Jacobi rotations then make the factor's columns orthogonal: their squared
lengths are the eigenvalues of the covariance, and the columns, brought to
length one, its components.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeworks.session import store

SCALE = 256
COMPONENTS = 4
MOST = (1 << 63) - 1


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, one column for each unit of rank, longest pivots first."""
    rest, factor = np.array(matrix, float), []
    limit = np.finfo(float).eps * len(rest) * max(rest.diagonal().max(initial=0.0), 0.0)
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= limit:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        # A used pivot has nothing left; rounding must not bring it back.
        rest[pivot], rest[:, pivot] = 0.0, 0.0
        factor.append(column)
    return np.array(factor).reshape(-1, len(rest)).T


def jacobi_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to each other.

    In every round each column meets another one, as in a tournament, so all
    pairs of a round turn at once.
    """
    columns = np.array(factor, float)
    width = columns.shape[1]
    if width < 2:
        return columns
    if width % 2:
        columns = np.column_stack([columns, np.zeros(len(columns))])
    seats = np.arange(columns.shape[1])
    half = len(seats) // 2
    for _ in range(sweeps):
        turned = False
        for _ in range(len(seats) - 1):
            a, b = seats[:half], seats[half:][::-1]
            left, right = columns[:, a], columns[:, b]
            own, other, both = (left * left).sum(0), (right * right).sum(0), (left * right).sum(0)
            turn = np.abs(both) > 1e-16 * np.sqrt(own * other)
            if turn.any():
                turned |= bool((np.abs(both) > 4e-16 * np.sqrt(own * other)).any())
                slope = (other - own) / np.where(turn, 2 * both, 1.0)
                tangent = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
                cosine = 1 / np.hypot(1.0, tangent)
                columns[:, a], columns[:, b] = (cosine * (left - tangent * right), cosine * (right + tangent * left))
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if not turned:
            break
    return columns[:, :width] if width == columns.shape[1] else columns[:, np.argsort(-(columns ** 2).sum(0))[:width]]


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit columns) of up to ``most`` components with any variance, largest first."""
    columns = jacobi_columns(pivoted_cholesky(covariance))
    values = (columns ** 2).sum(axis=0)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > 0]
    return values[order], columns[:, order] / np.sqrt(values[order])


def matrix_of(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers; floats hold them exactly while all sums stay below 2^53."""
    largest = max(int(rows.max(initial=0)), -int(rows.min(initial=0)))
    if largest * largest * len(rows) < 1 << 53:
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64)
    return rows.T.astype(object) @ rows.astype(object)


def summed(vectors: DataFrame, size: int, function: Callable[[np.ndarray], np.ndarray], exact: bool = True) -> np.ndarray:
    """The sum of ``function`` over blocks of all vectors; tasks add their own blocks first."""
    kind = "decimal(38,0)" if exact else "double"

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = function(matrix_of(batch.column("x"), size)).ravel().astype(object if exact else float)
                total = part if total is None else total + part
        if total is not None:
            values = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0)) if exact else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], names=["place", "value"])
    rows = (vectors.select("x").mapInArrow(run, f"place bigint, value {kind}").groupBy("place")
            .agg(F.sum("value").cast(kind).alias("value")).orderBy("place").collect())
    return np.array([int(r["value"]) if exact else r["value"] for r in rows], object if exact else float)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Each row's exact sum of ``(n * x - sums)^2``; None where a long can't hold it."""
    largest = n * max(int(x.max(initial=0)), -int(x.min(initial=0))) + max(map(abs, sums))
    if largest * largest * len(sums) <= MOST:
        return ((n * x - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
    return [v if v <= MOST else None for v in ((n * x.astype(object) - sums) ** 2).sum(axis=1)]


def whiten(vectors: DataFrame, scale: int = SCALE, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of every vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Entries are scaled and rounded down.  Mean and covariance are those of the
    ``n`` distinct vectors, so copies carry no weight.  ``deviation`` is the
    squared distance from the mean times n^2, ``explained`` the component's
    share of the variance, and ``identity_error`` the largest difference
    between the measured covariance of the whitened vectors and the identity.

    Vectors that are null, empty or hold a null or non-finite entry are left
    out, and so are those of another than the most frequent length.  Rows that
    repeat a vec_id are kept apart.  There are fewer components when the
    vectors span fewer dimensions, and none, hence no rows, when all are equal.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("bigint"))
    rows = vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", x.alias("x"))
    distinct = store(rows.select("x").distinct(), "distinct-vectors")
    kind = dict(vectors.dtypes)["vec_id"]
    schema = (f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = lengths["size"], lengths["count"]
    rows, distinct = rows.where(F.size("x") == size), distinct.where(F.size("x") == size)

    sums = summed(distinct, size, lambda block: block.astype(object).sum(axis=0) if np.abs(block).max() >> 40 else block.sum(axis=0))
    # Centred at the nearest whole vector, products stay whole; what is left of the mean is taken off exactly.
    centre = np.array([(2 * int(s) + n) // (2 * n) for s in sums], np.int64)
    scatter = summed(distinct, size, lambda block: exact_products(block - centre)).reshape(size, size)
    rest = sums - n * centre.astype(object)
    covariance = ((n * scatter - np.outer(rest, rest)) / (n * n)).astype(float)
    values, directions = principal_components(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    mean = (rest / n).astype(float)

    def project(block: np.ndarray) -> np.ndarray:
        return ((block - centre) - mean) @ directions / np.sqrt(values)

    def products(block: np.ndarray) -> np.ndarray:
        white = project(block)
        return white.T @ white
    measured = summed(distinct, size, products, exact=False).reshape(len(values), -1) / n
    error = float(np.abs(measured - np.eye(len(values))).max())
    explained = values / covariance.trace()

    def run(batches):
        for batch in batches:
            block, many = matrix_of(batch.column("x"), size), len(values)
            if not len(block):
                continue
            each = pa.array(np.repeat(np.arange(len(block)), many))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(block))),
                 pa.array(np.full(len(each), n)), pa.array(deviations(block, n, sums), pa.int64()).take(each),
                 pa.array(project(block).ravel()), pa.array(np.tile(explained, len(block))), pa.array(np.full(len(each), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return rows.mapInArrow(run, schema)
