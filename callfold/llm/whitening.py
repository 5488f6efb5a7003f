"""Whitening of vectors: uncorrelated components of variance one, the widest directions first.

Rows are orthogonalised by shifted CholeskyQR. Each pass over the table sums the products of all
columns (a matrix as small as the vectors are long), and its Cholesky factor makes the columns
nearly orthogonal by triangular solves. A small shift lets the first factor exist for nearly
dependent columns; two more passes remove what the shift and rounding left. The composed factor R
has the same singular values and right singular vectors as the centred table, so a small
decomposition of R gives the components. The covariance itself is never decomposed, which would
lose half of the digits.

Vectors hold whole numbers (see `fixed_point`), so their sums are exact and centring loses nothing,
however far the numbers lie from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfold.llm.rows import unused_name

#: Directions with less than this share of the largest spread are constant but for rounding.
NO_SPREAD = 1e-12

PASSES = 3


def fixed_point(vector: str | Column, scale: int, offset: int = 0) -> Column:
    """Floor of `scale` times each entry, plus `offset`, as ``array<bigint>``; null if any entry is null, NaN or infinite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("bigint")))


@dataclass(frozen=True)
class Whitening:
    """What was learned from a table: its size is that of a vector squared, whatever the table's."""

    n: int
    sums: np.ndarray  # of all vectors, per dimension
    components: np.ndarray  # unit vectors as columns, by falling variance
    variances: np.ndarray
    total_variance: float


def _rows(column: pa.Array, length: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), length)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sums of the vectors of the most frequent length (ties: the longest)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            for size in np.unique(sizes):
                rows = _rows(batch.column("vector").filter(pa.array(sizes == size)), size)
                columns = [np.full(size, size), np.arange(size), np.full(size, len(rows)), rows.sum(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["size", "at", "n", "total"])

    parts = vectors.select("vector", F.size("vector").alias("size")).mapInArrow(add, "size bigint, at bigint, n bigint, total bigint")
    totals = parts.groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    best = totals.groupBy("size", "n").agg(F.sort_array(F.collect_list(F.struct("at", "total"))).alias("totals"))
    found = best.orderBy(F.desc("n"), F.desc("size")).limit(1).collect()  # one row, as long as a vector
    return (found[0].n, np.array([t.total for t in found[0].totals])) if found else (0, np.zeros(0, np.int64))


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (rows * n - sums) / n  # whole numbers up to the division


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """`rows` times the inverse of an upper triangular factor, by forward substitution."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _gram(vectors: DataFrame, length: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The summed products of all columns, after `change` was applied to the rows."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = change(_rows(batch.column("vector"), length))
            total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "products": list(total)})

    parts = vectors.select("vector").mapInArrow(multiply, "i bigint, products array<double>")
    summed = parts.select("i", F.posexplode("products").alias("j", "p")).groupBy("i", "j").agg(F.sum("p").alias("p"))
    cells = summed.collect()  # one row for every two dimensions
    size = max((c.i for c in cells), default=-1) + 1
    out = np.zeros((size, size))
    for cell in cells:
        out[cell.i, cell.j] = cell.p
    return (out + out.T) / 2


def _factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor, of a slightly larger matrix if `shifted` or if the matrix itself has none."""
    size = len(gram)
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    shift = min(shift, 1e-8 * np.linalg.norm(gram, 2))
    try:
        return np.linalg.cholesky(gram + shifted * shift * np.eye(size)).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + max(shift, np.finfo(float).tiny) * np.eye(size)).T


def learn(vectors: DataFrame, vector_col: str = "vector") -> Whitening:
    """Learn the components of all vectors in `vector_col` (``array<bigint>``), repeated ones included.

    Null vectors, empty ones and those of another length than most take no part. Constant directions
    are no components, so a table with less than two different vectors has none. Four passes
    over the table; a few numbers for every two dimensions reach the driver.
    """
    vectors = vectors.select(F.col(vector_col).alias("vector")).where(F.size("vector") > 0)
    n, sums = _sums(vectors)
    length = len(sums)
    vectors = vectors.where(F.size("vector") == length)
    combined, factors = np.eye(length), []
    for number in range(PASSES if n else 0):

        def orthogonal(rows: np.ndarray, factors: Sequence[np.ndarray] = tuple(factors)) -> np.ndarray:
            rows = _centred(rows, n, sums)
            for factor in factors:
                rows = _solve(rows, factor)
            return rows

        gram = _gram(vectors, length, orthogonal)
        if not gram.any():  # all vectors are equal
            combined = np.zeros((length, length))
            break
        factors.append(_factor(gram, n, shifted=number == 0))
        combined = factors[-1] @ combined
    _, spread, directions = np.linalg.svd(combined if n else np.zeros((0, 0)))
    kept = spread > NO_SPREAD * spread.max(initial=0)
    variances = spread**2 / max(n, 1)
    return Whitening(n, sums, directions.T[:, kept], variances[kept], float(variances.sum()))


def _whitened(rows: np.ndarray, model: Whitening, most: int) -> np.ndarray:
    return _centred(rows, model.n, model.sums) @ model.components[:, :most] / np.sqrt(model.variances[:most])


def identity_error(vectors: DataFrame, model: Whitening, most: int, vector_col: str = "vector") -> float:
    """How far the covariance of the first `most` whitened components is from the identity, at its worst entry."""
    length = len(model.sums)
    vectors = vectors.select(F.col(vector_col).alias("vector")).where(F.size("vector") == length)
    if not length or not len(model.variances):
        return 0.0
    gram = _gram(vectors, length, lambda rows: _whitened(rows, model, most))
    return float(np.abs(gram / model.n - np.eye(len(gram))).max())


def _deviations(rows: np.ndarray, model: Whitening) -> list[Decimal]:
    """Sums of (n * x - sum)**2 over the dimensions, exact."""
    off = rows * model.n - model.sums
    if np.abs(off).max(initial=0) < (2**62 / max(1, off.shape[1])) ** 0.5:
        return list(map(Decimal, (off * off).sum(axis=1).tolist()))
    return [Decimal(sum(x * x for x in row)) for row in off.tolist()]


def whiten(
    df: DataFrame, model: Whitening, most: int, vector_col: str = "vector", whitened_col: str = "whitened", deviation_col: str = "deviation"
) -> DataFrame:
    """`df` with up to `most` whitened components of each vector, and its exact deviation from the mean.

    The deviation is the sum over the dimensions of (n * x - sum)**2, as ``decimal(38,0)``. Rows that
    `learn` leaves out get nulls. Existing columns of these names are replaced; all other columns and
    all rows stay, repeated rows too.
    """
    length = len(model.sums)

    @F.arrow_udf("struct<whitened:array<double>,deviation:decimal(38,0)>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            valid = np.asarray(batch.is_valid())
            rows = _rows(batch.drop_null(), length)
            parts = _whitened(rows, model, most)
            ends = np.concatenate([[0], np.cumsum(valid * parts.shape[1])]).astype(np.int32)
            whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(parts.ravel()))
            deviations = np.full(len(batch), None, object)
            deviations[valid] = _deviations(rows, model)
            yield pa.StructArray.from_arrays(
                [whitened, pa.array(deviations, pa.decimal128(38, 0))], ["whitened", "deviation"], mask=pa.array(~valid)
            )

    names = [c for c in df.columns if c.lower() not in (whitened_col.lower(), deviation_col.lower())]
    both = unused_name(df, "whitening")
    usable = F.when(F.size(vector_col) == length, F.col(vector_col)) if length else F.lit(None).cast("array<bigint>")
    found = df.select(*names, apply(usable).alias(both))
    return found.select(*names, F.col(f"{both}.whitened").alias(whitened_col), F.col(f"{both}.deviation").alias(deviation_col))
