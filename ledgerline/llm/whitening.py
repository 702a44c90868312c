"""Whiten embeddings: leading principal components of a table of vectors, by the Jacobi-Davidson method.

The covariance matrix is never formed.  All the method asks for is its product with a few vectors, which is a sum over
rows: every task centres its vectors, multiplies and adds up, and only sums leave it.  The driver holds a few vectors of
the embeddings' length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sinks.tables import checkpoint_root

#: Vectors of a block, the unit in which they are kept and multiplied.
BLOCK_ROWS = 4096
#: MINRES steps for a correction; each is one pass over all rows, shared by all corrections.
INNER_STEPS = 5
_MOST_ROUNDS = 100

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``basis``."""
    norms = np.linalg.norm(new, axis=0)
    new = new[:, norms > 0] / norms[norms > 0]
    for _ in range(2):  # the second time removes what rounding left of the basis
        new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one a column, after a few MINRES steps taken side by side.

    The Lanczos vectors of a column turn its system into a small tridiagonal one, solved in the least-squares sense.
    """
    size = np.linalg.norm(right, axis=0)
    lanczos = [right / np.where(size > 0, size, 1)]
    diagonal, beside = [], []
    for _ in range(steps):
        new = product(lanczos[-1])
        diagonal.append(np.einsum("ij,ij->j", lanczos[-1], new))
        for _ in range(2):
            for old in lanczos:
                new = new - old * np.einsum("ij,ij->j", old, new)
        norm = np.linalg.norm(new, axis=0)
        norm = np.where(norm > 1e-12 * np.abs(diagonal).max(initial=1e-300), norm, 0)
        beside.append(norm)
        lanczos.append(new / np.where(norm > 0, norm, np.inf))
    out = np.zeros_like(right)
    for j in range(right.shape[1]):
        tridiagonal = np.zeros((steps + 1, steps))
        for i in range(steps):
            tridiagonal[i, i], tridiagonal[i + 1, i] = diagonal[i][j], beside[i][j]
            if i:
                tridiagonal[i - 1, i] = beside[i - 1][j]
        weights = np.linalg.lstsq(tridiagonal, size[j] * np.eye(steps + 1)[0], rcond=1e-12)[0]
        out[:, j] = sum(w * v[:, j] for w, v in zip(weights, lanczos))
    return out


def leading_eigenpairs(product: Product, dims: int, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive semidefinite matrix.

    ``product`` multiplies the matrix with the columns it is given.  Each round takes the best approximations that the
    subspace holds (Rayleigh-Ritz), locks those whose residuals are at rounding level, and widens the subspace by the
    others' corrections: solutions t of (I-QQ')(A-eI)(I-QQ')t = -r, where Q holds the locked vectors and those at work.
    """
    basis = _orthonormal(np.random.default_rng(seed).normal(size=(dims, min(dims, count + 4))), np.zeros((dims, 0)))
    image = product(basis)
    best, stalled = np.inf, 0
    for _ in range(_MOST_ROUNDS):
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = image[:, :count] - basis[:, :count] * values[:count]
        sizes = np.linalg.norm(residual, axis=0)
        rounding = 16 * np.finfo(float).eps * np.sqrt(dims) * max(values[0], np.finfo(float).tiny)
        open_ = np.flatnonzero(sizes > rounding)  # all others are locked
        stalled = stalled + 1 if sizes.max() > best / 2 else 0
        best = min(best, sizes.max())
        if not len(open_) or basis.shape[1] == dims or (stalled >= 3 and best < 1e3 * rounding):
            return values[:count], basis[:, :count]
        if basis.shape[1] > 4 * count + 8:
            basis, image = basis[:, : 2 * count], image[:, : 2 * count]  # restart from the best approximations
        kept = basis[:, :count]

        def corrected(vectors: np.ndarray, shifts=values[open_], kept=kept) -> np.ndarray:
            inside = vectors - kept @ (kept.T @ vectors)
            moved = product(inside) - inside * shifts
            return moved - kept @ (kept.T @ moved)

        right = -(residual[:, open_] - kept @ (kept.T @ residual[:, open_]))
        new = _orthonormal(_minres(corrected, right, INNER_STEPS), basis)
        if not new.shape[1]:
            new = _orthonormal(residual[:, open_], basis)
        if not new.shape[1]:
            return values[:count], basis[:, :count]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError("the residuals did not reach double precision")


class WhitenedTable:
    """A table of whole-number vectors, ready for products with its covariance and for projection.

    ``vectors`` has columns ``id`` and ``x`` (an array of bigint, all of the same length).
    """

    def __init__(self, vectors: DataFrame):
        checkpoint_root(vectors.sparkSession)
        id_type = dict(vectors.dtypes)["id"]

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK_ROWS):
                    rows = batch.slice(at, BLOCK_ROWS)
                    x = rows.column("x").flatten().to_numpy().reshape(rows.num_rows, -1)
                    ids = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column("id"))
                    packed = {"ids": ids, "n": [rows.num_rows], "sums": [x.sum(axis=0)], "x": [x.astype("<i8").tobytes()]}
                    yield pa.RecordBatch.from_arrays([pa.array(v) if isinstance(v, list) else v for v in packed.values()], list(packed))

        self.blocks = vectors.select("id", "x").mapInArrow(pack, f"ids array<{id_type}>, n bigint, sums array<bigint>, x binary").checkpoint()
        self.id_type = id_type
        self.n = self.blocks.agg(F.sum("n")).first()[0] or 0
        sums = self.blocks.select(F.posexplode("sums").alias("at", "s")).groupBy("at").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
        self.sums = [int(r.s) for r in sorted(sums.collect())]

    def _centred(self) -> Callable[[bytes], np.ndarray]:
        """A function from a block to its rows' distances from the mean, free of cancellation."""
        n, sums = max(self.n, 1), self.sums
        whole = np.array([s // n for s in sums], np.int64)
        part = np.array([s % n / n for s in sums])
        return lambda x: (np.frombuffer(x, "<i8").reshape(-1, len(whole)) - whole) - part

    def covariance_product(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance matrix times the columns of ``vectors``, in one pass over all rows."""
        centred, shape = self._centred(), vectors.shape

        def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for x in batch.column(0):
                    rows = centred(x.as_py())
                    total += rows.T @ (rows @ vectors)
            yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(total.size)), "v": pa.array(total.ravel())})

        found = self.blocks.select("x").mapInArrow(of_partition, "at bigint, v double").groupBy("at").agg(F.sum("v").alias("v"))
        out = np.zeros(vectors.size)
        for row in found.collect():
            out[row.at] = row.v
        return out.reshape(shape) / self.n

    def total_variance(self) -> float:
        """The trace of the covariance matrix."""
        centred = self._centred()

        @F.arrow_udf("double")
        def squares(blocks: pa.Array) -> pa.Array:
            return pa.array([float((centred(x.as_py()) ** 2).sum()) for x in blocks], pa.float64())

        return self.blocks.select(squares("x").alias("s")).agg(F.sum("s")).first()[0] / self.n

    def project(self, components: np.ndarray, scales: np.ndarray) -> DataFrame:
        """One row for each vector and component: id, component, deviation, whitened."""
        centred, n, sums = self._centred(), self.n, self.sums
        count = components.shape[1]

        def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, x in zip(batch.column("ids"), batch.column("x")):
                    rows = centred(x.as_py())
                    whole = np.frombuffer(x.as_py(), "<i8").reshape(rows.shape)
                    if rows.size and (np.abs(rows).max() + 1) ** 2 * n * n * rows.shape[1] < 2.0**62 and n * np.abs(whole).max() < 2.0**62:
                        deviation = ((n * whole - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
                    else:  # beyond 64 bits
                        deviation = ((n * whole.astype(object) - np.array(sums, object)) ** 2).sum(axis=1).tolist()
                    places = np.repeat(np.arange(len(rows)), count)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "id": ids.values.take(pa.array(places)),
                            "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                            "deviation": pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(places)),
                            "whitened": pa.array((rows @ components / scales).ravel()),
                        }
                    )

        schema = f"id {self.id_type}, component int, deviation decimal(38,0), whitened double"
        return self.blocks.select("ids", "x").mapInArrow(of_partition, schema)


def finite_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int, offset: int) -> DataFrame:
    """(id, x): vectors as whole numbers ``floor(scale * entry) + offset``.

    Rows whose vector is null, empty or holds null or non-finite entries are left out, and so are those whose length is
    not the most frequent one.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = table.filter(finite & (F.size(vector) > 0))
    lengths = rows.groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    rows = rows.filter(F.size(vector) == (lengths.dims if lengths else 0))
    return rows.select(F.col(id_column).alias("id"), F.transform(vector, lambda v: F.floor(v.cast("double") * scale) + offset).alias("x"))


def whiten(
    table: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Whitened coordinates, one row for each vector and component.

    Vectors are taken as whole numbers (see :func:`finite_vectors`), which makes ``deviation`` exact: the sum of squares
    of n times a vector less the sum of all.  ``whitened`` is the distance from the mean along a component in standard
    deviations, ``explained`` the component's share of the variance, and ``identity_error`` the largest difference
    between the covariance of all whitened coordinates and the identity matrix.  Components are numbered from 1 by
    falling variance; those along which the vectors do not vary are left out, so equal vectors give no rows at all.
    Rows that repeat an id all stay.  The result has the id under its own name and no other column of ``table``.
    """
    vectors = WhitenedTable(finite_vectors(table, id_column, vector_column, scale, offset))
    dims = len(vectors.sums)
    values, found = leading_eigenpairs(vectors.covariance_product, dims, min(components, dims)) if dims else (np.zeros(0), np.zeros((0, 0)))
    vary = values > 1e-12 * max(values.max(initial=0), 1e-12)
    values, found = values[vary], found[:, vary]
    scales, n = np.sqrt(values), vectors.n
    if len(values):
        covariance = found.T @ vectors.covariance_product(found) / np.outer(scales, scales)
        error = float(np.abs(covariance - np.eye(len(values))).max())
        shares = (values / vectors.total_variance()).tolist()
    else:
        error, shares = 0.0, []
    rows = vectors.project(found, scales)
    explained = F.element_at(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("component"))
    return rows.select(F.col("id").alias(id_column), "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
