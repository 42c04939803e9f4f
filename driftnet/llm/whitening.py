"""Whitening of embeddings: principal components with mean zero, variance one and no correlation.

Embeddings come as whole numbers (`quantised`), so their sums are exact and don't depend on how Spark
parts the rows. Statistics are over the different vectors, each once, so copies have no weight.

The components come from a QR factorisation of the centred vectors by shifted Cholesky: each pass
multiplies the rows with themselves in parallel tasks, takes the triangular Cholesky factor of the sum
and divides the rows by it. A small shift keeps the first factor defined however nearly the columns
depend on each other, and the next passes remove its error. The product of the factors, a matrix as
small as an embedding is long, has the singular vectors of all rows. So no covariance is decomposed,
which would lose half of the digits.

Rows whose vector is null or holds null are left out, and so are those of another length than most
(the greater length at a tie). Directions in which the vectors don't differ have no component; there
are none at all if no two vectors differ. Rows may repeat; each gets its values. vec_id may be null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftnet.llm.tables import stored

COMPONENTS = 16
#: Times that rows are divided by a Cholesky factor.
PASSES = 3
#: A direction whose deviation is smaller than this part of the greatest counts as none.
FLAT = 1e-9


def quantised(embedding: Column, scale: int, offset: int = 0) -> Column:
    """The numbers of an embedding in steps of 1 / scale, from -offset on; null if one is null or not finite."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale) + offset))


def rows_of(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of part(rows), a matrix, over all rows of vectors; null without rows.

    Tasks send the rows of their matrix to as many groups, which add them up, so that no task and
    not the driver gets the matrices of all tasks.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(rows_of(batch)) if total is None else total + part(rows_of(batch))
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array([r.tobytes() for r in total])], names=["row", "numbers"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(r, kind) for r in rows["numbers"].to_pylist()], axis=0, dtype=kind)
        return pa.table({"row": rows["row"][:1], "numbers": [total.tobytes()]})

    kind = part(np.zeros((1, 1), np.int64)).dtype
    found = vectors.mapInArrow(count, "row long, numbers binary").groupBy("row").applyInArrow(add, "row long, numbers binary").collect()
    return np.array([np.frombuffer(r.numbers, kind) for r in sorted(found)]) if found else None


class Whitening:
    """The fitted numbers: n vectors and their sums, components as columns of `directions`, and the share of variance each explains."""

    def __init__(self, n: int, sums: np.ndarray) -> None:
        self.n, self.sums, self.factors = n, sums, []
        self.directions, self.explained = np.zeros((len(sums), 0)), np.zeros(0)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (self.n * rows - self.sums) / self.n

    def orthogonal(self, rows: np.ndarray) -> np.ndarray:
        """Centred rows divided by all triangular factors so far."""
        rows = self.centred(rows).T
        for factor in self.factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.directions


def square(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on vectors (vector array<long>), all of one length and none twice."""
    totals = added_up(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows))[None])
    if totals is None:
        return None
    found = Whitening(int(totals[0, -1]), totals[0, :-1])
    product, size = np.eye(len(found.sums)), len(found.sums)
    for number in range(PASSES):
        gram = added_up(vectors, lambda rows: square(found.orthogonal(rows)))
        if not gram.any():
            return found
        rounding = np.finfo(float).eps * np.trace(gram)
        shift = 11 * (found.n * size + size * (size + 1)) * rounding if number == 0 else size * rounding
        factor = np.linalg.cholesky(gram + min(shift, np.trace(gram) / size) * np.eye(size)).T
        found.factors.append(factor)
        product = factor @ product
    _, lengths, directions = np.linalg.svd(product)
    keep = np.flatnonzero(lengths > FLAT * lengths[0])[:min(components, found.n - 1)]
    found.directions = directions[keep].T * (np.sqrt(found.n) / lengths[keep])
    found.explained = lengths[keep] ** 2 / (lengths ** 2).sum()
    return found


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """vec_id and values of each component, for embeddings of vec_id and vector (array<long>).

    component (from 1, by falling variance), n (different vectors), deviation (n^2 times the squared
    distance from the mean, exact; null if it exceeds a long), whitened, explained (share of the
    variance), and identity_error: the largest entry by which the covariance of the whitened vectors
    differs from the identity.
    """
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double".format(embeddings.schema["vec_id"].dataType.simpleString())
    whole = embeddings.where(F.col("vector").isNotNull() & ~F.exists("vector", F.isnull) & (F.size("vector") > 0)).select("vec_id", "vector")
    different = stored(whole.select("vector").distinct(), "different-vectors")
    usual = different.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    of_size = F.size("vector") == usual["size"]
    different = different.where(of_size)
    found = fit(different, components)
    error = None
    if found.directions.size:
        error = float(np.abs(added_up(different, lambda rows: square(found.whitened(rows))) / found.n - np.eye(len(found.explained))).max())

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(found.explained)
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            rows = rows_of(batch)
            from_mean = found.n * rows - found.sums
            fits = (from_mean.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pa.array((from_mean ** 2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(rows)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))), pa.array(np.full(len(each), found.n)),
                deviation.take(pa.array(each)), pa.array(found.whitened(rows).ravel()), pa.array(np.tile(found.explained, len(rows))), pa.array(np.full(len(each), error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.where(of_size).mapInArrow(values, schema)
