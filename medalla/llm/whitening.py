"""Whitening of vectors: projection on the directions of most variance, each scaled to variance 1.

The covariance is never formed. Blocks of centred rows are reduced to triangular factors by QR, and those again until one
is left, which has the rows' singular values and directions. Copies of a vector count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalla.llm.bidiagonal import right_singular_vectors
from medalla.llm.common import checkpointed

#: Larger entries count as this, so that sums of billions of them stay exact.
_LARGEST = 1 << 40
_ROWS_AT_ONCE = 4096
#: Triangular factors that one task reduces to one.
_FACTORS_AT_ONCE = 16


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite entries."""
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """A vector's entries as whole numbers: floor(scale * entry) + offset."""
    bounded = lambda c: F.greatest(F.least(c.cast("double") * scale, F.lit(float(_LARGEST))), F.lit(-float(_LARGEST)))
    return F.transform(vector, lambda c: F.floor(bounded(c)) + F.lit(offset).cast("long"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column(0).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1)


@dataclass
class Whitening:
    """`count` different vectors with entry sums `sums`; `variances` of the leading components, and the `total` of all.

    `directions` has a component in each column. Those without variance have none, and whiten to nothing (NaN).
    """

    count: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean, where the whole numbers are subtracted exactly."""
        return (x - self._whole()) - np.array([s % self.count / self.count for s in self.sums])

    def _whole(self) -> np.ndarray:
        return np.array([s // self.count for s in self.sums], dtype=np.int64)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of x."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scaled = self.directions / np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return self.centred(x) @ scaled

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Exact squared length of count * x - sums for each row, as integers of any size."""
        off = x - self._whole()
        left = np.array([s % self.count for s in self.sums], dtype=np.int64)
        bound = (int(np.abs(off).max(initial=0)) + 1) * self.count
        if bound * bound * len(self.sums) >= 1 << 63:
            off, left = off.astype(object), left.astype(object)
        return ((self.count * off - left) ** 2).sum(axis=1)


def _triangular(rows: DataFrame, size: int, prepared: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """For each task, the rows of a triangle R with RᵀR = XᵀX, where X are the task's prepared rows."""

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, size))
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                factor = np.linalg.qr(np.vstack([factor, prepared(_matrix(batch.slice(at, _ROWS_AT_ONCE)))]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(list(factor), pa.list_(pa.float64()))], ["x"])

    return checkpointed(rows.select("x").mapInArrow(reduced, "x array<double>"))


def _sums(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum over all rows of what `measure` gives for a matrix of them: a few numbers, whatever the count of rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [measure(_matrix(batch)) for batch in batches if batch.num_rows]
        if found:
            total = np.sum(found, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = rows.select("x").mapInArrow(partial, f"place long, value {kind}")
    total = F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else "value")
    return [row.total for row in parts.groupBy("place").agg(total.alias("total")).orderBy("place").collect()]


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fits the leading `components` on different vectors of whole numbers, in column x; none if there is no vector.

    Vectors of another length than most are left out.
    """
    sizes = vectors.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    rows, size = vectors.where(F.size("x") == most["size"]), most["size"]
    model = Whitening(most["count"], [int(s) for s in _sums(rows, lambda x: x.sum(axis=0), "long")], np.zeros(0), np.zeros((size, 0)), 0.0)
    factors = _triangular(rows, size, model.centred)
    while (left := factors.count()) > size:
        factors = _triangular(factors.repartition(-(-left // (size * _FACTORS_AT_ONCE))), size, lambda x: x)
    triangle = np.zeros((size, size))
    for k, row in enumerate(factors.collect()):
        triangle[k] = row.x
    values, directions = right_singular_vectors(triangle, components)
    # What rounding leaves in place of zero is no variance.
    values = np.where(values > values[0] * (size * np.finfo(float).eps) ** 2, values, 0)
    return replace(model, variances=values[:components] / model.count, directions=directions, total=float(values.sum()) / model.count)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened fitted vectors and the identity."""
    some = int((model.variances > 0).sum())

    def products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)[:, :some]
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    sums = np.array(_sums(vectors.where(F.size("x") == len(model.sums)), products, "double")) / model.count
    mean, square = sums[:some], sums[some:].reshape(some, some)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(some)).max(initial=0))


def with_whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """Adds `deviation` and `whitened` (an array with a number for each component) for the whole numbers in column x.

    deviation is the exact squared length of count * x - sums, null where no long holds it. whitened is null for
    components without variance. Both are null for vectors of another length than the fitted ones.
    """
    shared, size = rows.sparkSession.sparkContext.broadcast(model), len(model.sums)

    @F.pandas_udf("deviation long, whitened array<double>")
    def result(vectors: pd.Series) -> pd.DataFrame:
        fitting = vectors.dropna()
        x = np.stack(fitting.to_list()) if len(fitting) else np.zeros((0, size), np.int64)
        deviations = [int(d) if d < 1 << 63 else None for d in shared.value.deviations(x)]
        white = shared.value.apply(x).astype(object)
        white[np.isnan(white.astype(float))] = None
        found = pd.DataFrame({"deviation": pd.array(deviations, "Int64"), "whitened": list(white)}, fitting.index).reindex(vectors.index)
        return found.assign(whitened=found["whitened"].astype(object).where(vectors.notna(), None))

    return rows.withColumn("_found", result(F.when(F.size("x") == size, F.col("x")))).select(*rows.columns, "_found.*")


def whiten(rows: DataFrame, column: str, components: int, scale: int, offset: int) -> DataFrame:
    """Whitens the vectors in `column`, taken as fixed-point numbers (see `fixed_point`); one row for each component.

    Adds component (from 1, most variance first), n (different vectors), deviation, whitened, explained (share of all
    variance) and identity_error. Rows whose vector is null, or has a null or non-finite entry, are left out, as are empty
    vectors. An empty table gives no rows. Repeated rows stay and count once in the fit. Where vectors do not vary,
    whitened is null and so is explained if there is no variance at all. Columns of `rows` with these names are replaced.
    """
    made = ["x", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = rows.where(usable(F.col(column))).withColumn("x", fixed_point(F.col(column), scale, offset))
    vectors = checkpointed(kept.select("x").distinct())
    model = fit(vectors, components)
    if model is None:
        model = Whitening(1, [0], np.zeros(0), np.zeros((1, 0)), 0.0)
    shares = [float(v / model.total) if model.total else None for v in model.variances]
    others = [c for c in rows.columns if c not in made]
    white = with_whitened(kept.where(F.size("x") > 0).select(*others, "x"), model)
    numbered = white.select(*others, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return numbered.select(
        *others,
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(identity_error(vectors, model) if shares else None).cast("double").alias("identity_error"),
    )
