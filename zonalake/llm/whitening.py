"""Whiten embeddings: principal components scaled to unit variance.

The covariance is summed up in the tasks from rows centred on their rounded
mean. Of whole-numbered vectors these sums are exact, so neither the order of
the rows nor a large mean disturbs them. Its eigenvectors are found on the driver, as
the matrix depends on the width of the vectors only, and the few components
wanted are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.llm.spectral import eigenvectors
from zonalake.llm.vectors import counted_steps, matrix, usable
from zonalake.session import stored
from zonalake.sources.tables import read_table

ROWS_AT_ONCE = 10_000


@dataclass
class Components:
    """Principal components of `n` vectors with column `sums`: `axes` are unit
    eigenvectors, one per row, of the covariance, `variances` their eigenvalues."""
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all rows of the `size` numbers that `part` makes of a block of rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS_AT_ONCE):
                total += part(matrix(batch.column(0).slice(a, ROWS_AT_ONCE), width)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "sum"])
    sums = vectors.mapInArrow(add, "place bigint, sum double").groupBy("place").agg(F.sum("sum").alias("sum"))
    return sums.toPandas().sort_values("place")["sum"].to_numpy()


def fit_components(vectors: DataFrame, vector: str = "vector") -> Components:
    """Components of all vectors, largest variance first; vectors must be usable."""
    vectors = vectors.select(vector)
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size(vector)), F.lit(0))).first()
    if not n or not width:
        return Components(n, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = _summed(vectors, width, lambda rows: rows.sum(axis=0), width)
    middle = np.round(sums / n)
    products = _summed(vectors, width, lambda rows: (rows - middle).T @ (rows - middle), width * width).reshape(width, width)
    off = (sums - n * middle) / n
    covariance = products / n - np.outer(off, off)
    variances, axes = eigenvectors(covariance)
    return Components(n, sums, axes.T, variances, float(np.trace(covariance)))


def whitened(spark: SparkSession, vector: Column | str, fitted: Components, components: int) -> Column:
    """array<double>: a vector in terms of the first components, each with unit
    variance over the vectors that were fitted. Components without variance are null."""
    kept = fitted.variances[:components] > 1e-13 * max(fitted.total_variance, 0)
    scaled = fitted.axes[:components] / np.sqrt(np.where(kept, fitted.variances[:components], 1))[:, None]
    sent = spark.sparkContext.broadcast((fitted.n, fitted.sums, scaled, kept))

    def project(vectors: pa.Array) -> pa.Array:
        n, sums, axes, kept = sent.value
        rows = ((matrix(vectors, len(sums)) * n - sums) / n) @ axes.T
        flat = pa.array(rows.ravel(), mask=np.tile(~kept, len(rows)))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(kept), pa.int32()), flat)
    return F.arrow_udf(project, "array<double>")(vector)


def identity_error(rows: DataFrame, column: str, size: int) -> Column:
    """Largest difference of an entry of a column's covariance from the identity, as an aggregate."""
    values = [F.col(column)[i] for i in range(size)]
    return F.array_max(F.array(F.lit(0.0), *[F.abs(F.covar_pop(values[i], values[j]) - float(i == j))
                                             for i in range(size) for j in range(i, size)]))


def whitened_embeddings(spark: SparkSession, root: str, components: int = 8) -> DataFrame:
    """Embeddings in terms of their main components with unit variance, one row per component."""
    rows = read_table(spark, root, "embeddings").where(usable("embedding")).select("vec_id", counted_steps("embedding", 1024, 100_000).alias("vector"))
    fitted = fit_components(rows)
    size = min(components, len(fitted.sums))
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<bigint>")
    # Squares are added as decimals, since those of many rows can pass the range of a long on the way.
    apart = F.zip_with("vector", sums, lambda x, s: F.lit(fitted.n) * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d.cast("decimal(19,0)") * d).cast("decimal(38,0)"))
    found = stored(rows.select("vec_id", deviation.try_cast("bigint").alias("deviation"), whitened(spark, "vector", fitted, size).alias("whitened")), "whitened")
    error = found.agg(identity_error(found, "whitened", size)).first()[0]
    explained = F.array(*[F.lit(float(v / fitted.total_variance) if fitted.total_variance else None) for v in fitted.variances[:size]]).cast("array<double>")
    return (found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))
