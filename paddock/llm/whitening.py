"""Whiten vectors: turn them into few uncorrelated numbers of variance one.

Equal vectors are one entry with a count. The covariance is fitted on these entries,
either once each or weighted by their counts, as products of centred blocks that every
task adds up by itself. Each entry is whitened once, and the result joined back to
the rows. Entries that a large share of the rows have in common are few, so they are
joined by broadcast; no task gathers all rows of one vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.staging import staged
from paddock.llm.vectors import is_complete, matrix, pack, unpack

#: A vector is joined by broadcast if more than one in so many rows has it; there are no more than so many of them.
COMMON_ONE_IN = 1000
#: Directions with a smaller part of the variance than this have none but for rounding.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """What was fitted: the number of entries, their exact sums, and the main directions with their variances."""

    entries: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whiten(self, entries: np.ndarray) -> np.ndarray:
        """Centred entries along the directions, in units of their deviation; 0 where nothing varies."""
        along = (entries - self.sums / self.entries) @ self.directions
        varies = self.variances > self.total_variance * NO_VARIANCE
        return np.where(varies, along / np.sqrt(np.where(varies, self.variances, 1)), 0.0)

    def deviation(self, entries: np.ndarray) -> list[int | None]:
        """Exact sum of (n * x - S)^2 over each entry; null if it exceeds 64 bits."""
        apart = self.entries * entries - self.sums
        if np.abs(apart).max(initial=0) < (2**62 / apart.shape[1]) ** 0.5:
            return (apart * apart).sum(axis=1).tolist()
        exact = [sum(int(v) ** 2 for v in row) for row in apart]
        return [v if v < 2**63 else None for v in exact]


def whole_steps(vectors: np.ndarray, steps: int = 256) -> np.ndarray:
    """Components in whole steps of 1/256, rounded down."""
    return np.floor(steps * vectors).astype("i8")


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """Each different value of ``entry`` with the number of its rows."""
    return rows.groupBy("entry").agg(F.count("*").alias("rows"))


def _added(entries: DataFrame, width: int, block) -> np.ndarray:
    """Sum of ``block`` over all batches of entries and weights, which gives an array of ``width`` numbers each.

    Every task adds up its own batches, and Spark adds up the tasks' numbers by position.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if len(b):
                part = block(unpack(b["entry"], "i8"), b["weight"].to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(width)), pa.array(total.ravel())], ["at", "part"])

    kind = "bigint" if block(np.zeros((1, 1), "i8"), np.ones(1, "i8")).dtype.kind == "i" else "double"
    added = entries.mapInArrow(partial, f"at bigint, part {kind}").groupBy("at").agg(F.sum("part").alias("part"))
    return added.orderBy("at").toArrow()["part"].to_numpy()


def fit_whitening(entries: DataFrame, *, components: int, weighted: bool = False) -> Whitening:
    """Fit on distinct entries (columns ``entry`` and ``rows``), each once or, if ``weighted``, as often as it has rows."""
    entries = entries.withColumn("weight", F.col("rows") if weighted else F.lit(1).cast("bigint"))
    n = entries.agg(F.sum("weight")).first()[0]
    dims = len(entries.select("entry").first()[0]) // 8
    sums = _added(entries, dims, lambda x, w: w @ x)
    mean = sums / n

    def centred(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        apart = x - mean
        return apart.T @ (apart * w[:, None])

    covariance = _added(entries, dims * dims, centred).reshape(dims, dims) / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances)[:components]
    return Whitening(n, sums, directions[:, order], variances[order], float(np.trace(covariance)))


def whiten_vectors(rows: DataFrame, *, components: int = 4, weighted: bool = False, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """Whitened components of each complete vector: id, component (from 1), n, deviation, whitened, explained, identity_error.

    Vectors count in whole steps of 1/256. ``n`` is the number of fitted entries, ``deviation`` the exact squared distance
    of the vector from their mean, times n^2 (null beyond 64 bits); ``explained`` is the component's share of the
    variance, ``identity_error`` how far the whitened entries' covariance is from the identity at most. Rows without a
    vector, with an empty one, or with components that are null or not finite are left out. Repeated ids stay apart.
    A component without variance is 0 in all rows. Other columns are ignored.
    """
    spark = rows.sparkSession

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([b["id"], pack(whole_steps(matrix(b["vector"])))], ["id", "entry"])

    kind = rows.select(F.col(id_column).alias("id")).schema["id"].dataType.simpleString()
    complete = rows.where(is_complete(F.col(vector_column))).select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    stepped = staged(complete.mapInArrow(convert, f"id {kind}, entry binary"), "vector_steps")
    entries = staged(distinct_vectors(stepped), "distinct_vectors")
    if entries.isEmpty():
        return spark.createDataFrame([], f"id {kind}, {RESULT}")
    fitted = fit_whitening(entries, components=components, weighted=weighted)
    used = len(fitted.variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = unpack(b["entry"], "i8")
            if len(x):
                white = pa.array(list(fitted.whiten(x)), pa.list_(pa.float64()))
                yield pa.record_batch([b["entry"], b["rows"], pa.array(fitted.deviation(x), pa.int64()), white],
                                      ["entry", "rows", "deviation", "whitened"])

    white = staged(entries.mapInArrow(whiten, "entry binary, rows bigint, deviation bigint, whitened array<double>"), "white_vectors")
    error = _identity_error(white, used, weighted)
    least = stepped.count() // COMMON_ONE_IN
    common = F.broadcast(white.where(F.col("rows") > least).drop("rows"))
    names = white.drop("rows").columns
    joined = stepped.join(common, "entry", "left")
    rare = joined.where(F.col("whitened").isNull()).select("id", "entry").join(white.where(F.col("rows") <= least), "entry")
    everything = joined.where(F.col("whitened").isNotNull()).select("id", *names).unionByName(rare.select("id", *names))
    shares = F.array(*(F.lit(float(v / fitted.total_variance) if fitted.total_variance else 0.0) for v in fitted.variances))
    return everything.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(fitted.entries).cast("bigint").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


RESULT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _identity_error(white: DataFrame, components: int, weighted: bool) -> float:
    """Largest entry of the whitened entries' covariance minus the identity."""
    weight = F.col("rows") if weighted else F.lit(1)
    value = [F.col("whitened")[i] for i in range(components)]
    means = white.agg(F.sum(weight).alias("n"), *(F.sum(weight * v) for v in value)).first()
    n, means = means[0], [m / means[0] for m in means[1:]]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    sums = white.agg(*(F.sum(weight * (value[i] - means[i]) * (value[j] - means[j])) for i, j in pairs)).first()
    return max(abs(s / n - (i == j)) for s, (i, j) in zip(sums, pairs, strict=True))
