"""Exact search for the vectors with the largest inner products.

Vectors are lifted onto a sphere, where a larger inner product with a query is
a smaller distance.  The index keys each vector by its nearest pivot and its
distance to that pivot and keeps them in this order, so that neighbouring rows
form thin rings around a pivot.  By the triangle inequality a ring's distances
bound every score inside it; a search visits the rings nearest to its queries
first and skips all rings whose bound is below the scores it already has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

PIVOTS = 64
SAMPLE = 2048
QUERIES_AT_ONCE = 32_768
RING_ROWS = 512


def quantise(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with each component x as ``floor(scale * x)``.

    Leaves out vectors that are NULL or hold a NULL, NaN or infinite component.
    """
    x = F.col(vector_col)
    usable = x.isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as the rows of a float matrix; short lists end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


class Sphere:
    """Distances after lifting vectors of norm up to ``radius`` onto a sphere."""

    def __init__(self, pivots: np.ndarray, radius: float):
        self.pivots, self.radius = pivots, max(radius, 1.0)
        self.lifted = self._lift(pivots)

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.radius ** 2 - (vectors ** 2).sum(axis=1), 0))

    def to_pivots(self, vectors: np.ndarray) -> np.ndarray:
        products = vectors @ self.pivots.T + np.outer(self._lift(vectors), self.lifted)
        return np.sqrt(np.maximum(2 * self.radius ** 2 - 2 * products, 0))

    def queries_to_pivots(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        products = (queries @ self.pivots.T) * (self.radius / np.maximum(norms, 1e-300))[:, None]
        return np.sqrt(np.maximum(2 * self.radius ** 2 - 2 * products, 0))

    def best_score(self, gaps: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """The largest inner product at a distance of ``gaps`` or more, rounding errors included."""
        return (2 * self.radius ** 2 - gaps ** 2) * norms / (2 * self.radius) + 1e-9 * self.radius * norms + 1e-6


def merge_best(best: tuple, found: tuple, k: int) -> tuple:
    """The ``k`` best (query, score, id) of each query, ties to the smaller id."""
    query, score, ids = (np.concatenate(pair) for pair in zip(best, found, strict=True))
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], score[place < k], ids[place < k]


def _search(batches: Iterator[pa.RecordBatch], sphere: Sphere, query_ids: np.ndarray, queries: np.ndarray,
            floor: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    norms = np.sqrt((queries ** 2).sum(axis=1))
    reach = sphere.queries_to_pivots(queries, norms)
    floor = floor.copy()
    best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    for batch in batches:
        pivot, distance = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        ids, vectors = batch.column(2).to_numpy(), as_matrix(batch.column(3), queries.shape[1])
        cuts = np.union1d(np.flatnonzero(np.diff(pivot)) + 1, np.arange(0, len(pivot), RING_ROWS))
        rings = [(a, b) for a, b in zip(cuts, [*cuts[1:], len(pivot)], strict=True) if a < b]
        bounds = np.array([sphere.best_score(np.maximum(np.maximum(
            distance[a:b].min() - reach[:, pivot[a]], reach[:, pivot[a]] - distance[a:b].max()), 0), norms)
            for a, b in rings])
        for ring in np.argsort(-bounds.max(axis=1)):
            open_ = np.flatnonzero(bounds[ring] >= floor)
            if not len(open_):
                continue
            a, b = rings[ring]
            scores = queries[open_] @ vectors[a:b].T
            row, col = np.nonzero((scores >= floor[open_][:, None]) & (ids[a:b] != query_ids[open_][:, None]))
            if len(row):
                best = merge_best(best, (open_[row], scores[row, col], ids[a:b][col]), k)
                last = np.flatnonzero(np.append(np.diff(best[0]) != 0, True))
                filled = last[np.diff(np.append(-1, last)) == k]
                floor[best[0][filled]] = np.maximum(floor[best[0][filled]], best[1][filled])
    yield pa.RecordBatch.from_arrays(
        [pa.array(query_ids[best[0]]), pa.array(best[1].astype(np.int64)), pa.array(best[2])],
        names=["query_id", "score", "vec_id"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products, exactly.

    Both tables have (vec_id, vector) with integer components, as ``quantise``
    returns; shorter vectors count as ending in zeros.  A vector with the
    query's own id is no candidate.  Returns (query_id, rank, vec_id, score);
    ties go to the smaller vec_id, and a query with fewer candidates has fewer
    rows.  Scores are exact up to 2**53.

    Pivots and the first score bounds come from ``SAMPLE`` vectors; every
    vector is indexed.  Queries go out in blocks of ``QUERIES_AT_ONCE``, each
    searching the whole stored index.
    """
    shape = vectors.agg(F.max(F.size("vector")).alias("width"), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)).alias("norm2")).first()
    schema = "query_id long, score long, vec_id long"
    spark = vectors.sparkSession
    if shape["width"] is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(shape["width"], 1)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    known_ids, known = sample.column("vec_id").to_numpy(), as_matrix(sample.column("vector"), width)
    sphere = Sphere(np.unique(known[:PIVOTS], axis=0), float(np.sqrt(shape["norm2"])))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = sphere.to_pivots(as_matrix(batch.column(1), width))
            nearest = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest]), *batch.columns],
                names=["pivot", "distance", "vec_id", "vector"])

    keyed = vectors.mapInArrow(key, "pivot int, distance double, vec_id long, vector array<long>")
    order = ["pivot", "distance", "vec_id"]
    index = stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order), "ring_index")

    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not own.num_rows:
            continue
        ids, matrix = own.column("vec_id").to_numpy(), as_matrix(own.column("vector"), width)
        floor = np.full(len(ids), -np.inf)
        for at in range(0, len(ids), 1024):
            scores = matrix[at:at + 1024] @ known.T
            scores[ids[at:at + 1024, None] == known_ids] = -np.inf
            if len(known_ids) > k:
                floor[at:at + 1024] = np.partition(scores, -k, axis=1)[:, -k]
        sent = spark.sparkContext.broadcast((sphere, ids, matrix, floor))
        found = found.unionAll(index.mapInArrow(lambda batches, sent=sent: _search(batches, *sent.value, k), schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
