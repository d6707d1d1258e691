"""Clusters of vectors around centroids, with exact integer distances."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.corpus import read_table
from starlens.storage import checkpointed, new_folder

#: Vector components are multiplied by this and rounded down to integers.
SCALE = 256

#: Integer components beyond this (a million and more before scaling to 256) would
#: let a squared distance outgrow 64 bits.
LARGEST = 1 << 27

CLUSTERS = 40
ROUNDS = 5

#: Vectors compared at a time, which bounds a task's memory.
_BATCH = 16_384


class Centroids:
    """Centroids sorted by mean, for finding the nearest one without comparing all.

    With s the sum of a vector's d components and v the root of d times its sum
    of squares less s squared (mean and deviation, d times each), a squared
    distance is at least ``((s - s')**2 + (v - v')**2) / d``. The search starts
    at the centroid with the mean closest to the vector's, goes outward on both
    sides, stops where the means alone differ too much, and passes over
    centroids whose deviation differs too much. The others are measured in
    integers, so the result is exact.
    """

    def __init__(self, values: np.ndarray):
        self.values = values
        sums, deviations, self.slack = self._measures(values)
        self.order = np.argsort(sums, kind="stable")
        self.sums, self.deviations = sums[self.order], deviations[self.order]
        self.slack = float(self.slack.max(initial=0))

    @staticmethod
    def _measures(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums = values.sum(axis=1).astype(float)
        squares = values.shape[1] * np.square(values.astype(float)).sum(axis=1)
        # Rounding may shift a deviation by this much at most.
        return sums, np.sqrt(np.maximum(squares - sums**2, 0)), np.sqrt(squares) * 2.0**-22

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smaller in a tie) and squared distance, per vector."""
        k, d = self.values.shape
        sums, deviations, slack = self._measures(vectors)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        found = np.full(len(vectors), k)
        limit = np.full(len(vectors), np.inf)
        open_rows = np.arange(len(vectors))
        while len(open_rows):
            up, down, s = above[open_rows], below[open_rows], sums[open_rows]
            rise = np.where(up < k, self.sums[np.minimum(up, k - 1)] - s, np.inf)
            fall = np.where(down >= 0, s - self.sums[np.maximum(down, 0)], np.inf)
            gap = np.minimum(rise, fall)
            going = (gap < np.inf) & (gap**2 <= limit[open_rows])
            open_rows, up, down, gap = open_rows[going], up[going], down[going], gap[going]
            rising = (rise <= fall)[going]
            place = np.where(rising, up, down)
            above[open_rows] += rising
            below[open_rows] -= ~rising
            apart = np.abs(self.deviations[place] - deviations[open_rows]) - slack[open_rows] - self.slack
            close = gap**2 + np.maximum(apart, 0) ** 2 <= limit[open_rows]
            rows, number = open_rows[close], self.order[place[close]]
            distance = np.square(vectors[rows] - self.values[number]).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
            rows = rows[better]
            best[rows], found[rows] = distance[better], number[better]
            limit[rows] = best[rows] * float(d) * (1 + 1e-12)
        return found, best


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Component rows of ``batch`` in steps of ``_BATCH``, with the first row of each."""
    for first in range(0, len(batch), _BATCH):
        part = batch.column("components").slice(first, _BATCH)
        yield first, part.flatten().to_numpy().reshape(len(part), -1).astype(np.int64)


def _sums(centroids: Centroids) -> Callable:
    """Adds up the vectors nearest to each centroid: (cluster, place, total), count at place -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, d = centroids.values.shape
        totals = np.zeros((k, d + 1), np.int64)
        for batch in batches:
            for _, vectors in _vectors(batch):
                cluster, _ = centroids.nearest(vectors)
                order = np.argsort(cluster, kind="stable")
                present, starts, counts = np.unique(cluster[order], return_index=True, return_counts=True)
                totals[present, 1:] += np.add.reduceat(vectors[order], starts, axis=0)
                totals[present, 0] += counts
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_pydict(
            {
                "cluster": np.repeat(used, d + 1),
                "place": np.tile(np.arange(-1, d), len(used)),
                "total": totals[used].ravel(),
            }
        )

    return run


def _assign(centroids: Centroids) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, vectors in _vectors(batch):
                cluster, distance = centroids.nearest(vectors)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, _BATCH), pa.array(cluster, pa.int32()), pa.array(distance)],
                    names=["id", "cluster", "distance"],
                )

    return run


def _moved(staged: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid at the rounded-down mean of its vectors; without any it stays."""
    sums = staged.mapInArrow(_sums(centroids), "cluster long, place long, total long")
    values = centroids.values.copy()
    # Clusters times components, whatever the number of vectors.
    totals = {(r[0], r[1]): r[2] for r in sums.groupBy("cluster", "place").agg(F.sum("total")).collect()}
    for (cluster, place), total in totals.items():
        if place >= 0:
            values[cluster, place] = total // totals[cluster, -1]
    return Centroids(values)


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dimensions: int = 64,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: str = "2",
) -> tuple[DataFrame, np.ndarray]:
    """Assigns vectors to ``clusters`` centroids that move ``rounds`` times.

    Returns (``id``, ``cluster``, ``distance``), one row per vector kept, and the
    centroids. Distances are squared and between components scaled by ``SCALE``
    and rounded down. The first centroids are the vectors whose ids, after
    ``seed`` and a colon, have the smallest SHA-256 values, so that reruns agree.

    Vectors that are null, of another length or hold a component that is null,
    not finite or too large for exact distances (``LARGEST``) are left out. Fewer
    vectors than ``clusters`` make fewer centroids, none an empty result. Rows
    that repeat an id each count. Other columns are ignored.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double") * SCALE) < LARGEST))
    folder = new_folder(spark, "scaled-vectors")
    vectors.where((F.size(vector_column) == dimensions) & usable).select(
        F.col(id_column).alias("id"), scaled.cast("array<int>").alias("components")
    ).write.parquet(folder)
    staged = spark.read.parquet(folder)
    key = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")), 256)
    first = staged.orderBy(key, "id", "components").limit(clusters).collect()
    centroids = Centroids(np.array([r["components"] for r in first], np.int64).reshape(-1, dimensions))
    if not first:
        return staged.selectExpr("id", "0 AS cluster", "0L AS distance"), centroids.values
    for _ in range(rounds):
        centroids = _moved(staged, centroids)
    id_type = staged.schema["id"].dataType.simpleString()
    found = staged.mapInArrow(_assign(centroids), f"id {id_type}, cluster int, distance long")
    return found, centroids.values


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every row of ``embeddings``, with its inertia and its centroid's digest."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    found = checkpointed(found)
    per_cluster = found.groupBy("cluster").agg(F.sum("distance")).collect()
    inertia = {r[0]: r[1] for r in per_cluster}
    texts = [",".join(map(str, c)) for c in centroids.tolist()]
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), text) for i, text in enumerate(texts)]
    # One row per cluster.
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2("centroid", 256).alias("centroid_sha256"),
    )
