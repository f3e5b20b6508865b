"""Clusters integer vectors around centroids, found by Orchard search.

Every centroid keeps a list of all centroids, nearest first. A search walks the
list of its best centroid so far and jumps to the list of any closer one. It
stops where the list is strictly beyond twice the vector's distance, as no
centroid further on can be closer or as close. Distances and means are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import materialise

#: Largest size of a component: squared distances of 64 such components fit into 64 bits.
LARGEST = 1 << 26
SUM = "decimal(38,0)"


def integer_vectors(df: DataFrame, id_col: str, vector: Column, dims: int, scale: int = 64) -> DataFrame:
    """(id, vector): components as floor(scale * x), x in double precision.

    Vectors of another length or with null or non-finite components are left
    out, and so are those with a component beyond ``LARGEST`` after scaling.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = (F.size(vector) == dims) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return df.where(usable).select(F.col(id_col).alias("id"), F.transform(scaled, lambda x: F.floor(x)).alias("vector"))


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances between all centroids, and each one's list of all, nearest first."""
    gaps = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
    return gaps, np.argsort(gaps, axis=1, kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray, gaps: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of each vector; ties go to the smaller number.

    All searches move in step, each along the list of its own best centroid.
    """
    best = np.zeros(len(vectors), np.int64)
    place = np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    met = np.zeros((len(vectors), len(centroids)), bool)
    met[:, 0] = True
    live = np.arange(len(vectors))
    while len(live):
        near = lists[best[live], place[live]]
        # Twice the distance, as squares.
        within = gaps[best[live], near] <= 4 * distance[live]
        live, near = live[within], near[within]
        place[live] += 1
        unmet = ~met[live, near]
        rows, near = live[unmet], near[unmet]
        met[rows, near] = True
        found = ((vectors[rows] - centroids[near]) ** 2).sum(axis=1)
        closer = (found < distance[rows]) | ((found == distance[rows]) & (near < best[rows]))
        rows = rows[closer]
        best[rows], distance[rows], place[rows] = near[closer], found[closer], 0
        live = live[place[live] < len(centroids)]
    return best, distance


def _searched(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, rows: int = 4096):
    """(ids, vectors, nearest centroids, distances) of slices of the batches."""
    gaps, lists = neighbour_lists(centroids)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            vectors = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
            yield part.column(0), vectors, *nearest(vectors, centroids, gaps, lists)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance): every vector's nearest centroid and squared distance."""
    def run(batches):
        for ids, _, cluster, distance in _searched(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["id", "cluster", "distance"])

    return vectors.mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long")


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of its vectors; one without vectors stays.

    Tasks send one row of sums for each centroid that they meet, so the rows
    that come back here are as many as the centroids.
    """
    def run(batches):
        for _, rows, cluster, _ in _searched(batches, centroids):
            order = np.argsort(cluster, kind="stable")
            numbers, starts, counts = np.unique(cluster[order], return_index=True, return_counts=True)
            sums = np.add.reduceat(rows[order], starts, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(counts, pa.int64()), pa.array(list(sums))],
                                             names=["cluster", "rows", "sums"])

    totals = vectors.mapInArrow(run, "cluster int, rows long, sums array<long>").groupBy("cluster").agg(
        F.sum("rows").alias("rows"), F.array(*[F.sum(F.col("sums")[i].cast(SUM)) for i in range(centroids.shape[1])]).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row.cluster] = [int(total) // row.rows for total in row.sums]
    return moved


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """((id, cluster, distance), centroids) of ``vectors`` (id, vector of long).

    The first centroids are the ``k`` vectors with the smallest SHA-256 of
    "seed:id"; fewer vectors give fewer centroids, and none an empty result.
    ``k`` centroids and their lists must fit into a task. Repeated vectors
    count as often as they occur.
    """
    vectors = materialise(vectors, "clusters")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = [row.vector for row in vectors.orderBy(drawn, "id").limit(k).collect()]
    if not start:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, 0), np.int64)
    centroids = np.array(start, np.int64)
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    return materialise(assign(vectors, centroids), "clusters"), centroids
