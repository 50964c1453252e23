"""Clustering of vectors around centroids, with exact whole-number arithmetic.

The nearest centroid is found by Orchard's search: every centroid has a list of
all centroids by distance from itself. A vector walks the list of the closest
centroid known so far, starts on another list as soon as it finds a closer one,
and stops at a centroid strictly beyond twice its current distance, since by
the triangle inequality no later one can be closer. All vectors of a batch walk
at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtables.llm.shared import write_and_reread

# Larger components could exceed a 64-bit squared distance.
LARGEST = 1 << 27


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(lists, distances)``: for each centroid all numbers by squared distance from it, itself first."""
    distances = np.array([((centroids - c) ** 2).sum(1) for c in centroids])
    np.fill_diagonal(distances, -1)  # before any equal centroid
    lists = np.argsort(distances, axis=1, kind="stable")
    np.fill_diagonal(distances, 0)
    return lists, np.take_along_axis(distances, lists, axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(numbers, distances)`` of each vector's nearest centroid by squared distance; ties go to the smaller number."""
    lists, spans = neighbour_lists(centroids)
    n, k = len(vectors), len(centroids)
    best = np.zeros(n, np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(1)
    visited = np.zeros((n, k), bool)
    visited[:, 0] = True
    place = np.ones(n, np.int64)  # on the list of the best centroid, after that one itself
    walking = np.arange(n)
    while k > 1 and len(walking):
        at, span = best[walking], place[walking]
        # Twice the distance is four times the squared one; halves avoid an overflow.
        walking = walking[spans[at, span] / 4 <= distance[walking]]
        found = lists[best[walking], place[walking]]
        place[walking] += 1
        fresh = ~visited[walking, found]
        new, found = walking[fresh], found[fresh]
        visited[new, found] = True
        d = ((vectors[new] - centroids[found]) ** 2).sum(1)
        closer = (d < distance[new]) | ((d == distance[new]) & (found < best[new]))
        new, found = new[closer], found[closer]
        best[new], distance[new], place[new] = found, d[closer], 1
        walking = walking[place[walking] < k]
    return best, distance


def scaled_vectors(df: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``key`` and ``v``, the whole numbers ``floor(scale * x)`` of every usable vector.

    Left out are vectors that are null or have another number of components
    than ``size``, a component that is null or not finite, or one beyond
    :data:`LARGEST` after scaling.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fits = F.forall(scaled, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= LARGEST), F.lit(False)))
    usable = df.where((F.size(vector) == size) & fits)
    return usable.select(key, F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("v"))


def as_matrix(column: pa.Array, size: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().astype(np.int64).reshape(-1, size)


def first_centroids(vectors: DataFrame, key: str, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose key has the smallest SHA-256 hash after ``<seed>:``, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    return np.array([r.v for r in vectors.orderBy(order, "v").limit(k).collect()], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the whole-number mean, rounded down, of the vectors nearest to it."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            rows = as_matrix(batch.column(0), size)
            cluster, _ = nearest(rows, centroids)
            present, firsts = np.unique(np.sort(cluster), return_index=True)
            sums[present] += np.add.reduceat(rows[np.argsort(cluster)], firsts) if len(rows) else 0
            counts += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(counts), pa.array(list(sums))],
                                         ["cluster", "n", "sums"])

    parts = vectors.select("v").mapInArrow(add_up, "cluster int, n long, sums array<long>")
    # One number per centroid and component comes back, whatever the number of vectors.
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("i", "s"))
              .groupBy("cluster", "i").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).where("n > 0").collect())
    moved = centroids.copy()
    for r in totals:
        moved[r.cluster, r.i] = r.s // r.n
    return moved


def cluster_vectors(df: DataFrame, key: str, vector: str, k: int = 16, rounds: int = 3, size: int = 64,
                    scale: int = 64, seed: int = 1) -> DataFrame:
    """Per usable vector its ``cluster``, squared ``distance`` from that centroid, and sums over all vectors.

    Components become whole numbers (see :func:`scaled_vectors`, which says
    what is usable), so results don't depend on the order of the rows.
    Centroids start as ``k`` vectors drawn by a hash of their key, fewer if
    there are fewer, and move to the mean of their vectors in each of
    ``rounds``; one without vectors stays. ``cluster_inertia`` and ``inertia``
    add up the distances in the cluster and in all, ``centroid`` holds the
    final centroid's components. Repeated rows count as often as they come.
    """
    vectors = scaled_vectors(df, key, vector, size, scale)
    centroids = first_centroids(vectors, key, k, seed)
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, cluster int, distance long"
    if not len(centroids):
        return df.sparkSession.createDataFrame(
            [], f"{schema}, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(as_matrix(batch.column(1), size), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             [key, "cluster", "distance"])

    assigned = write_and_reread(vectors.mapInArrow(assign, schema), "clusters")
    sums = {r.cluster: r.s for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    about = df.sparkSession.createDataFrame(
        [(c, s, sum(sums.values()), centroids[c].tolist()) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(  # one row per centroid
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
