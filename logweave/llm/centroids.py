"""Clusters of vectors around centroids, with nearest centroids found by the threshold algorithm.

For every dimension the centroids are sorted by their value there. From a vector's own
value the lists are walked outward, one centroid in each dimension at a time. A centroid
met for the first time gets its exact distance. Centroids not met yet are at least as far
away as the frontiers of all dimensions together, so the walk ends when the sum of the
squared frontier distances exceeds the best exact distance. It must exceed it strictly:
a centroid at the same distance with a smaller number could still follow.

Vectors are whole numbers, and all sums and distances are exact in 64 bits, as long as
components stay below about 2^28 for 64 dimensions. Each round sums the vectors of each
cluster inside the tasks first, so a cluster that holds most vectors costs no more than others.

Defined cases: vectors that are NULL take no part. Repeated rows each count, and each is
returned. With fewer vectors than centroids, there are as many centroids as vectors. An
empty table gives an empty one. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.vectors import matrix
from logweave.session import stored, temporary_tables

RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
          "centroid_sha256 string")
FAR = np.iinfo(np.int64).max
# Stands beyond both ends of every sorted list.
BEYOND = 1 << 40


class SortedCentroids:
    """Centroids (one in each row) with their sorted list for each dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        values = np.take_along_axis(centroids, self.order, 0)
        self.values = np.pad(values, ((1, 1), (0, 0)), constant_values=((-BEYOND, BEYOND), (0, 0)))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each row of ``x`` (ties: the smallest), and the
        squared distance."""
        k, size = self.centroids.shape
        dims = np.arange(size)
        distances = np.full((len(x), k), FAR)
        # Of each list, the next entry to the right and to the left of the vector's value.
        right = 1 + (self.values[1:-1, None] < x).sum(axis=0)
        left = right - 1
        walking = np.arange(len(x))
        while len(walking):
            own, r, l = x[walking], right[walking], left[walking]
            gap_left, gap_right = own - self.values[l, dims], self.values[r, dims] - own
            go_left = gap_left <= gap_right
            met = np.zeros((len(walking), k), bool)
            met[np.arange(len(walking))[:, None], self.order[np.where(go_left, l, r) - 1, dims]] = True
            for c in range(k):
                new = met[:, c] & (distances[walking, c] == FAR)
                distances[walking[new], c] = ((own[new] - self.centroids[c]) ** 2).sum(axis=1)
            left[walking], right[walking] = l - go_left, r + ~go_left
            frontier = (np.where(go_left, gap_left, gap_right) ** 2).sum(axis=1)
            best = distances[walking]
            # When all centroids are met, the lists are as good as at their ends.
            walking = walking[(frontier <= best.min(axis=1)) & (best.max(axis=1) == FAR)]
        nearest = distances.argmin(axis=1)
        return nearest, distances[np.arange(len(x)), nearest]


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and sum of each component, for every centroid that is someone's nearest."""
    lists = SortedCentroids(centroids)
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x = matrix(batch.column("vector"))
            nearest, _ = lists.nearest(x)
            counts += np.bincount(nearest, minlength=k)
            for c in range(k):
                totals[c] += x[nearest == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), size)), pa.array(np.tile(np.arange(size), k)),
             pa.array(totals.ravel()), pa.array(np.repeat(counts, size))],
            ["cluster", "dim", "total", "n"])

    found = (vectors.select("vector").mapInArrow(sums, "cluster long, dim long, total long, n long")
             .groupBy("cluster", "dim").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
             .filter("n > 0").orderBy("cluster", "dim").collect())
    return {c: (found[i].n, [r.total for r in found[i:i + size]])
            for i in range(0, len(found), size) for c in [found[i].cluster]}


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and squared distance of every vector."""
    lists = SortedCentroids(centroids)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = lists.nearest(matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "vector").mapInArrow(
        nearest, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster of every vector, with the inertia of its cluster and of all, and its centroid's hash.

    ``vectors`` has vec_id and ``vector``, whole numbers of one length. The ``k`` vectors whose
    ``seed:vec_id`` has the smallest hash are the first centroids. Each round moves every
    centroid to the mean of its vectors, rounded down; one without vectors stays.
    """
    spark = vectors.sparkSession
    with temporary_tables(spark) as keep:
        rows = stored(vectors.filter("vector IS NOT NULL").select("vec_id", "vector"), "vectors")
        draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
        first = rows.orderBy(draw.asc_nulls_last(), "vector").limit(k).collect()
        if not first:
            return spark.createDataFrame([], RESULT)
        centroids = np.array([r.vector for r in first], np.int64)
        for _ in range(rounds):
            for c, (n, totals) in cluster_sums(rows, centroids).items():
                centroids[c] = [total // n for total in totals]
        assigned = stored(assign(rows, centroids), "assigned")
        inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
        names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

        def of_cluster(values: list) -> Column:
            return F.get(F.array(*[F.lit(v) for v in values]), F.col("cluster"))

        return keep(assigned.select(
            "*", of_cluster([inertia.get(c, 0) for c in range(len(names))]).cast("long")
            .alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("long").alias("inertia"),
            of_cluster(names).alias("centroid_sha256")), "clusters")
