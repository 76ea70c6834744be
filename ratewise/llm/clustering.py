"""Centroid clustering of embeddings in exact integer arithmetic, by a tournament of bisectors.

Between two centroids lies a plane of equal distance.  Its integer normal and threshold are
computed once per pair of centroids, and the sign of one linear test tells which of the two
is nearer.  A vector's nearest centroid wins k - 1 such tests; only the winner's distance is
computed.  Results do not depend on how the vectors are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables

CLUSTERS = 16
DIMENSIONS = 64
ROUNDS = 3
# Components are stored as this many steps per unit, rounded down.
STEPS = 64
SEED = 1


class Bisectors:
    """Planes between all pairs of centroids (rows of 64-bit integers)."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids * centroids).sum(axis=1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, the smaller of equally near ones, and the squared distance."""
        winner = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        away = vectors - self.centroids[winner]
        return winner, (away * away).sum(axis=1)


def _usable(batch: pa.RecordBatch, dimensions: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and integer components of vectors with ``dimensions`` finite components."""
    batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("vector")), dimensions), False))
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    return batch.column("id").filter(pa.array(finite)), np.floor(STEPS * values[finite]).astype(np.int64)


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, dimensions: int = DIMENSIONS, seed: int = SEED) -> np.ndarray:
    """The usable vectors whose ids have the smallest keyed digests, at most ``clusters`` of them, in that order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = _usable(batch, dimensions)
            yield pa.RecordBatch.from_arrays([ids, pa.array(list(values), pa.list_(pa.int64()))], ["id", "vector"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    usable = vectors.mapInArrow(run, "id bigint, vector array<bigint>").where("id IS NOT NULL")
    chosen = usable.orderBy(digest, "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in chosen], dtype=np.int64).reshape(-1, dimensions)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays.

    Tasks add up their own vectors, so what is shuffled has one row per task, cluster and
    component, whatever the clusters' sizes.
    """
    bisectors, (clusters, dimensions) = Bisectors(centroids), centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(clusters, dtype=np.int64)
        for batch in batches:
            _, values = _usable(batch, dimensions)
            winner, _ = bisectors.nearest(values)
            np.add.at(sums, winner, values)
            sizes += np.bincount(winner, minlength=clusters)
        cluster, component = np.divmod(np.arange(sums.size), dimensions)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (cluster, component, sums.ravel(), sizes[cluster])], ["cluster", "component", "total", "n"]
        )

    added = vectors.mapInArrow(run, "cluster bigint, component bigint, total bigint, n bigint")
    moved = centroids.copy()
    for row in added.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        if row["n"]:
            moved[row["cluster"], row["component"]] = row["total"] // row["n"]
    return moved


def cluster(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    clusters: int = CLUSTERS, dimensions: int = DIMENSIONS, rounds: int = ROUNDS, seed: int = SEED,
) -> DataFrame:
    """Each usable vector's cluster: id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Components are integers, 64 steps per unit, and distances are squared and exact up to
    about a million units per component.  Null vectors and those with another length, a
    null or a non-finite component are left out, so an empty table gives no rows.  Fewer
    vectors than ``clusters`` make as many clusters as there are vectors.  Repeated rows
    count each time.  A row with a null id is assigned, but starts no cluster.  Ids must be
    integers; other columns are ignored.
    """
    vectors = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    centroids = first_centroids(vectors, clusters, dimensions, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)
    bisectors = Bisectors(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = _usable(batch, dimensions)
            if len(centroids):
                winner, distance = bisectors.nearest(values)
                yield pa.RecordBatch.from_arrays([ids, pa.array(winner), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = tables.stored(vectors.mapInArrow(run, "id bigint, cluster bigint, distance bigint"), "clustered-vectors")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    known = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    per_cluster = assigned.sparkSession.createDataFrame(
        known, "cluster bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        F.col("id").alias(id_column), F.col("cluster").cast("int"), "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all usable embeddings; see :func:`cluster`."""
    return cluster(tables.read(spark, tables_dir, "embeddings"))
