"""Clustering vectors around centroids, with exact integers and progressive search.

A Walsh-Hadamard transform turns the components of vectors and centroids into
coefficients from coarse to fine.  It keeps squared distances, but for a factor of
64, and gathers what smooth vectors differ by in few coefficients.  Their differences
are summed step by step.  As soon as what a centroid has summed up is more than the whole
distance of another, it can't be the nearest any more and is dropped; the others are
finished over all coefficients.  All arithmetic is on whole numbers, so every run and every
split of the work gives the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewfleet.llm.common import stored
from brewfleet.sources.tables import read_table

SIZE = 64
SCALE = 256
LARGEST = 2**24  # scaled components are held within this, so that all sums fit 64 bits
CLUSTERS = 40
ROUNDS = 5
STEPS = (8, 16, 32, 64)  # coefficients summed before centroids are dropped
_BLOCK = 4096  # vectors searched at a time

ASSIGNED = "vec_id long, cluster int, distance long"
SUMS = "cluster int, size long, sums array<long>"


def _coarse_to_fine() -> np.ndarray:
    """Rows of the transform, ordered by how often their sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < SIZE:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix) != 0).sum(axis=1))]


TRANSFORM = _coarse_to_fine()


def coefficients(vectors: np.ndarray) -> np.ndarray:
    """The transform of each row of whole numbers, exactly: sums stay below 2**53."""
    return (vectors.astype(np.float64) @ TRANSFORM.T.astype(np.float64)).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector and its squared distance; ties go to the smaller number.

    ``centroids`` are coefficients, ``vectors`` are not.
    """
    found, distances = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    for begin in range(0, len(vectors), _BLOCK):
        own = coefficients(vectors[begin:begin + _BLOCK])
        summed = np.zeros((len(own), len(centroids)), np.int64)
        for at in range(STEPS[0]):
            summed += (own[:, at, None] - centroids[None, :, at]) ** 2
        likely = summed.argmin(axis=1)
        bound = ((own - centroids[likely]) ** 2).sum(axis=1)
        row, centroid = np.nonzero(summed <= bound[:, None])
        summed = summed[row, centroid]
        for done, to in zip(STEPS, STEPS[1:], strict=False):
            summed += ((own[row, done:to] - centroids[centroid, done:to]) ** 2).sum(axis=1)
            left = summed <= bound[row]
            row, centroid, summed = row[left], centroid[left], summed[left]
        order = np.lexsort((centroid, summed, row))
        first = order[np.unique(row[order], return_index=True)[1]]
        found[begin:begin + len(own)] = centroid[first]
        distances[begin:begin + len(own)] = summed[first] // SIZE
    return found, distances


def whole_vectors(table: DataFrame, vector: str) -> DataFrame:
    """(vec_id, whole): the scaled vectors with exactly 64 finite components, as 4-byte whole numbers.

    Vectors with a null or non-finite component or another length are left out.  Components
    beyond 65,536 are held at that value.
    """
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            right = np.flatnonzero(lengths == SIZE)
            flat = lists.take(pa.array(right)).flatten()
            values = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, SIZE)  # nulls become NaN
            finite = np.isfinite(values).all(axis=1)
            whole = np.clip(np.floor(values[finite] * SCALE), -LARGEST, LARGEST).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(right[finite])),
                                              pa.array([v.tobytes() for v in whole], pa.binary())],
                                             names=["vec_id", "whole"])

    return table.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>")).mapInArrow(
        scale, "vec_id long, whole binary")


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, SIZE).astype(np.int64)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector."""
    known = coefficients(centroids)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distances = nearest(_numbers(batch["whole"]), known)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(found, pa.int32()), pa.array(distances)],
                                             names=["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "whole").mapInArrow(search, ASSIGNED)


def move(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each is the mean of its vectors, rounded down; empty ones stay.

    Every task sums up its vectors, so one row per task and cluster is shuffled.
    """
    known = coefficients(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(len(known), np.int64), np.zeros((len(known), SIZE), np.int64)
        for batch in batches:
            whole = _numbers(batch["whole"])
            found, _ = nearest(whole, known)
            sizes += np.bincount(found, minlength=len(known))
            np.add.at(sums, found, whole)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(sizes[used]),
                                          pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "size", "sums"])

    parts = vectors.select("whole").mapInArrow(add_up, SUMS)
    totals = parts.groupBy("cluster").agg(F.sum("size").alias("size"), *[
        F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(SIZE)])
    moved = centroids.copy()
    for cluster, size, *sums in totals.collect():  # at most one row per centroid
        moved[cluster] = [total // size for total in sums]
    return moved


def cluster_vectors(table: DataFrame, vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable vector, and the centroids.

    The first centroids are the vectors whose ids have the smallest digests together with
    ``seed``.  With fewer vectors than ``clusters`` there are fewer centroids; repeated rows are
    assigned one by one.  A table without usable vectors gives no rows.
    """
    vectors = stored(whole_vectors(table, vector), "vectors")
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(draw, "vec_id", "whole").limit(clusters).select("whole").collect()
    centroids = np.frombuffer(b"".join(bytes(row["whole"]) for row in first), "<i4").reshape(-1, SIZE).astype(np.int64)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = move(vectors, centroids)
    return assign(vectors, centroids), centroids


def _digests(centroids: np.ndarray) -> Column:
    lines = [",".join(map(str, c)) for c in centroids.tolist()]
    return F.array(*[F.lit(hashlib.sha256(line.encode()).hexdigest()) for line in lines]).cast("array<string>")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with the inertia of the cluster and of all clusters."""
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    assigned = stored(assigned, "assigned-vectors")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row per centroid
    total = inertia.agg(F.sum("cluster_inertia")).first()[0] or 0
    return assigned.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
        F.get(_digests(centroids), F.col("cluster")).alias("centroid_sha256"))
