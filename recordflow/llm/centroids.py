"""Clustering vectors around centroids, with exact integer arithmetic.

Vectors are turned into integers, and every vector keeps its dot product with
each centroid.  When a centroid moves, its products are brought up to date
from the components that changed, not computed anew.  The nearest centroid
then follows from the kept products and the centroids' own lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.storage import written
from recordflow.session import ship_package

LARGEST = 1 << 20  # components count as at most this large, so that doubles hold every product exactly

_STATE = "_id {id}, _x array<int>, _dots array<long>, _cluster int, _distance long"


def whole_vectors(vectors: DataFrame, dimension: int, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """``_id`` and ``_x``, the integers ``floor(scale * component)``, of every usable vector.

    Vectors of another length, or with a component that is NULL or not finite, are left out.
    """
    v = F.col(vector_col)
    usable = (F.size(v) == dimension) & F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    limit = F.lit(float(LARGEST))
    whole = F.transform(v, lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * scale))).cast("int"))
    return vectors.where(usable).select(F.col(id_col).alias("_id"), whole.alias("_x"))


def _matrix(lists: pa.Array, rows: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).reshape(-1)))


def _reassigned(before: np.ndarray, after: np.ndarray):
    """Task function: bring the dot products from the centroids ``before`` to those ``after``, and pick the nearest.

    Batches hold ``_id`` and ``_x``, and ``_dots`` unless all centroids were zero before.
    """
    moves = [(j, np.flatnonzero(d), d[d != 0].astype(np.float64)) for j, d in enumerate(after - before) if d.any()]
    lengths = (after * after).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = _matrix(batch.column(1), n)
            columns = np.ascontiguousarray(x.T, np.float64)
            dots = np.zeros((len(after), n), np.int64) if batch.num_columns < 3 else _matrix(batch.column(2), n).T.copy()
            for j, places, amounts in moves:
                # Every partial sum is a whole number below 2**53, so doubles are exact here.
                dots[j] += (amounts @ columns[places]).astype(np.int64)
            cost = lengths[:, None] - 2 * dots
            nearest = cost.argmin(axis=0)  # the first of equally near centroids
            distance = cost[nearest, np.arange(n)] + np.einsum("ij,ij->i", x, x, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(x.astype(np.int32)), _lists(dots.T), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                names=["_id", "_x", "_dots", "_cluster", "_distance"])

    return run


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of its vectors; one without vectors stays."""
    sums = state.groupBy("_cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.get("_x", F.lit(i)).cast("long")).alias(f"s{i}") for i in range(centroids.shape[1])])
    out = centroids.copy()
    for row in sums.collect():  # one row per centroid
        out[row["_cluster"]] = [row[f"s{i}"] // row["n"] for i in range(centroids.shape[1])]
    return out


def _remove(spark, path: str) -> None:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, dimension: int, scale: float = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: its id, ``cluster``, ``distance`` and sums over its cluster and over all vectors.

    The first centroids are the vectors whose ``sha256("seed:id")`` is
    smallest, in that order (a NULL id counts as empty text; of equal ids the
    smallest vector comes first).  Each round assigns every vector to its
    nearest centroid, by squared distance, the smaller number winning ties, and moves
    each centroid to the rounded-down mean of its vectors.  A last assignment follows.

    ``distance`` is squared; ``cluster_inertia`` and ``inertia`` add it up.
    ``centroid_sha256`` is the hash of the final centroid's components.  With
    fewer vectors than ``clusters`` each starts a cluster; without any the result is empty.
    Components beyond ``LARGEST`` after scaling count as that large.

    The dot products are written once a round, and the round before is removed
    once its successor is complete, so a lost executor repeats part of one round.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = whole_vectors(vectors, dimension, scale, id_col, vector_col)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256)
    start = rows.orderBy(drawn, "_x").limit(clusters).collect()
    centroids = np.array([r["_x"] for r in start], np.int64).reshape(-1, dimension)
    kind = vectors.schema[id_col].dataType.simpleString()
    layout = _STATE.format(id=kind)

    state, path = rows, None
    before = np.zeros_like(centroids)
    for i in range(rounds + 1):
        moved = state.mapInArrow(_reassigned(before, centroids), layout)
        last = i == rounds
        made = written(moved.select("_id", "_cluster", "_distance") if last else moved)
        if path:
            _remove(spark, path)
        path = made
        if not last:
            kept = spark.read.schema(layout).parquet(path)
            before, centroids = centroids, _means(kept, centroids)
            state = kept.select("_id", "_x", "_dots")
    found = spark.read.schema(f"_id {kind}, _cluster int, _distance long").parquet(path)
    spread = {r["_cluster"]: r["total"] for r in found.groupBy("_cluster").agg(F.sum("_distance").alias("total")).collect()}
    summary = spark.createDataFrame(
        [(j, total, sum(spread.values()), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for j, total in spread.items()],
        "_of int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), F.col("_cluster") == F.col("_of")).select(
        F.col("_id").alias(id_col), F.col("_cluster").alias("cluster"), F.col("_distance").alias("distance"),
        "cluster_inertia", "inertia", "centroid_sha256")
