"""Cluster vectors around centroids, exactly, comparing each with few of them.

Vectors are sorted along a Hilbert curve, so that neighbours in the order are near each other, and
stored in small blocks with the least and greatest value of every component.  From this box alone
most far centroids can be ruled out for a whole block; the rest are compared with every vector in
whole numbers.  Sums per cluster are formed inside the tasks, so that a pass over the blocks sends
a few numbers per cluster and task.

The fewer components vectors have and the more they gather in places, the more centroids a box rules
out.  Vectors spread evenly in many dimensions are compared with nearly all; the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.storage import stored
from plinth.sources.tables import load_table

DIMENSIONS, CLUSTERS, ROUNDS = 64, 16, 3
SCALE = 64              # steps of the grid per unit
LARGEST = 2 ** 27       # of a component on the grid, so that squared distances fit 64 bits
BLOCK_ROWS = 128
CURVE_BITS = 4          # of each component that the order along the curve looks at

BLOCK_TYPE = "ids array<bigint>, cells binary, low array<bigint>, high array<bigint>"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, cells): vectors with all their components, rounded down to a grid of 1 / ``scale``.

    Null vectors, those of another length and those with a null, NaN or infinite component are left
    out.  A component beyond ``LARGEST`` steps is an error.
    """
    def cell(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < LARGEST, F.floor(scaled)).otherwise(
            F.raise_error(F.lit("a vector component is too large to cluster")).cast("bigint"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.filter((F.size("embedding") == dimensions) & finite).select(
        "vec_id", F.transform("embedding", cell).alias("cells"))


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point along a Hilbert curve, as a row of bytes to compare from the left.

    ``points`` has a row per point, with components from 0 to 2**bits - 1.
    """
    axes = points.T.astype(np.int64)        # a copy: the axes are turned in place
    first = axes[0]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (first ^ axis) & below)
            first ^= np.where(turned, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(axes.shape[1], dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flips
    planes = [axes >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(bool), axis=0).T


def _matrix(cells: pa.Array, dimensions: int) -> np.ndarray:
    return cells.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def curve_place(cells: Column, low: int, high: int, dimensions: int) -> Column:
    """Sort key of a vector along the Hilbert curve through the cube from ``low`` to ``high``."""
    def place(batch: pa.Array) -> pa.Array:
        points = (_matrix(batch, dimensions) - low) * (1 << CURVE_BITS) // (high - low + 1)
        return pa.array([key.tobytes() for key in hilbert_keys(points, CURVE_BITS)], pa.binary())
    return F.arrow_udf(place, "binary")(cells)


def _blocks(dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = _matrix(batch["cells"], dimensions), batch["vec_id"]
            parts = [slice(i, i + BLOCK_ROWS) for i in range(0, len(rows), BLOCK_ROWS)]
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([ids[p].to_pylist() for p in parts], pa.list_(pa.int64())),
                "cells": pa.array([rows[p].tobytes() for p in parts], pa.binary()),
                "low": pa.array([rows[p].min(axis=0).tolist() for p in parts], pa.list_(pa.int64())),
                "high": pa.array([rows[p].max(axis=0).tolist() for p in parts], pa.list_(pa.int64()))})
    return build


def vector_blocks(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Store (vec_id, cells) in blocks of near vectors, each with the box that encloses it."""
    low, high = vectors.agg(F.min(F.array_min("cells")), F.max(F.array_max("cells"))).first()
    placed = vectors.withColumn("place", curve_place(F.col("cells"), low or 0, high or 0, dimensions))
    # Equal vectors have one place; the hash lets many of them go to several tasks.
    near = (placed.repartitionByRange("place", F.xxhash64("vec_id"))
            .sortWithinPartitions("place", "vec_id").select("vec_id", "cells"))
    return stored(near.mapInArrow(_blocks(dimensions), BLOCK_TYPE), "vector-blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to some point of a box, in order.

    A centroid is out if the one nearest to the middle of the box is nearer at every corner.
    """
    low, high, centres = low.astype(float), high.astype(float), centroids.astype(float)
    nearest = centres[((centres - (low + high) / 2) ** 2).sum(axis=1).argmin()]
    away = centres - nearest
    lead = 2 * np.maximum(away * low, away * high).sum(axis=1)
    lead += (nearest ** 2).sum() - (centres ** 2).sum(axis=1)
    rounding = 1e-12 * (1 + (np.maximum(abs(low), abs(high)) + abs(centres).max(axis=0)) ** 2).sum()
    return np.flatnonzero(lead >= -rounding)


def assign(rows: np.ndarray, low: np.ndarray, high: np.ndarray,
           centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector of a block (the smaller number if tied) and its squared distance."""
    near = candidates(low, high, centroids)
    some = centroids[near]
    distances = (rows * rows).sum(axis=1)[:, None] - 2 * (rows @ some.T) + (some * some).sum(axis=1)
    best = distances.argmin(axis=1)
    return near[best], distances[np.arange(len(rows)), best]


def _assigned(batches: Iterator[pa.RecordBatch],
              centroids: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block in batch.to_pylist():
            rows = np.frombuffer(block["cells"], dtype=np.int64).reshape(-1, centroids.shape[1])
            yield block["ids"], rows, *assign(rows, np.array(block["low"]), np.array(block["high"]), centroids)


@dataclass
class Totals:
    """Per cluster: number of vectors, sum of each component, sum of squared distances."""

    counts: np.ndarray
    sums: np.ndarray
    inertia: np.ndarray


def cluster_totals(blocks: DataFrame, centroids: np.ndarray) -> Totals:
    """Assign all vectors once and add them up by cluster."""
    clusters, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, dimensions + 2), dtype=np.int64)
        for _, rows, chosen, distances in _assigned(batches, centroids):
            np.add.at(total, chosen, np.column_stack([np.ones_like(distances), distances, rows]))
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = blocks.mapInArrow(add, "place bigint, value bigint").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(clusters * (dimensions + 2), dtype=np.int64)
    for place, value in sums.collect():         # clusters times components, whatever the input
        total[place] = value
    total = total.reshape(clusters, -1)
    return Totals(total[:, 0], total[:, 2:], total[:, 1])


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id, in that order; fewer if there are fewer."""
    name = F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string"))
    chosen = vectors.orderBy(F.sha2(name, 256), "cells").limit(clusters).collect()
    return np.array([row.cells for row in chosen], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """Cluster of every whole vector after ``rounds`` moves of the centroids.

    ``vectors`` has vec_id and embedding; see ``whole_vectors`` for those left out.  Each move sets a
    centroid to the mean of its vectors, rounded down; one without vectors stays.  Returns vec_id,
    cluster, distance (squared, in steps of the grid), cluster_inertia and inertia (distances summed
    over the cluster and over all), and centroid_sha256, a digest of the cluster's centroid.  Repeated
    rows and null ids give a row each; without whole vectors there are no rows.
    """
    kept = whole_vectors(vectors, dimensions)
    centroids = first_centroids(kept, clusters, seed)
    if not len(centroids):
        return kept.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia",
                               "0L as inertia", "'' as centroid_sha256")
    blocks = vector_blocks(kept, dimensions)
    for _ in range(rounds):
        totals = cluster_totals(blocks, centroids)
        filled = totals.counts > 0
        centroids = centroids.copy()
        centroids[filled] = totals.sums[filled] // totals.counts[filled, None]
    inertia = cluster_totals(blocks, centroids).inertia.tolist()
    digests = [sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, chosen, distances in _assigned(batches, centroids):
            yield pa.RecordBatch.from_pydict({
                "vec_id": pa.array(ids, pa.int64()), "cluster": chosen.astype(np.int32), "distance": distances})

    def of_cluster(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    return blocks.mapInArrow(emit, "vec_id bigint, cluster int, distance bigint").select(
        "vec_id", "cluster", "distance", of_cluster(inertia).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("bigint").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all stored embeddings."""
    return cluster_vectors(load_table(spark, data_dir, "embeddings"))
