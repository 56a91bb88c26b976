"""Clustering vectors around centroids with a vector approximation file.

The file holds every vector twice: whole, and as the numbers of the cells that
its components fall into, six bits each. Per centroid, a lookup table tells for
every cell of a dimension what a component in it adds to the distance at least
and at most. Sums over these give each centroid's distance an interval. Only if
intervals overlap are the whole vectors compared, and only with the centroids
that may be the nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import stored, training_sample
from tillroll.session import ship_package
from tillroll.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
CELL_BITS = 6
SAMPLE_VECTORS = 4096

# Distances of vectors with all components below this fit into 64 bits.
_LIMIT = 1 << 27
_BLOCK = 2048
_FILE_SCHEMA = "vec_id long, cells binary, length long, vector binary"


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down to whole numbers."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale))


def usable(vector: Column, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """True for vectors of the right length whose components are all finite numbers below the size limit."""
    limit = float(_LIMIT // scale)
    # A missing component fails the test as well as NaN, which is above all numbers.
    fits = F.forall(vector.cast("array<double>"), lambda x: F.coalesce((x < limit) & (x >= -limit), F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & fits, F.lit(False))


class Cells:
    """Where the cells of every dimension begin and end."""

    def __init__(self, sample: np.ndarray, least: np.ndarray, most: np.ndarray, bits: int = CELL_BITS):
        # Outliers lie in the outer cells, which reach as far as the data do.
        low, high = np.quantile(sample, [0.005, 0.995], axis=0)
        self.bits = bits
        self.begin = np.concatenate([least[None], np.linspace(low, high, 2 ** bits - 1).astype(np.int64)])
        self.begin = np.maximum.accumulate(self.begin)
        self.end = np.maximum(np.concatenate([self.begin[1:] - 1, most[None]]), self.begin)

    def pack(self, vectors: np.ndarray) -> list[bytes]:
        """The cell numbers of each vector, ``bits`` bits per component."""
        numbers = np.stack([np.searchsorted(begin, column, "right") - 1 for begin, column in zip(self.begin.T, vectors.T)], 1)
        bits = np.unpackbits(numbers.astype(np.uint8)[:, :, None], axis=2)[:, :, 8 - self.bits:]
        return [row.tobytes() for row in np.packbits(bits.reshape(len(vectors), -1), axis=1)]

    def unpack(self, packed: list[bytes]) -> np.ndarray:
        """Cell numbers (vector, dimension)."""
        rows = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
        bits = np.unpackbits(rows, axis=1, count=self.begin.shape[1] * self.bits).reshape(len(packed), -1, self.bits)
        return bits @ (1 << np.arange(self.bits)[::-1])


class Nearest:
    """Finds the nearest of some centroids, the one with the smallest number on a tie."""

    def __init__(self, cells: Cells, centroids: np.ndarray):
        self.cells, self.centroids = cells, centroids
        # Squared distances are |x|^2 + sum(c^2 - 2cx), and |x|^2 is on file: a cell leaves only -2cx open.
        ends = np.stack([-2 * centroids.T * border[:, :, None] for border in (cells.begin, cells.end)])
        own = (centroids ** 2).T
        self.least, self.most = ends.min(0) + own, ends.max(0) + own

    def intervals(self, numbers: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest squared distance (vector, centroid) that vectors in these cells can have."""
        low = np.repeat(length[:, None], len(self.centroids), 1)
        high = low.copy()
        for dimension, column in enumerate(numbers.T):
            low += self.least[column, dimension]
            high += self.most[column, dimension]
        return low, high

    def assign(self, batch: pd.DataFrame) -> np.ndarray:
        """The nearest centroid's number for each row of the file."""
        nearest = []
        for at in range(0, len(batch), _BLOCK):
            rows = batch.iloc[at:at + _BLOCK]
            low, high = self.intervals(self.cells.unpack(list(rows["cells"])), rows["length"].to_numpy())
            possible = low <= high.min(1, keepdims=True)
            chosen = possible.argmax(1)
            unclear = np.flatnonzero(possible.sum(1) > 1)
            if len(unclear):
                row, number = np.nonzero(possible[unclear])
                whole = read_vectors(rows["vector"].iloc[unclear])
                distance = np.full((len(unclear), len(self.centroids)), np.iinfo(np.int64).max)
                distance[row, number] = ((whole[row] - self.centroids[number]) ** 2).sum(1)
                chosen[unclear] = distance.argmin(1)
            nearest.append(chosen)
        return np.concatenate(nearest) if nearest else np.zeros(0, np.int64)


def read_vectors(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<i4").reshape(len(column), -1).astype(np.int64)


def build_file(vectors: DataFrame, sample_vectors: int = SAMPLE_VECTORS) -> tuple[DataFrame, Cells] | None:
    """The approximation file of ``vectors`` (``vec_id``, ``vector`` of whole numbers), or None without any.

    Cells are laid out by at most ``sample_vectors`` vectors, chosen by a hash
    of their number. They only decide how often whole vectors must be compared.
    """
    sample = training_sample(vectors.withColumnRenamed("vec_id", "doc_id"), sample_vectors).select("vector").collect()
    if not sample:
        return None
    extent = vectors.agg(*[edge(F.col("vector")[i]) for edge in (F.min, F.max) for i in range(len(sample[0][0]))]).first()
    cells = Cells(np.array([row[0] for row in sample]), *np.array(extent, np.int64).reshape(2, -1))

    def approximate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                whole = np.stack(batch["vector"]).astype(np.int64)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "cells": cells.pack(whole), "length": (whole ** 2).sum(1),
                                    "vector": [row.tobytes() for row in whole.astype("<i4")]})

    return stored(vectors.select("vec_id", "vector").mapInPandas(approximate, _FILE_SCHEMA), "vectors"), cells


def next_centroids(file: DataFrame, cells: Cells, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; a centroid without any stays. Means need whole vectors."""
    nearest = Nearest(cells, centroids)

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(len(centroids), np.int64)
        total = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            cluster = nearest.assign(batch)
            count += np.bincount(cluster, minlength=len(centroids))
            np.add.at(total, cluster, read_vectors(batch["vector"]))
        cluster, dimension = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"cluster": cluster, "dimension": dimension, "total": total.ravel(), "n": count[cluster]})

    sums = file.mapInPandas(totals, "cluster int, dimension int, total long, n long").groupBy("cluster", "dimension").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0")
    moved = centroids.copy()
    # One row per centroid and dimension, however many vectors there are.
    for row in sums.collect():
        moved[row["cluster"], row["dimension"]] = row["total"] // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Each vector's ``cluster``, squared ``distance`` to its centroid, and the sums of those per cluster and overall.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors of another length,
    with missing or non-finite components, or with components of half a million
    or more (whose distances no 64-bit number holds) are left out. Repeated
    rows each count. With fewer vectors than ``clusters`` every one starts a
    cluster; without any the result is empty.
    """
    kept = vectors.filter(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_components(F.col("embedding")).alias("vector"))
    built = build_file(kept)
    if built is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    file, cells = built
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    centroids = read_vectors(pd.Series([row[0] for row in file.orderBy(drawn, "vector").select("vector").take(clusters)]))
    for _ in range(rounds):
        centroids = next_centroids(file, cells, centroids)
    nearest = Nearest(cells, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cluster = nearest.assign(batch)
            distance = ((read_vectors(batch["vector"]) - centroids[cluster]) ** 2).sum(1)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance})

    assigned = stored(file.mapInPandas(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {row["cluster"]: row["inertia"]
               for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    # As many rows as centroids.
    summary = vectors.sparkSession.createDataFrame(
        [(number, own, sum(inertia.values()), digests[number]) for number, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings."""
    ship_package(spark)
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
