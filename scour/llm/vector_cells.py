"""Clusters vectors around moving centroids with a vector-approximation file.

Each vector is stored twice: whole, and as a few bits per dimension that name the cell
where its component lies. Two dimensions share a byte. For each such byte, small lookup
tables hold the least and the greatest distance that a cell can have to each centroid; their
sums are an interval for the whole distance. Only where the intervals of several centroids
overlap is the whole vector compared.

Everything is whole-number arithmetic, so the result doesn't depend on how rows are dealt
to tasks. A task returns one sum per centroid, whatever the cluster sizes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.llm.storage import stored

DIMENSIONS = 64
# Components are turned into whole multiples of 1 / GRID.
GRID = 64
# Whole components beyond this would make distances that a long can't hold.
LARGEST = 2 ** 27
CELLS = 16
# Edges between cells, in standard deviations from the mean: each cell holds about as many
# values of a normal distribution as the others.
EDGES = (-1.53, -1.15, -0.89, -0.67, -0.49, -0.32, -0.16, 0.0, 0.16, 0.32, 0.49, 0.67, 0.89, 1.15, 1.53)
# Vectors compared at once.
ROWS = 4_000


def whole_vectors(df: DataFrame, vector: str, dimensions: int = DIMENSIONS, grid: int = GRID) -> DataFrame:
    """``df`` with the rows whose ``vector`` has exactly ``dimensions`` components, none null,
    NaN or infinite, as a packed column of whole numbers, floor(grid * component). Vectors with a
    component beyond ``LARGEST`` are left out too, as distances to them don't fit a long."""
    kind = T.BinaryType()
    others = [c for c in df.columns if c != vector]

    def convert(batches):
        for batch in batches:
            lists = batch.column(vector)
            fits = (lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == dimensions)
            batch = batch.filter(pa.array(fits))
            values = batch.column(vector).flatten()
            x = np.floor(grid * values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)).reshape(-1, dimensions)
            with np.errstate(invalid="ignore"):
                fits = (np.abs(x) <= LARGEST).all(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(fits)) for c in others] + [packed(x[fits].astype("<i4"))],
                                             names=[*others, vector])

    return df.select(*others, vector).mapInArrow(convert, T.StructType([df.schema[c] for c in others] + [T.StructField(vector, kind)]))


def packed(x: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    x = np.ascontiguousarray(x)
    ends = np.arange(len(x) + 1, dtype=np.int32) * (x.itemsize * x.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(ends), pa.py_buffer(x)])


def unpacked(column: pa.Array, kind: str, dimensions: int) -> np.ndarray:
    """The matrix that ``packed`` wrote."""
    size = np.dtype(kind).itemsize * dimensions
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[column.offset * size:(column.offset + len(column)) * size].view(
        kind).reshape(len(column), dimensions)


def cell_edges(vectors: DataFrame, vector: str, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest value of each cell of each dimension, two arrays of (dimensions,
    CELLS), from the mean, deviation and range of all values."""

    def summarize(batches):
        for batch in batches:
            x = unpacked(batch.column(0), "<i4", dimensions)
            if len(x):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(dimensions), pa.int32()), pa.array([len(x)] * dimensions, pa.int64()), pa.array(x.sum(0, np.float64)),
                     pa.array(np.square(x, dtype=np.float64).sum(0)), pa.array(x.min(0)), pa.array(x.max(0))],
                    names=["d", "n", "sum", "squares", "low", "high"])

    rows = vectors.select(vector).mapInArrow(summarize, "d int, n long, sum double, squares double, low int, high int").groupBy("d").agg(
        F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.sum("squares").alias("squares"), F.min("low").alias("low"),
        F.max("high").alias("high")).orderBy("d").toPandas()
    mean = (rows["sum"] / rows["n"]).to_numpy()
    deviation = np.sqrt(np.maximum(0, (rows["squares"] / rows["n"]).to_numpy() - mean ** 2))
    least, most = rows["low"].to_numpy(np.int64)[:, None], rows["high"].to_numpy(np.int64)[:, None]
    # a cell holds the values from its own edge to just below the next
    edges = np.clip(np.round(mean[:, None] + deviation[:, None] * np.array(EDGES)).astype(np.int64), least, most + 1)
    return np.hstack([least, edges]), np.hstack([edges - 1, most])


def cells_of(x: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Cell numbers of each row's components, two to a byte."""
    cells = np.stack([np.searchsorted(low[d, 1:], x[:, d], side="right") for d in range(x.shape[1])], axis=1).astype(np.uint8)
    if x.shape[1] % 2:
        cells = np.hstack([cells, np.zeros((len(x), 1), np.uint8)])
    return cells[:, ::2] * np.uint8(CELLS) + cells[:, 1::2]


def interval_tables(centroids: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Least and greatest squared distance to each centroid for each value of each byte:
    (bytes, 256, 2 * centroids)."""
    c = centroids[:, :, None]
    near = np.maximum(0, np.maximum(low - c, c - high)) ** 2
    far = np.maximum(np.abs(low - c), np.abs(high - c)) ** 2
    both = np.concatenate([near, far]).transpose(1, 2, 0)
    if len(both) % 2:
        both = np.concatenate([both, np.zeros_like(both[:1])])
    return (both[::2, :, None] + both[1::2, None, :]).reshape(-1, CELLS * CELLS, 2 * len(centroids))


def nearest(x: np.ndarray, cells: np.ndarray, centroids: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, int]:
    """Number of each row's nearest centroid, the smaller one of equally near ones, and how many
    rows had to be compared whole."""
    bounds = np.zeros((len(x), tables.shape[2]), np.int64)
    for b, table in enumerate(tables):
        bounds += table[cells[:, b]]
    k = len(centroids)
    possible = bounds[:, :k] <= bounds[:, k:].min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    open_ = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[open_])
    distance = np.full((len(open_), k), np.iinfo(np.int64).max)
    distance[row, centroid] = np.square(x[open_[row]] - centroids[centroid]).sum(axis=1)
    found[open_] = distance.argmin(axis=1)
    return found, len(open_)


def first_centroids(vectors: DataFrame, key: str, vector: str, k: int, dimensions: int, seed: str) -> np.ndarray:
    """The vectors with the smallest sha256 of ``seed``, a colon and the key; at most ``k``."""
    chosen = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256).alias("h"), vector).orderBy(
        F.asc_nulls_last("h"), vector).limit(k).collect()
    return np.array([np.frombuffer(r[vector], "<i4") for r in chosen], np.int64).reshape(-1, dimensions)


def cluster(df: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 16, rounds: int = 3,
            dimensions: int = DIMENSIONS, grid: int = GRID, seed: str = "1") -> DataFrame:
    """Cluster of every row of ``df`` whose vector is complete (see ``whole_vectors``): the key,
    cluster, distance (squared, in grid units), cluster_inertia and inertia (distances summed
    over the cluster and over all) and centroid_sha256.

    ``k`` vectors chosen by hash are the first centroids. Each round assigns every vector to the
    nearest and then moves each centroid to its vectors' mean, rounded down; centroids without
    vectors stay. Rows with equal keys are vectors of their own; a null key is the last choice
    for a centroid. Without any complete vector the result is empty. An inertia that a long
    can't hold is null."""
    spark = df.sparkSession
    whole = stored(whole_vectors(df.select(key, F.col(vector).alias("whole")), "whole", dimensions, grid), "whole_vectors")
    out = T.StructType([df.schema[key], *T.StructType.fromDDL("cluster int, distance long").fields])
    centroids = first_centroids(whole, key, "whole", k, dimensions, seed)
    if not len(centroids):
        return spark.createDataFrame([], T.StructType.fromDDL(
            "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")).select(
            F.lit(None).cast(df.schema[key].dataType).alias(key), "*")
    low, high = cell_edges(whole, "whole", dimensions)

    def add_cells(batches):
        for batch in batches:
            cells = cells_of(unpacked(batch.column("whole"), "<i4", dimensions), low)
            yield pa.RecordBatch.from_arrays([*batch.columns, packed(cells)], names=[*batch.schema.names, "cells"])

    vectors = stored(whole.mapInArrow(add_cells, T.StructType([*whole.schema.fields, T.StructField("cells", T.BinaryType())])),
                     "vector_cells")

    def assigned(batch, centroids, tables):
        for i in range(0, batch.num_rows, ROWS):
            part = batch.slice(i, ROWS)
            x = unpacked(part.column("whole"), "<i4", dimensions).astype(np.int64)
            yield part, x, nearest(x, unpacked(part.column("cells"), "u1", -(-dimensions // 2)), centroids, tables)[0]

    def sums(batches):
        tables = interval_tables(centroids, low, high)
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, x, found in assigned(batch, centroids, tables):
                order = np.argsort(found, kind="stable")
                here, starts = np.unique(found[order], return_index=True)
                total[here] += np.add.reduceat(x[order], starts, axis=0)
                count += np.bincount(found, minlength=len(centroids))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "total"])

    for _ in range(rounds):
        moved = vectors.select("whole", "cells").mapInArrow(sums, "cluster int, n long, total array<long>").select(
            "cluster", "n", F.posexplode("total")).groupBy("cluster", "pos").agg(
            F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()
        centroids = centroids.copy()
        for r in moved:
            centroids[r.cluster, r.pos] = int(r.total) // r.n

    def measure(batches):
        tables = interval_tables(centroids, low, high)
        for batch in batches:
            for part, x, found in assigned(batch, centroids, tables):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(found, pa.int32()), pa.array(np.square(x - centroids[found]).sum(axis=1))],
                    names=[key, "cluster", "distance"])

    done = stored(vectors.select(key, "whole", "cells").mapInArrow(measure, out), "vector_clusters")
    hashes = {i: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for i, c in enumerate(centroids.tolist())}
    # one row per centroid
    inertia = done.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    whole_inertia = sum(r.total for r in inertia)
    facts = spark.createDataFrame([(r.cluster, r.total, whole_inertia, hashes[r.cluster]) for r in inertia],
                                  "cluster int, a decimal(38,0), b decimal(38,0), centroid_sha256 string").select(
        "cluster", F.expr("try_cast(a AS long)").alias("cluster_inertia"), F.expr("try_cast(b AS long)").alias("inertia"), "centroid_sha256")
    return done.join(F.broadcast(facts), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
