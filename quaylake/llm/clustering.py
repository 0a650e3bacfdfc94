"""Cluster whole-number vectors around centroids, exactly.

The components are cut into blocks of ``WIDTH`` dimensions. Vectors are stored in chunks, and each
chunk holds its distinct subvectors once for each block, and for each vector only their codes. A round
computes the distance of a centroid to each distinct subvector, and adds these partial distances up by
code. New centroids come from how often each code occurs in a cluster. Everything is whole numbers, so
neither the layout of the table nor the order of the rows changes the result.

A task holds one chunk at a time and returns one row of sums for each cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.storage import stored
from quaylake.sources.tables import read_table

#: Dimensions in a block.
WIDTH = 2
#: Vectors in a chunk; their codes are 16-bit numbers.
CHUNK = 1 << 13
#: Components lie below this bound, so that distances are exact 64-bit numbers.
LIMIT = 1 << 27


def subvector_chunks(vectors: DataFrame) -> DataFrame:
    """Chunks of (vec_id, vector) rows: codes, and per block the count and values of its subvectors."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                data = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)
                codes, counts, values = [], [], []
                for begin in range(0, data.shape[1], WIDTH):
                    block = data[:, begin:begin + WIDTH]
                    key = block[:, 0] * (2 * LIMIT) + block[:, -1]
                    _, first, code = np.unique(key, return_index=True, return_inverse=True)
                    codes.append(code.astype(np.uint16).tobytes())
                    counts.append(len(first))
                    values.append(block[first].astype(np.int32).tobytes())
                ids = part.column("vec_id")
                yield pa.record_batch(
                    [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     pa.array([b"".join(codes)]), pa.array([counts], pa.list_(pa.int32())),
                     pa.array([b"".join(values)])], names=["vec_id", "codes", "counts", "subvectors"])
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(
        encode, f"vec_id array<{kind}>, codes binary, counts array<int>, subvectors binary")


def _blocks(row: dict, dimensions: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(dimensions, code of each vector, distinct subvectors) of each block of a chunk."""
    codes = np.frombuffer(row["codes"], np.uint16).reshape(len(row["counts"]), -1)
    values, at = np.frombuffer(row["subvectors"], np.int32).astype(np.int64), 0
    for number, count in enumerate(row["counts"]):
        dims = slice(number * WIDTH, min((number + 1) * WIDTH, dimensions))
        size = count * (dims.stop - dims.start)
        yield dims, codes[number], values[at:at + size].reshape(count, -1)
        at += size


def _assign(row: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a chunk, the first of equals, and the squared distance."""
    total = 0
    for dims, code, values in _blocks(row, centroids.shape[1]):
        partial = ((values[:, None, :] - centroids[None, :, dims]) ** 2).sum(2)
        total = total + partial[code]
    nearest = total.argmin(1)
    return nearest, total[np.arange(len(nearest)), nearest]


def cluster_sums(chunks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Per cluster and dimension, the sum of the components of its vectors, and their number."""
    clusters, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, dimensions), dtype=np.int64)
        sizes = np.zeros(clusters, dtype=np.int64)
        for batch in batches:
            for number in range(batch.num_rows):
                row = batch.slice(number, 1).to_pylist()[0]
                nearest, _ = _assign(row, centroids)
                sizes += np.bincount(nearest, minlength=clusters)
                for dims, code, values in _blocks(row, dimensions):
                    times = np.bincount(nearest * len(values) + code,
                                        minlength=clusters * len(values))
                    sums[:, dims] += times.reshape(clusters, -1) @ values
        filled = np.flatnonzero(sizes)
        yield pa.record_batch([pa.array(filled), pa.array(sizes[filled]),
                               pa.array(list(sums[filled]), pa.list_(pa.int64()))],
                              names=["cluster", "size", "sums"])
    found = (chunks.select("codes", "counts", "subvectors")
             .mapInArrow(add, "cluster long, size long, sums array<long>"))
    return (found.select("cluster", "size", F.posexplode("sums").alias("dimension", "sum"))
            .groupBy("cluster", "dimension")
            .agg(F.sum("size").alias("size"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")))


def cluster_vectors(vectors: DataFrame, dimensions: int, clusters: int, first: Column,
                    rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Cluster (vec_id, vector) rows, whose vectors are arrays of whole numbers.

    The vectors with the smallest values of ``first``, equal ones in order of their components, are the
    first centroids. In each of ``rounds`` rounds every vector goes to the nearest centroid by
    Euclidean distance, of equally near ones to the first, and each centroid moves to the mean of its
    vectors, rounded down. One without vectors stays. Then the vectors are assigned once more.

    Returns (vec_id, cluster, distance), the squared distance, and the final centroids. Rows take no part
    if the vector is null, has another length than ``dimensions``, or holds a null or a component
    of 2**27 or more, for which distances aren't exact. Repeated rows stay. With fewer rows than
    ``clusters``, each is a centroid.
    """
    whole = ((F.size("vector") == dimensions)
             & F.forall("vector", lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False))))
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"),
                          first.alias("first")).where(F.coalesce(whole, F.lit(False)))
    start = rows.orderBy(F.asc_nulls_last("first"), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row["vector"] for row in start], dtype=np.int64).reshape(-1, dimensions)
    chunks = stored(subvector_chunks(rows), "subvector_chunks")
    for _ in range(rounds if len(centroids) else 0):
        centroids = centroids.copy()
        for row in cluster_sums(chunks, centroids).collect():
            centroids[row["cluster"], row["dimension"]] = int(row["sum"]) // row["size"]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                part = batch.slice(number, 1)
                nearest, distance = _assign(part.to_pylist()[0], centroids)
                yield pa.record_batch([part.column("vec_id").flatten(), pa.array(nearest, pa.int32()),
                                       pa.array(distance)], names=["vec_id", "cluster", "distance"])
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return chunks.mapInArrow(label, f"vec_id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings in 40 clusters, with their squared distances to the centroid and the sums of these.

    Components are counted in steps of 1/256. A hash of the vec_id picks the first centroids.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    vectors = read_table(spark, root, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    salted = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster_vectors(vectors, 64, 40, salted, 5)
    found = stored(found, "vector_clusters")
    digests = spark.createDataFrame(
        [(number, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
         for number, centroid in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each cluster, so both tables are small whatever the input.
    per_cluster = (sums.join(digests, "cluster")
                   .crossJoin(sums.agg(F.sum("cluster_inertia").alias("inertia"))))
    return (found.join(F.broadcast(per_cluster), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
